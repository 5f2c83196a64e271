"""Lossless prefilter for the suffix sort: finds text regions that may repeat in other documents.

Every minimum-length window is represented by its *anchor*, the minimum hash of the k-grams inside
it (winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window
whose anchor appears in no other document cannot be a duplicate. Adjacent windows usually share an
anchor, so only about one record per ten bytes is shuffled. Hash collisions can cause false
positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rasterloom.llm.arrays import (
    RaggedArray,
    dense_ranks,
    leading_bytes,
    run_start_mask,
    splitmix64,
)
from rasterloom.llm.batches import Columns, chunks, map_batches
from rasterloom.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Exchange, ShuffleBlock

_ANCHORS_PER_BUCKET = 2_000_000
_CHUNK_BYTES = 3 << 20
_CACHED_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# An anchor with more occurrences than this in one chunk is accepted without a cross-document check.
_FREQUENT_ANCHOR_THRESHOLD = 8


def find_candidate_regions(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the candidate regions of ``texts`` (``doc_id``, ``bytes``).

    The output columns are ``doc_id``, ``starts`` and ``ends``. Every substring of ``min_length``
    bytes shared by two documents lies inside a region in both.
    """
    n_bytes = texts.selectExpr("sum(length(bytes))").first()[0] or 0
    density = 2 / (min_length - _gram_length(min_length) + 2)
    exchange = Exchange.sized(
        texts.sparkSession, n_bytes * density, _ANCHORS_PER_BUCKET
    )
    n_buckets = exchange.n_buckets

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        text_chunks = chunks(batches, "bytes", _CHUNK_BYTES)
        return exchange.post(
            _partition_anchors(chunk, min_length, n_buckets) for chunk in text_chunks
        )

    def filter_shared_anchors(block: ShuffleBlock) -> Iterator[Columns]:
        key, is_accepted, doc_id, start, n_windows = block.columns
        ranks, representatives = dense_ranks(key)
        is_shared = _any_in_group(
            ranks, (is_accepted > 0) | (doc_id != doc_id[representatives][ranks])
        )
        rows = np.flatnonzero(is_shared)
        rows = rows[np.argsort(doc_id[rows], kind="stable")]
        buckets = splitmix64(doc_id[rows]) % n_buckets
        return exchange.post(
            [ShuffleBlock.dealt(buckets, doc_id[rows], start[rows], n_windows[rows])]
        )

    def merge_windows(block: ShuffleBlock) -> Iterator[Columns]:
        doc_id, start, n_windows = block.columns
        ranks, representatives = dense_ranks(doc_id)
        starts, ends = merge_spans(
            ranks, start.view(np.int64), (start + n_windows).view(np.int64)
        )
        ends = ends._replace(values=ends.values + min_length - 1)
        yield doc_id[representatives].view(np.int64), starts.to_lists(), ends.to_lists()

    # A record's bucket depends on its chunk, so sort to keep chunking deterministic on task retry.
    anchors = map_batches(
        texts.sortWithinPartitions("doc_id", "bytes"),
        emit_anchors,
        SHUFFLE_BLOCK_SCHEMA,
    )
    shared_anchors = exchange.receive(
        anchors, filter_shared_anchors, SHUFFLE_BLOCK_SCHEMA
    )
    schema = "doc_id bigint, starts array<bigint>, ends array<bigint>"
    return exchange.receive(shared_anchors, merge_windows, schema)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Merge adjacent or overlapping spans; return one row of starts and ends per 0-based group."""
    stride = int(ends.max()) + 1
    starts = np.sort(group_ids * stride + starts)
    ends = np.sort(group_ids * stride + ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]]
    ends = ends[np.r_[has_gap, True]]
    counts = np.bincount(starts // stride)
    return RaggedArray.from_lengths(starts % stride, counts), RaggedArray.from_lengths(
        ends % stride, counts
    )


def window_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the anchor of the window at each position of ``data``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(min_length - 1, np.uint8)])
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CACHED_BYTES):
        stop = start + _CACHED_BYTES
        anchors[start:stop] = _window_min_hashes(
            padded[start : stop + min_length - 1], min_length
        )
    return anchors


def _window_min_hashes(data: np.ndarray, min_length: int) -> np.ndarray:
    gram_length = _gram_length(min_length)
    span = min(gram_length, 8)
    hashes = splitmix64(leading_bytes(data, span)[: len(data) - span + 1])
    while span < gram_length:
        step = min(span, gram_length - span)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * _HASH_MULTIPLIER + hashes[
            step:
        ]
        span += step
    while span < min_length:
        step = min(span - gram_length + 1, min_length - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _gram_length(min_length: int) -> int:
    """Choose a k-gram length that makes chance matches rare but lets windows share anchors."""
    return max(1, 2 * min_length // 3)


def _partition_anchors(
    chunk: pa.RecordBatch, min_length: int, n_buckets: int
) -> ShuffleBlock:
    """Build one record per run of windows with the same anchor, and assign it to a bucket.

    An anchor that is frequent or shared between documents within this chunk is accepted up front.
    Only one of its records goes to the anchor's bucket, to match records from other chunks. The
    rest are salted across buckets so that no anchor becomes a hot key.
    """
    data, offsets = RaggedArray.from_bytes(chunk["bytes"])
    anchors = window_anchors(data, min_length)
    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[rows + 1] - min_length + 1
    )
    starts, stops, rows = (column[stops > starts] for column in (starts, stops, rows))

    keys = splitmix64(anchors[starts])
    doc_ids = chunk["doc_id"].to_numpy()[rows]
    ranks, representatives = dense_ranks(keys)
    is_frequent = np.bincount(ranks)[ranks] > _FREQUENT_ANCHOR_THRESHOLD
    is_accepted = _any_in_group(
        ranks, is_frequent | (doc_ids != doc_ids[representatives][ranks])
    )
    is_salted = is_accepted.copy()
    is_salted[representatives] = False
    buckets = (
        np.where(is_salted, splitmix64(keys + doc_ids.view(np.uint64)), keys >> 32)
        % n_buckets
    )
    keys = np.where(is_salted, 0, keys.astype(np.uint32))
    start, n_windows = (
        n.astype(np.uint32) for n in (starts - offsets[rows], stops - starts)
    )
    return ShuffleBlock.dealt(buckets, keys, is_accepted, doc_ids, start, n_windows)


def _any_in_group(group_ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    group_has_flag = np.zeros(len(group_ids), bool)
    group_has_flag[group_ids[flags]] = True
    return group_has_flag[group_ids]
