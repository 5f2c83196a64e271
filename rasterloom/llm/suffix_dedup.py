"""Exact substring deduplication with a suffix array (Lee et al., 2022).

Suffixes that provably share no minimum-length prefix with another document are filtered out
(:mod:`repeat_regions`). The rest are sorted by prefix doubling (:mod:`prefix_doubling`), and that
sort order alone determines what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate, let
from rasterloom.llm.arrays import RaggedArray, expand_ranges, splitmix64
from rasterloom.llm.batches import Columns, chunks, map_batches
from rasterloom.llm.columns import unwrap_doc
from rasterloom.llm.prefix_doubling import (
    POSITIONS_PER_TASK,
    repeated_spans,
    shard_exchange,
)
from rasterloom.llm.repeat_regions import find_candidate_regions, window_anchors
from rasterloom.llm.staging import StagedTable

MIN_LENGTH = 50

_REGION_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, bytes binary, anchor bigint"
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    positions_per_task: int = POSITIONS_PER_TASK,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, matches never cross document boundaries, and all matching is
    done on the original input. Repeats within a document are kept. Adds these columns, replacing
    any input columns with the same names:

    - ``spans``: the maximal removed ranges, as byte offsets ``start`` and ``end`` (exclusive);
    - ``n_bytes`` and ``n_removed``;
    - ``kept_bytes``: exactly the remaining bytes.

    ``text`` becomes the remaining text, without any character that a span partially removes. A null
    text is treated as empty and stays null. Rows with the same ``doc_id`` are never deduplicated
    against each other, so duplicate rows get the same result. Rows with a null ``doc_id`` are
    excluded from matching. Very long texts are sorted in overlapping regions. Empty input gives an
    empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    keyed = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "struct(*) AS doc"
    )
    texts = keyed.selectExpr(
        "doc_id", "text_hash", "binary(doc.text) AS bytes"
    ).dropna()
    spans = _find_duplicate_spans(texts, min_length, positions_per_task)
    docs_with_spans = keyed.join(spans, ["doc_id", "text_hash"], "left")
    return unwrap_doc(
        docs_with_spans.selectExpr("doc", "coalesce(spans, array()) AS spans"),
        text=f"if(size(spans) = 0, doc.text, {_remove_spans_sql(whole_characters=True)})",
        spans="spans",
        n_bytes="bigint(coalesce(octet_length(doc.text), 0))",
        n_removed="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)",
        kept_bytes=f"binary({_remove_spans_sql(whole_characters=False)})",
    )


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, positions_per_task: int
) -> DataFrame:
    candidates = StagedTable(
        find_candidate_regions(texts.drop("text_hash"), min_length), "candidates"
    )
    regions = _extract_candidate_regions(
        texts, candidates.rows, min_length, max(positions_per_task // 16, 1)
    )
    n_bytes = regions.rows.selectExpr("sum(length(bytes))").first()[0] or 0

    # Regions with the same minimum anchor are similar, so sorting by it co-locates duplicates.
    sort_cols = "anchor", "doc_id", "start"
    n_tasks = shard_exchange(texts.sparkSession, n_bytes, positions_per_task).n_buckets
    sorted_regions = regions.rows.repartitionByRange(
        n_tasks, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    raw_spans = repeated_spans(sorted_regions, n_bytes, min_length, positions_per_task)
    merged_spans = StagedTable(_merge_spans(raw_spans.rows), "repeated-spans")
    for table in (candidates, regions, raw_spans):
        table.drop()
    return merged_spans.rows


def _extract_candidate_regions(
    texts: DataFrame, candidates: DataFrame, min_length: int, max_windows: int
) -> StagedTable:
    """Extract each candidate region's bytes, splitting long regions so that no window is lost."""
    slices_sql = f"""flatten(zip_with(starts, ends, (first, last) -> transform(
        sequence(first, last - {min_length}, {max_windows}),
        start -> struct(start AS start, substring(
            bytes, int(start) + 1, int(least({max_windows + min_length - 1}, last - start))
        ) AS bytes))))"""
    slices = texts.join(candidates, "doc_id").selectExpr(
        "doc_id", "text_hash", f"inline({slices_sql})"
    )

    def add_min_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "bytes", POSITIONS_PER_TASK):
            region_bytes = RaggedArray.from_bytes(chunk["bytes"])
            n_windows = region_bytes.lengths - min_length + 1
            window_starts = expand_ranges(region_bytes.offsets[:-1], n_windows)
            anchors = window_anchors(region_bytes.values, min_length)[window_starts]
            min_anchors = np.minimum.reduceat(anchors, np.cumsum(n_windows) - n_windows)
            # Long regions have small minimum anchors, so rehash to avoid skewing one range partition.
            yield [*chunk.columns, splitmix64(min_anchors).view(np.int64)]

    valid_slices = slices.where(F.length("bytes") >= min_length)
    return StagedTable(
        map_batches(valid_slices, add_min_anchor, _REGION_SCHEMA), "regions"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans, returning one row per text."""
    key_cols = ["doc_id", "text_hash"]
    window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    numbered = flagged.withColumn("run", F.count_if("opens").over(window))
    runs = aggregate(numbered, [*key_cols, "run"], start="min(start)", end="max(end)")
    return aggregate(
        runs, key_cols, spans="sort_array(collect_list(struct(start, end)))"
    )


def _remove_spans_sql(whole_characters: bool) -> str:
    """Build SQL that concatenates the parts of ``doc.text`` outside ``spans``."""
    start, end = "gap_start", "gap_end"
    if whole_characters:
        start = _char_boundary_sql(start, "+")
        end = _char_boundary_sql(end, "-")
    gaps_sql = f"""zip_with(
        concat(array(0L), spans.end), concat(spans.start, array(bigint(length(utf8)))),
        (gap_start, gap_end) -> string(substring(utf8, int({start}) + 1, int({end} - {start}))))"""
    return let("utf8", "binary(coalesce(doc.text, ''))", f"concat_ws('', {gaps_sql})")


def _char_boundary_sql(offset: str, direction: str) -> str:
    """Build SQL that moves ``offset`` in ``direction`` past any continuation bytes in ``utf8``."""
    when_clauses = " ".join(
        f"WHEN substring(utf8, int({offset} {direction} {step}) + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        f" THEN {step}"
        for step in range(3)
    )
    return f"({offset} {direction} CASE {when_clauses} ELSE 3 END)"
