"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by their remaining capacity (gap) and
places each piece so as to minimise the sum of the squared counts. This keeps many different gap
sizes available, so later pieces are likely to find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate
from rasterloom.llm.arrays import RaggedArray, expand_ranges
from rasterloom.llm.batches import Columns, chunks, map_batches
from rasterloom.llm.bpe import CHUNK_BYTES
from rasterloom.llm.columns import unwrap_doc
from rasterloom.llm.exchange import map_buckets
from rasterloom.llm.pair_merging import encoder_for
from rasterloom.llm.staging import StagedTable
from rasterloom.llm.vocabulary import Vocabulary

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
PIECES_PER_POOL = 100_000

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "row_id bigint, sequence_id bigint, offset bigint"


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    The first piece of a document holds the remainder, and all others are full. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text produces just the EOS token, and special-token strings are encoded as
    ordinary text. Every row is treated as a document, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenise_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            ids = encoder_for(broadcast_vocabulary.value).encode(
                RaggedArray.from_bytes(chunk["text"])
            )
            tokens = np.insert(ids.values, ids.offsets[1:], eos_token_id).astype("<u4")
            n_pieces = ids.lengths // capacity + 1
            remainder = ids.lengths % capacity + 1
            rows = np.repeat(np.arange(len(chunk)), n_pieces)
            piece = expand_ranges(0, n_pieces)
            length = np.where(piece == 0, remainder[rows], capacity)
            start = remainder[rows] + piece * capacity - length
            packed_ids = RaggedArray.from_lengths(tokens, length).to_binary()
            yield chunk["doc_id"].take(rows), piece, start, length, packed_ids

    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        tokenise_and_split,
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    A full piece forms its own sequence and is not shuffled. The rest are hash-partitioned into
    pools of about ``pieces_per_pool``, so each pool reflects the corpus's length distribution. Each
    pool is packed by one task, which reads lengths but no tokens. Ties in length are broken by id.
    Every row is placed, including duplicates, and empty input gives an empty result.
    """
    indexed_df = pieces.selectExpr(
        "monotonically_increasing_id() AS row_id", "struct(*) AS doc"
    )
    staged_df = StagedTable(indexed_df, "pieces").rows
    is_full = F.col("doc.length") >= capacity
    short_df = staged_df.where(~is_full)
    n_pools = short_df.count() // pieces_per_pool + 1

    def pack_pool(pool: pa.Table) -> Iterator[Columns]:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "row_id")]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        row_ids = pool["row_id"].to_numpy()
        first_indexes, offsets = pack_sum_of_squares(
            pool["length"].to_pylist(), capacity
        )
        yield row_ids, row_ids[first_indexes], offsets

    bucketed_df = short_df.selectExpr(
        f"int(pmod(xxhash64(row_id), {n_pools})) AS bucket",
        *("row_id", "doc.doc_id", "doc.piece", "doc.length"),
    )
    placements_df = StagedTable(
        map_buckets(bucketed_df, n_pools, pack_pool, _PLACEMENTS_SCHEMA), "places"
    ).rows
    full_df = staged_df.where(is_full).selectExpr(
        "*", "row_id AS sequence_id", "0L AS offset"
    )
    packed_df = short_df.join(placements_df.hint("merge"), "row_id").unionByName(
        full_df
    )
    return unwrap_doc(packed_df, sequence_id="sequence_id", offset="offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
        parts="sort_array(collect_list(struct(offset, doc_id)))",
    )
    return grouped_df.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack ``lengths`` in order into sequences of at most ``capacity``.

    Returns, for each piece, the index of the first piece in its sequence and its own offset. A new
    sequence is opened only if no open one has room. Ties are broken by the smallest gap.
    """
    gap_counts = np.zeros(capacity, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    first_indexes, offsets = [], []
    for index, length in enumerate(lengths):
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            # Cost change: (n - 1)^2 - n^2 for the gap used, plus (m + 1)^2 - m^2 for the residual.
            cost_delta = (
                1
                - 2 * gap_counts[residuals + length]
                + (2 * gap_counts[residuals] + 1) * (residuals > 0)
            )
            gap = int(residuals[cost_delta.argmin()]) + length
            gap_counts[gap] -= 1
            first_index = open_by_gap[gap].pop()
        else:
            gap, first_index = capacity, index
        if gap > length:
            gap_counts[gap - length] += 1
            open_by_gap[gap - length].append(first_index)
        first_indexes.append(first_index)
        offsets.append(capacity - gap)
    return first_indexes, offsets
