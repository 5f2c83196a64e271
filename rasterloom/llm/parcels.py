"""All-to-all shuffles of packed records, with a bounded number of output rows per task.

If every task packs a row for every bucket, the row count grows quadratically with the input and
each row ends up holding a single record. Instead, each task coalesces its output into blocks and
sends each block to at most ``MAX_FAN_OUT`` tasks. With more buckets than that, the records go
through additional shuffle stages, each of which narrows the range of buckets that a task holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rasterloom.llm.arrays import expand_ranges, run_start_mask
from rasterloom.llm.batches import Columns
from rasterloom.llm.exchange import (
    bucket_count,
    group_indexes,
    pack,
    map_buckets,
    unpack_records,
)

SHUFFLE_BLOCK_SCHEMA = "bucket int, runs binary, records binary"

# Packing this many rows costs about as much as one extra shuffle of a merged block.
MAX_FAN_OUT = 1024

_MAX_MERGED_BYTES = 64 << 20
_ROWS_PER_BATCH = 16


class ShuffleBlock(NamedTuple):
    """Runs of records, stored contiguously in ``columns``. A run is never split or reordered.

    Run ``i`` has ``sizes[i]`` records (at least one) and its destination is ``buckets[i]``. Each
    array in ``labels`` holds one integer of metadata per run.
    """

    buckets: np.ndarray
    sizes: np.ndarray
    labels: Sequence[np.ndarray]
    columns: Sequence[np.ndarray]

    @classmethod
    def dealt(cls, buckets: np.ndarray, *columns: np.ndarray) -> ShuffleBlock:
        """Partition records by bucket into one run per bucket, preserving their relative order."""
        buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(run_start_mask(buckets[order]))
        sizes = np.diff(starts, append=len(order))
        return cls(
            buckets[order[starts]].astype(np.int64),
            sizes,
            [],
            [c[order] for c in columns],
        )

    @classmethod
    def from_rows(cls, rows: pa.Table) -> ShuffleBlock:
        """Deserialise ``SHUFFLE_BLOCK_SCHEMA`` rows into ``uint64`` columns and ``int64`` labels."""
        buckets, sizes, *labels = unpack_records(rows, "runs").view(np.int64)
        return cls(buckets, sizes, labels, unpack_records(rows))

    def grouped(
        self, keys: np.ndarray, order: np.ndarray | None = None
    ) -> Iterator[tuple[int, ShuffleBlock]]:
        """Group runs by ``keys`` (one per run), sorting each group by ``order`` if given."""
        starts = np.cumsum(self.sizes) - self.sizes
        for key, run_indexes in group_indexes(keys):
            if order is not None:
                run_indexes = run_indexes[np.argsort(order[run_indexes])]
            record_indexes = expand_ranges(starts[run_indexes], self.sizes[run_indexes])
            labels = [label[run_indexes] for label in self.labels]
            columns = [column[record_indexes] for column in self.columns]
            yield key, ShuffleBlock(
                self.buckets[run_indexes], self.sizes[run_indexes], labels, columns
            )


class Exchange:
    """Shuffles blocks into ``n_buckets`` buckets, with one task per bucket."""

    def __init__(self, n_buckets: int) -> None:
        self.n_buckets = n_buckets
        n_stages = next(n for n in count(1) if MAX_FAN_OUT**n >= n_buckets)
        fan_out = math.ceil(n_buckets ** (1 / n_stages))
        self._spans = [fan_out**remaining for remaining in reversed(range(n_stages))]

    @classmethod
    def sized(
        cls, spark: SparkSession, n_records: float, records_per_bucket: int
    ) -> Exchange:
        """Create an exchange with at most roughly ``records_per_bucket`` records per bucket.

        The bucket count is rounded up to a multiple of the core count, so no wave has idle cores.
        """
        cores = spark.sparkContext.defaultParallelism
        return cls(
            -(-bucket_count(spark, n_records, records_per_bucket) // cores) * cores
        )

    def post(self, blocks: Iterable[ShuffleBlock]) -> Iterator[Columns]:
        """Serialise blocks into ``SHUFFLE_BLOCK_SCHEMA`` rows. Must be called inside a task.

        A retried task must supply the same blocks in the same order.
        """
        for lane, merged_block in enumerate(
            _coalesce_blocks(blocks), TaskContext.get().partitionId()
        ):
            yield from _pack_rows(merged_block, self._spans[0], lane)

    def route(self, blocks_df: DataFrame) -> DataFrame:
        """Run the intermediate shuffles, until each row's ``bucket`` is its runs' destination."""
        for span, next_span in zip(self._spans, self._spans[1:]):
            n_tasks = -(-self.n_buckets // span) * span
            blocks_df = map_buckets(
                blocks_df,
                n_tasks,
                partial(_forward_blocks, span=next_span),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return blocks_df

    def receive(
        self,
        blocks_df: DataFrame,
        func: Callable[[ShuffleBlock], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle runs to their destination buckets and apply ``func`` to each non-empty bucket."""
        return map_buckets(
            self.route(blocks_df),
            self.n_buckets,
            lambda rows: func(ShuffleBlock.from_rows(rows)),
            schema,
        )


def delta_encode(
    values: np.ndarray, sizes: np.ndarray, bases: np.ndarray | int = 0
) -> np.ndarray:
    """Delta-encode ascending runs of values. Each run's first delta is relative to its base."""
    starts = np.cumsum(sizes) - sizes
    deltas = np.empty_like(values)
    np.subtract(values[1:], values[:-1], out=deltas[1:])
    deltas[starts] = values[starts] - bases
    return deltas


def delta_decode(deltas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Invert :func:`delta_encode`, returning each value relative to its run's base."""
    starts = np.cumsum(sizes) - sizes
    totals = np.cumsum(deltas)
    totals -= np.repeat(totals[starts] - deltas[starts], sizes)
    return totals


def _coalesce_blocks(blocks: Iterable[ShuffleBlock]) -> Iterator[ShuffleBlock]:
    """Merge consecutive blocks, starting a new one whenever ``_MAX_MERGED_BYTES`` is reached."""
    blocks = iter(blocks)
    while merged_block := _next_merged_block(blocks):
        yield merged_block


def _next_merged_block(blocks: Iterator[ShuffleBlock]) -> ShuffleBlock | None:
    buffered, n_bytes = [], 0
    for block in blocks:
        buffered.append(block)
        n_bytes += sum(a.nbytes for a in (block.buckets, block.sizes, *block.labels))
        n_bytes += sum(column.nbytes for column in block.columns)
        if n_bytes >= _MAX_MERGED_BYTES:
            break
    if not buffered:
        return None
    buckets, sizes, *nested = zip(*buffered)
    labels, columns = (
        [np.concatenate(parts) for parts in zip(*arrays)] for arrays in nested
    )
    return ShuffleBlock(np.concatenate(buckets), np.concatenate(sizes), labels, columns)


def _forward_blocks(rows: pa.Table, span: int) -> Iterator[Columns]:
    return _pack_rows(
        ShuffleBlock.from_rows(rows), span, lane=rows["bucket"][0].as_py()
    )


def _pack_rows(block: ShuffleBlock, span: int, lane: int) -> Iterator[Columns]:
    """Pack one row per range of ``span`` buckets.

    Each range is shared by ``span`` tasks, and ``lane`` selects the one that receives the row.
    """
    target_tasks = block.buckets - block.buckets % span + lane % span
    rows = (
        (task, pack(group.buckets, group.sizes, *group.labels), pack(*group.columns))
        for task, group in block.grouped(target_tasks)
    )
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield [list(column) for column in zip(*batch)]
