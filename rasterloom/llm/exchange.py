"""Shuffle billions of small integer records as a small number of compressed Spark rows.

A Spark row costs about 30 bytes and a microsecond, which is too much for one record per token or
byte of a corpus. Each task therefore packs all of its records for a bucket into a single row. Spark
shuffles and groups those rows, and the receiving task unpacks them back into plain columns.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from rasterloom.llm.arrays import bit_width, run_start_mask
from rasterloom.llm.batches import Columns, map_batches

BUCKET_SCHEMA = "bucket int, records binary"

_HEADER = struct.Struct("<QB")
_DELTA_ENCODED_FLAG = 0x80
_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def bucket_count(spark: SparkSession, n_records: float, bucket_size: int) -> int:
    """Return the bucket count for ``bucket_size`` records each, with at least one per core."""
    return max(int(n_records // bucket_size) + 1, spark.sparkContext.defaultParallelism)


def pack_buckets(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack records into one ``BUCKET_SCHEMA`` row per bucket, preserving their order."""
    groups = list(group_indexes(buckets))
    return [
        [bucket for bucket, _ in groups],
        [pack(*(column[indexes] for column in columns)) for _, indexes in groups],
    ]


def group_indexes(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct bucket id with the ascending indexes at which it occurs."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    return zip(buckets[order[starts]].tolist(), np.split(order, starts[1:]))


def map_buckets(
    df: DataFrame,
    n_buckets: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each non-empty bucket, with one task per consecutive bucket id."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if bucket_batches := list(batches):
            yield from func(pa.Table.from_batches(bucket_batches))

    return map_batches(
        df.repartitionById(n_buckets, "bucket"), process_partition, schema
    )


def unpack_records(table: pa.Table, field: str = "records") -> np.ndarray:
    """Unpack all records in a bucket's rows into one ``uint64`` array per column."""
    shapes = [_HEADER.unpack_from(packed.as_buffer()) for packed in table[field]]
    lengths = [length for length, _ in shapes]
    records = np.empty((shapes[0][1], sum(lengths)), np.uint64)
    for packed, out in zip(table[field], np.hsplit(records, np.cumsum(lengths))):
        out[:] = unpack(packed.as_py())
    return records


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of equal length.

    Ascending columns are delta-encoded. Each byte plane (the k-th byte of every value) is
    compressed as a separate block, because bytes within a plane are far more similar than adjacent
    bytes of a value.
    """
    column_headers, blocks = bytearray(), []
    stream = _compressor.compressobj()
    for column in columns:
        values = column.astype("<u8")
        is_sorted = bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values[1:] = np.diff(values)
        first, rest = values[:1], values[1:]
        width = (bit_width(rest) + 7) // 8
        column_headers += bytes(
            [width | _DELTA_ENCODED_FLAG * is_sorted]
        ) + first.tobytes().ljust(8)
        for plane in rest.view(np.uint8).reshape(-1, 8).T[:width]:
            # On a strided array, copy() is six times as fast as tobytes().
            blocks.append(stream.compress(plane.copy()))
            blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join(
        [
            _HEADER.pack(len(columns[0]), len(columns)),
            column_headers,
            *blocks,
            stream.flush(),
        ]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into a ``uint64`` array with one row per column."""
    length, n_columns = _HEADER.unpack_from(packed)
    columns = np.zeros((n_columns, length), "<u8")
    body_offset = _HEADER.size + 9 * n_columns
    planes = np.frombuffer(
        _decompressor.decompressobj().decompress(packed[body_offset:]), np.uint8
    )
    column_headers = struct.iter_unpack("<BQ", packed[_HEADER.size : body_offset])
    for values, (encoding, first) in zip(columns, column_headers):
        values[:1] = first
        for plane in (
            values[1:]
            .view(np.uint8)
            .reshape(-1, 8)
            .T[: encoding & ~_DELTA_ENCODED_FLAG]
        ):
            plane[:], planes = planes[: len(plane)], planes[len(plane) :]
        if encoding & _DELTA_ENCODED_FLAG:
            np.cumsum(values, out=values)
    return columns
