"""Run NumPy code on the executors over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rasterloom.llm.arrays import run_start_mask
from rasterloom.llm.columns import quoted_column
from rasterloom.tasks import configure_arrow_batch_size, ship_package

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns in ``schema`` order."""
    ship_package(df.sparkSession)
    configure_arrow_batch_size(df.sparkSession)
    spark_schema, arrow_schema = resolve_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def replace_column(
    df: DataFrame,
    column: str,
    convert: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Replace ``column`` with the columns of ``schema``, passing the other columns through.

    ``convert`` is called on each chunk of the column. Input columns named in ``schema`` are
    overwritten.
    """
    new_fields = StructType.fromDDL(schema)
    passthrough = df.drop(column, *new_fields.names).columns

    # Arrow functions do not support every column name, so alias passthrough columns by position.
    aliased = df.select(
        *(quoted_column(name).alias(f"_{i}") for i, name in enumerate(passthrough)),
        column,
    )

    def convert_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, column, chunk_size):
            yield [*chunk.columns[:-1], *convert(chunk[column])]

    output_schema = StructType([*aliased.schema.fields[:-1], *new_fields])
    return map_batches(aliased, convert_chunks, output_schema).toDF(
        *passthrough, *new_fields.names
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that ``column`` holds about ``size`` bytes or list items per batch.

    Rows are never split, so a chunk exceeds ``size`` by at most its last row.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_size = 0
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
        ends = buffered_size + np.cumsum(row_sizes)
        chunk_starts = np.flatnonzero(run_start_mask((ends - row_sizes) // size))
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            buffer.append(batch[start:stop])
            buffered_size = ends[stop - 1] % size
            if buffered_size < row_sizes[stop - 1]:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def resolve_schema(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, pa.schema(to_arrow_type(spark_schema))
