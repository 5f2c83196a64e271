"""Run Python on executors over Arrow batches, where one row is a file or a block of pixels."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rasterloom.runtime import new_scratch_dir
from rasterloom.storage import DEFAULT_STORAGE

Record = dict[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_RECORD_BATCH_BYTES = 16 << 20

# Rows use about ten times as much memory in Python as in Arrow, so convert them in small slices.
_SLICE_BYTES = 128 << 10
_FIELD_BYTES = 256
_NUMBER_BYTES = 40
_shipped_app_ids: set[str] = set()


def map_records(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dicts, using size-bounded batches.

    Numeric array columns are passed as NumPy arrays, with NaN for null, and may be returned in the
    same form. Fields that ``func`` omits are null.
    """
    ship_package(df.sparkSession)
    configure_arrow_batch_size(df.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(spark_type))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in _iter_records(batch))
        for output_records in batch_records(func(records), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(output_records, arrow_schema)

    return df.mapInArrow(process_partition, spark_type)


def batch_records(
    records: Iterable[Record], target_bytes: int = _RECORD_BATCH_BYTES
) -> Iterator[list[Record]]:
    """Group records into batches, flushing each when its estimated size reaches ``target_bytes``."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += _estimate_field_size(record)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def extend_records(
    df: DataFrame,
    input_cols: Iterable[str | Column],
    func: Callable[[Record], Record],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func`` once per row with only ``input_cols``.

    Results are emitted in size-bounded batches, since they may be far larger than the inputs.
    """
    ship_package(df.sparkSession)
    configure_arrow_batch_size(df.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, struct_arrays):
            for output_records in batch_records(
                map(func, _iter_records(batch)), _BATCH_BYTES
            ):
                yield pa.array(output_records, arrow_type)

    # Expanding the struct with a generator stops Catalyst from re-evaluating ``func`` per filter.
    extended = df.withColumn(
        "_added", F.arrow_udf(process_batches, spark_type)(F.struct(*input_cols))
    )
    return extended.selectExpr("* EXCEPT (_added)", "inline(array(_added))")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one.

    With Spark's 64 MB default, every running task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_package_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source.read_bytes())
    uri = f"{new_scratch_dir(spark, __package__)}.zip"
    DEFAULT_STORAGE.write(uri, [buffer.getvalue()])
    context.addPyFile(uri)
    _shipped_app_ids.add(context.applicationId)


def _iter_package_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_package_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    rows_per_slice = max(len(batch) * _SLICE_BYTES // max(batch.nbytes, 1), 1)
    for start in range(0, len(batch), rows_per_slice):
        columns = map(_to_python_values, batch.slice(start, rows_per_slice).columns)
        yield from (dict(zip(names, values)) for values in zip(*columns))


def _to_python_values(column: pa.Array) -> Iterable[Any]:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return (
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        )
    return column.to_pylist()


def _estimate_field_size(value: Any) -> int:
    if isinstance(value, dict):
        return sum(map(_estimate_field_size, value.values()))
    if isinstance(value, list) and value and isinstance(value[0], (int, float)):
        return _NUMBER_BYTES * len(value)
    if isinstance(value, (list, tuple)):
        return _FIELD_BYTES + sum(map(_estimate_field_size, value))
    return (
        len(value)
        if isinstance(value, bytes)
        else getattr(value, "nbytes", _FIELD_BYTES)
    )
