"""Staging tables on shared storage that survive executor loss and can be dropped early."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterloom.runtime import checkpoint, new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


class StagedTable:
    """Materialises ``df`` as a new Parquet table and cleans up the upstream shuffle files.

    Unlike a checkpoint, the table has a known size, supports column pruning, and can be dropped as
    soon as the next step is written, so a long job keeps only about two steps on disk.
    """

    def __init__(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> None:
        self._spark = df.sparkSession
        self._folder = new_scratch_dir(self._spark, label)
        with freeing_shuffles(self._spark):
            df.write.parquet(self._folder, partitionBy=partition_by, compression="zstd")
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def drop(self) -> None:
        """Delete the table's directory. ``rows`` must not be read afterwards."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action run inside this context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_ordinal(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Add ``ordinal``, the zero-based global row number when sorted by ``sort_cols``.

    Rows are range-partitioned on the full sort key, so a skewed leading column still spreads over
    many tasks. Only one count per partition is collected. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = checkpoint(
        sorted_df.withColumn("ordinal", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("ordinal", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return numbered.withColumn(
        "ordinal", partition_offset + F.col("ordinal") % (1 << _ROW_BITS)
    )
