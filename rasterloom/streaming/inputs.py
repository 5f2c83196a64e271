"""Streaming sources for newly arrived files and for replaying stored rows in micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import quote
from rasterloom.runtime import get_parallelism
from rasterloom.sinks.tables import write_table
from rasterloom.storage import to_hadoop_uri, to_absolute_uri, split_uri

# Spark's file source skips empty files and names that begin with a dot or an underscore.
IGNORED_FILE_CONDITION = "length = 0 OR path RLIKE '(^|/)[._]'"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_FILE_AGE = "365000d"
_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Return a stream of the files that appear under ``folder``, regardless of modification time.

    File contents are not read. Producers must move files into place only once fully written.
    """
    root = to_absolute_uri(folder)
    file_stream = (
        _create_stream_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        .load(root)
    )
    abs_path_expr = "regexp_replace(path, '^[^/]*(//[^/]*)?', '')"
    rel_path_expr = f"substring({abs_path_expr}, {len(split_uri(root)[2]) + 2})"
    # Coalesce because Spark sizes partitions as if it read the contents, so each has few paths.
    return file_stream.coalesce(get_parallelism(spark)).selectExpr(
        f"{rel_path_expr} AS path",
        f"concat({quote(root)}, '/', {rel_path_expr}) AS uri",
        "length",
    )


def replay_as_stream(
    df: DataFrame, arrival_col: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay stored rows as a stream for a backfill. ``staging_dir`` must be a new directory.

    Rows are range-partitioned into files by ``arrival_col`` and read in ``num_batches`` batches.
    """
    spark = _create_stream_session(df.sparkSession)
    partitioned = df.repartitionByRange(
        get_parallelism(spark) * num_batches, arrival_col, df.columns[0]
    )
    files_per_batch = math.ceil(
        len(write_table(partitioned, staging_dir).inputFiles()) / num_batches
    )
    reader = spark.readStream.schema(df.schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(to_hadoop_uri(staging_dir))


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session, setting streaming parallelism and a state store if none is configured.

    Adaptive query execution does not size streaming shuffles, and file listing would otherwise
    launch one task per file.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key in ("shuffle.partitions", "sources.parallelPartitionDiscovery.parallelism"):
        session.conf.set(f"spark.sql.{key}", get_parallelism(spark))
    for name, value in _STATE_STORE_CONFIG.items():
        key = f"spark.sql.streaming.stateStore.{name}"
        session.conf.set(key, spark.conf.get(key, value))
    return session
