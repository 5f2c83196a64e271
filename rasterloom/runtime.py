"""Spark runtime helpers for shared scratch storage, parallelism and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, as a full URI.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or configured_dir.split("://")[-1].rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rasterloom-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. It is not created until the first write."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages: the larger of shuffle partitions and cores.

    In local mode, Spark's default of 200 shuffle partitions is ignored unless set explicitly.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        spark.conf.get(conf_key, "1")
        if _is_local_mode(spark)
        else spark.conf.get(conf_key)
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``get_parallelism`` partitions.

    The partition count is explicit because a small row often represents a lot of pixel processing.
    Adaptive query execution only considers byte size and would coalesce such rows into few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


@contextmanager
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE partition coalescing, for rows that expand greatly when unpacked."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to one partition per core, skipping the shuffle if it already has more."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *keys)
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
