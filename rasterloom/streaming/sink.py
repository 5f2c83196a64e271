"""Helpers for running streaming jobs and resuming them from a checkpoint.

Each job stores its checkpoint, state and tables under one directory, and resumes where it stopped
when restarted with the same directory. Spark may replay the last micro-batch after a restart, so
every sink is idempotent.

No job uses a watermark: late rows are never dropped, and state is retained for every key. The
streams in :mod:`rasterloom.streaming.inputs` therefore keep state off-heap in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rasterloom.storage import to_hadoop_uri


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes new and updated rows to ``process_batch``.

    Start it directly or with :func:`run_available_now`.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", to_hadoop_uri(f"{folder}/progress"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
