"""Reproject files as they arrive, with exactly-once semantics."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rasterloom.jobs import dated
from rasterloom.jobs.collection import CollectionJob
from rasterloom.operators.staging import spool_contents
from rasterloom.runtime import checkpoint_with_metrics
from rasterloom.sinks.tables import KeyedTable
from rasterloom.sources.folders import scan_files
from rasterloom.sources.sequencefile import read_sequencefile
from rasterloom.storage import DEFAULT_STORAGE, to_absolute_uri
from rasterloom.streaming.inputs import IGNORED_FILE_CONDITION, watch_folder
from rasterloom.streaming.sink import run_available_now, for_each_batch


@dataclass(frozen=True)
class FolderWatcher:
    """Runs ``job`` on new files under ``source``, checkpointing its progress in ``folder``."""

    source: str
    job: dated.DatedJob
    folder: str
    files_per_batch: int = 10_000

    @property
    def manifest(self) -> KeyedTable:
        """The table of each ingested file's status and output, if any."""
        return KeyedTable(f"{self.folder}/manifest", ["path"], dated.MANIFEST_SCHEMA)

    def catch_up(self, spark: SparkSession) -> None:
        """Process all available files in micro-batches, then return.

        The source tree is never listed per batch, whatever the backlog size. It is listed at the
        start, and again at the end to pick up the files that Spark's file source skips.
        """

        def process_batch(files: DataFrame, batch_id: int) -> None:
            result = self.job.run(files.where(f"NOT ({IGNORED_FILE_CONDITION})"))
            self.manifest.merge(result.manifest, batch_id)

        file_stream = watch_folder(spark, self.source, self.files_per_batch)
        run_available_now(for_each_batch(file_stream, self.folder, process_batch))
        self._sweep(spark)

    def follow(self, spark: SparkSession, poll_interval_seconds: float = 60) -> None:
        """Poll for new files and process them until interrupted."""
        while True:
            self.catch_up(spark)
            time.sleep(poll_interval_seconds)

    def _sweep(self, spark: SparkSession) -> None:
        processed_paths = self.manifest.history(spark).select("path").hint("merge")
        source_files = self.job.select(scan_files(spark, self.source, self.job.storage))
        skipped_files, metrics = checkpoint_with_metrics(
            source_files.where(IGNORED_FILE_CONDITION).join(
                processed_paths, "path", "left_anti"
            ),
            size="count(*)",
        )
        if metrics["size"]:
            last_batch_id = max(self.manifest.next_version(spark) - 1, 0)
            self.manifest.merge(self.job.run(skipped_files).manifest, last_batch_id)


def upload_manifest(folder: str) -> KeyedTable:
    """Return the table of each upload's status and record key, if any."""
    schema = "event_id bigint, path string, status string, record_key string"
    return KeyedTable(f"{folder}/manifest", ["event_id"], schema)


def read_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`reproject_uploads`. Their origin is the ``event_id``."""
    return read_sequencefile(spark, f"{to_absolute_uri(folder)}/records/batch-*")


def reproject_uploads(
    events: DataFrame, job: CollectionJob, folder: str
) -> DataStreamWriter:
    """Reproject the content of each ``put`` event once and append it to a SequenceFile dataset.

    Contents are spooled to ``<folder>/spool`` on read, so only file references are deduplicated and
    shuffled; a spooled file may expire once its batch completes. Each batch is written to a hidden
    staging directory and then renamed, so readers never see a partial batch. This requires a file
    system with atomic renames, such as HDFS or NFS.
    """
    records_uri = f"{to_absolute_uri(folder)}/records"

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        staging_uri = f"{records_uri}/_{uuid.uuid4().hex}"
        batch_uri = f"{records_uri}/batch-{batch_id:010d}"
        if DEFAULT_STORAGE.exists(batch_uri):
            result = job.preview_records(uploads)
        else:
            result = job.to_sequencefile(
                uploads, staging_uri, identity="string(event_id)"
            )
            filesystem, path = DEFAULT_STORAGE.locate(staging_uri)
            filesystem.move(path, DEFAULT_STORAGE.locate(batch_uri)[1])
        upload_manifest(folder).merge(result.manifest, batch_id)

    put_events = events.where("event_type = 'put'").select(
        "event_id", "path", "content"
    )
    file_refs = spool_contents(
        put_events, job.storage, f"{to_absolute_uri(folder)}/spool"
    )
    return for_each_batch(file_refs.dropDuplicates(["event_id"]), folder, process_batch)
