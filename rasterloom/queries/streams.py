"""Run each streaming job to completion over a table replayed in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterloom.jobs.collection import CollectionJob
from rasterloom.jobs.dated import DatedJob
from rasterloom.operators.statistics import CHECKSUM_AGGREGATES
from rasterloom.queries.rainfall import DATA_NAME, EXTENSION
from rasterloom.runtime import new_scratch_dir
from rasterloom.sinks.files import write_files
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import describe_outputs
from rasterloom.sources.tables import read_file_table, read_table
from rasterloom.streaming import daily, reproject, uploads
from rasterloom.streaming.inputs import replay_as_stream
from rasterloom.streaming.sink import run_available_now

NUM_BATCHES = 3


def stream_dated_files(spark: SparkSession, tables: str) -> DataFrame:
    """Watch a directory of rainfall files and reproject them to Web Mercator."""
    work_dir = new_scratch_dir(spark, "stream")
    staged_inputs = write_files(
        read_file_table(spark, tables, "rain_files"), f"{work_dir}/inbox"
    )
    job = DatedJob(f"{work_dir}/outputs", DATA_NAME, extension=EXTENSION)
    files_per_batch = max(-(-staged_inputs.count // NUM_BATCHES), 1)
    watcher = reproject.FolderWatcher(
        f"{work_dir}/inbox", job, work_dir, files_per_batch
    )
    watcher.catch_up(spark)
    manifest = watcher.manifest.read(spark)
    outputs = scan_files(spark, job.storage.prepare(job.destination))
    return describe_outputs(manifest, outputs, "name").select(
        "path", "status", "prefix", "name", *CHECKSUM_AGGREGATES
    )


def stream_sequencefile(spark: SparkSession, tables: str) -> DataFrame:
    """Reproject uploaded tiles to Albers and append them to a SequenceFile dataset."""
    events, work_dir = _replay_table(spark, tables, "land_uploads", "received_at")
    run_available_now(reproject.reproject_uploads(events, CollectionJob(), work_dir))
    manifest = reproject.upload_manifest(work_dir).read(spark)
    records = reproject.read_upload_records(spark, work_dir)
    return describe_outputs(manifest, records, "string(event_id)", "origin").select(
        *manifest.columns, "width", "height", *CHECKSUM_AGGREGATES
    )


def stream_catalog_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert upload and delete events into the header catalog and return the non-deleted rows."""
    events, work_dir = _replay_table(spark, tables, "land_uploads", "received_at")
    run_available_now(uploads.maintain_catalog(events, work_dir))
    return (
        uploads.catalog_table(work_dir)
        .read(spark)
        .where("event_type = 'put'")
        .drop("event_type")
    )


def stream_upload_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the upload events for each tile directory."""
    events, work_dir = _replay_table(spark, tables, "land_uploads", "received_at")
    run_available_now(uploads.track_sessions(events, work_dir))
    return uploads.read_sessions(spark, work_dir)


def stream_daily_rain(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily rainfall statistics."""
    files, work_dir = _replay_table(spark, tables, "rain_files", "modification_time")
    run_available_now(daily.track_daily_rain(files, work_dir))
    return daily.rain_table(work_dir).read(spark)


def stream_point_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Count ground points per day and zoom-10 map tile."""
    points, work_dir = _replay_table(spark, tables, "ground_points", "received_at")
    run_available_now(daily.track_point_tiles(points, work_dir))
    return daily.point_table(work_dir).read(spark)


def _replay_table(
    spark: SparkSession, tables: str, table_name: str, arrival_col: str
) -> tuple[DataFrame, str]:
    work_dir = new_scratch_dir(spark, "stream")
    return (
        replay_as_stream(
            read_table(spark, tables, table_name),
            arrival_col,
            f"{work_dir}/inbox",
            NUM_BATCHES,
        ),
        work_dir,
    )
