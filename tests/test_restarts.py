"""Test that each stream restarts correctly and replays its last micro-batch after a crash."""

import os
from datetime import date, timedelta

import numpy as np
import pytest

from rasterloom.jobs.collection import CollectionJob
from rasterloom.jobs.dated import DatedJob
from rasterloom.sinks.tables import KeyedTable
from rasterloom.sources.tables import SCHEMAS
from rasterloom.streaming import daily, reproject, uploads
from rasterloom.streaming.sink import run_available_now
from tests.support import tiffs
from tests.support.compare import assert_rows
from tests.support.folders import read_tree, get_file_stamps, write_tree
from tests.support.oddities import BASE_TIME

HOUR = timedelta(hours=1)


def make_world_tiff(rate):
    return tiffs.build_geotiff(
        np.full((1, 2, 4), rate, "f4"), affine=(90, 0, -180, 0, -80, 80)
    )


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Crash a stream after it writes a batch but before the checkpoint commit, then restart it."""

    def run(run_stream):
        original_merge = KeyedTable.merge

        def merge_then_fail(*args):
            original_merge(*args)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            run_stream()
        run_stream()

    return run


@pytest.fixture
def run_twice(spark, tmp_path, crash_and_restart):
    """Process ``first_batch``, crash on ``second_batch``, restart, and return the job directory."""

    def run(job, table_name, first_batch, second_batch):
        input_dir = f"{tmp_path}/inbox"
        job_dir = f"{tmp_path}/job"

        def build_writer():
            return job(
                spark.readStream.schema(SCHEMAS[table_name]).parquet(input_dir), job_dir
            )

        spark.createDataFrame(first_batch, SCHEMAS[table_name]).coalesce(
            1
        ).write.parquet(input_dir)
        run_available_now(build_writer())
        spark.createDataFrame(second_batch, SCHEMAS[table_name]).coalesce(
            1
        ).write.parquet(input_dir, mode="append")
        crash_and_restart(lambda: run_available_now(build_writer()))
        return job_dir

    return run


def make_upload_event(event_id, path, event_type, offset_hours, content=None):
    return (
        event_id,
        path,
        event_type,
        BASE_TIME + offset_hours * HOUR,
        BASE_TIME,
        content,
    )


def test_dated_files_replay_is_idempotent(spark, tmp_path, crash_and_restart):
    input_dir = write_tree(
        tmp_path / "in box", {"a b/2021.05.01 é%41.tif": make_world_tiff(1)}
    )
    watcher = reproject.FolderWatcher(
        input_dir, DatedJob(f"{tmp_path}/out"), f"{tmp_path}/job"
    )
    watcher.catch_up(spark)
    stamps_before = get_file_stamps(tmp_path / "out")
    write_tree(
        tmp_path / "in box",
        {"2021.05.02.tif": make_world_tiff(2), "2021.05.03.tif": b""},
    )
    os.utime(f"{input_dir}/2021.05.02.tif", (0, 0))
    crash_and_restart(lambda: watcher.catch_up(spark))

    expected = [
        ("a b/2021.05.01 é%41.tif", "written"),
        ("2021.05.02.tif", "written"),
        ("2021.05.03.tif", "unreadable"),
    ]
    assert_rows(watcher.manifest.read(spark).select("path", "status"), expected)
    assert len(read_tree(tmp_path / "out")) == 2
    assert stamps_before.items() <= get_file_stamps(tmp_path / "out").items()


def test_discovers_late_hidden_files_without_per_batch_listing(
    spark, tmp_path, monkeypatch
):
    scan_calls = []
    original_scan_files = reproject.scan_files
    monkeypatch.setattr(
        reproject,
        "scan_files",
        lambda *args: scan_calls.append(1) or original_scan_files(*args),
    )
    input_dir = write_tree(
        tmp_path / "in", {f"2021.05.0{day}.tif": make_world_tiff(day) for day in (1, 2)}
    )
    watcher = reproject.FolderWatcher(
        input_dir, DatedJob(f"{tmp_path}/out"), f"{tmp_path}/job", 1
    )
    watcher.catch_up(spark)
    assert len(scan_calls) == 1 and watcher.manifest.next_version(spark) == 2

    write_tree(
        tmp_path / "in",
        {
            "_late/2021.05.03.tif": make_world_tiff(3),
            "_2021.05.04.tif": make_world_tiff(4),
        },
    )
    watcher.catch_up(spark)
    assert watcher.manifest.read(spark).where("status = 'written'").count() == 4
    assert len(read_tree(tmp_path / "out")) == 4


def test_sequencefile_replay_is_idempotent(spark, run_twice):
    first_batch = [make_upload_event(1, "x/a.tif", "put", 0, make_world_tiff(1))]
    second_batch = [
        *first_batch,
        make_upload_event(2, "x/a.tif", "put", 1, make_world_tiff(1)),
        make_upload_event(3, "b.tif", "put", 1),
    ]
    job_dir = run_twice(
        lambda events_df, job_dir: reproject.reproject_uploads(
            events_df, CollectionJob(), job_dir
        ),
        "land_uploads",
        first_batch,
        second_batch,
    )
    assert_rows(
        reproject.read_upload_records(spark, job_dir).select("path"), [("a.tif",)] * 2
    )
    manifest_df = (
        reproject.upload_manifest(job_dir).read(spark).select("event_id", "status")
    )
    assert_rows(manifest_df, [(1, "written"), (2, "written"), (3, "unreadable")])


def test_late_put_does_not_restore_deleted_path(spark, run_twice):
    first_batch = [
        make_upload_event(1, "gone", "delete", 5),
        make_upload_event(2, "kept", "put", 0, make_world_tiff(1)),
    ]
    second_batch = [
        make_upload_event(3, "gone", "put", 4, make_world_tiff(1)),
        make_upload_event(4, "kept", "put", 0),
    ]
    job_dir = run_twice(
        uploads.maintain_catalog, "land_uploads", first_batch, second_batch
    )
    catalog_df = uploads.catalog_table(job_dir).read(spark).where("event_type = 'put'")
    assert_rows(catalog_df.select("path", "event_id", "readable"), [("kept", 4, False)])


def test_late_event_merges_two_sessions(spark, run_twice):
    first_batch = [
        make_upload_event(1, "x/a", "put", 0, b"12"),
        make_upload_event(2, "x/a", "delete", 12),
    ]
    job_dir = run_twice(
        uploads.track_sessions,
        "land_uploads",
        first_batch,
        [*first_batch, make_upload_event(3, "x/b", "put", 6, b"3")],
    )
    sessions_df = uploads.read_sessions(spark, job_dir)
    assert_rows(sessions_df, [("x", BASE_TIME, BASE_TIME + 12 * HOUR, 3, 2, 1, 3)])


def test_daily_rain_replay_is_idempotent(spark, run_twice):
    first_batch = [("a/2021.01.01.tif", BASE_TIME, 0, make_world_tiff(1))]
    second_batch = [
        ("copy/2021.01.01.tif", BASE_TIME, 0, make_world_tiff(1)),
        ("b/2021.01.01.tif", BASE_TIME, 0, make_world_tiff(4)),
    ]
    job_dir = run_twice(daily.track_daily_rain, "rain_files", first_batch, second_batch)
    assert_rows(
        daily.rain_table(job_dir).read(spark), [(date(2021, 1, 1), 2, 16, 4.0, 2.5)]
    )


def test_point_tiles_replay_is_idempotent(spark, run_twice):
    first_batch = [(1, BASE_TIME, BASE_TIME, "EPSG:4326", 0.0, 0.0, 10)]
    job_dir = run_twice(
        daily.track_point_tiles,
        "ground_points",
        first_batch,
        [*first_batch, (2, BASE_TIME, BASE_TIME, "EPSG:3857", 1.0, -1.0, None)],
    )
    assert_rows(
        daily.point_table(job_dir).read(spark), [(BASE_TIME.date(), 512, 512, 2, 1)]
    )
