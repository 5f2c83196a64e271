"""Test listing and writing files."""

from types import SimpleNamespace

import pytest
from pyarrow import fs

from rasterloom import storage
from rasterloom.jobs.collection import CollectionJob
from rasterloom.runtime import get_shared_dir
from rasterloom.sinks.files import write_files
from rasterloom.sinks.sequencefile import write_sequencefile
from rasterloom.sinks.tables import KeyedTable, write_table
from rasterloom.sources.folders import scan_files
from rasterloom.sources.sequencefile import read_sequencefile
from rasterloom.storage import Storage
from tests.support.compare import collect_rows
from tests.support.folders import read_tree, write_tree

TREE = {
    "a.tif": b"1",
    "x/b.tif": b"",
    "x/_c.txt": b"333",
    "x/y/z/d.tif": b"4",
    "w [1]/é:%20.gz": b"5",
}


@pytest.mark.parametrize(
    ("pattern", "paths"),
    [
        ("", sorted(TREE)),
        ("/*.tif", ["a.tif"]),
        ("/*/*.{tif,txt}", ["x/_c.txt", "x/b.tif"]),
        ("/x/?", ["y/z/d.tif"]),
        ("/w [1]/é:%20.gz", ["é:%20.gz"]),
        ("/*.png", []),
    ],
)
def test_scans_directories_and_globs(spark, tmp_path, pattern, paths):
    files_df = scan_files(spark, write_tree(tmp_path, TREE) + pattern)
    assert sorted(row.path for row in files_df.collect()) == paths


def test_listing_split_across_tasks_returns_all_files(spark, tmp_path):
    files_df = scan_files(
        spark, f"file://{write_tree(tmp_path, TREE)}/", seconds_per_task=0
    )
    assert sorted(collect_rows(files_df.select("path", "length"))) == sorted(
        (path, len(content)) for path, content in TREE.items()
    )


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        scan_files(spark, f"{tmp_path}/nowhere/*.tif")


def test_copy_to_bucket_root_is_idempotent(spark, tmp_path):
    files_df = scan_files(spark, write_tree(tmp_path / "in", TREE))
    store = Storage(bucket_root=f"{tmp_path}/s3")
    for _ in range(2):
        assert write_files(files_df, "S3://my_bucket", store).count == len(TREE)
        assert read_tree(tmp_path / "s3/my_bucket") == TREE


def test_region_is_passed_to_s3_filesystem(monkeypatch):
    monkeypatch.setattr(fs, "S3FileSystem", lambda region: f"client for {region}")
    assert Storage(region="nowhere-9").locate("s3://b/k") == (
        "client for nowhere-9",
        "b/k",
    )


@pytest.mark.parametrize("destination", ["ftp://host/out", "s3:///out", "file://", ""])
def test_rejects_unwritable_destinations(destination):
    with pytest.raises(ValueError, match="cannot read or write"):
        Storage().prepare(destination)


def test_rejects_regular_file_as_destination(tmp_path):
    with pytest.raises(OSError):
        Storage().prepare(write_tree(tmp_path, TREE) + "/a.tif")


@pytest.mark.parametrize("path", ["../a", "/etc/a", "a//b", "a/.."])
def test_safe_join_uri_rejects_path_traversal(path):
    with pytest.raises(ValueError, match="not a plain relative path"):
        storage.safe_join_uri("file:///out", path)


@pytest.mark.parametrize("in_bucket", [False, True])
def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(
    tmp_path, in_bucket
):
    def failing_chunks():
        yield b"half"
        raise RuntimeError("the executor was lost")

    store = Storage(bucket_root=str(tmp_path))
    bucket_dir = write_tree(tmp_path / "bucket", TREE)
    uri = f"{'s3://bucket' if in_bucket else bucket_dir}/a.tif"
    assert (store.locate(uri)[0].type_name != "local") == in_bucket
    with pytest.raises(RuntimeError):
        store.write(uri, failing_chunks())
    assert read_tree(tmp_path / "bucket") == TREE


def test_writes_and_copies_objects_above_move_size_limit(tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "LARGEST_OBJECT_MOVE", 3)
    store = Storage(bucket_root=str(tmp_path))
    store.write("s3://bucket/x/a.gz", [b"12", b"34"])
    store.duplicate("s3://bucket/x/a.gz", "s3://bucket/y/b")
    assert read_tree(tmp_path / "bucket") == {"x/a.gz": b"1234", "y/b": b"1234"}


def test_sequencefile_in_bucket_round_trips_and_is_hadoop_compatible(spark, tmp_path):
    records = [("", b""), ("é" * 200, b"x" * 300_000), ("a", b"1"), ("a", b"1")]
    files_df = spark.createDataFrame(records, "path string, content binary")
    store = Storage(bucket_root=str(tmp_path))
    write_sequencefile(files_df, "s3://bucket/first", storage=store)
    uncommitted_files = {
        name: data
        for name, data in read_tree(tmp_path / "bucket/first").items()
        if data
    }
    local_dir = write_tree(tmp_path / "bucket/second", uncommitted_files)

    assert write_sequencefile(files_df, "s3://bucket/second", 1, store).count == len(
        records
    )
    for source in ("s3://bucket/first", "s3://bucket/second", local_dir):
        assert sorted(collect_rows(read_sequencefile(spark, source, store))) == sorted(
            records
        )
    with pytest.raises(FileExistsError):
        write_sequencefile(files_df, "s3://bucket/second", 1, store)


@pytest.mark.parametrize("destination", ["ftp://host/out", "s3://bucket/a.tif/out"])
def test_rejects_unwritable_sequencefile_destination_before_reading(
    tmp_path, destination
):
    write_tree(tmp_path / "bucket", TREE)
    with pytest.raises((ValueError, OSError)):
        CollectionJob(storage=Storage(None, str(tmp_path))).to_sequencefile(
            None, destination
        )


def test_path_without_scheme_ignores_default_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "nowhere://cluster")
    assert write_table(session.range(3), f"{tmp_path}/table").count() == 3
    assert Storage().exists(f"{tmp_path}/table/_SUCCESS")


def test_shared_dir_is_under_checkpoint_dir(spark):
    assert get_shared_dir(spark).startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_merge_is_idempotent(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/table", ["key"], "key int, value string")
    assert table.read(spark).isEmpty()
    for version, rows in [
        (0, [(1, "old"), (2, "kept")]),
        (1, [(1, None)]),
        (1, [(1, None)]),
    ]:
        table.merge(spark.createDataFrame(rows, table.schema), version)
    assert sorted(collect_rows(table.read(spark))) == [(1, None), (2, "kept")]
    assert table.next_version(spark) == 2


def test_keyed_table_reads_only_versions_in_latest_epoch(spark, tmp_path):
    table = KeyedTable(
        f"{tmp_path}/table", ["key"], "key int, value int", versions_per_epoch=2
    )
    table.merge(spark.sql("SELECT 7 AS key, 7 AS value"), 0)
    for version in (1, 2, 2, 3):
        table.merge(spark.sql(f"SELECT 1 AS key, {version} AS value"), version)
    assert sorted(collect_rows(table.read(spark))) == [(1, 3), (7, 7)]
    assert {version for *_, version in collect_rows(table.history(spark))} == {2, 3}
