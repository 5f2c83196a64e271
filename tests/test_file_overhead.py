"""Test that work shared by a batch's files runs once and matches the per-file results."""

from collections import Counter

import pytest

from rasterloom.functions.coordinates import parse_epsg
from rasterloom.operators.transform import standard_route
from rasterloom.plans.grids import (
    WORLD_WINDOW,
    normalise_headers,
    with_file_grid,
    with_target_grid,
)
from rasterloom.runtime import checkpoint, get_parallelism
from rasterloom.sources.tables import SCHEMAS
from rasterloom.streaming.inputs import watch_folder
from rasterloom.streaming.sink import run_available_now, for_each_batch
from tests.support.compare import collect_rows
from tests.support.folders import write_tree


@pytest.fixture(scope="module")
def catalog(spark):
    world_affine = (5.0, 0.0, -180.0, 0.0, -5.0, 90.0)
    grids = [
        ("EPSG:4326", 72, 36, *world_affine),
        (" epsg:4269", 144, 60, 2.5, 0.0, -180.0, 0.0, -2.0, 60.0),
        ("EPSG:3857", 72, 36, *world_affine),
        ("EPSG:32760", 72, 36, *world_affine),
        ("EPSG:9999", 72, 36, *world_affine),
        (None, 72, 36, *world_affine),
        ("EPSG:4326", 0, 36, *world_affine),
        ("EPSG:4326", 72, 36, *[None] * 6),
    ]
    rows = [(k, "rain", None, *grid, "uint8", 1, None) for k, grid in enumerate(grids)]
    headers_df = spark.createDataFrame([*rows, rows[0]], SCHEMAS["raster_headers"])
    return checkpoint(normalise_headers(headers_df))


def test_file_batch_partition_count_is_bounded_by_parallelism(spark, tmp_path):
    file_names = [f"{k}.tif" for k in range(40 * get_parallelism(spark))]
    input_dir = write_tree(tmp_path / "in", dict.fromkeys(file_names, b"x"))
    batches = []

    def record_batch(batch_df, _):
        batches.append(
            (batch_df.rdd.getNumPartitions(), collect_rows(batch_df.select("path")))
        )

    run_available_now(
        for_each_batch(
            watch_folder(spark, input_dir, len(file_names)),
            f"{tmp_path}/job",
            record_batch,
        )
    )
    ((n_partitions, paths),) = batches
    assert n_partitions <= get_parallelism(spark)
    assert sorted(path for (path,) in paths) == sorted(file_names)


def test_window_is_projected_per_crs_not_per_file(catalog, capsys):
    with_file_grid(catalog, "'EPSG:3857'", WORLD_WINDOW).explain()
    per_file_plan, _, per_crs_plan = capsys.readouterr().out.partition(
        "BroadcastExchange"
    )
    assert "lambda ring" in per_crs_plan and "lambda ring" not in per_file_plan


@pytest.mark.parametrize("crs", ["EPSG:3857", "EPSG:4326", "EPSG:32610"])
def test_shared_window_grids_match_per_file_grids(catalog, crs):
    route = standard_route("epsg", parse_epsg(crs))
    expected_df = with_target_grid(catalog, route, f"'{crs}'", WORLD_WINDOW)
    actual_df = with_file_grid(catalog, f"'{crs}'", WORLD_WINDOW)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
