"""Test the side outputs that some queries write in addition to returning rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rasterloom.operators import spectral
from rasterloom.queries import analysis, archives, rainfall
from rasterloom.runtime import get_shared_dir
from rasterloom.sources.tables import read_selected_rasters, read_table
from tests.support import tiffs
from tests.support.compare import assert_rows, collect_rows
from tests.support.folders import read_tree


def get_latest_scratch_dir(spark, prefix):
    scratch_dirs = Path(get_shared_dir(spark).removeprefix("file:")).glob(f"{prefix}-*")
    return max(scratch_dirs, key=lambda path: path.stat().st_mtime_ns)


def test_all_invalid_files_are_quarantined(spark, tables):
    invalid_df = archives.validate_files(spark, tables.folder).where("status != 'ok'")
    quarantine_df = spark.read.parquet(str(get_latest_scratch_dir(spark, "quarantine")))
    expected = collect_rows(invalid_df.selectExpr("source", "path", "status", "true"))
    assert expected
    assert_rows(
        quarantine_df.selectExpr("source", "path", "status", "reason != ''"),
        expected,
        key=2,
    )


def test_each_daily_composite_is_written_as_geotiff(spark, tables):
    composites_df = rainfall.rain_daily_composite(spark, tables.folder)
    geotiffs = {
        name: tiffs.parse(data)
        for name, data in read_tree(get_latest_scratch_dir(spark, "composites")).items()
    }
    assert {tiff.outline() for tiff in geotiffs.values()} == {(72, 36, 5, -180, 90)}
    written_cells = [
        (name, *cell[1:]) for name, tiff in geotiffs.items() for cell in tiff.cells()
    ]
    assert_rows(
        composites_df.selectExpr("concat(file_date, '.tif')", "px", "py", "mean_rate"),
        written_cells,
        key=3,
    )


def test_accuracy_is_reported_on_held_out_labels(spark, tables):
    predictions = {
        row[:3]: row[3]
        for row in collect_rows(analysis.classify_land_cover(spark, tables.folder))
    }
    correct_flags = [
        predictions[raster["raster_id"], *cell] == point["land_class"]
        for point, raster, _, _, cell in tables.points_on_rasters
        if point["point_id"] % 5 == 0 and point["land_class"] is not None
        if (raster["raster_id"], *cell) in predictions
    ]
    metrics = spark.read.parquet(str(get_latest_scratch_dir(spark, "accuracy"))).first()
    assert tuple(metrics) == (
        len(correct_flags),
        pytest.approx(sum(correct_flags) / len(correct_flags)),
    )

    points_df = read_table(spark, tables.folder, "ground_points")
    mislabelled_df = points_df.withColumn(
        "land_class", F.expr("if(point_id % 5 = 0, -1, land_class)")
    )
    imagery = read_selected_rasters(
        spark, tables.folder, "regional AND layer = 'imagery'"
    )
    reclassified = spectral.classify_pixels(
        *imagery, mislabelled_df, held_out="point_id % 5 = 0"
    )
    assert {row[:3]: row[3] for row in collect_rows(reclassified.pixels)} == predictions
    assert reclassified.score.first().accuracy == 0
