"""Test table-driven CRS transforms against the NumPy implementation of the same formulas."""

from unittest.mock import patch

import numpy as np
import pytest

from rasterloom.geodesy.systems import EXTENDED, transform_arrays
from rasterloom.jobs.collection import CollectionJob
from rasterloom.jobs.national import registry_table, reproject_by_table
from rasterloom.model import Profile, Window
from rasterloom.operators import positions, routed_warp
from rasterloom.operators.routes import with_route
from rasterloom.runtime import get_parallelism
from rasterloom.sources.folders import scan_files
from rasterloom.tiff.reader import GeoTiff
from tests.support import tiffs
from tests.support.compare import assert_rows
from tests.support.folders import read_tree, write_tree
from tests.support.oddities import ARC_SECOND, random_pixels


def test_routes_share_formulas_across_crs_pairs(spark):
    cases = [
        (4277, 27700, -1, 52),
        (2263, 3978, -74, 41),
        (3413, 3035, 10, 75),
        (3857, 6933, 9, 9),
    ]
    cases += [(26700 + zone, 5070, 6 * zone - 182, 40) for zone in range(10, 20)]
    rows = [("unknown", "EPSG:1", "EPSG:4326", 0.0, 0.0)]
    expected = [("unknown", None, None)]
    for source, target, lon, lat in cases:
        wgs84, *crs_pair = (
            EXTENDED.find(f"EPSG:{code}") for code in (4326, source, target)
        )
        source_xy = transform_arrays(wgs84, crs_pair[0], np.array(lon), np.array(lat))
        rows.append(
            (str(source), f"EPSG:{source}", f"EPSG:{target}", *map(float, source_xy))
        )
        expected.append(
            (str(source), *map(float, transform_arrays(*crs_pair, *source_xy)))
        )
    points_df = spark.createDataFrame(
        rows, "path string, crs string, dst string, x double, y double"
    )
    routed_df, route = with_route(points_df, "way", "crs", "dst", EXTENDED)
    transformed_df = route.move_columns(routed_df, ("x", "y"))
    assert_rows(
        transformed_df.select("path", "x", "y"), expected, rel=0, tolerance=1e-6
    )
    assert routed_df.select("way.id").dropna().distinct().count() == 5


def test_single_route_is_distributed_across_all_partitions(spark):
    paths_df = spark.range(500).selectExpr("string(id) AS path")
    routed_df, _ = with_route(paths_df, "way", "'EPSG:5069'", "'EPSG:3978'", EXTENDED)
    assert routed_df.selectExpr(
        "spark_partition_id()"
    ).distinct().count() == get_parallelism(spark)


def test_interpolates_pixel_positions_from_small_sql_projected_lattice(
    spark, tmp_path, monkeypatch
):
    parts = []
    original_write = routed_warp.write_geotiffs

    def capture_parts(parts_df, *args):
        parts.extend(row.asDict(True) for row in parts_df.collect())
        return original_write(parts_df, *args)

    monkeypatch.setattr(routed_warp, "write_geotiffs", capture_parts)
    shapes = {"wide.tif": (1, 40, 1700), "small.tif": (3, 50, 60), "dot.tif": (1, 1, 1)}
    files = {
        name: tiffs.build_geotiff(
            random_pixels(shape, "uint8"), 32614, (30, 0, 5e5, 0, -30, 4e6)
        )
        for name, shape in shapes.items()
    }
    files["coarse.tif"] = tiffs.build_geotiff(
        random_pixels((1, 40, 80), "uint8"), 4326, (2, 0, -176, 0, -2, 88)
    )
    files_df = scan_files(spark, write_tree(tmp_path / "in", files))
    reproject_by_table(
        files_df, registry_table(spark, EXTENDED), 5069, f"{tmp_path}/out"
    )
    assert sorted(len(part["lattice_x"]) for part in parts) == [45, 45, 45, 180, 180]

    for part in parts:
        name, (x, y, width, height) = part["output"], part["window"].values()
        source = GeoTiff(files[name])
        target = Profile.from_record(part["profile"]).grid
        grid = source.profile.grid
        columns = np.arange(width) + x
        rows = np.arange(height) + y
        crs_pair = EXTENDED.find(target.crs), EXTENDED.find(grid.crs)
        centres = target.to_ground(columns[None] + 0.5, rows[:, None] + 0.5)
        i, j = np.floor(
            np.nan_to_num(grid.to_pixel(*transform_arrays(*crs_pair, *centres)), nan=-1)
        )
        in_bounds = (i >= 0) & (i < grid.width) & (j >= 0) & (j < grid.height)
        cells = source.read(grid.window)[
            :, (j * in_bounds).astype(int), (i * in_bounds).astype(int)
        ]
        actual = GeoTiff(read_tree(tmp_path / "out")[name]).read(
            Window(x, y, width, height)
        )
        np.testing.assert_array_equal(actual, cells * in_bounds)

        lattice = tuple(np.array(part[f"lattice_{axis}"], float) for axis in "xy")
        with patch.object(
            positions, "transform_arrays", wraps=transform_arrays
        ) as transform_spy:
            positions.SourcePositions(
                grid, target, columns + 0.5, rows + 0.5, EXTENDED, lattice
            )
        assert transform_spy.called == (name == "coarse.tif")


def test_reprojects_between_custom_crs_from_registry_table(spark, tmp_path):
    # Both EPSG codes and their definitions are made up for this test.
    registry = EXTENDED.extended(
        {
            20001: "+proj=lcc +lat_0=50 +lon_0=1 +lat_1=49 +lat_2=53 +datum=ED50 +units=ft",
            20002: "+proj=longlat +datum=OSGB36",
        }
    )
    pixels = random_pixels((2, 70, 90), "int16")
    files = {
        "feet.tif": tiffs.build_geotiff(
            pixels, 20001, (90, 0, 5e4, 0, -90, 3e5), 7, tags={"k": "v"}
        ),
        "x/degrees.tif": tiffs.build_geotiff(
            pixels, 4326, (ARC_SECOND, 0, 0, 0, -ARC_SECOND, 51.5), 7
        ),
        "unlisted.tif": tiffs.build_geotiff(pixels, 20003),
        "empty.tif": b"",
    }
    files_df = scan_files(spark, write_tree(tmp_path / "in", files))
    registry_df = registry_table(spark, registry)
    result = reproject_by_table(
        files_df, registry_df, 20002, f"{tmp_path}/sql", "bilinear"
    )
    statuses = "written", "written", "unplaced", "unreadable"
    assert_rows(result.manifest.select("path", "status"), zip(files, statuses))

    CollectionJob("EPSG:20002", "bilinear", registry=registry).to_folder(
        files_df, f"{tmp_path}/arrays"
    )
    for path in list(files)[:2]:
        contents = [read_tree(tmp_path / folder)[path] for folder in ("sql", "arrays")]
        actual, expected = map(tiffs.parse, contents)
        assert (
            actual.affine == pytest.approx(expected.affine)
            and actual["tags"] == expected["tags"]
        )
        np.testing.assert_array_equal(actual.stored, expected.stored)
        assert all(
            tiffs.read_fields(data)[1][34735][-4:] == (2048, 0, 1, 20002)
            for data in contents
        )
    with pytest.raises(ValueError, match="EPSG:20003"):
        reproject_by_table(files_df, registry_df, 20003, f"{tmp_path}/never")
