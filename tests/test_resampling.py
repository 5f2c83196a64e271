"""Test resampling on hand-computed cases and on windows large enough to use the fast paths."""

import numpy as np
import pytest

from rasterloom.functions.sql import assign
from rasterloom.model import Grid
from rasterloom.operators import resampling
from rasterloom.operators.warp import warp_cells
from rasterloom.plans.grids import normalise_headers, grid_struct, plan_warp
from rasterloom.sources.tables import SCHEMAS
from rasterloom.tiff.reader import GeoTiff
from tests.support import tiffs
from tests.support.compare import assert_rows, collect_rows
from tests.support.oddities import ARC_SECOND, random_pixels
from tests.support.raster import METHODS

TINY_PIXELS = np.array(
    [[[1, 1, 2, 4], [1, 3, 4, 2], [5, 6, -1, 8], [7, 6, 9, 9]]], float
)
HALF_RESOLUTION_GRID = Grid("EPSG:5070", 2, 2, 2.0, 0.0, 0.0, 0.0, -2.0, 0.0)
SINGLE_PIXEL_GRID = Grid("EPSG:5070", 1, 1, 1.0, 0.0, 1.25, 0.0, -1.0, -1.25)
HAND_COMPUTED_CASES = [
    ("nearest", HALF_RESOLUTION_GRID, [3, 2, 6, 9]),
    ("average", HALF_RESOLUTION_GRID, [1.5, 3, 6, 8.666667]),
    ("mode", HALF_RESOLUTION_GRID, [1, 2, 6, 9]),
    ("bilinear", SINGLE_PIXEL_GRID, [3.8]),
    ("cubic", SINGLE_PIXEL_GRID, [3.966030]),
    ("cubic_spline", SINGLE_PIXEL_GRID, [3.693529]),
    ("lanczos", SINGLE_PIXEL_GRID, [4.314251]),
]


def resample_file(content, grid, method):
    source = GeoTiff(content)
    output = np.full((source.profile.band_count, grid.height, grid.width), np.nan)
    resampling.resample_window(
        source, source.profile._replace(grid=grid), grid.window, method, output
    )
    return output


def make_raster_df(spark, crs, width, height, affine):
    header = (
        1,
        "layer",
        None,
        crs,
        width,
        height,
        *map(float, affine),
        "float64",
        1,
        -1.0,
    )
    return normalise_headers(spark.createDataFrame([header], SCHEMAS["raster_headers"]))


@pytest.mark.parametrize(("method", "grid", "expected"), HAND_COMPUTED_CASES)
def test_file_resampling_matches_hand_computed_values(method, grid, expected):
    content = tiffs.build_geotiff(TINY_PIXELS, 5070, (1, 0, 0, 0, -1, 0), nodata=-1)
    assert resample_file(content, grid, method).ravel() == pytest.approx(expected)


@pytest.mark.parametrize(("method", "grid", "expected"), HAND_COMPUTED_CASES[::2])
def test_cell_resampling_matches_hand_computed_values(spark, method, grid, expected):
    rows = [
        (1, 1, x, y, float(value)) for (_, y, x), value in np.ndenumerate(TINY_PIXELS)
    ]
    target = grid_struct(
        "crs",
        grid.width,
        grid.height,
        *(f"{term}D" for term in (grid.a, grid.e, grid.c, grid.f)),
    )
    plans_df = assign(
        make_raster_df(spark, grid.crs, 4, 4, (1, 0, 0, 0, -1, 0)), target=target
    )
    warped_df = warp_cells(
        spark.createDataFrame(rows, SCHEMAS["raster_cells"]), plans_df, grid.crs, method
    )
    assert [
        row[2] for row in sorted(collect_rows(warped_df.select("py", "px", "value")))
    ] == pytest.approx(expected)


def test_default_grid_matches_hand_computed_values(spark):
    rasters_df = make_raster_df(
        spark, "EPSG:4326", 72, 36, (0.75, 0, -125, 0, -0.75, 50)
    )
    (actual,) = collect_rows(
        plan_warp(rasters_df, "EPSG:5070")
        .select("target.*")
        .select("width", "height", *"acf")
    )
    assert actual == pytest.approx(
        (81, 48, 68735.702, -2983074.271, 3318033.755), abs=0.001
    )


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize(
    ("source", "affine", "target"),
    [
        (4326, (ARC_SECOND, 0, -120, 0, -ARC_SECOND, 47), 5070),
        (5070, (30, 0, -2e6, 0, -30, 3e6), 5070),
        (4326, (3, 0, -180, 0, -1.5, 90), 5070),
    ],
    ids=["rotated", "unchanged", "whole world"],
)
def test_large_windows_match_reference_warp(
    monkeypatch, method, source, affine, target
):
    content = tiffs.build_geotiff(
        random_pixels((2, 120, 120), "int16", -4, 5), source, affine, nodata=0, tile=32
    )
    expected = tiffs.parse(content).reproject(target, method)
    grid = Grid(expected.crs, expected.width, expected.height, *expected.affine)
    np.testing.assert_array_equal(resample_file(content, grid, method), expected.stored)
    monkeypatch.setattr(resampling, "_MOST_SOURCE_VALUES", 4000)
    np.testing.assert_array_equal(resample_file(content, grid, method), expected.stored)


@pytest.mark.parametrize(
    ("method", "crs"), [("nearest", 5070), ("average", 5070), ("cubic", 32614)]
)
def test_coarse_cells_cover_every_pixel_of_distorted_grid(spark, method, crs):
    affine = (2.5, 0, -170, 0, -1.2, 88) if crs == 5070 else (0.8, 0, -150, 0, -0.6, 85)
    source = tiffs.parse(
        tiffs.build_geotiff(random_pixels((1, 130, 135), "f8"), affine=affine)
    )
    cells_df = spark.createDataFrame(
        [(1, *cell) for cell in source.cells()], SCHEMAS["raster_cells"]
    )
    plans_df = plan_warp(
        make_raster_df(spark, "EPSG:4326", 135, 130, affine), f"EPSG:{crs}"
    )
    warped_df = warp_cells(cells_df, plans_df, f"EPSG:{crs}", method).drop("raster_id")
    assert_rows(warped_df, source.reproject(crs, method).cells(), key=3, tolerance=1e-6)
