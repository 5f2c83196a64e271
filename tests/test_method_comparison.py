"""Method comparison shuffles each packed block at most once and uses its raster's value range."""

import pytest

from rasterloom.operators.quality import compare_methods
from rasterloom.plans.grids import normalise_headers
from rasterloom.sources.tables import SCHEMAS
from tests.support.shuffles import run_with_shuffles


def make_header(raster_id, layer, width, band_count=1):
    affine = (30.0, 0.0, 5e5, 0.0, -30.0, 4e6)
    return (
        raster_id,
        layer,
        None,
        "EPSG:32612",
        width,
        8,
        *affine,
        "float64",
        band_count,
        None,
    )


def make_step_cells(raster_id, width):
    """Build 0/10 stripes that cause ringing in sharp kernels, then wide plateaus at -50 and 50."""

    def value_at(px):
        return (
            10.0 * (px // 4 % 2) if px < 32 else max(-50.0, min(50.0, 2.0 * (px - 80)))
        )

    return [
        (raster_id, 1, px, py, value_at(px)) for px in range(width) for py in range(8)
    ]


def run_comparison(spark, headers, cells):
    rasters_df = normalise_headers(
        spark.createDataFrame(headers, SCHEMAS["raster_headers"])
    )
    cells_df = spark.createDataFrame(cells, SCHEMAS["raster_cells"])
    rows, shuffles = run_with_shuffles(
        compare_methods(cells_df, rasters_df, "EPSG:5070")
    )
    return {(row.layer, row.method): row for row in rows}, shuffles


def test_shuffles_only_multi_block_rasters_and_only_once(spark, scattered):
    headers = [make_header(1, "whole", 64), make_header(2, "divided", 128)]
    results, shuffles = run_comparison(
        spark, headers, make_step_cells(1, 64) + make_step_cells(2, 128)
    )
    assert len(results) == 14
    assert [shuffle.rows for shuffle in shuffles if "pixels" in shuffle.columns] == [2]


def test_aggregates_pixels_before_exploding_by_method(spark):
    results, (last_shuffle, *_) = run_comparison(
        spark, [make_header(1, "a", 16)], make_step_cells(1, 16)
    )
    assert len(results) == 7 and last_shuffle.rows == 1


def test_handles_null_duplicate_and_empty_inputs(spark):
    headers = [
        make_header(1, "plain", 16),
        make_header(2, None, 16),
        *[make_header(3, "twice", 16)] * 2,
        make_header(4, "shares its id", 16),
        make_header(4, "wide", 128),
        make_header(5, None, 128, band_count=0),
        make_header(6, "no bands", 1, band_count=0),
        make_header(7, "empty band", 16, band_count=2),
        make_header(8, "no cells", 16),
        make_header(None, "no id", 16),
    ]
    cells = [
        cell
        for raster_id in (1, 2, 3, 3, 4, 5, 6, 7, None)
        for cell in make_step_cells(raster_id, 128)
    ]
    results, _ = run_comparison(
        spark, headers, [*cells, (7, 2, 0, 0, None), (1, None, None, 0, 99.0)]
    )

    equivalent_layers = [None, "twice", "empty band"]
    assert {layer for layer, _ in results} == {
        "plain",
        "shares its id",
        "wide",
        *equivalent_layers,
    }
    baseline = results["plain", "lanczos"]
    shared_id_result = results["shares its id", "lanczos"]
    for layer in equivalent_layers:
        assert results[layer, "lanczos"][2:] == pytest.approx(baseline[2:])
    assert shared_id_result.n_pixels == baseline.n_pixels
    assert baseline.n_overshoot > shared_id_result.n_overshoot == 0
