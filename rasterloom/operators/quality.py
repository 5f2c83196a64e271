"""Measure how a reprojection affects data quality before committing to a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions import kernels
from rasterloom.functions.sql import aggregate, assign, compute, double, quote, struct
from rasterloom.operators.blocks import (
    BLOCK_KEY,
    BLOCK_SIZE,
    explode_bands,
    pack_nonempty_blocks,
)
from rasterloom.operators.gather import resample_by_tile
from rasterloom.operators.skew import lookup_join
from rasterloom.operators.warp import map_windows_to_target, sample_centres, warp_cells
from rasterloom.plans.grids import plan_warp, describe_warped_rasters
from rasterloom.runtime import checkpoint

_BAND_PIXELS = "slice(pixels, (band - 1) * w * h + 1, w * h)"


def measure_roundtrip(cells: DataFrame, rasters: DataFrame, via_crs: str) -> DataFrame:
    """Warp to ``via_crs`` and back by nearest neighbour, and count the lost and changed cells."""
    plans = checkpoint(plan_warp(rasters, via_crs))
    blocks = checkpoint(pack_nonempty_blocks(cells, plans))
    warped_cells = sample_centres(
        map_windows_to_target(blocks, via_crs), via_crs, "nearest", keep=["raster_id"]
    )
    roundtrip_cells = warp_cells(warped_cells, describe_warped_rasters(plans))

    roundtrip_blocks = pack_nonempty_blocks(roundtrip_cells, plans).selectExpr(
        *BLOCK_KEY, "pixels AS returned"
    )
    cell_errors = (
        blocks.join(roundtrip_blocks.hint("merge"), BLOCK_KEY, "left")
        .selectExpr("*", "posexplode(pixels) AS (slot, value)")
        .where("value IS NOT NULL")
        .selectExpr(
            "raster_id",
            "int(slot div (w * h)) + 1 AS band",
            "abs(get(returned, slot) - value) AS error",
        )
    )
    return aggregate(
        cell_errors,
        ["raster_id", "band"],
        n_valid="count(*)",
        n_lost="count(*) - count(error)",
        n_changed="count_if(error > 0)",
        mean_abs_error="avg(error)",
        max_abs_error="max(error)",
    )


def compare_methods(
    cells: DataFrame, rasters: DataFrame, dst_crs: str, tolerance: float = 0.001
) -> DataFrame:
    """Run every resampling method and report, by layer, how each differs from nearest neighbour.

    A pixel overshoots if it lies more than ``tolerance`` outside the range of its source band.
    The cells are packed once, and all methods share one pass over the blocks.
    """
    # Headers with a duplicate raster_id share band ranges, so they can't use the single-block path.
    has_unique_id = "count(*) OVER (PARTITION BY raster_id) = 1"
    is_single_block = f"greatest(width, height) <= {BLOCK_SIZE} AND {has_unique_id}"
    plans = assign(plan_warp(rasters, dst_crs), one_block=is_single_block)
    blocks = checkpoint(pack_nonempty_blocks(cells, plans))
    single_block = blocks.where("one_block")
    multi_block = blocks.where("NOT one_block")
    pixels = resample_by_tile(
        map_windows_to_target(multi_block, dst_crs),
        kernels.METHODS,
        keep=["layer"],
        by_raster=_aggregate_band_ranges(multi_block),
        whole_rasters=map_windows_to_target(_with_band_ranges(single_block), dst_crs),
    )
    with_source_range = assign(
        pixels, source="element_at(ranges, int(array_position(ranges.band, band)))"
    )
    metric_exprs = ", ".join(
        _method_metrics_sql(method, tolerance) for method in kernels.METHODS
    )
    layer_metrics = aggregate(
        with_source_range, ["layer"], methods=f"array({metric_exprs})"
    )
    return layer_metrics.selectExpr("layer", "inline(methods)").where("n_pixels > 0")


def _method_metrics_sql(method: str, tolerance: float) -> str:
    """Build SQL that aggregates one method's column, avoiding a row per pixel and method."""
    overshoot = f"greatest(source.low - {method}, {method} - source.high)"
    return struct(
        method=quote(method),
        n_pixels=f"count({method})",
        value_mean=f"avg({method})",
        n_overshoot=f"count_if({overshoot} > {double(tolerance)})",
        mean_abs_diff=f"avg(abs({method} - nearest))",
    )


def _aggregate_band_ranges(blocks: DataFrame) -> DataFrame:
    """Compute ``ranges`` for each raster: the minimum and maximum value of every band."""
    band_ranges = aggregate(
        assign(explode_bands(blocks), own=_BAND_PIXELS),
        ["raster_id", "band"],
        low="min(array_min(own))",
        high="max(array_max(own))",
    )
    return aggregate(
        band_ranges,
        ["raster_id"],
        ranges="sort_array(collect_list(struct(band, low, high)))",
    )


def _with_band_ranges(blocks: DataFrame) -> DataFrame:
    """Add the per-band min/max ``ranges`` to blocks that each hold a whole raster."""
    band_range = struct(
        band="band", low=f"array_min({_BAND_PIXELS})", high=f"array_max({_BAND_PIXELS})"
    )
    return compute(
        blocks.where("band_count > 0"),
        ranges=f"transform(sequence(1, band_count), band -> {band_range})",
    )
