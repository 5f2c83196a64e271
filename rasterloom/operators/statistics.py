"""Exact and approximate summary statistics over valid raster cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate, assign, double
from rasterloom.operators.blocks import explode_bands, select_valid_cells
from rasterloom.operators.mosaic import SQUARE_METRES_PER_HECTARE
from rasterloom.operators.skew import lookup_join
from rasterloom.operators.warp import warp_cells
from rasterloom.plans.grids import plan_warp
from rasterloom.runtime import checkpoint

# Checksum of a set of cells. The moment changes when a value moves to another pixel or band.
CHECKSUM_AGGREGATES = {
    "n_valid": "count(value)",
    "value_sum": "coalesce(sum(value), 0)",
    "moment": "coalesce(sum(value * (px + 2D * py + 3 * band)), 0)",
}

_SKETCH_BITS = 14
_RANK_ACCURACY = 5000


def summarise_bands(cells: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return valid count and fraction, range, mean and population stddev per band, even if empty."""
    band_stats = aggregate(
        select_valid_cells(cells, rasters),
        ["raster_id", "band"],
        n="count(*)",
        value_min="min(value)",
        value_max="max(value)",
        value_mean="avg(value)",
        value_stddev="stddev_pop(value)",
    )
    bands = explode_bands(rasters).join(
        band_stats.hint("merge"), ["raster_id", "band"], "left"
    )
    return bands.selectExpr(
        "raster_id",
        "band",
        "coalesce(n, 0) AS n_valid",
        "coalesce(try_divide(n, bigint(width) * height), 0) AS valid_share",
        "value_min",
        "value_max",
        "value_mean",
        "value_stddev",
    )


def suggest_nodata(cells: DataFrame, rasters: DataFrame) -> DataFrame:
    """Infer a likely nodata value for each raster that does not declare one.

    The candidate is the most frequent value on the border of band 1. It is suggested if it covers
    at least a fifth of the border and is the minimum or maximum of a non-constant band.
    """
    rasters = rasters.where("nodata IS NULL")
    on_border = "px = 0 OR py = 0 OR px = width - 1 OR py = height - 1"
    border_counts = aggregate(
        assign(
            select_valid_cells(cells.where("band = 1"), rasters),
            edge=f"if({on_border}, value, NULL)",
        ),
        ["raster_id", "edge"],
        n="count(edge)",
        low="min(value)",
        high="max(value)",
    )
    candidates = aggregate(
        border_counts,
        ["raster_id"],
        n_border="sum(n)",
        candidate="min(struct(-n, edge)).edge",
        n_candidate="max(n)",
        low="min(low)",
        high="max(high)",
    )
    is_likely_nodata = (
        "5 * n_candidate >= n_border AND low < high AND candidate IN (low, high)"
    )
    return rasters.join(candidates.hint("merge"), "raster_id", "left").selectExpr(
        "raster_id",
        "coalesce(n_border, 0) AS n_border",
        "candidate",
        "coalesce(n_candidate, 0) AS n_candidate",
        f"coalesce({is_likely_nodata}, false) AS suggested",
    )


def measure_classes(
    cells: DataFrame, rasters: DataFrame, equal_area_crs: str
) -> DataFrame:
    """Compute the area and share of each band 1 value on each raster's equal-area grid."""
    plans = assign(plan_warp(rasters, equal_area_crs), resolution="target.a")
    pixels = warp_cells(
        cells.where("band = 1"), plans, equal_area_crs, keep=("raster_id", "resolution")
    )
    class_counts = checkpoint(
        aggregate(pixels, ["raster_id", "resolution", "value"], n_pixels="count(*)")
    )
    totals = aggregate(class_counts, ["raster_id"], n_classified="sum(n_pixels)")
    return lookup_join(class_counts, totals, ["raster_id"], "value").selectExpr(
        "raster_id",
        "value AS land_class",
        "n_pixels",
        f"n_pixels * resolution * resolution / {SQUARE_METRES_PER_HECTARE} AS hectares",
        "n_pixels / n_classified AS share",
    )


def estimate_percentiles(
    cells: DataFrame, rasters: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per layer and band, as observed values with rank error up to 1/5,000."""
    quantiles = ", ".join(double(percentile / 100) for percentile in percentiles)
    sketches = aggregate(
        select_valid_cells(cells, rasters),
        ["layer", "band"],
        n_valid="count(*)",
        pct=f"array({', '.join(map(str, percentiles))})",
        value=f"approx_percentile(value, array({quantiles}), {_RANK_ACCURACY})",
    )
    exploded_df = sketches.selectExpr(
        "layer", "band", "n_valid", "inline(arrays_zip(pct, value))"
    )
    return exploded_df.select("layer", "band", "pct", "n_valid", "value")


def estimate_distinct_values(cells: DataFrame, rasters: DataFrame) -> DataFrame:
    """Estimate the distinct count per layer, dtype and band with HyperLogLog (about 1% error)."""
    group_cols = ["layer", "dtype", "band"]
    sketches = aggregate(
        select_valid_cells(cells, rasters),
        ["raster_id", *group_cols],
        sketch=f"hll_sketch_agg(xxhash64(value + 0D), {_SKETCH_BITS})",
    )
    return aggregate(
        sketches,
        group_cols,
        n_rasters="count(*)",
        n_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
    )
