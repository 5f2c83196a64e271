"""Bring many rasters onto one common grid and combine them there."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate, assign, compute, double
from rasterloom.operators.warp import warp_cells
from rasterloom.plans.grids import unbounded_grid_sql, web_grid_sql
from rasterloom.runtime import checkpoint

SQUARE_METRES_PER_HECTARE = 10_000
WEB_TILE_SIZE = 256

_OBSERVATION_COLUMNS = ("layer", "recency", "raster_id")
_SKETCH_BITS = 15
_PATCH_SIDE = 4


def with_recency(rasters: DataFrame) -> DataFrame:
    """Add ``recency``, which grows with ``acquired_at`` (null is oldest), then with ``raster_id``.

    With one number to compare, picking the newest value of a pixel is a hash aggregate, where a
    struct of both columns would have every pixel sorted twice.
    """
    ordered = rasters.orderBy("acquired_at", "raster_id")
    return checkpoint(assign(ordered, recency="monotonically_increasing_id()"))


def observe(
    cells: DataFrame, rasters: DataFrame, crs: str, resolution: float
) -> DataFrame:
    """What each raster shows at each pixel (``gx``, ``gy``) of a grid that all of them share.

    That pixel has its centre at ``resolution`` × (gx + ½, gy + ½), for any integers.
    """
    pixels = _warp_to_common_grid(
        cells, with_recency(rasters), crs, resolution, _OBSERVATION_COLUMNS
    )
    return pixels.withColumnsRenamed({"px": "gx", "py": "gy"})


def build_latest_mosaic(observations: DataFrame) -> DataFrame:
    """One mosaic per layer. A newer raster's missing cell never hides an older valid one."""
    return aggregate(
        observations,
        ["layer", "band", "gx", "gy"],
        raster_id="max_by(raster_id, recency)",
        value="max_by(value, recency)",
        n_rasters="int(count(*))",
    )


def tabulate_change(observations: DataFrame, resolution: float) -> DataFrame:
    """From which value to which the pixels went that were observed more than once."""
    histories = aggregate(
        observations,
        ["gx", "gy"],
        from_class="min_by(value, recency)",
        to_class="max_by(value, recency)",
        n_rasters="count(*)",
    )
    return aggregate(
        histories.where("n_rasters > 1"),
        ["from_class", "to_class"],
        n_pixels="count(*)",
        hectares=f"count(*) * {_hectares_per_pixel_sql(resolution)}",
    )


def estimate_covered_area(
    cells: DataFrame, rasters: DataFrame, crs: str, resolution: float
) -> DataFrame:
    """The ground that each layer covers, overlaps counted once, to about one percent.

    Pixels go into a HyperLogLog sketch where they are made, so none of them is shuffled.
    """
    observations = _warp_to_common_grid(cells, rasters, crs, resolution, ["layer"])
    covered = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(px, py), {_SKETCH_BITS}))"
    pixels = aggregate(observations, ["layer"], n_rasters="0L", n_pixels=covered)
    members = aggregate(rasters, ["layer"], n_rasters="count(*)", n_pixels="0L")
    return aggregate(
        members.union(pixels),
        ["layer"],
        n_rasters="sum(n_rasters)",
        covered_hectares=f"sum(n_pixels) * {_hectares_per_pixel_sql(resolution)}",
    )


def render_web_tiles(
    cells: DataFrame, rasters: DataFrame, zooms: Sequence[int]
) -> DataFrame:
    """The pixels of each layer's web-map tiles, newest raster on top.

    Every zoom samples the source cells. ``px`` and ``py`` count within the tile.
    """
    levels = f"explode(array({', '.join(map(str, zooms))})) AS zoom"
    zoomed = with_recency(rasters).selectExpr("*", levels)
    plans = compute(zoomed, target=web_grid_sql("zoom", WEB_TILE_SIZE))
    observations = warp_cells(
        cells, plans, "EPSG:3857", keep=("zoom", *_OBSERVATION_COLUMNS)
    )
    return _get_latest_values(observations, ["layer", "zoom", "band"]).selectExpr(
        "layer",
        "zoom",
        f"int(px div {WEB_TILE_SIZE}) AS tile_x",
        f"int(py div {WEB_TILE_SIZE}) AS tile_y",
        "band",
        f"px % {WEB_TILE_SIZE} AS px",
        f"py % {WEB_TILE_SIZE} AS py",
        "value",
    )


def _get_latest_values(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each of ``keys``, the newest ``value`` at each pixel (``px``, ``py``).

    A pixel's address is several times as large as its value, so pixels are pivoted into small
    square patches that cross the network under one address.
    """
    across, down = (f"pmod({axis}, {_PATCH_SIDE})" for axis in ("px", "py"))
    placed = assign(
        observations,
        patch_x=f"px - {across}",
        patch_y=f"py - {down}",
        slot=f"{down} * {_PATCH_SIDE} + {across}",
    )
    pivot = ", ".join(
        f"max_by(value, recency) FILTER (WHERE slot = {slot})"
        for slot in range(_PATCH_SIDE**2)
    )
    return (
        aggregate(placed, [*keys, "patch_x", "patch_y"], patch=f"array({pivot})")
        .selectExpr("*", "posexplode(patch) AS (slot, value)")
        .where("value IS NOT NULL")
        .selectExpr(
            *keys,
            f"patch_x + slot % {_PATCH_SIDE} AS px",
            f"patch_y + int(slot div {_PATCH_SIDE}) AS py",
            "value",
        )
    )


def _warp_to_common_grid(
    cells: DataFrame,
    rasters: DataFrame,
    crs: str,
    resolution: float,
    keep: Sequence[str],
) -> DataFrame:
    return warp_cells(
        cells,
        assign(rasters, target=unbounded_grid_sql(crs, resolution)),
        crs,
        keep=keep,
    )


def _hectares_per_pixel_sql(resolution: float) -> str:
    return double(resolution**2 / SQUARE_METRES_PER_HECTARE)
