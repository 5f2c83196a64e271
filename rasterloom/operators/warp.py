"""Warp rasters stored as cell rows onto target grids using Spark SQL.

Processing is driven by the non-empty source blocks, so cost scales with the number of cells rather
than the grid size. Each block enumerates its candidate target pixels, inverse-projects them to the
source, and reads their values from its own array, so pixel rows are never shuffled or joined.
The area-based methods (average and mode) use :mod:`rasterloom.operators.gather` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rasterloom.functions import kernels
from rasterloom.functions.coordinates import (
    parse_epsg,
    try_parse_epsg,
    to_ground,
    to_pixel,
)
from rasterloom.functions.nodata import dtype_limits, cast_to_dtype
from rasterloom.functions.sql import SQL_MATH, Sql, assign, compute, double, struct
from rasterloom.model import EDGE_EPSILON, GRID_COLUMNS
from rasterloom.operators.blocks import (
    explode_bands,
    pack_nonempty_blocks,
    pixel_index_sql,
    pixel_value_sql,
)
from rasterloom.operators.gather import resample_by_tile
from rasterloom.operators.reach import with_target_bounds
from rasterloom.operators.transform import Route, standard_route
from rasterloom.plans.grids import Box, plan_warp

_RASTER_COLUMNS = (
    "raster_id",
    *GRID_COLUMNS,
    "epsg",
    "in_degrees",
    "dtype",
    "band_count",
    "nodata",
)
_EDGE_EPSILON_SQL = double(EDGE_EPSILON)
_DISTANCE_OUTSIDE = "greatest(x0 - u, u - x0 - w, y0 - v, v - y0 - h)"


class RoutePair(NamedTuple):
    """Forward and inverse transformations between a source CRS and a target CRS."""

    outward: Route
    back: Route


def reproject_cells(
    cells: DataFrame,
    rasters: DataFrame,
    dst_crs: str,
    method: str = "nearest",
    window: Box | None = None,
) -> DataFrame:
    """Warp each raster onto its default grid in ``dst_crs`` and return the resulting cells.

    Target pixels without a value and rasters without a default grid are omitted.
    """
    return warp_cells(cells, plan_warp(rasters, dst_crs, window), dst_crs, method)


def warp_cells(
    cells: DataFrame,
    plans: DataFrame,
    dst_crs: str | None = None,
    method: str = "nearest",
    keep: Sequence[str] = ("raster_id",),
) -> DataFrame:
    """Warp each row of ``plans`` onto its ``target`` grid. A raster may have multiple plans.

    Returns the ``keep`` columns of ``plans`` with ``band``, ``px``, ``py`` and ``value``. If all
    targets share a CRS, pass it as ``dst_crs`` to omit unused projections from the query plan.
    """
    kernels.validate_method(method)
    plan_metadata = plans.select(*dict.fromkeys([*keep, *_RASTER_COLUMNS, "target"]))
    blocks = map_windows_to_target(
        pack_nonempty_blocks(cells, plan_metadata, kernels.radius(method)), dst_crs
    )
    if method in kernels.AREA_METHODS:
        return resample_by_tile(blocks, [method], keep).withColumnRenamed(
            method, "value"
        )
    return sample_centres(blocks, dst_crs, method, keep)


def warp_approximately(
    cells: DataFrame, rasters: DataFrame, dst_crs: str, tolerance: float = 0.125
) -> DataFrame:
    """Run a nearest-neighbour warp allowing a source position error of up to ``tolerance`` pixels.

    Blocks where the transformation is nearly linear use an affine approximation. Positions near a
    block boundary are still projected exactly, so adjacent blocks always agree on which one owns
    a pixel. The source positions used are returned as ``u`` and ``v``.
    """
    blocks = map_windows_to_target(
        pack_nonempty_blocks(cells, plan_warp(rasters, dst_crs)), dst_crs
    )
    can_approximate = f"slack <= {double(tolerance)} AND {_DISTANCE_OUTSIDE} < -slack"
    pixels = compute(
        _explode_target_pixels(blocks),
        rough_u=f"if({can_approximate}, u, NULL)",
        rough_v="v",
    )
    pixels = _with_source_positions(
        pixels, _standard_route_pair(dst_crs).back, wanted="rough_u IS NULL"
    )
    positions = assign(
        pixels, u="coalesce(rough_u, u)", v="if(rough_u IS NULL, v, rough_v)"
    )
    return read_nearest(positions).selectExpr(
        "raster_id", "band", "px", "py", "u", "v", "nearest AS value"
    )


def map_windows_to_target(windows: DataFrame, dst_crs: str | None) -> DataFrame:
    """Add each window's pixel bounds in the ``target`` grid, whose CRS is ``dst_crs`` if given."""
    if dst_crs is None:
        windows = compute(windows, target_epsg=try_parse_epsg("target.crs"))
    return with_target_bounds(windows, _standard_route_pair(dst_crs).outward)


def sample_centres(
    blocks: DataFrame, dst_crs: str | None, method: str, keep: Sequence[str]
) -> DataFrame:
    """Sample blocks at the centre of each target pixel. Blocks must already have target bounds."""
    return _sample_blocks(blocks, _standard_route_pair(dst_crs).back, method, keep)


def read_nearest(positions: DataFrame) -> DataFrame:
    """Look up the cell containing each position (``u``, ``v``) in that row's block.

    Returns one row per ``band`` in which the cell is valid, with its column ``i``, row ``j``
    and value ``nearest``. Positions that belong to another block are dropped.
    """
    indexed = compute(
        positions,
        u="u",
        v="v",
        i=f"floor(u + {_EDGE_EPSILON_SQL})",
        j=f"floor(v + {_EDGE_EPSILON_SQL})",
    )
    band_rows = explode_bands(
        indexed.where("i >= x0 AND i < x0 + w AND j >= y0 AND j < y0 + h")
    )
    return assign(
        band_rows, nearest=pixel_value_sql(pixel_index_sql("band", "i", "j"))
    ).where("nearest IS NOT NULL")


def interpolate(positions: DataFrame, method: str) -> DataFrame:
    """Add ``mean``, the kernel-weighted mean of the valid cells around (u, v).

    ``positions`` must come from :func:`read_nearest`, with a halo of at least the kernel radius.
    Taps are summed one kernel row at a time within each record, avoiding an explode and aggregate.
    """
    radius = kernels.radius(method)
    taps = range(2 * radius)
    accumulated = assign(
        positions,
        first_tap=pixel_index_sql(
            "band", f"floor(u - 0.5D) - {radius - 1}", f"floor(v - 0.5D) - {radius - 1}"
        ),
        past_u="coalesce(u - 0.5D - floor(u - 0.5D), 0D)",
        past_v="coalesce(v - 0.5D - floor(v - 0.5D), 0D)",
        total="0D",
        weight="0D",
    )
    x_weights, y_weights = (
        kernels.tap_weights(SQL_MATH, method, Sql(f"past_{axis}")) for axis in "uv"
    )
    accumulated = compute(
        accumulated, **{f"across_{k}": f"coalesce({x_weights[k]}, 0D)" for k in taps}
    )
    row_total = " + ".join(f"across_{k} * coalesce(tap_{k}, 0D)" for k in taps)
    row_weight = " + ".join(f"if(tap_{k} IS NULL, 0D, across_{k})" for k in taps)
    for row in taps:
        tap_values = {f"tap_{k}": pixel_value_sql("first_tap", right=k) for k in taps}
        accumulated = compute(
            assign(accumulated, **tap_values, down=f"coalesce({y_weights[row]}, 0D)"),
            total=f"total + down * ({row_total})",
            weight=f"weight + down * ({row_weight})",
            first_tap="first_tap + w + 2 * halo",
        )
    has_min_weight = f"abs(weight) >= {double(kernels.MIN_WEIGHT)}"
    return assign(accumulated, mean=f"if({has_min_weight}, total / weight, NULL)")


def _standard_route_pair(dst_crs: str | None) -> RoutePair:
    target_epsg = parse_epsg(dst_crs) if dst_crs else "target_epsg"
    return RoutePair(
        standard_route("epsg", target_epsg, clamp=True),
        standard_route(target_epsg, "epsg"),
    )


def _sample_blocks(
    blocks: DataFrame, inverse_route: Route, method: str, keep: Sequence[str]
) -> DataFrame:
    pixels = read_nearest(
        _with_source_positions(_explode_target_pixels(blocks), inverse_route)
    )
    if method == "nearest":
        return pixels.selectExpr(*keep, "band", "px", "py", "nearest AS value")
    interpolated = interpolate(pixels, method).where("mean IS NOT NULL")
    value_sql = cast_to_dtype("mean", "limits", "nodata")
    return interpolated.selectExpr(*keep, "band", "px", "py", f"{value_sql} AS value")


def _explode_target_pixels(blocks: DataFrame) -> DataFrame:
    """Explode blocks into candidate target pixels (``px``, ``py``) with an approximate (u, v).

    A pixel is a candidate if its centre may lie in the block.

    Each affine is packed into a single struct because generated code passes every live column as
    an argument, and the JVM's optimising compiler skips methods with too many arguments.
    """
    u, v = to_ground("px + 0.5D", "py + 0.5D", "guess")
    prepared = compute(
        blocks,
        source_affine="struct(a, b, c, d, e, f)",
        target_affine=struct(**{term: f"target.{term}" for term in "abcdef"}),
        limits=dtype_limits("dtype"),
        columns="sequence(int(px_min), int(px_max))",
    )
    return (
        prepared.selectExpr("*", "explode(sequence(int(py_min), int(py_max))) AS py")
        .selectExpr("*", "explode(columns) AS px")
        .selectExpr("*", f"{u} AS u", f"{v} AS v")
        .where(f"coalesce({_DISTANCE_OUTSIDE} <= slack, true)")
    )


def _with_source_positions(
    pixels: DataFrame, inverse_route: Route, wanted: str = "true"
) -> DataFrame:
    """Set ``u`` and ``v`` to the exact source position of each pixel centre matching ``wanted``."""
    x, y = (
        f"if({wanted}, {coord}, NULL)"
        for coord in to_ground("px + 0.5D", "py + 0.5D", "target_affine")
    )
    transformed = inverse_route.move_columns(assign(pixels, x=x, y=y), ("x", "y"))
    u, v = to_pixel("x", "y", "source_affine")
    return assign(transformed, u=u, v=v)
