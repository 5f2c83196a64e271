"""Compute raster bounds and plan target grids in other coordinate reference systems.

A *rasters* table has one row per raster with ``crs``, ``width``, ``height``, the affine
coefficients ``a`` to ``f``, ``dtype``, ``band_count`` and ``nodata``. Planning adds ``target``, a
struct with the same grid fields. It reads no pixel data and is evaluated per row in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterloom.functions import coordinates
from rasterloom.functions.coordinates import (
    WGS84_EPSG,
    WEB_MERCATOR_EPSG,
    Epsg,
    parse_epsg,
)
from rasterloom.functions.nodata import sentinel
from rasterloom.functions.sql import (
    assign,
    compute,
    double,
    all_finite,
    let,
    quote,
    struct,
)
from rasterloom.geodesy.projections import WGS84
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.model import EDGE_EPSILON, GRID_COLUMNS
from rasterloom.operators.routes import with_route
from rasterloom.operators.transform import Route, standard_route, transform_columns
from rasterloom.runtime import repartition_by_keys

Box = tuple[float, float, float, float]

# Geographic extent used for web maps, as (west, south, east, north).
WORLD_WINDOW = (-180.0, -85.06, 180.0, 85.06)
HALF_WORLD_METRES = math.pi * WGS84.radius
BOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")
SOURCE_GRID_SQL = f"struct({', '.join(GRID_COLUMNS)})"

# Number of segments per edge when densifying an outline. Points run clockwise from the top-left
# corner, so the bottom-right corner is halfway through the ring.
_EDGE_STEPS = 20


def normalise_headers(headers: DataFrame) -> DataFrame:
    """Normalise raw headers: convert ``nodata`` to its sentinel and add ``epsg`` for a known CRS.

    Also adds the columns from :func:`with_placement`.
    """
    parsed = compute(
        headers,
        epsg=coordinates.try_parse_epsg("crs"),
        nodata=sentinel("nodata", "dtype"),
    )
    return with_placement(
        assign(
            parsed,
            crs="coalesce(concat('EPSG:', epsg), crs)",
            crs_known="epsg IS NOT NULL",
            in_degrees=coordinates.in_degrees("epsg"),
        )
    )


def with_placement(rasters: DataFrame) -> DataFrame:
    """Add ``bounds`` and the flags ``placed``, ``is_global`` and ``regional``.

    A raster is ``placed`` (georeferenced) if it has a known CRS, a positive size and an invertible
    affine. A placed raster is global if it spans all longitudes in degrees, and regional otherwise.
    """
    bounds = struct(
        x_min="least(0, a * width) + least(0, b * height) + c",
        y_min="least(0, d * width) + least(0, e * height) + f",
        x_max="greatest(0, a * width) + greatest(0, b * height) + c",
        y_max="greatest(0, d * width) + greatest(0, e * height) + f",
    )
    has_valid_grid = (
        f"width > 0 AND height > 0 AND {all_finite(*'abcdef')} AND a * e - b * d != 0"
    )
    with_bounds = compute(
        rasters,
        bounds=bounds,
        placed=f"coalesce(crs_known AND {has_valid_grid}, false)",
    )
    spans_world = "(in_degrees AND bounds.x_max - bounds.x_min >= 360)"
    return assign(
        with_bounds,
        is_global=f"placed AND {spans_world}",
        regional=f"placed AND NOT {spans_world}",
    )


def with_footprint(rasters: DataFrame, epsg: Epsg) -> DataFrame:
    """Add ``footprint``, the envelope of the ``bounds`` outline reprojected to ``epsg``.

    Its ``diagonal`` field is the distance between the reprojected top-left and bottom-right
    corners. The footprint is null if ``placed`` is false or any outline point fails to transform.
    """
    route = standard_route("epsg", epsg)
    return compute(
        repartition_by_keys(rasters, "raster_id"),
        footprint=_footprint_sql("bounds", route),
    )


def with_default_grid(
    rasters: DataFrame, epsg: Epsg, window: Box | None = None
) -> DataFrame:
    """Apply :func:`with_target_grid` using the standard route to ``epsg``."""
    crs = f"concat('EPSG:', {epsg})"
    route = standard_route("epsg", epsg)
    return with_target_grid(
        repartition_by_keys(rasters, "raster_id"), route, crs, window
    )


def with_file_grid(
    catalog: DataFrame,
    dst_crs: str,
    window: Box | None = None,
    registry: Registry = STANDARD,
    resolution: float | None = None,
) -> DataFrame:
    """Apply :func:`with_target_grid` to a catalog of files in any CRS from ``registry``.

    ``dst_crs`` is a SQL expression for the target CRS name. It must be a constant when a
    ``window`` is given, since the window is shared by all files.
    """
    footprint = None
    if registry == STANDARD:
        epsg_columns = {
            "_from": coordinates.try_parse_epsg("crs"),
            "_to": coordinates.try_parse_epsg(dst_crs),
        }
        routed = compute(catalog, **epsg_columns)
        route = standard_route(*epsg_columns)
        if window:
            footprints = _window_footprints(
                catalog.sparkSession, window, epsg_columns["_to"]
            )
            routed = routed.join(F.broadcast(footprints), "_from", "left")
            footprint = "if(placed, _footprint, NULL)"
    else:
        routed, route = with_route(catalog, "_route", "crs", dst_crs, registry)
    planned = with_target_grid(routed, route, dst_crs, window, resolution, footprint)
    return planned.drop("_from", "_to", "_route", "_footprint")


def with_target_grid(
    rasters: DataFrame,
    route: Route,
    crs: str,
    window: Box | None = None,
    resolution: float | None = None,
    footprint: str | None = None,
) -> DataFrame:
    """Add ``target``, a north-up grid in ``crs`` (SQL) covering the footprint, or null without one.

    Pixels are square and sized to preserve the source pixel count along the diagonal. A ``window``
    in source coordinates replaces the raster's bounds, at the source cell size. If ``resolution``
    is given, it sets the pixel size and pixel edges snap to its multiples so that all outputs
    align; global rasters then get no grid. ``footprint`` is SQL for a precomputed footprint.
    """
    box = "bounds"
    src_width = "width"
    src_height = "height"
    if window:
        west, south, east, north = window
        box = _box_struct(window)
        src_width = (
            f"try_divide({double(east - west)} * width, bounds.x_max - bounds.x_min)"
        )
        src_height = (
            f"try_divide({double(north - south)} * height, bounds.y_max - bounds.y_min)"
        )
    if resolution:
        grid = f"if(regional, {_aligned_grid_sql(crs, double(resolution))}, NULL)"
    else:
        grid = _fitted_grid_sql(
            crs, f"try_divide(footprint.diagonal, hypot({src_width}, {src_height}))"
        )
    candidate_grid = let("footprint", footprint or _footprint_sql(box, route), grid)
    grid_if_valid = "if(grid.a > 0 AND grid.width > 0 AND grid.height > 0, grid, NULL)"
    return compute(rasters, target=let("grid", candidate_grid, grid_if_valid))


def plan_warp(rasters: DataFrame, dst_crs: str, window: Box | None = None) -> DataFrame:
    """Add each raster's default grid in ``dst_crs`` as ``target``, dropping rasters without one."""
    return with_default_grid(rasters, parse_epsg(dst_crs), window).where(
        "target IS NOT NULL"
    )


def plan_local_utm(rasters: DataFrame) -> DataFrame:
    """Like :func:`plan_warp`, but target the UTM zone containing each raster's centre."""
    x, y = coordinates.to_ground("width / 2", "height / 2")
    centres = transform_columns(
        assign(rasters, lon=x, lat=y), ("lon", "lat"), "epsg", WGS84_EPSG
    )
    zone = (
        f"floor(least(greatest((lon + 180) / 6 + {double(EDGE_EPSILON)}, 0), 59)) + 1"
    )
    with_zone = centres.where("lat IS NOT NULL").selectExpr(
        *rasters.columns, f"int(if(lat < 0, 32700, 32600) + {zone}) AS utm"
    )
    return with_default_grid(with_zone, "utm").where("target IS NOT NULL").drop("utm")


def describe_warped_rasters(plans: DataFrame) -> DataFrame:
    """Return metadata for the output rasters of ``plans``, with the source grid as ``target``."""
    target_columns = {name: f"target.{name}" for name in GRID_COLUMNS}
    headers = assign(plans, **target_columns, target=SOURCE_GRID_SQL)
    return normalise_headers(headers)


def unbounded_grid_sql(crs: str, resolution: float) -> str:
    """Return SQL for an unbounded ``target`` whose pixel (0, 0) is north-east of the CRS origin."""
    pixel_size, origin = double(resolution), "0D"
    crs_literal = quote(STANDARD.require(crs))
    return grid_struct(
        crs_literal, "int(NULL)", "int(NULL)", pixel_size, pixel_size, origin, origin
    )


def web_grid_sql(zoom: str, tile_size: int) -> str:
    """Return SQL for the full-extent Web Mercator ``target`` with ``2 ** zoom`` tiles per side."""
    pixels = f"int({tile_size} * pow(2, {zoom}))"
    pixel_size = f"({double(2 * HALF_WORLD_METRES)} / {pixels})"
    half_extent = double(HALF_WORLD_METRES)
    return grid_struct(
        f"'EPSG:{WEB_MERCATOR_EPSG}'",
        pixels,
        pixels,
        pixel_size,
        f"-{pixel_size}",
        f"-{half_extent}",
        half_extent,
    )


def envelope_sql(points: str) -> dict[str, str]:
    """Return SQL for the ``BOX_COLUMNS`` of the array ``points``, ignoring null coordinates."""
    return {edge: f"array_{edge[2:]}({points}.{edge[0]})" for edge in BOX_COLUMNS}


def grid_struct(
    crs: str, width: str, height: str, a: str, e: str, c: str, f: str
) -> str:
    """Return SQL for an axis-aligned grid struct."""
    return struct(
        crs=crs, width=width, height=height, a=a, b="0D", c=c, d="0D", e=e, f=f
    )


def sub_grid_sql(x: str, y: str, width: str, height: str) -> str:
    """Return SQL for the subgrid of a raster starting at pixel (x, y)."""
    c, f = coordinates.to_ground(x, y)
    return struct(
        crs="crs", width=width, height=height, a="a", b="b", c=c, d="d", e="e", f=f
    )


def _box_struct(box: Box) -> str:
    return struct(**dict(zip(BOX_COLUMNS, map(double, box))))


def _window_footprints(spark: SparkSession, window: Box, epsg: str) -> DataFrame:
    """Compute the ``_footprint`` of ``window`` in ``epsg`` for each standard CRS (``_from``)."""
    epsg_codes = ", ".join(map(str, STANDARD.definitions))
    target = spark.range(0, 1, 1, 1).selectExpr(f"{epsg} AS _to", "true AS placed")
    crs_pairs = target.selectExpr("*", f"explode(array({epsg_codes})) AS _from")
    footprint = _footprint_sql(_box_struct(window), standard_route("_from", "_to"))
    return crs_pairs.selectExpr("_from", f"{footprint} AS _footprint")


def _footprint_sql(box: str, route: Route) -> str:
    def interpolate_axis(start: str, end: str, step: str) -> str:
        clamped_step = (
            f"greatest(0, least({step}, {3 * _EDGE_STEPS} - {step}, {_EDGE_STEPS}))"
        )
        fraction = f"({clamped_step} / {_EDGE_STEPS})"
        return f"{box}.{start} * (1 - {fraction}) + {box}.{end} * {fraction}"

    x = interpolate_axis("x_min", "x_max", "k")
    y = interpolate_axis("y_max", "y_min", f"(k - {_EDGE_STEPS})")
    outline = f"transform(sequence(0, {4 * _EDGE_STEPS - 1}), k -> {struct(x=x, y=y)})"
    dx, dy = (f"ring[{2 * _EDGE_STEPS}].{axis} - ring[0].{axis}" for axis in "xy")
    footprint = struct(**envelope_sql("ring"), diagonal=f"hypot({dx}, {dy})")
    footprint_if_valid = f"if(exists(ring, p -> p.x IS NULL), NULL, {footprint})"
    return f"if(placed, {let('ring', route.move_points(outline), footprint_if_valid)}, NULL)"


def _fitted_grid_sql(crs: str, pixel_size: str) -> str:
    width, height = (
        _pixel_count_sql(f"floor(try_divide({extent}, {pixel_size}) + 0.5D)")
        for extent in (
            "footprint.x_max - footprint.x_min",
            "footprint.y_max - footprint.y_min",
        )
    )
    return grid_struct(
        crs,
        width,
        height,
        pixel_size,
        f"-{pixel_size}",
        "footprint.x_min",
        "footprint.y_max",
    )


def _aligned_grid_sql(crs: str, pixel_size: str) -> str:
    epsilon = double(EDGE_EPSILON)
    left, bottom = (
        f"double(floor(footprint.{axis}_min / {pixel_size} + {epsilon}))"
        for axis in "xy"
    )
    right, top = (
        f"double(ceil(footprint.{axis}_max / {pixel_size} - {epsilon}))"
        for axis in "xy"
    )
    width = _pixel_count_sql(f"{right} - {left}")
    height = _pixel_count_sql(f"{top} - {bottom}")
    grid = grid_struct(
        crs,
        width,
        height,
        pixel_size,
        f"-{pixel_size}",
        f"{left} * {pixel_size}",
        f"{top} * {pixel_size}",
    )
    return f"if(footprint IS NULL, NULL, {grid})"


def _pixel_count_sql(count: str) -> str:
    return f"try_cast(greatest(1, {count}) AS int)"
