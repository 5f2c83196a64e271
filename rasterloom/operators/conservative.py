"""Conservative regridding in Spark SQL, weighting cells by their overlap with each target pixel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import parse_epsg, to_ground
from rasterloom.functions.sql import aggregate, assign, compute, double, struct
from rasterloom.operators.blocks import (
    explode_block_pixels,
    explode_bands,
    pack_nonempty_blocks,
    pixel_index_sql,
    pixel_value_sql,
)
from rasterloom.operators.transform import transform_columns

# Target pixels with at most this many square metres of coverage are dropped as slivers.
MIN_COVERAGE = 0.01

_CORNERS = {"p0": (0, 0), "p1": (1, 0), "p2": (1, 1), "p3": (0, 1)}


def regrid_by_area(
    cells: DataFrame, rasters: DataFrame, dst_crs: str, resolution: float, is_count: str
) -> DataFrame:
    """Distribute each valid cell over the pixels (``gx``, ``gy``) of a square grid in ``dst_crs``.

    Target pixel (0, 0) has its lower left corner at the origin. A cell's geometry is the
    quadrilateral of its four projected corners. Rasters matching the SQL predicate ``is_count``
    split each cell's value in proportion to overlap, which preserves their total; the others use
    the area-weighted mean.
    Returns ``raster_id``, ``band``, ``gx``, ``gy``, ``covered_m2`` and the unrounded ``value``.

    Cells are grouped in blocks, so most aggregation is map-side, before the one shuffle by pixel.
    """
    headers = compute(rasters, affine="struct(a, b, c, d, e, f)", is_count=is_count)
    quads = _with_corners(
        explode_block_pixels(pack_nonempty_blocks(cells, headers)), dst_crs, resolution
    )
    signed_area = "((p2.x - p0.x) * (p3.y - p1.y) - (p3.x - p1.x) * (p2.y - p0.y)) / 2"
    overlaps = compute(quads, area=signed_area).where("area != 0")
    for axis in "xy":
        coords = ", ".join(f"{corner}.{axis}" for corner in _CORNERS)
        first, last = (
            f"int(floor({func}({coords})))" for func in ("least", "greatest")
        )
        overlaps = overlaps.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS g{axis}"
        )

    contributions = assign(
        explode_bands(_with_intersection_area(overlaps)),
        value=pixel_value_sql(pixel_index_sql("band")),
    )
    sums = aggregate(
        contributions.where("shared > 0 AND value IS NOT NULL"),
        ["raster_id", "band", "gx", "gy", "is_count"],
        covered="sum(shared)",
        total="sum(value * if(is_count, shared / abs(area), shared))",
    )
    target_pixels = sums.selectExpr(
        *("raster_id", "band", "gx", "gy"),
        f"covered * {double(resolution**2)} AS covered_m2",
        "if(is_count, total, total / covered) AS value",
    )
    return target_pixels.where(f"covered_m2 > {double(MIN_COVERAGE)}")


def _with_corners(pixels: DataFrame, dst_crs: str, resolution: float) -> DataFrame:
    """Add each cell's projected corners, measured in target pixels from the origin."""
    grid_coords = struct(**{axis: f"{axis} / {double(resolution)}" for axis in "xy"})
    for corner, (dx, dy) in _CORNERS.items():
        x, y = to_ground(f"px + {dx}", f"py + {dy}", "affine")
        projected = transform_columns(
            assign(pixels, x=x, y=y), ("x", "y"), "epsg", parse_epsg(dst_crs)
        )
        pixels = compute(projected, **{corner: grid_coords})
    return pixels


def _with_intersection_area(overlaps: DataFrame) -> DataFrame:
    """Add ``shared``: the fraction of target pixel (``gx``, ``gy``) that the cell covers.

    No polygon clipping is needed. Each edge adds the area of the pixel below it, signed by the
    edge's direction, so the area outside the quadrilateral cancels out.
    """

    def clamp_sql(value: str) -> str:
        return f"least(greatest({value}, 0D), 1D)"

    corners = list(_CORNERS)
    overlaps = assign(overlaps, shared="0D")
    for p, q in zip(corners, corners[1:] + corners[:1]):
        x_start, x_end = clamp_sql(f"{p}.x - gx"), clamp_sql(f"{q}.x - gx")
        heights = ", ".join(
            f"{p}.y - gy + ({q}.y - {p}.y) * try_divide({x} - ({p}.x - gx), {q}.x - {p}.x)"
            for x in (x_start, x_end)
        )
        with_edge = compute(
            overlaps,
            run=f"{x_start} - {x_end}",
            low=f"least({heights})",
            high=f"greatest({heights})",
        )
        low, high = clamp_sql("low"), clamp_sql("high")
        height_integral = f"({high} - {low}) * ({high} + {low}) / 2 + (greatest(high, 1) - greatest(low, 1))"
        mean_height = f"if(high > low, ({height_integral}) / (high - low), {low})"
        overlaps = compute(
            with_edge, shared=f"shared + sign(area) * run * {mean_height}"
        )
    return overlaps
