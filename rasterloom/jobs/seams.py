"""Measure overlaps and gaps between neighbouring tiles after each is warped to its own grid."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.coordinates import to_pixel
from rasterloom.functions.paths import parent_folder
from rasterloom.functions.sql import aggregate, assign, double, quote, struct
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.model import Grid, Window
from rasterloom.operators.resampling import resample_window
from rasterloom.operators.skew import skew_join
from rasterloom.plans.grids import with_file_grid
from rasterloom.runtime import checkpoint, repartition_by_keys
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files, make_source_opener
from rasterloom.storage import DEFAULT_STORAGE, Storage
from rasterloom.tasks import Record, map_records
from rasterloom.tiff.reader import GeoTiff

CORNER_TOLERANCE = 0.001

_LATTICE_KEY = ["folder", "crs", "a", "b", "d", "e"]
_PAIR_KEY = ["first_path", "second_path", "side"]
_SEAM_AREAS_SCHEMA = "first_path string, second_path string, side string, overlap_m2 double, gap_m2 double"
_WINDOW_SIZE = 512


def measure_seams(
    spark: SparkSession,
    source: str,
    dst_crs: str,
    storage: Storage = DEFAULT_STORAGE,
    registry: Registry = STANDARD,
) -> DataFrame:
    """Return one row per tile and its ``right`` or ``below`` neighbour in a folder or glob.

    Neighbours share a folder, CRS and pixel shape, and meet at a corner; file names are ignored.
    Each tile is evaluated at the pixel centres of its default grid in ``dst_crs``. ``overlap_m2``
    is the area where both grids sample valid band-1 data from their own tile. ``gap_m2`` is the
    area where both grids, extended beyond their bounds, sample it from the other tile.
    """
    catalog = inspect_files(scan_files(spark, source, storage), storage, registry)
    plans = with_file_grid(catalog, quote(registry.require(dst_crs)), registry=registry)
    windows = _seam_windows(find_neighbours(plans.where("target IS NOT NULL")))

    def measure_windows(rows: Iterator[Record]) -> Iterator[Record]:
        openers = {
            "first": make_source_opener(storage),
            "second": make_source_opener(storage),
        }
        for row in rows:
            tiles = [opener(row[f"{name}_source"]) for name, opener in openers.items()]
            grids = [Grid(**row[f"{name}_grid"]) for name in openers]
            overlap, gap = _overlap_and_gap_areas(
                tiles, grids, Window(**row["window"]), registry
            )
            yield {
                **{key: row[key] for key in _PAIR_KEY},
                "overlap_m2": overlap,
                "gap_m2": gap,
            }

    partitioned = repartition_by_keys(
        windows, *_PAIR_KEY, "window"
    ).sortWithinPartitions(*_PAIR_KEY, "window.y")
    areas = map_records(partitioned, measure_windows, _SEAM_AREAS_SCHEMA)
    return aggregate(
        areas, _PAIR_KEY, overlap_m2="sum(overlap_m2)", gap_m2="sum(gap_m2)"
    )


def find_neighbours(plans: DataFrame) -> DataFrame:
    """Pair adjacent tiles with an equi-join on corner pixel coordinates in their shared lattice."""
    u, v = to_pixel("0D", "0D")
    with_origins = assign(
        plans, folder=parent_folder("path"), u=f"0.5D - {u}", v=f"0.5D - {v}"
    )
    tiles = checkpoint(
        with_origins.select(
            *_LATTICE_KEY, *"path source target width height c f u v".split()
        )
    )

    def prefix_columns(prefix: str) -> list[str]:
        return [
            f"path AS {prefix}_path",
            f"source AS {prefix}_source",
            f"target AS {prefix}_grid",
        ]

    second_tiles = tiles.selectExpr(
        *_LATTICE_KEY,
        *prefix_columns("second"),
        "c AS x",
        "f AS y",
        "floor(u) AS at_u",
        "floor(v) AS at_v",
    )
    sides = "stack(2, 'right', width, 0, 'below', 0, height) AS (side, step_u, step_v)"
    first_tiles = tiles.selectExpr(
        *_LATTICE_KEY, *prefix_columns("first"), "c", "f", "u", "v", sides
    )
    for axis in "uv":
        low, high = (
            f"floor({axis} + step_{axis} {sign} {2 * CORNER_TOLERANCE}D)"
            for sign in "-+"
        )
        first_tiles = first_tiles.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS at_{axis}"
        )
    candidates = skew_join(
        first_tiles,
        second_tiles,
        [*_LATTICE_KEY, "at_u", "at_v"],
        "first_path",
        "second_path",
    )
    offset_u, offset_v = to_pixel("x", "y")
    corner_error = f"greatest(abs({offset_u} - step_u), abs({offset_v} - step_v))"
    return candidates.where(f"{corner_error} <= {double(CORNER_TOLERANCE)}").select(
        *_PAIR_KEY, "first_source", "first_grid", "second_source", "second_grid"
    )


def _seam_windows(pairs: DataFrame) -> DataFrame:
    """Split the region of the first grid that borders the second into windows of bounded size.

    The margin covers a few pixels of either grid, plus edges that curve outside a footprint.
    """
    ratio = "second_grid.a / first_grid.a"
    margin = f"(2 + 2 * {ratio} + greatest(first_grid.width, first_grid.height) / 200)"
    windows = pairs
    for axis, origin, step, dimension in (
        ("x", "c", "a", "width"),
        ("y", "f", "e", "height"),
    ):
        start = f"(second_grid.{origin} - first_grid.{origin}) / first_grid.{step}"
        end = f"least({start} + second_grid.{dimension} * {ratio}, first_grid.{dimension})"
        bounds = {
            f"{axis}_low": f"floor(greatest({start}, 0) - {margin})",
            f"{axis}_high": f"greatest(floor({end} + {margin}), {axis}_low)",
        }
        window_starts = (
            f"explode(sequence({axis}_low, {axis}_high, {_WINDOW_SIZE})) AS {axis}"
        )
        windows = assign(windows, **bounds).selectExpr("*", window_starts)
    width, height = (
        f"least({_WINDOW_SIZE}, {axis}_high - {axis} + 1)" for axis in "xy"
    )
    window = struct(x="x", y="y", width=width, height=height)
    return windows.selectExpr(*pairs.columns, f"{window} AS window")


def _overlap_and_gap_areas(
    tiles: list[GeoTiff], grids: list[Grid], window: Window, registry: Registry
) -> list[float]:
    """Return the overlap and gap areas of two tiles within a window of the first grid.

    Both grids are north-up, so the intersection of two pixels is an axis-aligned rectangle.
    """
    corners = np.array(
        [[window.x, window.x + window.width], [window.y, window.y + window.height]]
    )
    u, v = grids[1].to_pixel(*grids[0].to_ground(*corners))
    x, y = math.floor(u[0]), math.floor(v[0])
    windows = window, Window(x, y, math.floor(u[1]) - x + 1, math.floor(v[1]) - y + 1)
    x_overlaps = _overlap_lengths(
        np.linspace(*u, window.width + 1) - x, windows[1].width
    )
    y_overlaps = _overlap_lengths(
        np.linspace(*v, window.height + 1) - y, windows[1].height
    )

    def valid_mask(tile: GeoTiff, grid: Grid, region: Window) -> np.ndarray:
        values = np.full((1, region.height, region.width), np.nan)
        resample_window(
            tile, tile.profile._replace(grid=grid), region, "nearest", values, registry
        )
        return ~np.isnan(values[0])

    masks = (
        map(valid_mask, tile_pair, grids, windows) for tile_pair in (tiles, tiles[::-1])
    )
    return [
        (y_overlaps.T @ first @ x_overlaps)[second].sum() * grids[1].a ** 2
        for first, second in masks
    ]


def _overlap_lengths(edges: np.ndarray, count: int) -> np.ndarray:
    """Return the overlap of each interval in ``edges`` (rows) with each unit interval (columns)."""
    return np.diff(np.clip(edges[:, None] - np.arange(count), 0, 1), axis=0)
