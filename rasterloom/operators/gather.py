"""Resample by target tile: shuffle source blocks to the tiles that need them, then use NumPy.

Average and mode read a box of cells that may span any number of blocks. In SQL that means one
shuffled row per covered cell, four to nine for each pixel. Here only whole blocks are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.nodata import storable_dtype
from rasterloom.functions.sql import assign
from rasterloom.model import Grid, Layout, Profile, Window
from rasterloom.operators.blocks import BLOCK_SIZE, block_to_array
from rasterloom.operators.resampling import resample_window
from rasterloom.operators.skew import lookup_join
from rasterloom.plans.grids import SOURCE_GRID_SQL
from rasterloom.runtime import checkpoint, repartition_by_keys
from rasterloom.tasks import Record, map_records

_TILE_SIZE = 256
_TILE_KEY = ("plan", "tile_x", "tile_y")
_TARGET_BOUNDS_COLUMNS = ("px_min", "py_min", "px_max", "py_max")


def resample_by_tile(
    blocks: DataFrame,
    methods: Sequence[str],
    keep: Sequence[str],
    by_raster: DataFrame | None = None,
    whole_rasters: DataFrame | None = None,
) -> DataFrame:
    """Resample blocks to their target grid, producing one value column for each of ``methods``.

    ``blocks`` must have a ``target`` grid and target pixel bounds, and no halo. Returns the
    ``keep`` columns, ``band``, ``px`` and ``py`` of the pixels where any method produces a value.
    A target that is coarser than its source gets smaller tiles, so that every tile reads about
    the same number of source cells.

    ``by_raster`` has one row per ``raster_id``, and its other columns are added to the output. It
    is joined to the tile keys, which avoids another shuffle of ``blocks`` but reads them twice.

    ``whole_rasters`` holds additional blocks from single-block rasters, which must have all the
    passthrough columns. They need no other blocks, so they are resampled without a shuffle.
    """
    assigned_blocks = _assign_blocks_to_tiles(blocks, keep)
    tile_blocks = repartition_by_keys(assigned_blocks, *_TILE_KEY)
    if by_raster is not None:
        tile_blocks = _attach_raster_columns(
            tile_blocks, assigned_blocks.select("raster_id", *_TILE_KEY), by_raster
        )
    tile_blocks = tile_blocks.sortWithinPartitions(*_TILE_KEY)
    passthrough_schema = tile_blocks.schema["kept"].dataType
    if whole_rasters is not None:
        local_blocks = _assign_blocks_to_tiles(
            whole_rasters, passthrough_schema.names
        ).sortWithinPartitions(*_TILE_KEY)
        tile_blocks = tile_blocks.unionByName(local_blocks)

    def resample_partition(records: Iterator[Record]) -> Iterator[Record]:
        for _, group in groupby(records, itemgetter(*_TILE_KEY)):
            yield from _resample_tile(list(group), methods)

    schema = ", ".join(
        [
            f"kept {passthrough_schema.simpleString()}, band int",
            "px array<int>, py array<int>",
            *(f"{method} array<double>" for method in methods),
        ]
    )
    tiles = map_records(tile_blocks, resample_partition, schema)
    pixels = tiles.selectExpr(
        "kept.*", "band", f"inline(arrays_zip(px, py, {', '.join(methods)}))"
    )
    return assign(pixels, **{method: f"nanvl({method}, NULL)" for method in methods})


def _assign_blocks_to_tiles(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replicate each block to every target tile that it overlaps."""
    downsample_factor = "sqrt(1D * width * height / target.width / target.height)"
    tile_blocks = assign(
        blocks,
        side=f"int(ceil({_TILE_SIZE} / greatest(floor({downsample_factor}), 1)))",
    )
    for axis in "xy":
        tile_range = f"sequence(floor(p{axis}_min / side), floor(p{axis}_max / side))"
        tile_blocks = tile_blocks.selectExpr(
            "*", f"explode({tile_range}) AS tile_{axis}"
        )
    # The plan key is serialised as JSON, because structs containing NaN compare unequal in Python.
    return tile_blocks.selectExpr(
        f"struct({', '.join(keep)}) AS kept",
        f"to_json(struct(raster_id, target, {', '.join(keep)})) AS plan",
        f"{SOURCE_GRID_SQL} AS grid",
        f"{storable_dtype('dtype')} AS dtype",
        *"raster_id target band_count nodata tile_x tile_y side x0 y0 w h halo pixels".split(),
        *_TARGET_BOUNDS_COLUMNS,
    )


def _attach_raster_columns(
    tile_blocks: DataFrame, tile_keys: DataFrame, by_raster: DataFrame
) -> DataFrame:
    """Add the columns of ``by_raster`` to the ``kept`` struct by joining through ``tile_keys``."""
    enriched_tiles = lookup_join(
        checkpoint(tile_keys.distinct()), by_raster, ["raster_id"], "tile_x, tile_y"
    )
    extra_columns = by_raster.drop("raster_id").columns
    by_tile = repartition_by_keys(
        enriched_tiles.select(*_TILE_KEY, *extra_columns), *_TILE_KEY
    )
    joined = tile_blocks.join(by_tile.hint("merge"), list(_TILE_KEY))
    return assign(joined, kept=f"struct(kept.*, {', '.join(extra_columns)})").drop(
        *extra_columns
    )


def _resample_tile(blocks: list[Record], methods: Sequence[str]) -> Iterator[Record]:
    first_block = blocks[0]
    tile_size = blocks[0]["side"]
    left, top = (
        min(block[bound] for block in blocks) for bound in ("px_min", "py_min")
    )
    right, bottom = (
        max(block[bound] for block in blocks) for bound in ("px_max", "py_max")
    )
    tile = Window(
        first_block["tile_x"] * tile_size,
        first_block["tile_y"] * tile_size,
        tile_size,
        tile_size,
    )
    window = tile.overlap(Window(left, top, right - left + 1, bottom - top + 1))

    source = _BlockSource(blocks)
    target_profile = source.profile._replace(grid=Grid(**first_block["target"]))
    results = np.full(
        (len(methods), target_profile.band_count, window.height, window.width), np.nan
    )
    for method, out in zip(methods, results):
        resample_window(source, target_profile, window, method, out)
    for band, band_results in enumerate(results.swapaxes(0, 1), 1):
        rows, columns = np.nonzero(~np.isnan(band_results).all(axis=0))
        coords = {"px": np.int32(columns + window.x), "py": np.int32(rows + window.y)}
        values = dict(zip(methods, band_results[:, rows, columns]))
        yield {"kept": first_block["kept"], "band": band, **coords, **values}


class _BlockSource:
    """In-memory source that supports file-like windowed reads over some blocks of one raster."""

    def __init__(self, blocks: list[Record]):
        grid, *profile_fields = itemgetter("grid", "dtype", "band_count", "nodata")(
            blocks[0]
        )
        self.profile = Profile(
            Grid(**grid), *profile_fields, Layout(True, BLOCK_SIZE, BLOCK_SIZE)
        )
        self._blocks = {
            Window(*itemgetter("x0", "y0", "w", "h")(b)): block_to_array(b)
            for b in blocks
        }

    def read(self, window: Window) -> np.ndarray:
        pixels = np.full((self.profile.band_count, window.height, window.width), np.nan)
        for block_window, values in self._blocks.items():
            if overlap := block_window.overlap(window):
                pixels[overlap.within(window)] = values[overlap.within(block_window)]
        return pixels
