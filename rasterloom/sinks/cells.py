"""Export raster cell tables to GeoTIFFs, as whole rasters or as tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.nodata import storable_dtype
from rasterloom.functions.sql import assign, struct
from rasterloom.operators.blocks import (
    block_to_array,
    build_block_windows,
    pack_nonempty_blocks,
    pack_blocks,
)
from rasterloom.plans.grids import SOURCE_GRID_SQL, sub_grid_sql
from rasterloom.sinks.files import WriteResult
from rasterloom.sinks.geotiff import (
    DEFAULT_COLOUR,
    TILE_SIZE,
    output_profile_sql,
    write_geotiffs,
)
from rasterloom.storage import DEFAULT_STORAGE, Storage
from rasterloom.tasks import Record


def export_rasters(
    cells: DataFrame,
    rasters: DataFrame,
    destination: str,
    storage: Storage = DEFAULT_STORAGE,
    path_expr: str = "concat(raster_id, '.tif')",
    **profile_overrides: str,
) -> WriteResult:
    """Write each raster to the path given by the SQL ``path_expr``, even if it has no cells.

    Pixels without a valid cell are set to the nodata value, or 0 if there is none. Empty blocks
    are skipped, except the first, which ensures that the file is created.
    ``profile_overrides`` takes SQL expressions for profile fields such as ``metadata``.
    """
    windows = build_block_windows(rasters.where("band_count > 0"), TILE_SIZE)
    blocks = pack_blocks(cells, windows, size=TILE_SIZE, keep_empty=True)
    parts = assign(
        blocks.where("pixels IS NOT NULL OR (x0 = 0 AND y0 = 0)"),
        output=path_expr,
        label="struct(raster_id)",
        grid=SOURCE_GRID_SQL,
        window=struct(x="x0", y="y0", width="w", height="h"),
    )
    return _write_blocks(parts, destination, storage, **profile_overrides)


def export_tiles(
    cells: DataFrame,
    rasters: DataFrame,
    destination: str,
    tile_size: int,
    storage: Storage = DEFAULT_STORAGE,
) -> WriteResult:
    """Write each non-empty tile to ``<raster_id>/<tile_row>_<tile_col>.tif``.

    All tiles of a raster share one grid, so they align without gaps or overlaps.
    """
    blocks = pack_nonempty_blocks(cells, rasters, size=tile_size)
    parts = assign(
        blocks.where("array_max(pixels) IS NOT NULL"),
        tile_row=f"int(y0 div {tile_size})",
        tile_col=f"int(x0 div {tile_size})",
        output="concat(raster_id, '/', tile_row, '_', tile_col, '.tif')",
        label=struct(raster_id="raster_id", tile_row="tile_row", tile_col="tile_col"),
        grid=sub_grid_sql("x0", "y0", "w", "h"),
        window=struct(x=0, y=0, width="w", height="h"),
    )
    return _write_blocks(parts, destination, storage)


def _write_blocks(
    parts: DataFrame, destination: str, storage: Storage, **profile_overrides: str
) -> WriteResult:
    profile_defaults = {
        "dtype": storable_dtype("dtype"),
        "colour": DEFAULT_COLOUR,
        "metadata": "string(NULL)",
    }
    profile_expr = output_profile_sql("grid", **profile_defaults | profile_overrides)
    selected_df = parts.selectExpr(
        "output",
        "label",
        "window",
        f"{profile_expr} AS profile",
        "w",
        "h",
        "halo",
        "band_count",
        "pixels",
    )
    return write_geotiffs(selected_df, _render_blocks, destination, storage)


def _render_blocks(parts: Iterator[Record]) -> Iterator[tuple[Record, np.ndarray]]:
    for part in parts:
        pixels = part["profile"].blank(part["h"], part["w"])
        if part["pixels"] is not None:
            values = block_to_array(part)
            valid_mask = ~np.isnan(values)
            pixels[valid_mask] = part["profile"].nearest_storable(values[valid_mask])
        yield part, pixels
