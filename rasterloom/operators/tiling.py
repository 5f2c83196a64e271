"""Split rasters stored as cells into tiles, and downsample them into overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import to_ground
from rasterloom.functions.sql import aggregate, assign
from rasterloom.operators.blocks import (
    BLOCK_KEY,
    BLOCK_SIZE,
    build_block_windows,
    select_valid_cells,
)

TILE_KEY = ["raster_id", "tile_row", "tile_col"]

# Up to this level, an overview pixel lies within one block.
_LEVELS_PER_BLOCK = BLOCK_SIZE.bit_length() - 1
_BLOCK_SHARD_KEY = [*BLOCK_KEY, "lane"]


def build_tile_index(rasters: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per tile of each raster, with its size and, if georeferenced, its origin.

    Tiles do not overlap, and edge tiles are clipped instead of padded.
    """
    x, y = to_ground("x0", "y0")
    return build_block_windows(rasters, tile_size).selectExpr(
        "raster_id",
        f"int(y0 div {tile_size}) AS tile_row",
        f"int(x0 div {tile_size}) AS tile_col",
        "w AS width",
        "h AS height",
        f"if(placed, {x}, NULL) AS x_origin",
        f"if(placed, {y}, NULL) AS y_origin",
    )


def assign_cells_to_tiles(
    cells: DataFrame, rasters: DataFrame, tile_size: int
) -> DataFrame:
    """Return each valid cell with its tile key, and ``px`` and ``py`` relative to the tile."""
    return select_valid_cells(cells, rasters).selectExpr(
        "raster_id",
        f"int(py div {tile_size}) AS tile_row",
        f"int(px div {tile_size}) AS tile_col",
        "band",
        f"px % {tile_size} AS px",
        f"py % {tile_size} AS py",
        "value",
    )


def build_overviews(
    cells: DataFrame, rasters: DataFrame, is_categorical: str
) -> DataFrame:
    """Build an overview pyramid for each raster, halving the resolution down to a single pixel.

    Rasters matching the SQL predicate ``is_categorical`` use the mode, with ties going to the
    lowest value; others use the mean. Counts and sums are rolled up instead of final values, so
    every level is exact with respect to the source cells and not just the previous level.
    """
    n_levels = (
        "if(greatest(width, height) > 1, length(bin(greatest(width, height) - 1)), 0)"
    )
    rasters = assign(rasters, levels=n_levels, by_mode=is_categorical).where(
        "levels > 0"
    )
    valid_cells = assign(
        select_valid_cells(cells, rasters), category="if(by_mode, value, NULL)"
    )
    within_blocks = _build_overview_levels(
        valid_cells, 1, f"least(levels, {_LEVELS_PER_BLOCK})", _BLOCK_SHARD_KEY
    )
    across_blocks = _build_overview_levels(
        valid_cells, _LEVELS_PER_BLOCK + 1, "levels", ["raster_id"]
    )
    return within_blocks.union(across_blocks)


def _build_overview_levels(
    valid_cells: DataFrame, min_level: int, max_level: str, group_cols: list[str]
) -> DataFrame:
    """Build levels ``min_level`` to ``max_level``. Grouping by block requires no shuffle."""
    # Pre-aggregate to the first level within each block, before exploding rows across levels.
    pre_aggregated = aggregate(
        assign(valid_cells, px=f"px >> {min_level}", py=f"py >> {min_level}"),
        [*_BLOCK_SHARD_KEY, "levels", "band", "px", "py", "category"],
        n="count(*)",
        total="sum(value)",
    )
    levels = f"explode(if({max_level} >= {min_level}, sequence({min_level}, {max_level}), NULL)) AS level"
    exploded_df = assign(
        pre_aggregated.selectExpr("*", levels),
        px=f"px >> (level - {min_level})",
        py=f"py >> (level - {min_level})",
    )
    pixel_key = [*group_cols, "level", "band", "px", "py"]
    category_totals = aggregate(
        exploded_df, [*pixel_key, "category"], n="sum(n)", total="sum(total)"
    )
    overviews = aggregate(
        category_totals,
        pixel_key,
        n_cells="sum(n)",
        value="coalesce(min(struct(-n, category)).category, sum(total) / sum(n))",
    )
    return overviews.drop("x0", "y0", "lane")
