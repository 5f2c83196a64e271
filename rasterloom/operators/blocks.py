"""Pack a table of cells into blocks, so that neighbouring cells can be read by array index.

A *cells* table has ``raster_id``, ``band`` (1-based), ``px``, ``py`` and ``value``. A cell is
valid if its raster has a header, it lies inside the grid, and its value is finite and not nodata.
Duplicate rows count once.

Individual cells are never shuffled. Each task first pivots them into short runs along a row,
which also deduplicates them. Blocks are hashed into *shards* (the ``lane`` column), and the shard
is part of the join key between runs and headers, so the join needs no broadcast and a very large
raster is distributed across the whole cluster.

A *window* row has its raster's columns plus the block's origin and size: ``x0``, ``y0``, ``w`` and
``h``. A *block* row adds ``pixels``: all bands of that window and of ``halo`` cells around it,
in row-major order, with null for missing cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate, assign, compute, all_finite, struct
from rasterloom.operators.skew import MAX_BROADCAST_KEYS, prefilter_by_keys, lookup_join
from rasterloom.runtime import checkpoint, repartition_by_keys, get_parallelism
from rasterloom.tasks import Record

BLOCK_SIZE = 64
BLOCK_KEY = ["raster_id", "x0", "y0"]

_SHARD_KEY = ["raster_id", "lane"]
_RUN_LENGTH = 32
_SHARDS_PER_TASK = 8


def build_block_windows(rasters: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Return one window per block of each raster's grid. Edge blocks are smaller."""
    block_rows = rasters.where("width > 0 AND height > 0").selectExpr(
        "*", f"explode(sequence(0, height - 1, {size})) AS y0"
    )
    origins = repartition_by_keys(block_rows, "raster_id", "y0").selectExpr(
        "*", f"explode(sequence(0, width - 1, {size})) AS x0"
    )
    return repartition_by_keys(origins, *BLOCK_KEY).selectExpr(
        "*", f"least({size}, width - x0) AS w", f"least({size}, height - y0) AS h"
    )


def prefilter_cells(
    cells: DataFrame, rasters: DataFrame, most_ids: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter cells to the given rasters at scan time, which helps when ``rasters`` is small.

    The raster ids are broadcast only if there are at most ``most_ids``. Otherwise no filter is
    applied, and unmatched cells are dropped later by the header join.
    """
    return prefilter_by_keys(cells, rasters, "raster_id", most_ids)


def select_valid_cells(cells: DataFrame, rasters: DataFrame) -> DataFrame:
    """Return deduplicated valid cells with raster columns and block ``x0``, ``y0`` and ``lane``.

    Grouping the result by keys that include ``raster_id`` and ``lane`` needs no further shuffle.
    """
    headers, shard_sql = _replicate_to_shards(rasters, BLOCK_SIZE)
    runs = _pack_runs(cells).selectExpr(
        "*", f"start - start % {BLOCK_SIZE} AS x0", f"py - py % {BLOCK_SIZE} AS y0"
    )
    return (
        assign(runs, lane=shard_sql)
        .join(
            repartition_by_keys(headers, *_SHARD_KEY).hint("shuffle_hash"), _SHARD_KEY
        )
        .where("band <= band_count AND py < height")
        .selectExpr("* EXCEPT (run)", "posexplode(run) AS (step, value)")
        .selectExpr("* EXCEPT (start, step)", "start + step AS px")
        .where("px < width AND value IS NOT NULL AND NOT value <=> nodata")
    )


def pack_blocks(
    cells: DataFrame,
    windows: DataFrame,
    halo: int = 0,
    size: int = BLOCK_SIZE,
    keep_empty: bool = False,
) -> DataFrame:
    """Pack cells into a ``pixels`` array for each of ``windows``, whose block size is ``size``.

    Windows with no cells inside them or their halo are dropped, or get null ``pixels`` if
    ``keep_empty`` is set.
    """
    block_runs = _collect_runs(_assign_runs_to_blocks(cells, halo, size), BLOCK_KEY)
    joined = block_runs.join(
        windows.hint("shuffle_hash"), BLOCK_KEY, "right" if keep_empty else "inner"
    )
    return _assemble_block_pixels(assign(joined, halo=halo))


def pack_nonempty_blocks(
    cells: DataFrame, rasters: DataFrame, halo: int = 0, size: int = BLOCK_SIZE
) -> DataFrame:
    """Pack only blocks with a cell in their window or halo. Cost is independent of grid size."""
    headers, shard_sql = _replicate_to_shards(rasters, size)
    block_runs = _collect_runs(
        assign(_assign_runs_to_blocks(cells, halo, size), lane=shard_sql), _SHARD_KEY
    )
    joined = block_runs.join(headers.hint("shuffle_hash"), _SHARD_KEY)
    in_bounds = joined.where("x0 < width AND y0 < height")
    size_exprs = {"w": f"least({size}, width - x0)", "h": f"least({size}, height - y0)"}
    return _assemble_block_pixels(
        assign(in_bounds.drop("lane"), **size_exprs, halo=halo)
    )


def attach_pixels(
    requests: DataFrame, requester_key: str, cells: DataFrame, halo: int = 0
) -> DataFrame:
    """Like :func:`pack_blocks`, but for windows that repeat once per ``requester_key`` value.

    Each requested block is packed once, and the requests for a hot block are spread across tasks.
    """
    requests = checkpoint(requests)
    windows = requests.select(
        *BLOCK_KEY, "w", "h", "width", "height", "band_count", "nodata"
    )
    blocks = pack_blocks(cells, windows.distinct(), halo).select(
        *BLOCK_KEY, "halo", "pixels"
    )
    return lookup_join(requests, blocks, BLOCK_KEY, requester_key)


def explode_block_pixels(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per pixel (``px``, ``py``), excluding its halo."""
    rows = blocks.selectExpr("*", "explode(sequence(y0, y0 + h - 1)) AS py")
    return rows.selectExpr("*", "explode(sequence(x0, x0 + w - 1)) AS px")


def explode_bands(df: DataFrame) -> DataFrame:
    """Repeat each row for every ``band`` from 1 to its ``band_count``."""
    return df.selectExpr(
        "*", "explode(if(band_count > 0, sequence(1, band_count), NULL)) AS band"
    )


def pixel_index_sql(band: object, px: str = "px", py: str = "py") -> str:
    """Return SQL for the index of a cell in its block's ``pixels`` array."""
    row = f"({band} - 1) * (h + 2 * halo) + ({py} - y0 + halo)"
    return f"int(({row}) * (w + 2 * halo) + ({px} - x0 + halo))"


def pixel_value_sql(base_index: str, right: int = 0, down: int = 0) -> str:
    """Return SQL for the value at ``base_index`` plus an optional offset, or null if missing."""
    row_offset = f" + {down} * (w + 2 * halo)" if down else ""
    return f"get(pixels, {base_index}{row_offset} + {right})"


def block_to_array(block: Record) -> np.ndarray:
    """Convert a block to a (band, row, column) array with NaN for missing cells. Runs in a task."""
    shape = (
        block["band_count"],
        block["h"] + 2 * block["halo"],
        block["w"] + 2 * block["halo"],
    )
    values = np.full(shape, np.nan)
    values.reshape(-1)[: len(block["pixels"])] = block["pixels"]
    return values


def _replicate_to_shards(rasters: DataFrame, size: int) -> tuple[DataFrame, str]:
    """Replicate each header to every shard (``lane``) that its blocks can hash to.

    A small raster gets one copy, and the largest get a few per task. Returns the replicated
    headers and the SQL expression for a block's shard.
    """
    num_shards = _SHARDS_PER_TASK * get_parallelism(rasters.sparkSession)
    shard_sql = f"pmod(hash(int(x0), int(y0)), {num_shards})"
    x_origins, y_origins = (
        f"sequence(0, {dim} - 1, {size})" for dim in ("width", "height")
    )
    used_shards = f"array_distinct(flatten(transform({y_origins}, y0 -> transform({x_origins}, x0 -> {shard_sql}))))"
    is_large = f"ceil(width / {size}) * ceil(height / {size}) > {num_shards}"
    headers = rasters.where("width > 0 AND height > 0").selectExpr(
        "*",
        f"explode(if({is_large}, sequence(0, {num_shards - 1}), {used_shards})) AS lane",
    )
    return headers, shard_sql


def _pack_runs(cells: DataFrame) -> DataFrame:
    """Pivot cells into arrays that begin at pixel column ``start``, with null for missing cells."""
    pivot = ", ".join(
        f"max(value) FILTER (WHERE step = {step})" for step in range(_RUN_LENGTH)
    )
    filtered = cells.where(
        f"band >= 1 AND px >= 0 AND py >= 0 AND {all_finite('value')}"
    ).selectExpr(
        "*", f"px % {_RUN_LENGTH} AS step", f"px - px % {_RUN_LENGTH} AS start"
    )
    return aggregate(
        filtered, ["raster_id", "band", "py", "start"], run=f"array({pivot})"
    )


def _assign_runs_to_blocks(cells: DataFrame, halo: int, size: int) -> DataFrame:
    """Emit a cropped copy of each run for every block whose window or halo it intersects."""

    def block_origins_sql(first: str, last: str) -> str:
        low = f"greatest({first} - {halo}, 0)"
        return f"explode(sequence({low} - {low} % {size}, try_add({last}, {halo}), {size}))"

    start = f"greatest(start, x0 - {halo})"
    length = f"x0 - {start} + {size + halo}"
    cropped_run = struct(
        band="band",
        py="py",
        start=start,
        run=f"slice(run, {start} - start + 1, {length})",
    )
    return (
        _pack_runs(cells)
        .selectExpr(
            "*", f"{block_origins_sql('start', f'start + {_RUN_LENGTH - 1}')} AS x0"
        )
        .selectExpr("*", f"{block_origins_sql('py', 'py')} AS y0")
        .selectExpr(*BLOCK_KEY, f"{cropped_run} AS run")
    )


def _collect_runs(runs: DataFrame, partition_keys: list[str]) -> DataFrame:
    group_keys = list(dict.fromkeys([*partition_keys, *BLOCK_KEY]))
    return aggregate(
        repartition_by_keys(runs, *partition_keys),
        group_keys,
        runs="sort_array(collect_list(run))",
    )


def _assemble_block_pixels(blocks: DataFrame) -> DataFrame:
    """Mask nodata in each block's sorted runs and concatenate them, padding gaps with nulls."""
    in_bounds_runs = (
        "filter(runs, r -> r.band <= band_count AND r.py < height AND r.start < width)"
    )
    masked_run = "if(array_contains(r.run, nodata), transform(r.run, v -> nullif(v, nodata)), r.run)"
    indexed_run = struct(
        slot=pixel_index_sql("r.band", "r.start", "r.py"),
        run=f"slice({masked_run}, 1, width - r.start)",
    )
    gap = "r.slot - if(k = 0, 0, runs[k - 1].slot + size(runs[k - 1].run))"
    pixels_sql = f"flatten(transform(runs, (r, k) -> concat(array_repeat(double(NULL), {gap}), r.run)))"
    blocks = assign(blocks, runs=f"transform({in_bounds_runs}, r -> {indexed_run})")
    return compute(blocks, pixels=pixels_sql).drop("runs")
