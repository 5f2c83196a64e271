"""Connected-component labelling of pixel regions that may span many blocks.

Each block is labelled independently and emits its local components (*pieces*) with their size,
extent and *seams*, the pixel edges they touch on the block's border. Pieces that share a seam
belong to the same region. The distributed connected-components step runs only on this small
graph, never on the pixels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate, assign
from rasterloom.operators.blocks import block_to_array, build_block_windows, pack_blocks
from rasterloom.operators.components import (
    MAX_EDGES_IN_MEMORY,
    connected_components,
    label_local_components,
)
from rasterloom.runtime import checkpoint, repartition_by_keys
from rasterloom.tasks import Record, map_records

_BLOCK_SIZE = 256
_PIECE_SCHEMA = (
    "scope bigint, kind double, first_x int, first_y int, x_min int, x_max int, y_max int, "
    "size bigint, seams array<bigint>, sources array<bigint>"
)


def find_valid_regions(
    cells: DataFrame,
    rasters: DataFrame,
    block_size: int = _BLOCK_SIZE,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Find each raster's 4-connected regions of valid band-1 cells, with their size and extent.

    A region is identified by its first cell in row-major order.
    """
    windows = build_block_windows(
        assign(rasters.where("band_count > 0"), band_count=1), block_size
    )
    blocks = pack_blocks(cells.where("band = 1"), windows, size=block_size)

    def label_blocks(blocks: Iterator[Record]) -> Iterator[Record]:
        for block in blocks:
            yield from _pieces(block["raster_id"], block_to_array(block)[0] * 0, block)

    input_blocks = blocks.select(
        "raster_id", "x0", "y0", "w", "h", "halo", "band_count", "pixels"
    )
    regions = aggregate(
        _merge_pieces(
            map_records(input_blocks, label_blocks, _PIECE_SCHEMA), edges_in_memory
        ),
        ["region", "scope"],
        first="min(struct(first_y, first_x))",
        n_cells="sum(size)",
        px_min="min(x_min)",
        px_max="max(x_max)",
        py_max="max(y_max)",
    )
    return regions.selectExpr(
        "scope AS raster_id",
        "first.first_x AS first_px",
        "first.first_y AS first_py",
        "* EXCEPT (region, scope, first)",
    )


def find_patches(
    mosaic: DataFrame,
    block_size: int = _BLOCK_SIZE,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Find connected patches of equal ``value`` and count the source rasters of each.

    The input must be a single band of a single mosaic. A patch is identified by its pixel with
    the smallest ``gy``, then the smallest ``gx``.
    """
    with_block_keys = assign(
        mosaic, x0=f"gx - pmod(gx, {block_size})", y0=f"gy - pmod(gy, {block_size})"
    )
    blocks = aggregate(
        repartition_by_keys(with_block_keys, "x0", "y0"),
        ["x0", "y0"],
        held="collect_list(struct(gx, gy, value, raster_id))",
    ).select("x0", "y0", "held.gx", "held.gy", "held.value", "held.raster_id")

    def label_blocks(blocks: Iterator[Record]) -> Iterator[Record]:
        for block in blocks:
            rows = block["gy"] - block["y0"]
            columns = block["gx"] - block["x0"]
            values = np.full((rows.max() + 1, columns.max() + 1), np.nan)
            raster_ids = np.zeros(values.shape, np.int64)
            values[rows, columns], raster_ids[rows, columns] = (
                block["value"],
                block["raster_id"],
            )
            yield from _pieces(0, values, block, raster_ids)

    pieces = _merge_pieces(
        map_records(blocks, label_blocks, _PIECE_SCHEMA), edges_in_memory
    )
    patches = aggregate(
        pieces.selectExpr("*", "posexplode(sources) AS (nth, source)"),
        ["region", "kind"],
        first="min(struct(first_y, first_x))",
        n_pixels="sum(if(nth = 0, size, 0))",
        n_rasters="int(count(DISTINCT source))",
    )
    return patches.selectExpr(
        "first.first_x AS first_gx",
        "first.first_y AS first_gy",
        "kind AS land_class",
        "n_pixels",
        "n_rasters",
    )


def _merge_pieces(pieces: DataFrame, edges_in_memory: int) -> DataFrame:
    """Add ``region``, a component ID shared by all pieces that are connected through seams."""
    pieces = checkpoint(assign(pieces, node="monotonically_increasing_id()"))
    seams = pieces.selectExpr("scope", "kind", "explode(seams) AS seam", "node")
    edges = aggregate(
        seams, ["scope", "kind", "seam"], src="min(node)", dst="max(node)"
    )
    labels = connected_components(edges, edges_in_memory)
    joined = pieces.join(labels.hint("merge"), "node", "left")
    return assign(joined, region="coalesce(component, node)")


def _pieces(
    scope: int, values: np.ndarray, block: Record, raster_ids: np.ndarray | None = None
) -> Iterator[Record]:
    """Yield a record for each connected component of equal values in a block, ignoring NaN."""
    height, width = values.shape
    is_run_start = np.ones(values.shape, bool)
    is_run_start[:, 1:] = values[:, 1:] != values[:, :-1]
    run_ids = is_run_start.cumsum().reshape(values.shape) - 1
    matches_above = values[1:] == values[:-1]
    labels = label_local_components(
        run_ids[-1, -1] + 1, run_ids[1:][matches_above], run_ids[:-1][matches_above]
    )[run_ids]

    rows, columns = np.nonzero(~np.isnan(values))
    order = np.argsort(labels[rows, columns], kind="stable")
    rows, columns = rows[order], columns[order]
    x, y = columns + block["x0"], rows + block["y0"]

    # A seam ID encodes the position of the pixel below it (odd IDs) or to its right (even IDs).
    left_seam = ((y << 32) + x) * 2
    seams = np.stack(
        [left_seam, left_seam + 2, left_seam + 1, left_seam + 1 + (2 << 32)], axis=1
    )
    on_border = np.stack(
        [columns == 0, columns == width - 1, rows == 0, rows == height - 1], axis=1
    )

    boundaries = np.flatnonzero(np.diff(labels[rows, columns], prepend=-1, append=-1))
    for start, stop in zip(boundaries[:-1], boundaries[1:]):
        piece_slice = slice(start, stop)
        yield {
            "scope": scope,
            "kind": values[rows[start], columns[start]],
            "first_x": x[start],
            "first_y": y[start],
            "x_min": x[piece_slice].min(),
            "x_max": x[piece_slice].max(),
            "y_max": y[stop - 1],
            "size": stop - start,
            "seams": seams[piece_slice][on_border[piece_slice]],
            "sources": (
                None
                if raster_ids is None
                else np.unique(raster_ids[rows[piece_slice], columns[piece_slice]])
            ),
        }
