"""Focal (neighbourhood) operators. A halo around each block prevents seams at block boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.sql import assign, compute
from rasterloom.operators.blocks import (
    BLOCK_KEY,
    block_to_array,
    explode_block_pixels,
    pack_nonempty_blocks,
    pixel_index_sql,
    pixel_value_sql,
)
from rasterloom.tasks import Record, map_records

_FILLED_SCHEMA = (
    "raster_id bigint, band array<int>, px array<int>, py array<int>, "
    "fill_round array<int>, value array<double>"
)


def derive_slope(cells: DataFrame, rasters: DataFrame) -> DataFrame:
    """Compute the slope of band 1 in degrees for each valid cell with four valid neighbours.

    The rasters' coordinates and elevations must use the same unit.
    """
    pixels = assign(
        explode_block_pixels(pack_nonempty_blocks(cells, rasters, halo=1)),
        here=pixel_index_sql(1),
    )
    x_diff = f"({pixel_value_sql('here', right=1)} - {pixel_value_sql('here', right=-1)}) / hypot(a, d)"
    y_diff = f"({pixel_value_sql('here', down=1)} - {pixel_value_sql('here', down=-1)}) / hypot(b, e)"
    slopes = compute(
        pixels,
        elevation=pixel_value_sql("here"),
        slope_degrees=f"degrees(atan(hypot({x_diff}, {y_diff}) / 2))",
    )
    return slopes.where("elevation IS NOT NULL AND slope_degrees IS NOT NULL").select(
        "raster_id", "px", "py", "elevation", "slope_degrees"
    )


def fill_gaps(cells: DataFrame, rasters: DataFrame, distance: int = 5) -> DataFrame:
    """Iteratively fill missing pixels from their neighbours, and return only the filled pixels.

    In each round, a missing pixel takes the mean of those of its four neighbours that had a value
    before the round. Values propagate one pixel per round, so a halo of ``distance`` lets each
    block run all rounds locally and avoids a shuffle per round.
    """
    blocks = pack_nonempty_blocks(cells, rasters.where("band_count > 0"), halo=distance)
    fill_input = blocks.select(
        *BLOCK_KEY, "w", "h", "width", "height", "band_count", "halo", "pixels"
    )

    def fill_partition(records: Iterator[Record]) -> Iterator[Record]:
        return map(_fill_block, records)

    return map_records(fill_input, fill_partition, _FILLED_SCHEMA).selectExpr(
        "raster_id", "inline(arrays_zip(band, px, py, fill_round, value))"
    )


def _fill_block(block: Record) -> Record:
    values = block_to_array(block)
    halo = block["halo"]
    px = np.arange(-halo, block["w"] + halo) + block["x0"]
    py = np.arange(-halo, block["h"] + halo) + block["y0"]
    in_grid = (
        ((py >= 0) & (py < block["height"]))[:, None]
        & (px >= 0)
        & (px < block["width"])
    )

    has_value = ~np.isnan(values)
    values[~has_value] = 0
    fill_rounds = np.zeros(values.shape, np.int32)
    for fill_round in range(1, halo + 1):
        neighbour_counts = _sum_neighbours(has_value.astype(np.int8))
        fillable = in_grid & ~has_value & (neighbour_counts > 0)
        if not fillable.any():
            break
        values[fillable] = (
            _sum_neighbours(values)[fillable] / neighbour_counts[fillable]
        )
        fill_rounds[fillable] = fill_round
        has_value |= fillable

    interior = np.s_[:, halo : halo + block["h"], halo : halo + block["w"]]
    filled_indices = band, row, column = np.nonzero(fill_rounds[interior])
    return {
        "raster_id": block["raster_id"],
        "band": np.int32(band + 1),
        "px": np.int32(column + block["x0"]),
        "py": np.int32(row + block["y0"]),
        "fill_round": fill_rounds[interior][filled_indices],
        "value": values[interior][filled_indices],
    }


def _sum_neighbours(values: np.ndarray) -> np.ndarray:
    total = np.zeros_like(values)
    total[:, :, 1:] += values[:, :, :-1]
    total[:, :, :-1] += values[:, :, 1:]
    total[:, 1:] += values[:, :-1]
    total[:, :-1] += values[:, 1:]
    return total
