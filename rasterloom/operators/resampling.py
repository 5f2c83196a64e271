"""Task-side resampling of one target grid window from a file or from collected blocks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np

from rasterloom.functions import kernels
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.model import EDGE_EPSILON, Profile, Window
from rasterloom.operators.positions import Positions, SourcePositions

# One item per band: a mask of the pixels that have a value, and those values.
_Samples = Iterator[tuple[np.ndarray, np.ndarray]]

_MOST_SOURCE_VALUES = 64 << 20
_SLAB_PIXELS = 1 << 15
_BORDER = 4


class RasterSource(Protocol):
    """A raster that supports windowed reads, returning (band, row, column) arrays."""

    profile: Profile

    def read(self, window: Window) -> np.ndarray: ...


def resample_window(
    source: RasterSource,
    output: Profile,
    window: Window,
    method: str,
    out: np.ndarray,
    registry: Registry = STANDARD,
    lattice: Positions | None = None,
) -> bool:
    """Resample ``window`` of ``output`` into ``out``, writing only the pixels that get a value.

    The output's nodata value also marks missing cells in the source. Returns whether the window's
    padded extent overlaps the source. For ``lattice``, see :class:`SourcePositions`.
    """
    is_area_method = method in kernels.AREA_METHODS
    offset, extra = (0.0, 1) if is_area_method else (0.5, 0)
    columns = window.x + offset + np.arange(window.width + extra)
    rows = window.y + offset + np.arange(window.height + extra)
    positions = SourcePositions(
        source.profile.grid, output.grid, columns, rows, registry, lattice
    )
    extent = positions.extent()
    if not (
        read_window := extent
        and extent.grown(_BORDER).overlap(source.profile.grid.window)
    ):
        return False
    if (
        read_window.width * read_window.height * len(out) > _MOST_SOURCE_VALUES
        and out[0].size > 1
    ):
        for quadrant in window.split(-(-window.width // 2), -(-window.height // 2)):
            quadrant_out = out[quadrant.within(window)]
            resample_window(source, output, quadrant, method, quadrant_out, registry)
        return True

    # Pad with invalid cells so that every position outside the source is treated as missing.
    padded = read_window.grown(_BORDER)
    pixels = source.read(read_window)
    shape = (len(pixels), padded.height, padded.width)
    inner = read_window.within(padded)
    values = np.zeros(shape, pixels.dtype)
    valid = np.zeros(shape, bool)
    valid[inner] = output.valid(pixels)
    np.copyto(values[inner], pixels, where=valid[inner])

    sampler = _sample_areas if is_area_method else _sample_centres
    for chunk in window.split(window.width, max(_SLAB_PIXELS // window.width, 1)):
        u, v = positions.of_rows(
            slice(chunk.y - window.y, chunk.y - window.y + chunk.height + extra)
        )
        samples = sampler(values, valid, u - padded.x, v - padded.y, method)
        for band, (has_value, sampled) in zip(out[chunk.within(window)], samples):
            band[has_value] = (
                sampled
                if method in ("nearest", "mode")
                else _cast_to_output_dtype(sampled, output)
            )
    return True


def _sample_centres(
    values: np.ndarray, valid: np.ndarray, u: np.ndarray, v: np.ndarray, method: str
) -> _Samples:
    _, height, width = values.shape
    nearest_idx = _clamp_cell_index(
        v + EDGE_EPSILON, height - 1
    ) * width + _clamp_cell_index(u + EDGE_EPSILON, width - 1)
    for band_values, band_valid in zip(values, valid):
        has_value = band_valid.take(nearest_idx)
        if method == "nearest":
            yield has_value, band_values.take(nearest_idx[has_value])
            continue
        total, weight = _convolve(
            [band_values, band_valid], u[has_value], v[has_value], method
        )
        has_min_weight = np.abs(weight) >= kernels.MIN_WEIGHT
        has_value[has_value] = has_min_weight
        yield has_value, total[has_min_weight] / weight[has_min_weight]


def _convolve(
    layers: list[np.ndarray], u: np.ndarray, v: np.ndarray, method: str
) -> np.ndarray:
    """Return the kernel-weighted sum of the cells around each position, for each layer."""
    radius = kernels.radius(method)
    width = layers[0].shape[1]
    left, top = np.floor(u - 0.5), np.floor(v - 0.5)
    first_tap = ((top - radius + 1) * width + left - radius + 1).astype(np.intp)
    with np.errstate(invalid="ignore"):
        x_weights = kernels.tap_weights(np, method, u - 0.5 - left)
        y_weights = kernels.tap_weights(np, method, v - 0.5 - top)
    sums = np.zeros((len(layers), len(u)))
    for total, layer in zip(sums, layers):
        for row, row_weight in enumerate(y_weights):
            cells = layer[row:].ravel()
            total += row_weight * sum(
                w * cells[k:].take(first_tap) for k, w in enumerate(x_weights)
            )
    return sums


def _sample_areas(
    values: np.ndarray, valid: np.ndarray, u: np.ndarray, v: np.ndarray, method: str
) -> _Samples:
    """Aggregate the cells in each pixel's bounding box. ``u`` and ``v`` locate pixel corners."""
    _, height, width = values.shape
    (left, n_cols), (top, n_rows) = _box_cell_range(u, width), _box_cell_range(
        v, height
    )
    sizes = n_cols * n_rows
    pixel_idx = np.repeat(np.arange(len(sizes)), sizes)
    box_offset = np.arange(len(pixel_idx)) - (sizes.cumsum() - sizes)[pixel_idx]
    row_offset, col_offset = np.divmod(box_offset, n_cols[pixel_idx])
    cell_idx = (top[pixel_idx] + row_offset) * width + left[pixel_idx] + col_offset
    for band_values, band_valid in zip(values, valid):
        is_valid = band_valid.take(cell_idx)
        group_ids = pixel_idx[is_valid]
        samples = band_values.take(cell_idx[is_valid])
        counts = np.bincount(group_ids, minlength=len(sizes))
        has_value = counts > 0
        if method == "average":
            result = (
                np.bincount(group_ids, samples, len(sizes))[has_value]
                / counts[has_value]
            )
        else:
            result = _mode_per_group(group_ids, samples)
        yield has_value.reshape(len(u) - 1, -1), result


def _clamp_cell_index(coords: np.ndarray, max_index: int) -> np.ndarray:
    """Floor coordinates and clamp them to ``[0, max_index]``. NaN becomes 0."""
    return np.fmin(np.fmax(coords, 0), max_index).astype(np.intp)


def _box_cell_range(coords: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and cell count of each pixel's bounding box along one axis."""
    corners = np.stack(
        [coords[:-1, :-1], coords[:-1, 1:], coords[1:, :-1], coords[1:, 1:]]
    )
    start = np.floor(corners.min(axis=0) + EDGE_EPSILON)
    stop = np.maximum(np.ceil(corners.max(axis=0) - EDGE_EPSILON), start + 1)
    start, stop = (_clamp_cell_index(bound, size).ravel() for bound in (start, stop))
    return start, stop - start


def _mode_per_group(group_ids: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Return the mode of each group, ordered by group ID. Ties go to the lowest value."""
    distinct, rank = np.unique(samples, return_inverse=True)
    pairs, counts = np.unique(group_ids * len(distinct) + rank, return_counts=True)
    groups, ranks = np.divmod(pairs, max(len(distinct), 1))
    sort_order = np.lexsort((-counts, groups))
    return distinct[ranks[sort_order[np.diff(groups, prepend=-1) > 0]]]


def _cast_to_output_dtype(means: np.ndarray, profile: Profile) -> np.ndarray:
    """Cast to the output dtype. Integers equal to nodata shift by one toward mid-range."""
    if np.dtype(profile.dtype).kind == "f":
        return profile.nearest_storable(means)
    result = profile.nearest_storable(means + EDGE_EPSILON)
    if profile.nodata is not None:
        limits = np.iinfo(profile.dtype)
        step = 1 if profile.nodata <= max((limits.min + limits.max) / 2, 0) else -1
        result[result == profile.nodata] = profile.nodata + step
    return result
