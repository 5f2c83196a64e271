"""Map the pixels of a target window to source pixel positions within a task."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from numpy.polynomial import chebyshev

from rasterloom.geodesy.systems import Registry, transform_arrays
from rasterloom.model import Grid, Window

Positions = tuple[np.ndarray, np.ndarray]

LATTICE_NODES = 12
COARSE_LATTICE_NODES = 6

_LARGE_WINDOW_PIXELS = 10_000
_TOLERANCE = 1e-8
_OUT_OF_BOUNDS_POSITION = 2.0**40


class SourcePositions:
    """Source positions (u, v) for every combination of the target ``columns`` and ``rows``.

    Projection is the expensive part of a warp. In a large window, only 12 x 12 Chebyshev nodes are
    projected and the rest are interpolated, provided the error at an equal number of validation
    points is below 1e-8 pixels. Positions close enough to a cell edge for that error to matter are
    projected exactly.

    ``lattice`` optionally holds precomputed source coordinates at the :func:`lattice_fractions`.
    It is used for a window of any size, provided it meets the same tolerance.
    """

    def __init__(
        self,
        source: Grid,
        target: Grid,
        columns: np.ndarray,
        rows: np.ndarray,
        registry: Registry,
        lattice: Positions | None = None,
    ):
        self._source, self._target = source, target
        self._systems = registry.find(target.crs), registry.find(source.crs)
        self._columns, self._rows = columns, rows
        is_large = (
            len(columns) * len(rows) >= _LARGE_WINDOW_PIXELS
            and min(len(columns), len(rows)) > LATTICE_NODES
        )
        lattice_is_valid = lattice is not None and self._adopt_nodes(lattice)
        self._smooth = lattice_is_valid or (is_large and self._fit_nodes())
        if not self._smooth:
            self._projected = self._project(columns[None, :], rows[:, None])

    def of_rows(self, rows: slice) -> Positions:
        """Return the positions for a slice of rows and all columns, with NaN where undefined."""
        if not self._smooth:
            return self._projected[0][rows], self._projected[1][rows]
        u, v = self._interpolate(rows, slice(None))
        near_edge_u, near_edge_v = (
            np.abs(coords - np.rint(coords)) < 10 * _TOLERANCE for coords in (u, v)
        )
        if (near_edge := near_edge_u | near_edge_v).any():
            i, j = np.nonzero(near_edge)
            u[i, j], v[i, j] = self._project(self._columns[j], self._rows[rows][i])
        return u, v

    def extent(self) -> Window | None:
        """Return the source window that bounds all positions, or None if none is defined."""
        if self._smooth:
            endpoints, full_range = [0, -1], slice(None)
            edges = zip(
                self._interpolate(endpoints, full_range),
                self._interpolate(full_range, endpoints),
            )
            u, v = (np.append(*pair) for pair in edges)
        else:
            u, v = self._projected
        bounds = [
            ufunc.reduce(coords, axis=None)
            for ufunc in (np.fmin, np.fmax)
            for coords in (u, v)
        ]
        if np.isnan(bounds).any():
            return None
        left, top, right, bottom = map(
            int,
            np.floor(
                np.clip(bounds, -_OUT_OF_BOUNDS_POSITION, _OUT_OF_BOUNDS_POSITION)
            ),
        )
        return Window(left, top, right - left + 1, bottom - top + 1)

    def _project(self, columns: np.ndarray, rows: np.ndarray) -> Positions:
        x, y = self._target.to_ground(columns, rows)
        return self._source.to_pixel(*transform_arrays(*self._systems, x, y))

    def _fit_nodes(self) -> bool:
        """Project the nodes and return whether the interpolation error is within tolerance."""
        fractions = (chebyshev.chebpts2(LATTICE_NODES) + 1) / 2
        node_columns, node_rows = (
            axis[0] + np.ptp(axis) * fractions for axis in (self._columns, self._rows)
        )
        self._at_nodes = self._project(node_columns[None, :], node_rows[:, None])
        i, j = (
            np.linspace(1, len(axis) - 2, LATTICE_NODES, dtype=int)
            for axis in (self._rows, self._columns)
        )
        exact = self._project(self._columns[None, j], self._rows[i, None])
        return bool(
            np.abs(np.subtract(exact, self._interpolate(i, j))).max() < _TOLERANCE
        )

    def _adopt_nodes(self, lattice: Positions) -> bool:
        """Load a precomputed lattice and return whether its error is within tolerance."""
        n = (
            LATTICE_NODES
            if len(lattice[0]) > LATTICE_NODES**2
            else COARSE_LATTICE_NODES
        )
        positions = np.stack(self._source.to_pixel(*lattice))
        self._at_nodes, exact = (
            positions[:, : n * n].reshape(2, n, n),
            positions[:, n * n :],
        )
        weights = _validation_weights(n)
        origin = self._at_nodes[:, :1, :1]
        interpolated = weights @ (self._at_nodes - origin) @ weights.T + origin
        return bool(np.abs(interpolated.reshape(2, -1) - exact).max() < _TOLERANCE)

    def _interpolate(self, rows, columns) -> Positions:
        n = len(self._at_nodes[0])
        row_weights = _interpolation_weights(n, len(self._rows))[rows]
        column_weights = _interpolation_weights(n, len(self._columns))[columns]
        u, v = (
            row_weights @ (nodes - nodes[0, 0]) @ column_weights.T + nodes[0, 0]
            for nodes in self._at_nodes
        )
        return u, v


def lattice_fractions(n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the nodes and validation points as fractions of a window's side."""
    return (chebyshev.chebpts2(n_nodes) + 1) / 2, (
        chebyshev.chebpts1(n_nodes - 1)[::2] + 1
    ) / 2


@lru_cache(maxsize=256)
def _interpolation_weights(n_nodes: int, count: int) -> np.ndarray:
    """Return the matrix that interpolates node values to ``count`` evenly spaced points."""
    return _interpolation_weights_at(n_nodes, np.linspace(-1, 1, count))


@lru_cache
def _validation_weights(n_nodes: int) -> np.ndarray:
    return _interpolation_weights_at(n_nodes, 2 * lattice_fractions(n_nodes)[1] - 1)


def _interpolation_weights_at(n_nodes: int, points: np.ndarray) -> np.ndarray:
    vandermonde = chebyshev.chebvander(chebyshev.chebpts2(n_nodes), n_nodes - 1)
    return chebyshev.chebvander(points, n_nodes - 1) @ np.linalg.inv(vandermonde)
