"""In-memory reference raster with a brute-force warp over every target pixel."""

import math
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np

from tests.support import earth

INTEGER_DTYPES = ("uint8", "uint16", "int16", "uint32", "int32")
KERNELS = {
    "bilinear": (1, lambda t: 1 - t),
    "cubic": (
        2,
        lambda t: np.where(
            t <= 1, 1.5 * t**3 - 2.5 * t**2 + 1, -0.5 * t**3 + 2.5 * t**2 - 4 * t + 2
        ),
    ),
    "cubic_spline": (
        2,
        lambda t: np.where(t <= 1, 3 * t**3 - 6 * t**2 + 4, (2 - t) ** 3) / 6,
    ),
    "lanczos": (3, lambda t: np.sinc(t) * np.sinc(t / 3)),
}
METHODS = ("nearest", *KERNELS, "average", "mode")


def normalize_nodata(nodata, dtype):
    if nodata is None or math.isinf(nodata):
        return None
    if dtype in INTEGER_DTYPES:
        in_range = (
            not math.isnan(nodata)
            and np.iinfo(dtype).min <= int(nodata) <= np.iinfo(dtype).max
        )
        return float(int(nodata)) if in_range else None
    if dtype == "float32":
        return None if abs(nodata) > 3.4028235e38 else float(np.float32(nodata))
    return nodata


@dataclass
class Raster:
    """A raster whose ``stored`` array is indexed (band, row, column), with NaN for absent cells."""

    crs: str | None
    affine: tuple
    stored: np.ndarray
    dtype: str = "float64"
    nodata: float | None = None
    facts: dict = field(default_factory=dict)

    def __post_init__(self):
        self.bands, self.height, self.width = self.stored.shape
        self.code = earth.get_epsg_code(self.crs)
        self.sentinel = normalize_nodata(self.nodata, self.dtype)

    def __getitem__(self, name):
        return self.facts[name]

    @cached_property
    def values(self):
        """Pixel values, with nodata and non-finite values masked as NaN."""
        stored = self.stored.astype(float)
        return np.where(np.isfinite(stored) & (stored != self.sentinel), stored, np.nan)

    @cached_property
    def placed(self):
        if not (self.code and self.width and self.height):
            return False
        a, b, _, d, e, _ = coeffs = np.array(self.affine, float)
        return bool(np.isfinite(coeffs).all() and a * e - b * d != 0)

    @cached_property
    def bounds(self):
        x, y = self.ground(
            np.array([0, 1, 0, 1]) * self.width, np.array([0, 0, 1, 1]) * self.height
        )
        return x.min(), y.min(), x.max(), y.max()

    @property
    def in_degrees(self):
        return self.code in earth.GEOGRAPHIC_CODES

    @property
    def is_global(self):
        return (
            self.placed
            and self.in_degrees
            and bool(self.bounds[2] - self.bounds[0] >= 360)
        )

    @property
    def regional(self):
        return self.placed and not self.is_global

    def ground(self, u, v):
        a, b, c, d, e, f = self.affine
        return a * u + b * v + c, d * u + e * v + f

    def centres(self):
        return self.ground(
            *np.meshgrid(np.arange(self.width) + 0.5, np.arange(self.height) + 0.5)
        )

    def position(self, epsg, x, y):
        """Convert (x, y) in the CRS ``epsg`` to pixel coordinates (u, v)."""
        a, b, c, d, e, f = self.affine
        x, y = earth.transform(epsg, self.code, x, y)
        (inv_a, inv_b), (inv_d, inv_e) = np.linalg.inv([[a, b], [d, e]])
        return inv_a * (x - c) + inv_b * (y - f), inv_d * (x - c) + inv_e * (y - f)

    def at(self, i, j):
        """Return all bands at cells (i, j), with NaN for invalid or out-of-bounds cells."""
        in_bounds = (i >= 0) & (i < self.width) & (j >= 0) & (j < self.height)
        i, j = (np.where(in_bounds, index, 0).astype(int) for index in (i, j))
        return np.where(in_bounds, self.values[:, j, i], np.nan)

    def under(self, epsg, x, y):
        return self.at(*np.floor(np.add(self.position(epsg, x, y), 1e-9)))

    def interpolate(self, u, v, method):
        radius, kernel = KERNELS[method]
        weighted_sum = weight_sum = 0
        for j in np.add.outer(np.arange(-radius, radius + 1), np.floor(v)):
            for i in np.add.outer(np.arange(-radius, radius + 1), np.floor(u)):
                du, dv = np.abs(i + 0.5 - u), np.abs(j + 0.5 - v)
                weight = kernel(du) * kernel(dv) * (np.maximum(du, dv) < radius)
                cell = self.at(i, j)
                weighted_sum = weighted_sum + weight * np.nan_to_num(cell)
                weight_sum = weight_sum + weight * ~np.isnan(cell)
        missing = np.isnan(self.at(np.floor(u + 1e-9), np.floor(v + 1e-9))) | (
            np.abs(weight_sum) < 1e-6
        )
        return weighted_sum / np.where(missing, np.nan, weight_sum)

    def footprint(self, epsg, bounds=None):
        left, bottom, right, top = bounds or self.bounds
        xs = np.linspace(left, right, 21)
        ys = np.linspace(bottom, top, 21)
        boundary = [*xs, *xs, *[left] * 21, *[right] * 21], [
            *[top] * 21,
            *[bottom] * 21,
            *ys,
            *ys,
        ]
        x, y = earth.transform(self.code, epsg, *boundary)
        return None if np.isnan(x).any() else (x.min(), y.min(), x.max(), y.max())

    def default_grid(self, epsg, world=False):
        """Return an empty raster on the default grid in the CRS ``epsg``, or None."""
        if not self.placed:
            return None
        bounds = self.bounds
        width = self.width
        height = self.height
        if world:
            width = 360 * width / (bounds[2] - bounds[0])
            height = 170.12 * height / (bounds[3] - bounds[1])
            bounds = -180, -85.06, 180, 85.06
        if not (footprint := self.footprint(epsg, bounds)):
            return None
        x, y = earth.transform(
            self.code, epsg, [bounds[0], bounds[2]], [bounds[3], bounds[1]]
        )
        res = math.hypot(x[1] - x[0], y[1] - y[0]) / math.hypot(width, height)
        left, bottom, right, top = footprint
        size = (
            max(1, math.floor(extent / res + 0.5))
            for extent in (right - left, top - bottom)
        )
        return grid(epsg, (res, 0.0, left, 0.0, -res, top), *size)

    def warp(self, target, method="nearest"):
        """Resample this raster onto the grid of ``target``, with NaN for missing pixels."""
        if method in ("average", "mode"):
            values = self._summarise_boxes(target, method)
        elif method == "nearest":
            values = self.under(target.code, *target.centres())
        else:
            values = self.interpolate(
                *self.position(target.code, *target.centres()), method
            )
        if method not in ("nearest", "mode"):
            values = self._in_dtype(values, 1e-9)
            if self.dtype in INTEGER_DTYPES and self.sentinel is not None:
                low = np.iinfo(self.dtype).min
                high = np.iinfo(self.dtype).max
                shift_up = self.sentinel == 0 or self.sentinel < (low + high) / 2
                values[values == self.sentinel] += 1 if shift_up else -1
        return replace(self, crs=target.crs, affine=target.affine, stored=values)

    def reproject(self, epsg, method="nearest", world=False):
        target = self.default_grid(epsg, world)
        return target and self.warp(target, method)

    def as_file(self):
        """Return the raster as written: cast to its dtype, with missing pixels as nodata or 0."""
        values = self._in_dtype(self.values, 0)
        return replace(
            self, stored=np.where(np.isnan(values), self.sentinel or 0, values)
        )

    def tiles(self, size):
        a, b, _, d, e, _ = self.affine
        for row, y in enumerate(range(0, self.height, size)):
            for column, x in enumerate(range(0, self.width, size)):
                c, f = (None, None) if None in self.affine else self.ground(x, y)
                pixels = self.stored[:, y : y + size, x : x + size]
                yield row, column, replace(
                    self, affine=(a, b, c, d, e, f), stored=pixels
                )

    def cells(self):
        """Return (band, px, py, value) for each valid pixel."""
        band, py, px = indices = np.nonzero(~np.isnan(self.values))
        return list(
            zip(*(array.tolist() for array in (band + 1, px, py, self.values[indices])))
        )

    def checksums(self):
        band, py, px = indices = np.nonzero(~np.isnan(self.values))
        values = self.values[indices]
        return (
            len(values),
            values.sum(),
            (values * (px + 2 * py + 3 * (band + 1))).sum(),
        )

    def outline(self):
        """Return the width, height, pixel size and top-left corner of a north-up grid."""
        return self.width, self.height, self.affine[0], self.affine[2], self.affine[5]

    def _in_dtype(self, values, epsilon):
        if self.dtype in INTEGER_DTYPES:
            limits = np.iinfo(self.dtype)
            return np.clip(np.floor(values + 0.5 + epsilon), limits.min, limits.max)
        if self.dtype == "float32":
            limits = np.finfo("float32")
            return (
                np.clip(values, limits.min, limits.max).astype("float32").astype(float)
            )
        return values

    def _summarise_boxes(self, target, method):
        corners = target.ground(
            *np.meshgrid(np.arange(target.width + 1), np.arange(target.height + 1))
        )
        u, v = self.position(target.code, *corners)
        result = np.full((self.bands, target.height, target.width), np.nan)
        for py, px in np.ndindex(target.height, target.width):
            box = []
            for coords in (v, u):
                corner_coords = coords[py : py + 2, px : px + 2].ravel().tolist()
                if not math.isnan(sum(corner_coords)):
                    start = math.floor(min(corner_coords) + 1e-9)
                    box.append(
                        slice(
                            max(start, 0),
                            max(math.ceil(max(corner_coords) - 1e-9), start + 1, 0),
                        )
                    )
            for band in range(self.bands if box else 0):
                samples = [
                    x
                    for x in self.values[band, *box].ravel().tolist()
                    if not math.isnan(x)
                ]
                if samples:
                    mode = min(
                        Counter(samples).items(), key=lambda item: (-item[1], item[0])
                    )[0]
                    result[band, py, px] = (
                        mode if method == "mode" else sum(samples) / len(samples)
                    )
        return result


def grid(epsg, affine, width, height):
    return Raster(f"EPSG:{epsg}", affine, np.empty((0, height, width)))
