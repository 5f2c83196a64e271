"""Raster metadata, as Spark struct schemas and the matching named tuples used in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np

# Added before flooring so that a point on a pixel edge maps to the same pixel regardless of
# floating-point error in the transform.
EDGE_EPSILON = 1e-9

# Value of valid pixels in an alpha band added by the library.
ALPHA_OPAQUE = 255

GRID_COLUMNS = ("crs", "width", "height", "a", "b", "c", "d", "e", "f")
GRID_TYPE = (
    "struct<crs: string, width: int, height: int, "
    "a: double, b: double, c: double, d: double, e: double, f: double>"
)
LAYOUT_TYPE = (
    "struct<tiled: boolean, block_width: int, block_height: int, interleave: string>"
)
COLOUR_TYPE = "struct<photometric: int, palette: array<int>, alpha: boolean>"
GEOKEYS_TYPE = "struct<table: array<int>, doubles: array<double>, text: binary>"
PROFILE_TYPE = (
    f"struct<grid: {GRID_TYPE}, dtype: string, band_count: int, nodata: double, "
    f"layout: {LAYOUT_TYPE}, colour: {COLOUR_TYPE}, metadata: string, origin: string, "
    f"geokeys: {GEOKEYS_TYPE}>"
)


class Window(NamedTuple):
    """A rectangle of pixels, defined by its column and row offsets and its size."""

    x: int
    y: int
    width: int
    height: int

    def overlap(self, other: Window) -> Window | None:
        """Return the intersection of the two windows, or None if they are disjoint."""
        x, y = max(self.x, other.x), max(self.y, other.y)
        width = min(self.x + self.width, other.x + other.width) - x
        height = min(self.y + self.height, other.y + other.height) - y
        return Window(x, y, width, height) if width > 0 and height > 0 else None

    def grown(self, margin: int) -> Window:
        x, y, width, height = self
        return Window(x - margin, y - margin, width + 2 * margin, height + 2 * margin)

    def split(self, width: int, height: int) -> Iterator[Window]:
        """Split into windows of at most the given size, in row-major order."""
        for y in range(self.y, self.y + self.height, height):
            for x in range(self.x, self.x + self.width, width):
                yield self.overlap(Window(x, y, width, height))

    def within(self, outer: Window) -> tuple[Any, slice, slice]:
        """Return the slices that select this window from a pixel array covering ``outer``."""
        x, y = self.x - outer.x, self.y - outer.y
        return ..., slice(y, y + self.height), slice(x, x + self.width)


class Grid(NamedTuple):
    """A pixel grid whose affine transform maps (u, v) to ``crs`` coordinates (x, y).

    The transform is x = a*u + b*v + c, y = d*u + e*v + f.
    """

    crs: str | None
    width: int
    height: int
    a: float | None = None
    b: float | None = None
    c: float | None = None
    d: float | None = None
    e: float | None = None
    f: float | None = None

    @property
    def window(self) -> Window:
        return Window(0, 0, self.width, self.height)

    def to_ground(self, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert pixel to CRS coordinates. Without rotation, ``u`` and ``v`` keep their shapes."""
        if self.b == self.d == 0:
            return self.a * u + self.c, self.e * v + self.f
        return self.a * u + self.b * v + self.c, self.d * u + self.e * v + self.f

    def to_pixel(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert CRS to pixel coordinates; the inverse of :meth:`to_ground`."""
        _, _, _, a, b, c, d, e, f = self
        dx, dy, determinant = x - c, y - f, a * e - b * d
        return (e * dx - b * dy) / determinant, (a * dy - d * dx) / determinant


class Layout(NamedTuple):
    """The layout of a file's independently compressed pixel blocks."""

    tiled: bool
    block_width: int
    block_height: int
    interleave: str = "pixel"


class ColourInfo(NamedTuple):
    """Colour interpretation. With ``alpha``, the last band is 0 where the others have no data."""

    photometric: int = 1
    palette: list[int] | None = None
    alpha: bool = False


class GeoKeys(NamedTuple):
    """The raw values of the three GeoTIFF tags that describe a file's coordinate system."""

    table: list[int]
    doubles: list[float]
    text: bytes


class Profile(NamedTuple):
    """All of a raster file's metadata, without the pixel data.

    ``nodata`` is the sentinel value as represented in the dtype, ``metadata`` is the XML text that
    holds the tags, and ``origin`` identifies the input the file was derived from. ``geokeys``, if
    set, are written instead of keys derived from the grid's ``crs``.
    """

    grid: Grid
    dtype: str
    band_count: int
    nodata: float | None
    layout: Layout
    colour: ColourInfo = ColourInfo()
    metadata: str | None = None
    origin: str | None = None
    geokeys: GeoKeys | None = None

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Profile:
        return cls(**record)._replace(
            grid=Grid(**record["grid"]),
            layout=Layout(**record["layout"]),
            colour=ColourInfo(**record["colour"]),
            geokeys=record["geokeys"] and GeoKeys(**record["geokeys"]),
        )

    @property
    def block_counts(self) -> tuple[int, int, int]:
        """The number of block planes, rows and columns, in TIFF block order."""
        return (
            self.band_count if self.layout.interleave == "band" else 1,
            -(-self.grid.height // self.layout.block_height),
            -(-self.grid.width // self.layout.block_width),
        )

    def valid(self, pixels: np.ndarray) -> np.ndarray:
        """Return a (band, row, column) mask of finite values that are neither nodata nor masked."""
        is_valid = np.isfinite(pixels)
        if self.nodata is not None:
            is_valid &= pixels != pixels.dtype.type(self.nodata)
        if self.colour.alpha:
            is_valid[-1] = True
            is_valid &= pixels[-1] != 0
        return is_valid

    def blank(self, height: int, width: int) -> np.ndarray:
        """Return a pixel array filled with the nodata value, or 0 if there is none."""
        pixels = np.full((self.band_count, height, width), self.nodata or 0, self.dtype)
        if self.colour.alpha:
            pixels[-1] = 0
        return pixels

    def nearest_storable(self, values: np.ndarray) -> np.ndarray:
        """Clip and cast ``values`` to the dtype, rounding half up for integer types."""
        dtype = np.dtype(self.dtype)
        limits = np.finfo(dtype) if dtype.kind == "f" else np.iinfo(dtype)
        rounded = values if dtype.kind == "f" else np.floor(values + 0.5)
        return np.clip(rounded, limits.min, limits.max).astype(dtype)
