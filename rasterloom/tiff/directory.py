"""Parse the image file directories (IFDs) that hold each image's tags in a TIFF or BigTIFF file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from typing import Protocol

import numpy as np


class Tag(IntEnum):
    """Tag numbers from the TIFF 6.0 and GeoTIFF standards and their common extensions."""

    SUBFILE_TYPE = 254
    WIDTH = 256
    HEIGHT = 257
    BITS_PER_SAMPLE = 258
    COMPRESSION = 259
    PHOTOMETRIC = 262
    DOCUMENT_NAME = 269
    STRIP_OFFSETS = 273
    SAMPLES_PER_PIXEL = 277
    ROWS_PER_STRIP = 278
    STRIP_LENGTHS = 279
    PLANAR_CONFIGURATION = 284
    PREDICTOR = 317
    COLOUR_MAP = 320
    TILE_WIDTH = 322
    TILE_HEIGHT = 323
    TILE_OFFSETS = 324
    TILE_LENGTHS = 325
    EXTRA_SAMPLES = 338
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIE_POINTS = 33922
    TRANSFORMATION = 34264
    GEO_KEYS = 34735
    GEO_DOUBLES = 34736
    GEO_TEXT = 34737
    METADATA = 42112
    NODATA = 42113


# Maps the file's four magic bytes to its byte order and whether it is BigTIFF (64-bit offsets).
SIGNATURES = {
    b"II*\0": ("<", False),
    b"MM\0*": (">", False),
    b"II+\0": ("<", True),
    b"MM\0+": (">", True),
}

# NumPy dtype for each TIFF field type that the tags above may use.
FIELD_TYPES = {
    1: "u1",
    2: "S1",
    3: "u2",
    4: "u4",
    7: "V1",
    8: "i2",
    9: "i4",
    11: "f4",
    12: "f8",
    16: "u8",
}


class ByteSource(Protocol):
    """Sliceable file content, which may be fetched lazily by byte range."""

    def __len__(self) -> int: ...

    def __getitem__(self, byte_range: slice, /) -> bytes: ...


class TiffError(ValueError):
    """Raised for an unreadable file. ``problem`` is ``empty``, ``not_tiff`` or ``damaged``."""

    def __init__(self, reason: str, problem: str = "damaged"):
        super().__init__(reason)
        self.problem = problem


class Directory:
    """The parsed tags of the IFD at ``offset``."""

    def __init__(self, data: ByteSource, order: str, big: bool, offset: int):
        self.data, self.order = data, order
        self._pointer = struct.Struct(order + ("Q" if big else "I"))
        count_struct = struct.Struct(order + ("Q" if big else "H"))
        entry_struct = struct.Struct(order + ("HHQ8s" if big else "HHI4s"))
        (count,) = count_struct.unpack(take(data, offset, count_struct.size))
        table = take(
            data,
            offset + count_struct.size,
            count * entry_struct.size + self._pointer.size,
        )
        (self.next_offset,) = self._pointer.unpack_from(
            table, count * entry_struct.size
        )
        self._values = {
            tag: self._load(np.dtype(order + FIELD_TYPES[field_type]), length, field)
            for tag, field_type, length, field in entry_struct.iter_unpack(
                table[: count * entry_struct.size]
            )
            if field_type in FIELD_TYPES and length
        }

    def __contains__(self, tag: Tag) -> bool:
        return tag in self._values

    def numbers(self, tag: Tag) -> list:
        return self._values[tag].tolist() if tag in self else []

    def number(self, tag: Tag, default: int | None = None) -> int:
        """Return a tag's integer value. Per-band values must all be equal."""
        values = set(self.numbers(tag)) or {default}
        if len(values) > 1 or not isinstance(value := values.pop(), int):
            raise TiffError(f"tag {tag.name} is missing or unusable")
        return value

    def raw(self, tag: Tag) -> bytes:
        return self._values[tag].tobytes() if tag in self else b""

    def text(self, tag: Tag) -> str | None:
        return self.raw(tag).rstrip(b"\0").decode(errors="replace") or None

    def _load(self, dtype: np.dtype, length: int, field: bytes) -> np.ndarray:
        if length * dtype.itemsize > len(field):
            field = take(
                self.data, *self._pointer.unpack(field), length * dtype.itemsize
            )
        return np.frombuffer(field, dtype, length)


def read_directories(data: ByteSource) -> Iterator[Directory]:
    """Yield the main image's IFD, followed by those of its masks and overviews."""
    if not len(data):
        raise TiffError("the file is empty", "empty")
    if data[:4] not in SIGNATURES:
        raise TiffError("the file has no TIFF signature", "not_tiff")
    order, big = SIGNATURES[data[:4]]
    header_struct = struct.Struct(order + ("8xQ" if big else "4xI"))
    (offset,) = header_struct.unpack(take(data, 0, header_struct.size))
    seen_offsets = {0}
    while offset not in seen_offsets:
        seen_offsets.add(offset)
        yield (directory := Directory(data, order, big, offset))
        offset = directory.next_offset


def take(data: ByteSource, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at ``offset``, raising :class:`TiffError` on truncation."""
    if offset + length > len(data):
        raise TiffError("the file is cut off")
    return data[offset : offset + length]
