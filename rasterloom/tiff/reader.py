"""Windowed GeoTIFF reader that fetches and decodes only the blocks a window intersects."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import product
from xml.etree import ElementTree

import numpy as np

from rasterloom.model import ALPHA_OPAQUE, ColourInfo, Layout, Profile, Window
from rasterloom.tiff.codecs import (
    DECODE_ERRORS,
    DECODERS,
    PIECE_BYTES,
    DecodedStreamReader,
)
from rasterloom.tiff.directory import (
    ByteSource,
    Directory,
    Tag,
    TiffError,
    read_directories,
)
from rasterloom.tiff.geokeys import read_grid, read_stored_geokeys

_CHUNK_VALUES = 1 << 21
_MASK_SUBFILE = 4
_ALPHA_SAMPLES = ([1], [2])

# Maps (sample format, bits per sample) to (storage dtype, output dtype).
_SAMPLE_TYPES = {
    **{(1, bits): ("u1", "uint8") for bits in range(1, 9)},
    **{(1, bits): ("u2", "uint16") for bits in range(9, 17)},
    (1, 32): ("u4", "uint32"),
    (2, 8): ("i1", "int16"),
    (2, 16): ("i2", "int16"),
    (2, 32): ("i4", "int32"),
    (3, 16): ("f2", "float32"),
    (3, 32): ("f4", "float32"),
    (3, 64): ("f8", "float64"),
}


class GeoTiff:
    """An open GeoTIFF file. A separate mask image is exposed as an extra alpha band.

    Reading a corrupt block raises :class:`TiffError`. Successfully decoded blocks are tracked so
    that a later :meth:`check` does not have to decode them again.
    """

    def __init__(self, data: ByteSource):
        main_ifd, *other_ifds = read_directories(data)
        image = _Image(main_ifd)
        self._images = [image]
        has_alpha = main_ifd.numbers(Tag.EXTRA_SAMPLES)[-1:] in _ALPHA_SAMPLES
        masks = [
            ifd
            for ifd in other_ifds
            if ifd.number(Tag.SUBFILE_TYPE, 0) == _MASK_SUBFILE
        ]
        if masks and not has_alpha:
            self._images.append(_Image(masks[0]))
        self.compression = image.compression
        self.profile = Profile(
            grid=read_grid(main_ifd),
            dtype=image.dtype,
            band_count=image.band_count + len(self._images) - 1,
            nodata=_parse_nodata(main_ifd.text(Tag.NODATA), np.dtype(image.dtype)),
            layout=image.layout,
            colour=ColourInfo(
                main_ifd.number(Tag.PHOTOMETRIC, 1),
                main_ifd.numbers(Tag.COLOUR_MAP) or None,
                has_alpha or bool(masks),
            ),
            metadata=main_ifd.text(Tag.METADATA),
            origin=main_ifd.text(Tag.DOCUMENT_NAME),
            geokeys=read_stored_geokeys(main_ifd),
        )

    def tags(self) -> list[str]:
        """Return metadata items as sorted ``name=text`` strings, or ``[]`` for malformed XML."""
        try:
            items = ElementTree.fromstring(self.profile.metadata or "").iter("Item")
        except ElementTree.ParseError:
            return []
        return sorted(f"{item.get('name', '')}={item.text or ''}" for item in items)

    def read(self, window: Window) -> np.ndarray:
        """Read a window that lies within the grid as a (band, row, column) array."""
        with _wrap_decode_errors():
            pixels, *masks = (image.read(window) for image in self._images)
        if masks:
            alpha = np.where(masks[0][:1], ALPHA_OPAQUE, 0)
            pixels = np.concatenate([pixels, alpha.astype(pixels.dtype)])
        return pixels

    def take_sound_blocks(self) -> list[int]:
        """Return and clear the offsets of the blocks fully decoded since the last call."""
        offsets = [offset for image in self._images for offset in image.sound]
        for image in self._images:
            image.sound.clear()
        return offsets

    def check(self, sound_blocks: Iterable[int] = ()) -> None:
        """Validate blocks by decoding them, skipping any already verified or in ``sound_blocks``."""
        verified_offsets = set(sound_blocks)
        with _wrap_decode_errors():
            for image in self._images:
                image.sound |= verified_offsets
                image.check()

    def chunks(
        self, share: int = 0, shares: int = 1
    ) -> Iterator[tuple[Window, np.ndarray, np.ndarray]]:
        """Yield (window, pixels, validity mask) for one of ``shares`` splits of the file.

        Windows with no valid pixels are skipped. In a sparse file they all reference the same
        block, which is decoded only once.
        """
        layout = self.profile.layout
        windows = list(self.profile.grid.window.split(*self._chunk_size()))
        start, stop = (len(windows) * k // shares for k in (share, share + 1))
        empty_block_sets = set()
        for window in windows[start:stop]:
            blocks = frozenset(
                span for image in self._images for span in image.places(window)
            )
            if blocks not in empty_block_sets:
                pixels = self.read(window)
                if (valid := self.profile.valid(pixels)).any():
                    yield window, pixels, valid
                elif (
                    window.width >= layout.block_width
                    and window.height >= layout.block_height
                ):
                    empty_block_sets.add(blocks)

    def _chunk_size(self) -> tuple[int, int]:
        """Return a chunk width and height, block-aligned unless one block exceeds the budget."""
        grid = self.profile.grid
        layout = self.profile.layout
        pixel_budget = max(_CHUNK_VALUES // self.profile.band_count, 1)
        blocks_across = max(
            pixel_budget // (layout.block_width * layout.block_height), 1
        )
        width = min(blocks_across * layout.block_width, grid.width)
        height = max(pixel_budget // width, 1)
        height -= height % layout.block_height if height > layout.block_height else 0
        return width, height


class _Image:
    """Block reader for a single image file directory (IFD)."""

    def __init__(self, directory: Directory):
        self._data = directory.data
        self._extent = Window(
            0, 0, directory.number(Tag.WIDTH), directory.number(Tag.HEIGHT)
        )
        _, _, width, height = self._extent
        self.band_count = directory.number(Tag.SAMPLES_PER_PIXEL, 1)
        self._bits = directory.number(Tag.BITS_PER_SAMPLE, 1)
        sample_type = directory.number(Tag.SAMPLE_FORMAT, 1), self._bits
        compression = directory.number(Tag.COMPRESSION, 1)
        self._predictor = directory.number(Tag.PREDICTOR, 1)
        if (
            sample_type not in _SAMPLE_TYPES
            or compression not in DECODERS
            or self._predictor > 3
        ):
            raise TiffError(
                f"unsupported samples {sample_type} or compression {compression}"
            )
        storage_dtype, self.dtype = _SAMPLE_TYPES[sample_type]
        self._stored = np.dtype(directory.order + storage_dtype)
        self.compression, self._decoder = DECODERS[compression]

        is_planar = (
            self.band_count > 1 and directory.number(Tag.PLANAR_CONFIGURATION, 1) == 2
        )
        self._planes, self._samples = (
            (self.band_count, 1) if is_planar else (1, self.band_count)
        )
        if tiled := Tag.TILE_WIDTH in directory:
            block_size = directory.number(Tag.TILE_WIDTH), directory.number(
                Tag.TILE_HEIGHT
            )
            byte_range_tags = Tag.TILE_OFFSETS, Tag.TILE_LENGTHS
        else:
            block_size = width, min(
                directory.number(Tag.ROWS_PER_STRIP, height), height
            )
            byte_range_tags = Tag.STRIP_OFFSETS, Tag.STRIP_LENGTHS
        if not all(
            0 < size < 2**31 for size in (width, height, self.band_count, *block_size)
        ):
            raise TiffError("the image has an impossible size")
        self.layout = Layout(tiled, *block_size, "band" if is_planar else "pixel")
        self._across = -(-width // block_size[0])
        self._down = -(-height // block_size[1])
        self._row_bytes = -(-block_size[0] * self._samples * self._bits // 8)
        self._places = list(zip(*map(directory.numbers, byte_range_tags)))
        if len(self._places) < self._planes * self._down * self._across:
            raise TiffError("some blocks are not listed")
        if max(map(sum, self._places)) > len(self._data):
            raise TiffError("the file is cut off")
        self._fill = (
            _parse_nodata(directory.text(Tag.NODATA), np.dtype(self.dtype)) or 0
        )
        self._unfinished: dict[int, tuple[int, DecodedStreamReader]] = {}
        self.sound: set[int] = set()

    def places(self, window: Window) -> Iterator[tuple[int, int]]:
        return (self._places[index] for _, index, _ in self._blocks(window))

    def read(self, window: Window) -> np.ndarray:
        pixels = np.empty((self.band_count, window.height, window.width), self.dtype)
        rows_per_batch = max(16 * PIECE_BYTES // self._row_bytes, 1)
        for plane, index, block in self._blocks(window):
            bands = pixels[plane * self._samples : (plane + 1) * self._samples]
            if self._places[index] == (0, 0):
                bands[block.overlap(window).within(window)] = self._fill
                continue
            for part in block.overlap(window).split(block.width, rows_per_batch):
                rows = self._to_samples(
                    self._read_rows(plane, index, block, part), part.height
                )
                start = part.x - block.x
                bands[part.within(window)] = rows[
                    :, start : start + part.width
                ].transpose(2, 0, 1)
        return pixels

    def check(self) -> None:
        while self._unfinished:
            self._finish(*self._unfinished.popitem()[1])
        for index in range(self._planes * self._down * self._across):
            offset, length = self._places[index]
            is_complete_raw = (
                self.compression == "none" and length >= self._decoded_size(index)
            )
            if (
                not is_complete_raw
                and (offset, length) != (0, 0)
                and offset not in self.sound
            ):
                self._finish(index, self._open(index))

    def _blocks(self, window: Window) -> Iterator[tuple[int, int, Window]]:
        _, width, height, _ = self.layout
        rows = range(window.y // height, (window.y + window.height - 1) // height + 1)
        columns = range(window.x // width, (window.x + window.width - 1) // width + 1)
        for plane, row, column in product(range(self._planes), rows, columns):
            index = (plane * self._down + row) * self._across + column
            yield plane, index, Window(column * width, row * height, width, height)

    def _read_rows(self, plane: int, index: int, block: Window, part: Window) -> bytes:
        """Decompress a range of rows in a block, resuming from the last read where possible."""
        start, stop = (
            (y - block.y) * self._row_bytes for y in (part.y, part.y + part.height)
        )
        offset, length = self._places[index]
        if self.compression == "none" and stop <= length:
            return self._data[offset + start : offset + stop]
        last_index, reader = self._unfinished.pop(plane, (None, None))
        if reader and last_index != index:
            self._finish(last_index, reader)
        if last_index != index or reader.position > start:
            reader = self._open(index)
        raw = reader.read(start, stop)
        if stop < self._decoded_size(index):
            self._unfinished[plane] = index, reader
        else:
            self._finish(index, reader)
        return raw

    def _open(self, index: int) -> DecodedStreamReader:
        start = self._places[index][0]
        stop = sum(self._places[index])
        offsets = range(start, stop, PIECE_BYTES)
        return DecodedStreamReader(
            self._decoder(
                self._data[pos : min(pos + PIECE_BYTES, stop)] for pos in offsets
            )
        )

    def _finish(self, index: int, reader: DecodedStreamReader) -> None:
        size = self._decoded_size(index)
        reader.read(size, size)
        reader.finish()
        self.sound.add(self._places[index][0])

    def _decoded_size(self, index: int) -> int:
        """Return a block's decoded size in bytes, counting only rows within the image."""
        top = index // self._across % self._down * self.layout.block_height
        return (
            min(self.layout.block_height, self._extent.height - top) * self._row_bytes
        )

    def _to_samples(self, raw: bytes, height: int) -> np.ndarray:
        """Reverse bit packing or predictor encoding and return a (row, column, sample) array."""
        shape = height, self.layout.block_width, self._samples
        itemsize = self._stored.itemsize
        if self._bits != 8 * itemsize:
            packed = np.frombuffer(raw, np.uint8).reshape(height, -1)
            bits = np.unpackbits(packed, axis=1, count=shape[1] * shape[2] * self._bits)
            bit_weights = 1 << np.arange(self._bits, dtype=np.uint16)[::-1]
            return bits.reshape(*shape, self._bits) @ bit_weights
        if self._predictor == 3:
            deltas = np.frombuffer(raw, np.uint8).reshape(height, -1, self._samples)
            byte_planes = deltas.cumsum(axis=1, dtype=np.uint8).reshape(
                height, itemsize, -1
            )
            big_endian = np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
            return big_endian.view(self._stored.newbyteorder(">")).reshape(shape)
        if self._predictor == 2:
            deltas = np.frombuffer(raw, f"{self._stored.byteorder}u{itemsize}").reshape(
                shape
            )
            return deltas.cumsum(axis=1, dtype=f"u{itemsize}").view(
                self._stored.newbyteorder("=")
            )
        return np.frombuffer(raw, self._stored).reshape(shape)


@contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except DECODE_ERRORS as error:
        raise TiffError(str(error)) from error


def _parse_nodata(text: str | None, dtype: np.dtype) -> float | None:
    """Parse a nodata value at ``dtype`` precision. Return None if non-numeric or out of range."""
    try:
        value = float(text or "")
    except ValueError:
        return None
    if dtype.kind == "f":
        with np.errstate(over="ignore"):
            value = float(dtype.type(value))
        return None if math.isinf(value) else value
    limits = np.iinfo(dtype)
    return float(math.trunc(value)) if limits.min - 1 < value < limits.max + 1 else None
