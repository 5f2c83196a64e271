"""Write a DEFLATE GeoTIFF in two steps: compress blocks in any task, then prepend the header."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np

from rasterloom.model import Profile, Window
from rasterloom.tiff.directory import FIELD_TYPES, Tag
from rasterloom.tiff.geokeys import build_grid_tags

CLASSIC_LIMIT = 2**32

_DEFLATE = 8
_ZLIB_HEADER = b"\x78\x9c"
_ADLER_MODULUS = 65521
_SAMPLE_FORMATS = {"u": 1, "i": 2, "f": 3}
_COLOUR_SAMPLES = {2: 3, 5: 4, 6: 3, 8: 3}
_UNASSOCIATED_ALPHA = 2
_TYPE_CODES = {np.dtype(name): code for code, name in FIELD_TYPES.items()}


class Chunk(NamedTuple):
    """Metadata for a compressed payload: whole ``blocks`` with their ``sizes``, or a partial strip.

    A partial strip also has the ``raw_size`` and Adler-32 ``checksum`` of its uncompressed pixels.
    """

    blocks: Sequence[int]
    sizes: Sequence[int]
    raw_size: int | None = None
    checksum: int | None = None


def encode_chunks(
    profile: Profile, window: Window, pixels: np.ndarray
) -> Iterator[tuple[Chunk, bytes]]:
    """Compress a block-aligned window, or any range of full rows in a strip layout."""
    tiled, _, height, _ = profile.layout
    bottom = window.y + window.height
    ends_on_strip_boundary = bottom % height == 0 or bottom == profile.grid.height
    if tiled or (window.y % height == 0 and ends_on_strip_boundary):
        indexes, blocks = zip(*encode_blocks(profile, window, pixels))
        yield Chunk(indexes, list(map(len, blocks))), b"".join(blocks)
    else:
        yield from _encode_rows(profile, window, pixels)


def concat_chunks(
    profile: Profile, chunks: Sequence[Chunk], payloads: Iterable[bytes]
) -> tuple[int, Iterator[bytes]]:
    """Return the file's size and byte stream. A strip's chunks must be adjacent and in order."""
    trailers = []
    for _, block_chunks in groupby(chunks, lambda chunk: chunk.blocks[0]):
        *others, last = group = list(block_chunks)
        trailers += [b""] * len(others) + [
            b"" if last.checksum is None else _combine_adler32(group)
        ]
    lengths: dict[int, int] = {}
    for chunk, trailer in zip(chunks, trailers):
        for index, size in zip(chunk.blocks, chunk.sizes):
            lengths[index] = lengths.get(index, 0) + int(size) + len(trailer)
    header = build_file_header(profile, list(lengths), list(lengths.values()))
    body = (
        payload + trailer for payload, trailer in zip(payloads, trailers, strict=True)
    )
    return len(header) + sum(lengths.values()), chain([header], body)


def encode_blocks(
    profile: Profile, window: Window, pixels: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Compress a window that starts on a block boundary, yielding (block index, bytes) pairs."""
    tiled, width, height, _ = profile.layout
    planes, blocks_down, blocks_across = profile.block_counts
    for plane, bands in enumerate(np.split(pixels, planes)):
        for block in window.split(width, height):
            padded = np.zeros(
                (height if tiled else block.height, width, len(bands)), _stored(profile)
            )
            padded[: block.height, : block.width] = bands[
                block.within(window)
            ].transpose(1, 2, 0)
            index = (
                plane * blocks_down + block.y // height
            ) * blocks_across + block.x // width
            yield index, zlib.compress(padded)


def encode_file(profile: Profile, pixels: np.ndarray) -> bytes:
    """Encode a full pixel array as a complete GeoTIFF file."""
    indexes, blocks = zip(*encode_blocks(profile, profile.grid.window, pixels))
    return b"".join(
        [build_file_header(profile, indexes, list(map(len, blocks))), *blocks]
    )


def build_file_header(
    profile: Profile, indexes: Sequence[int], lengths: Sequence[int]
) -> bytes:
    """Build the header for blocks written in ``indexes`` order with the given byte ``lengths``.

    Unlisted tiles all share one blank tile. Files over 4 GiB are written as BigTIFF.
    """
    block_count = math.prod(profile.block_counts)
    blank_tile = b""
    if len(indexes) < block_count:
        tile = Window(0, 0, profile.layout.block_width, profile.layout.block_height)
        _, blank_tile = next(
            encode_blocks(profile, tile, profile.blank(tile.height, tile.width))
        )
    end_offsets = len(blank_tile) + np.cumsum(lengths, dtype=np.int64)
    offsets = np.zeros(block_count, np.uint64)
    sizes = np.full(block_count, len(blank_tile), np.uint64)
    offsets[list(indexes)], sizes[list(indexes)] = end_offsets - lengths, lengths

    tags = _build_tags(profile)
    tiled = profile.layout.tiled
    for big, offset_dtype in ((False, np.uint32), (True, np.uint64)):
        tags[Tag.TILE_LENGTHS if tiled else Tag.STRIP_LENGTHS] = sizes.astype(
            offset_dtype
        )
        file_offsets = tags[Tag.TILE_OFFSETS if tiled else Tag.STRIP_OFFSETS] = (
            offsets.astype(offset_dtype)
        )
        data_start = len(_pack_directory(tags, big))
        if data_start + end_offsets.max(initial=len(blank_tile)) < CLASSIC_LIMIT:
            break
    file_offsets += data_start
    return _pack_directory(tags, big) + blank_tile


def _encode_rows(
    profile: Profile, window: Window, pixels: np.ndarray
) -> Iterator[tuple[Chunk, bytes]]:
    """Deflate rows into byte-aligned chunks that can be concatenated into one stream per strip."""
    _, width, height, _ = profile.layout
    planes, blocks_down, _ = profile.block_counts
    for plane, bands in enumerate(np.split(pixels, planes)):
        for top in range(
            window.y - window.y % height, window.y + window.height, height
        ):
            rows = Window(0, top, width, height).overlap(window)
            raw = (
                bands[rows.within(window)]
                .transpose(1, 2, 0)
                .astype(_stored(profile))
                .tobytes()
            )
            is_last = rows.y + rows.height == min(top + height, profile.grid.height)
            compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
            payload = _ZLIB_HEADER * (rows.y == top) + compressor.compress(raw)
            payload += compressor.flush(zlib.Z_FINISH if is_last else zlib.Z_FULL_FLUSH)
            index = plane * blocks_down + top // height
            yield Chunk([index], [len(payload)], len(raw), zlib.adler32(raw)), payload


def _combine_adler32(chunks: Sequence[Chunk]) -> bytes:
    """Combine the Adler-32 checksums of consecutive chunks into a single checksum."""
    low, high = 1, 0
    for chunk in chunks:
        high = (
            high + (chunk.checksum >> 16) + chunk.raw_size * (low - 1)
        ) % _ADLER_MODULUS
        low = (low + (chunk.checksum & 0xFFFF) - 1) % _ADLER_MODULUS
    return struct.pack(">HH", high, low)


def _stored(profile: Profile) -> np.dtype:
    return np.dtype(profile.dtype).newbyteorder("<")


def _build_tags(profile: Profile) -> dict[Tag, np.ndarray]:
    dtype = _stored(profile)
    band_count = profile.band_count
    tiled, block_width, block_height, interleave = profile.layout
    photometric, palette, has_alpha = profile.colour
    extra_samples = np.zeros(
        max(band_count - _COLOUR_SAMPLES.get(photometric, 1), 0), np.uint16
    )
    extra_samples[-1:] = _UNASSOCIATED_ALPHA if has_alpha else 0
    tags = {
        Tag.WIDTH: np.uint32([profile.grid.width]),
        Tag.HEIGHT: np.uint32([profile.grid.height]),
        Tag.BITS_PER_SAMPLE: np.uint16([8 * dtype.itemsize] * band_count),
        Tag.COMPRESSION: np.uint16([_DEFLATE]),
        Tag.PHOTOMETRIC: np.uint16([photometric]),
        Tag.SAMPLES_PER_PIXEL: np.uint16([band_count]),
        Tag.PLANAR_CONFIGURATION: np.uint16([2 if interleave == "band" else 1]),
        Tag.EXTRA_SAMPLES: extra_samples,
        Tag.SAMPLE_FORMAT: np.uint16([_SAMPLE_FORMATS[dtype.kind]] * band_count),
        **build_grid_tags(profile.grid, profile.geokeys),
    }
    tags[Tag.TILE_HEIGHT if tiled else Tag.ROWS_PER_STRIP] = np.uint32([block_height])
    if tiled:
        tags[Tag.TILE_WIDTH] = np.uint32([block_width])
    if palette and dtype.itemsize <= 2:
        padding = 2 ** (8 * dtype.itemsize) - len(palette) // 3
        channels = np.uint16(palette).reshape(3, -1)
        tags[Tag.COLOUR_MAP] = np.pad(channels, ((0, 0), (0, padding))).ravel()
    text_tags = {
        Tag.DOCUMENT_NAME: profile.origin,
        Tag.METADATA: profile.metadata,
        Tag.NODATA: (
            None if profile.nodata is None else repr(profile.nodata).removesuffix(".0")
        ),
    }
    for tag, text in text_tags.items():
        if text:
            tags[tag] = np.frombuffer(f"{text}\0".encode(), "S1")
    return {tag: values for tag, values in tags.items() if len(values)}


def _pack_directory(tags: dict[Tag, np.ndarray], big: bool) -> bytes:
    """Serialize the TIFF header, a single IFD, and any tag values too large to store inline."""
    if big:
        header = struct.pack("<4sHHQQ", b"II+\0", 8, 0, 16, len(tags))
        pointer = struct.Struct("<Q")
    else:
        header = struct.pack("<4sIH", b"II*\0", 8, len(tags))
        pointer = struct.Struct("<I")
    values_start = len(header) + len(tags) * (4 + 2 * pointer.size) + pointer.size
    entries, overflow = bytearray(), bytearray()
    for tag, values in sorted(tags.items()):
        raw = values.astype(values.dtype.newbyteorder("<")).tobytes()
        entries += struct.pack("<HH", tag, _TYPE_CODES[values.dtype]) + pointer.pack(
            len(values)
        )
        if len(raw) <= pointer.size:
            entries += raw.ljust(pointer.size, b"\0")
        else:
            entries += pointer.pack(values_start + len(overflow))
            overflow += raw + bytes(len(raw) % 2)
    return header + entries + pointer.pack(0) + overflow
