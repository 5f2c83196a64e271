"""Streaming decompression of TIFF blocks, keeping memory use low even for multi-gigabyte strips.

Each decoder takes an iterator of compressed chunks and yields decoded chunks.
"""

from __future__ import annotations

import lzma
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rasterloom.tiff.directory import TiffError

PIECE_BYTES = 1 << 20

_LZW_CLEAR, _LZW_END = 256, 257
_LZW_LITERALS = np.array([bytes([value]) for value in range(256)], object)
_LZW_CODE_WIDTHS = np.array(
    [min(size.bit_length(), 12) for size in range(_LZW_END + 1, 5120)]
)
_LZW_ENDS = _LZW_CODE_WIDTHS.cumsum()
_LZW_MASKS = (1 << _LZW_CODE_WIDTHS) - 1


def _decode_deflate(pieces: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for chunk in pieces:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, PIECE_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()
    if not decompressor.eof:
        raise TiffError("a DEFLATE stream is cut off")


def _decode_lzw(pieces: Iterator[bytes]) -> Iterator[bytes]:
    for codes in _iter_lzw_code_runs(pieces):
        # Code 258 + n decodes to the run's n-th sequence plus the first byte of the next one.
        sequences = _LZW_LITERALS[codes % 256].tolist()
        positions = np.flatnonzero(codes > _LZW_END)
        prefix_indices = codes[positions] - _LZW_END - 1
        if (prefix_indices >= positions).any():
            raise TiffError("an LZW code is not defined yet")
        for position, n in zip(positions.tolist(), prefix_indices.tolist()):
            sequences[position] = sequences[n]
            sequences[position] += sequences[n + 1][:1]
        yield b"".join(sequences)


def _iter_lzw_code_runs(pieces: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Yield each run of codes between Clear codes. A code's width depends only on its index."""
    data, bit_offset = b"", 0
    while True:
        while 8 * len(data) - bit_offset < _LZW_ENDS[-1] and (
            chunk := next(pieces, b"")
        ):
            data = data[bit_offset // 8 :] + chunk
            bit_offset = bit_offset % 8
        count = _LZW_ENDS.searchsorted(8 * len(data) - bit_offset, "right")
        padded = (
            bytes(3)
            + data[bit_offset // 8 : bit_offset // 8 + 2 * count + 1]
            + bytes(1)
        )
        windows_by_end_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1)
        end_bits = _LZW_ENDS[:count] + bit_offset % 8
        codes = (
            windows_by_end_byte[end_bits >> 3] >> 8 - (end_bits & 7)
            & _LZW_MASKS[:count]
        )
        control_positions = np.flatnonzero((codes == _LZW_CLEAR) | (codes == _LZW_END))
        length = control_positions[0] if len(control_positions) else count
        if length:
            yield codes[:length]
        if length == count or codes[length] == _LZW_END:
            return
        bit_offset += int(_LZW_ENDS[length])


def _decode_packbits(pieces: Iterator[bytes]) -> Iterator[bytes]:
    buffer = b""
    for chunk in pieces:
        buffer, position, decoded = buffer + chunk, 0, []
        while position < len(buffer):
            code = buffer[position]
            length, repeats = (
                (code + 1, 1) if code < 128 else (int(code > 128), 257 - code)
            )
            if position + length >= len(buffer):
                break
            decoded.append(buffer[position + 1 : position + 1 + length] * repeats)
            position += 1 + length
        buffer = buffer[position:]
        yield b"".join(decoded)


def _decode_lzma(pieces: Iterator[bytes]) -> Iterator[bytes]:
    return map(lzma.LZMADecompressor().decompress, pieces)


def _decode_zstd(pieces: Iterator[bytes]) -> Iterator[bytes]:
    stream = pa.CompressedInputStream(pa.BufferReader(b"".join(pieces)), "zstd")
    try:
        yield from iter(lambda: stream.read(PIECE_BYTES), b"")
    except OSError as error:
        raise TiffError(str(error)) from error


# Maps each TIFF compression code to its codec name and decoder.
DECODERS = {
    1: ("none", iter),
    5: ("lzw", _decode_lzw),
    8: ("deflate", _decode_deflate),
    32773: ("packbits", _decode_packbits),
    32946: ("deflate", _decode_deflate),
    34925: ("lzma", _decode_lzma),
    50000: ("zstd", _decode_zstd),
}

# Exceptions raised by corrupt data. Storage errors are excluded because they must fail the task.
DECODE_ERRORS = (
    ArithmeticError,
    LookupError,
    TypeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class DecodedStreamReader:
    """A forward-only reader over a decoder's output."""

    def __init__(self, pieces: Iterator[bytes]):
        self.position = 0
        self._pieces = pieces
        self._ahead = b""

    def read(self, start: int, stop: int) -> bytes:
        """Return the decoded bytes in ``[start, stop)``. ``start`` must be at least ``position``."""
        parts = []
        while True:
            consumed = self._ahead[: stop - self.position]
            parts.append(consumed[max(start - self.position, 0) :])
            self.position += len(consumed)
            if self.position == stop:
                self._ahead = self._ahead[len(consumed) :]
                return b"".join(parts)
            self._ahead = next(self._pieces, None)
            if self._ahead is None:
                raise TiffError("a block holds too few pixels")

    def finish(self) -> None:
        """Exhaust the decoder so that it checks the block for truncation."""
        for _ in self._pieces:
            pass
