"""Reference encoder and decoder for small TIFFs, implemented directly from the specification."""

import struct
import zlib
from itertools import product
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import numpy as np

from tests.support.raster import Raster

COMPRESSIONS = {"none": 1, "lzw": 5, "deflate": 8, "packbits": 32773}
_FORMATS = {1: "B", 2: "B", 3: "H", 4: "I", 7: "B", 12: "d", 16: "Q"}


def build_geotiff(
    pixels,
    epsg=4326,
    affine=(0.01, 0, -100, 0, -0.01, 40),
    nodata=None,
    *,
    tags=None,
    compression="none",
    predictor=1,
    tile=None,
    rows_per_strip=None,
    planar=False,
    order="<",
    big=False,
    point=False,
    more=None,
    blocks=None,
):
    """Encode a GeoTIFF. ``more`` adds or overrides tags; ``blocks`` replaces the encoded pixels."""
    bands, height, width = pixels.shape
    block_width, block_height = (
        (tile, tile) if tile else (width, rows_per_strip or height)
    )
    if blocks is None:
        blocks = []
        block_origins = range(0, height, block_height), range(0, width, block_width)
        for plane, y, x in product(
            pixels[:, None] if planar else [pixels], *block_origins
        ):
            block = plane[:, y : y + block_height, x : x + block_width]
            if tile:
                padding = (0, 0), (0, tile - block.shape[1]), (0, tile - block.shape[2])
                block = np.pad(block, padding, constant_values=77)
            blocks.append(
                _compress(
                    _apply_predictor(block.transpose(1, 2, 0), predictor, order),
                    compression,
                )
            )

    header_size = 16 if big else 8
    offset_type = 16 if big else 4
    fields = {
        256: (4, [width]),
        257: (4, [height]),
        258: (3, [8 * pixels.itemsize] * bands),
        259: (3, [COMPRESSIONS[compression]]),
        262: (3, [1]),
        277: (3, [bands]),
        284: (3, [1 + planar]),
        317: (3, [predictor]),
        339: (3, ["_uif".index(pixels.dtype.kind)] * bands),
        324 if tile else 273: (
            offset_type,
            [header_size + sum(map(len, blocks[:k])) for k in range(len(blocks))],
        ),
        325 if tile else 279: (offset_type, list(map(len, blocks))),
        **(
            {322: (3, [tile]), 323: (3, [tile])} if tile else {278: (4, [block_height])}
        ),
    }
    if affine:
        a, b, c, d, e, f = affine
        if b or d or e > 0:
            fields[34264] = 12, [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1]
        else:
            fields |= {33550: (12, [a, -e, 0]), 33922: (12, [0, 0, 0, c, f, 0])}
    if epsg:
        crs_key = 2048 if 4000 < epsg < 5000 else 3072
        fields[34735] = 3, [1, 1, 0, 2, 1025, 0, 1, 1 + point, crs_key, 0, 1, epsg]
    if nodata is not None:
        fields[42113] = 2, f"{nodata}\0".encode()
    if tags:
        items = "".join(
            f"<Item name={quoteattr(k)}>{escape(v)}</Item>" for k, v in tags.items()
        )
        fields[42112] = 2, f"<GDALMetadata>{items}</GDALMetadata>\0".encode()
    return assemble_tiff(b"".join(blocks), [fields | (more or {})], order, big)


def assemble_tiff(body, directories, order="<", big=False):
    """Serialise a TIFF as its header, ``body`` and a chain of image file directories (IFDs)."""
    offset_fmt, offset_size = ("Q", 8) if big else ("I", 4)
    version = (
        struct.pack(f"{order}3H", 43, 8, 0) if big else struct.pack(f"{order}H", 42)
    )
    data = bytearray(
        (b"II" if order == "<" else b"MM") + version + bytes(offset_size) + body
    )
    ifd_pointer_pos = offset_size
    for fields in directories:
        ifd = struct.pack(order + ("Q" if big else "H"), len(fields))
        for tag, (field_type, values) in sorted(fields.items()):
            raw = struct.pack(f"{order}{len(values)}{_FORMATS[field_type]}", *values)
            if len(raw) > offset_size:
                raw, data = struct.pack(order + offset_fmt, len(data)), data + raw
            ifd += struct.pack(
                f"{order}HH{offset_fmt}", tag, field_type, len(values)
            ) + raw.ljust(offset_size, b"\0")
        struct.pack_into(order + offset_fmt, data, ifd_pointer_pos, len(data))
        data += ifd + bytes(offset_size)
        ifd_pointer_pos = len(data) - offset_size
    return bytes(data)


def parse(data):
    """Parse TIFF bytes into a raster, or return None if they are unreadable."""
    try:
        return _parse(data)
    except (struct.error, zlib.error, KeyError, IndexError, TypeError, ValueError):
        return None


def read_fields(data):
    order = {b"II": "<", b"MM": ">"}[data[:2]]
    big = {42: False, 43: True}[struct.unpack_from(order + "H", data, 2)[0]]
    offset_fmt, offset_size = ("Q", 8) if big else ("I", 4)
    (ifd_offset,) = struct.unpack_from(order + offset_fmt, data, offset_size)
    (n_entries,) = struct.unpack_from(order + ("Q" if big else "H"), data, ifd_offset)
    fields = {}
    for k in range(n_entries):
        entry_offset = ifd_offset + (8 if big else 2) + k * (4 + 2 * offset_size)
        tag, field_type, count, pointer = struct.unpack_from(
            f"{order}HH2{offset_fmt}", data, entry_offset
        )
        value_fmt = f"{order}{count}{_FORMATS[field_type]}"
        value_offset = (
            pointer
            if struct.calcsize(value_fmt) > offset_size
            else entry_offset + 4 + offset_size
        )
        fields[tag] = struct.unpack_from(value_fmt, data, value_offset)
    return order, fields


def _parse(data):
    order, fields = read_fields(data)
    scalars = {tag: values[0] for tag, values in fields.items()}
    width = scalars[256]
    height = scalars[257]
    bands = scalars.get(277, 1)
    dtype = np.dtype(f"{order}{'_uif'[scalars.get(339, 1)]}{scalars[258] // 8}")
    tiled = 322 in fields
    planar = scalars.get(284) == 2 and bands > 1
    block_width, block_height = (
        (scalars[322], scalars[323])
        if tiled
        else (width, min(scalars.get(278, height), height))
    )
    compression = {code: name for name, code in COMPRESSIONS.items()}[scalars[259]]

    pixels = np.zeros((bands, height + block_height, width + block_width), dtype.name)
    blocks = product(
        range(bands if planar else 1),
        range(0, height, block_height),
        range(0, width, block_width),
    )
    offsets_and_sizes = fields[324 if tiled else 273], fields[325 if tiled else 279]
    for (band, y, x), offset, size in zip(blocks, *offsets_and_sizes, strict=True):
        shape = (
            block_height if tiled else min(block_height, height - y),
            block_width,
            1 if planar else bands,
        )
        raw = _decompress(struct.unpack_from(f"{size}s", data, offset)[0], compression)
        block = _undo_predictor(raw, scalars.get(317, 1), dtype, shape).transpose(
            2, 0, 1
        )
        pixels[band : band + shape[2], y : y + shape[0], x : x + block_width] = block

    geo_key_directory = fields.get(34735, ())
    geo_keys = dict(zip(geo_key_directory[4::4], geo_key_directory[7::4]))
    affine = (None,) * 6
    if 33550 in fields:
        (a, e, _), (u, v, _, x, y, _) = fields[33550], fields[33922]
        affine = a, 0.0, x - u * a, 0.0, -e, y + v * e
    elif 34264 in fields:
        affine = tuple(fields[34264][k] for k in (0, 1, 3, 4, 5, 7))
    if geo_keys.get(1025) == 2 and None not in affine:
        a, b, c, d, e, f = affine
        affine = a, b, c - a / 2 - b / 2, d, e, f - d / 2 - e / 2
    epsg = geo_keys.get(3072, geo_keys.get(2048))
    text_fields = {
        tag: bytes(fields[tag][:-1]).decode() for tag in (42112, 42113) if tag in fields
    }
    items = ElementTree.fromstring(text_fields.get(42112, "<none/>"))
    metadata = {
        "tags": sorted(f"{item.get('name')}={item.text or ''}" for item in items),
        "compression": compression,
        "layout": (tiled, block_width, block_height, "band" if planar else "pixel"),
    }
    nodata = float(text_fields[42113]) if 42113 in text_fields else None
    return Raster(
        epsg and f"EPSG:{epsg}",
        affine,
        pixels[:, :height, :width],
        dtype.name,
        nodata,
        metadata,
    )


def _apply_predictor(block, predictor, order):
    if predictor == 3:
        rows = block.astype(f">f{block.itemsize}", order="C").view("u1")
        rows = rows.reshape(len(block), -1, block.itemsize).transpose(0, 2, 1)
        block = rows.reshape(len(block), -1, block.shape[2])
    if predictor > 1:
        block = np.concatenate([block[:, :1], block[:, 1:] - block[:, :-1]], axis=1)
    return block.astype(block.dtype.newbyteorder(order)).tobytes()


def _undo_predictor(raw, predictor, dtype, shape):
    values = np.frombuffer(raw, dtype, np.prod(shape)).reshape(shape).copy()
    deltas = (
        values.view("u1").reshape(shape[0], -1, shape[2]) if predictor == 3 else values
    )
    for k in range(1, deltas.shape[1] if predictor > 1 else 0):
        deltas[:, k] += deltas[:, k - 1]
    if predictor == 3:
        interleaved = (
            deltas.reshape(shape[0], dtype.itemsize, -1).transpose(0, 2, 1).tobytes()
        )
        return np.frombuffer(interleaved, f">f{dtype.itemsize}").reshape(shape)
    return values


def _compress(raw, compression):
    if compression == "packbits":
        runs = (raw[k : k + 5] for k in range(0, len(raw), 5))
        return b"".join(
            (
                bytes([252, run[0], 128])
                if run == run[:1] * 5
                else bytes([len(run) - 1]) + run
            )
            for run in runs
        )
    if compression == "lzw":
        bits, table, prefix = f"{256:09b}", {}, b""
        for symbol in (raw[k : k + 1] for k in range(len(raw) + 1)):
            if symbol and (not prefix or prefix + symbol in table):
                prefix += symbol
                continue
            bits += (
                f"{table.get(prefix, prefix[0]):0{(258 + len(table)).bit_length()}b}"
            )
            table[prefix + symbol if symbol else None], prefix = (
                258 + len(table),
                symbol,
            )
            if len(table) == 4094 - 258:
                bits, table = bits + f"{256:012b}", {}
        bits += f"{257:0{(258 + len(table)).bit_length()}b}"
        return bytes(
            int(bits[k : k + 8].ljust(8, "0"), 2) for k in range(0, len(bits), 8)
        )
    return zlib.compress(raw) if compression == "deflate" else raw


def _decompress(compressed, compression):
    raw, offset = bytearray(), 0
    if compression == "packbits":
        while offset < len(compressed):
            n = struct.unpack_from("b", compressed, offset)[0]
            n_bytes = n + 1 if n >= 0 else int(n != -128)
            raw += compressed[offset + 1 : offset + 1 + n_bytes] * max(1 - n, 1)
            offset += 1 + n_bytes
        return raw
    if compression == "lzw":
        bits = "".join(f"{byte:08b}" for byte in compressed)
        sequences = []
        while True:
            code_width = min((258 + len(sequences)).bit_length(), 12)
            code = int(bits[offset : offset + code_width], 2)
            offset = offset + code_width
            if code in (256, 257):
                raw, sequences = raw + b"".join(sequences), []
                if code == 257:
                    return raw
            elif code < 256:
                sequences.append(bytes([code]))
            else:
                sequences.append(sequences[code - 258])
                sequences[-1] += sequences[code - 257][:1]
    return zlib.decompress(compressed) if compression == "deflate" else compressed
