"""Test the TIFF reader and writer against an independent builder and parser, and Java ImageIO."""

import contextlib
import lzma

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rasterloom.geodesy.systems import EXTENDED, transform_arrays
from rasterloom.model import Grid, Layout, Profile, Window
from rasterloom.tiff import reader, writer
from rasterloom.tiff.codecs import DECODE_ERRORS
from rasterloom.tiff.reader import GeoTiff
from tests.support import tiffs
from tests.support.oddities import random_pixels
from tests.support.raster import INTEGER_DTYPES

DTYPES = (*INTEGER_DTYPES, "float32", "float64")
SHAPES = st.tuples(st.integers(1, 3), st.integers(1, 40), st.integers(1, 40))
GRID = Grid("EPSG:32615", 37, 21, 30.0, 0.0, 5e5, 0.0, -30.0, 4e6)


def read_all(data):
    tiff = GeoTiff(data)
    return tiff.read(tiff.profile.grid.window)


def java_read(spark, data):
    jvm = spark.sparkContext._jvm
    raster = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(data)
    ).getData()
    shape = raster.getHeight(), raster.getWidth(), raster.getNumBands()
    values = spark.sparkContext._gateway.new_array(jvm.double, int(np.prod(shape)))
    text = jvm.java.util.Arrays.toString(
        raster.getPixels(0, 0, shape[1], shape[0], values)
    )
    return np.array(text[1:-1].split(","), float).reshape(shape).transpose(2, 0, 1)


def java_recompress(spark, data, compression):
    jvm = spark.sparkContext._jvm
    imageio = jvm.javax.imageio
    output = jvm.java.io.ByteArrayOutputStream()
    image = imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(data))
    encoder = imageio.ImageIO.getImageWritersByFormatName("tiff").next()
    options = encoder.getDefaultWriteParam()
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    options.setCompressionMode(imageio.ImageWriteParam.MODE_EXPLICIT)
    options.setCompressionType(compression)
    encoder.setOutput(stream)
    encoder.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(output.toByteArray())


@settings(max_examples=150, deadline=None, database=None)
@given(
    SHAPES,
    st.sampled_from(DTYPES),
    st.sampled_from(list(tiffs.COMPRESSIONS)),
    st.sampled_from([{"tile": 16}, {"rows_per_strip": 7}, {}]),
    st.fixed_dictionaries(
        {"planar": st.booleans(), "big": st.booleans(), "order": st.sampled_from("<>")}
    ),
    st.booleans(),
    st.data(),
)
def test_reads_any_window_of_any_encoding(
    shape, dtype, compression, block_options, format_options, use_predictor, data
):
    pixels = random_pixels(shape, dtype, 0, 250 if dtype == "uint8" else 30000)
    pixels[:, : shape[1] // 2] = 9
    predictor = (2 if dtype in INTEGER_DTYPES else 3) if use_predictor else 1
    tiff = GeoTiff(
        tiffs.build_geotiff(
            pixels,
            compression=compression,
            predictor=predictor,
            **block_options,
            **format_options,
        )
    )
    full_window = tiff.profile.grid.window
    windows = list(
        full_window.split(data.draw(st.integers(5, 40)), data.draw(st.integers(5, 40)))
    )
    for window in data.draw(st.permutations(windows)):
        np.testing.assert_array_equal(
            tiff.read(window), pixels[window.within(full_window)], strict=True
        )


@pytest.mark.parametrize("compression", tiffs.COMPRESSIONS)
def test_large_strip_is_decoded_incrementally_across_splits(monkeypatch, compression):
    monkeypatch.setattr(reader, "PIECE_BYTES", 257)
    monkeypatch.setattr(reader, "_CHUNK_VALUES", 5000)
    pixels = random_pixels((1, 150, 200), "int16", 0, 9000)
    data = tiffs.build_geotiff(pixels, compression=compression)
    decoded = np.zeros_like(pixels)
    for split_index in range(3):
        for window, values, _ in GeoTiff(data).chunks(split_index, 3):
            decoded[window.within(Window(0, 0, 200, 150))] += values
    np.testing.assert_array_equal(decoded, pixels)


@settings(max_examples=60, deadline=None, database=None)
@given(
    SHAPES, st.sampled_from(DTYPES), st.booleans(), st.sampled_from(["pixel", "band"])
)
def test_written_files_round_trip_losslessly(shape, dtype, tiled, interleave):
    bands, height, width = shape
    grid = Grid("EPSG:4269", width, height, 0.1, 0.02, -100.0, 0.03, 0.1, 40.0)
    layout = (
        Layout(True, 16, 32, interleave)
        if tiled
        else Layout(False, width, 3, interleave)
    )
    pixels = random_pixels(shape, dtype)
    metadata = '<GDALMetadata><Item name="é"> &lt; </Item></GDALMetadata>'
    parsed = tiffs.parse(
        writer.encode_file(
            Profile(grid, dtype, bands, 7.0, layout, metadata=metadata), pixels
        )
    )
    assert (parsed.crs, parsed.affine, parsed.nodata, parsed["tags"]) == (
        "EPSG:4269",
        grid[3:],
        7,
        ["é= < "],
    )
    np.testing.assert_array_equal(parsed.stored, pixels, strict=True)


@pytest.mark.parametrize(("limit", "signature"), [(2**32, b"II*\0"), (500, b"II+\0")])
def test_writer_supports_unordered_and_missing_blocks(monkeypatch, limit, signature):
    monkeypatch.setattr(writer, "CLASSIC_LIMIT", limit)
    profile = Profile(GRID, "int16", 1, -1.0, Layout(True, 16, 16))
    pixels = random_pixels((1, 21, 37), "int16")
    indexes, blocks = zip(
        *list(writer.encode_blocks(profile, GRID.window, pixels))[:0:-1]
    )
    data = writer.build_file_header(
        profile, indexes, list(map(len, blocks))
    ) + b"".join(blocks)
    pixels[:, :16, :16] = -1
    assert data.startswith(signature)
    np.testing.assert_array_equal(tiffs.parse(data).stored, pixels)


@pytest.mark.parametrize(
    ("dtype", "bands"), [("uint8", 1), ("uint8", 3), ("uint16", 3), ("float32", 1)]
)
@pytest.mark.parametrize("layout", [Layout(True, 16, 16), Layout(False, 37, 5)])
def test_java_reads_written_files(spark, dtype, bands, layout):
    pixels = random_pixels((bands, 21, 37), dtype)
    data = writer.encode_file(Profile(GRID, dtype, bands, 0.0, layout), pixels)
    np.testing.assert_array_equal(java_read(spark, data), pixels)


@pytest.mark.parametrize("compression", ["LZW", "PackBits", "Deflate", "ZLib"])
def test_reads_files_written_by_java(spark, compression):
    pixels = random_pixels((1, 30, 900), "uint8", 0, 40)
    np.testing.assert_array_equal(
        read_all(java_recompress(spark, tiffs.build_geotiff(pixels), compression)),
        pixels,
    )


def test_lossy_compression_raises_error_with_compression_code(spark):
    with pytest.raises(DECODE_ERRORS, match="compression 7"):
        GeoTiff(
            java_recompress(
                spark, tiffs.build_geotiff(random_pixels((1, 27, 45), "uint8")), "JPEG"
            )
        )


@pytest.mark.parametrize(
    ("code", "compress"),
    [(34925, lzma.compress), (50000, lambda raw: pa.compress(raw, "zstd", True))],
)
def test_reads_lzma_and_zstd_compression(code, compress):
    pixels = random_pixels((1, 9, 11), "uint16")
    data = tiffs.build_geotiff(
        pixels, blocks=[compress(pixels.tobytes())], more={259: (3, [code])}
    )
    np.testing.assert_array_equal(read_all(data), pixels)


@pytest.mark.parametrize("bits", [1, 2, 4, 12])
def test_reads_bit_packed_samples(bits):
    pixels = random_pixels((1, 4, 11), "uint16", 0, 2**bits)
    bit_rows = (
        "".join(f"{value:0{bits}b}" for value in row) + "0" * (-11 * bits % 8)
        for row in pixels[0]
    )
    packed = b"".join(int(row, 2).to_bytes(len(row) // 8) for row in bit_rows)
    np.testing.assert_array_equal(
        read_all(tiffs.build_geotiff(pixels, blocks=[packed], more={258: (3, [bits])})),
        pixels,
    )


def test_reads_mask_image_as_alpha_band():
    size_tags = {256: (3, [3]), 257: (3, [1])}
    image_tags = size_tags | {258: (3, [8]), 273: (4, [8]), 279: (4, [3])}
    mask_tags = size_tags | {254: (4, [4]), 273: (4, [11]), 279: (4, [1])}
    data = tiffs.assemble_tiff(bytes([5, 6, 7, 0b10100000]), [image_tags, mask_tags])
    assert read_all(data).tolist() == [[[5, 6, 7]], [[255, 0, 255]]]
    assert GeoTiff(data).profile.valid(read_all(data))[0].tolist() == [
        [True, False, True]
    ]


@pytest.mark.parametrize(
    "code", [4267, 3857, 5069, 32733, 2263, 3031, 5041, 3035, 6933, 27700]
)
def test_user_defined_crs_round_trips(code):
    profile = Profile(
        GRID._replace(crs=EXTENDED.definitions[code]),
        "uint8",
        1,
        None,
        Layout(False, 37, 21),
    )
    data = writer.encode_file(profile, profile.blank(21, 37))
    assert tiffs.parse(data).crs == "EPSG:32767"
    lon_lat = np.array(10.0), np.array(50.0)
    user_defined_xy, epsg_xy = (
        transform_arrays(EXTENDED.find("EPSG:4326"), EXTENDED.find(crs), *lon_lat)
        for crs in (GeoTiff(data).profile.grid.crs, f"EPSG:{code}")
    )
    np.testing.assert_allclose(user_defined_xy, epsg_xy, rtol=0, atol=1e-5)


@pytest.mark.parametrize("compression", tiffs.COMPRESSIONS)
def test_corrupt_files_raise_only_decode_errors(compression):
    # The files are deliberately truncated and corrupted.
    data = tiffs.build_geotiff(
        random_pixels((2, 9, 9), "int16"),
        nodata=3,
        compression=compression,
        rows_per_strip=4,
    )
    for length in range(len(data)):
        with pytest.raises(DECODE_ERRORS):
            list(GeoTiff(data[:length]).chunks())
    for offset in range(len(data)):
        for byte in (b"\0", b"\xff"):
            with contextlib.suppress(*DECODE_ERRORS):
                list(GeoTiff(data[:offset] + byte + data[offset + 1 :]).chunks())
