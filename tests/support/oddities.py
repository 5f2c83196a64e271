"""Edge-case rows to append to the sample tables. All are synthetic, including the corrupt files."""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import tiffs

NAN, INF = math.nan, math.inf
BASE_TIME = datetime(2021, 5, 1)
ARC_SECOND = 1 / 3600

_SITE_AFFINE = (ARC_SECOND, 0, -100.0, 0, -ARC_SECOND, 40.0)


def write_edge_case_tables(samples_dir, output_dir):
    headers, cells = _rasters()
    rows_by_table = {
        "raster_headers": headers,
        "raster_cells": cells,
        "land_files": _to_file_rows(_land_files()),
        "rain_files": _to_file_rows(_rain_files()),
        "land_uploads": _uploads(),
        "warp_requests": _requests(),
        "ground_points": _ground_points(),
        "control_points": _control_points(),
        "clip_areas": _areas(),
        "rain_stations": [
            (-1, "edge", 180.0, 0.0),
            (-2, "corner", -180.0, 90.0),
            (-3, "lost", NAN, 0.0),
        ],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(samples_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )


def random_pixels(shape, dtype, low=1, high=200, seed=0):
    return np.random.default_rng(seed).uniform(low, high, shape).astype(dtype)


def _rasters():
    serpentine = np.full((1, 9, 300), 255.0)
    serpentine[:, ::2] = serpentine[:, 1::4, -1] = serpentine[:, 3::4, 0] = 10
    with_gaps = random_pixels((2, 70, 131), "int16", -3, 4).astype(float)
    with_gaps[:, 55:70, 58:70] = NAN
    with_gaps[0, 0, :3] = INF, -INF, -0.0
    extremes = random_pixels((1, 12, 12), "uint8", 0, 2) * 253.0 + 1
    rasters = [
        ("landcover", "EPSG:4326", _SITE_AFFINE, serpentine, "uint8", 255),
        (
            "landcover",
            "EPSG:5070",
            (30, 0, -120, 0, -30, 90),
            np.full((1, 7, 8), 20),
            "uint8",
            0,
        ),
        (
            "landcover",
            "EPSG:5070",
            (30, 0, 120.5, 0, 30, -60),
            np.full((1, 3, 3), 20),
            "uint8",
            0,
        ),
        ("elevation", " epsg:4269 ", _SITE_AFFINE, with_gaps, "int16", 0.9),
        (
            "imagery",
            "EPSG:4326",
            _SITE_AFFINE,
            random_pixels((3, 8, 70), "uint16", 900, 990),
            "uint16",
            0,
        ),
        (
            "imagery",
            "EPSG:4326",
            _SITE_AFFINE,
            random_pixels((1, 4, 4), "uint16"),
            "uint16",
            0,
        ),
        ("canopy", "EPSG:32733", (20, 35, 4e5, 4, -60, 7e6), extremes, "uint8", 255),
        (
            "canopy",
            "EPSG:32660",
            (30, 0, 833800, 0, -30, 300),
            random_pixels((1, 9, 20), "uint8"),
            "uint8",
            -1,
        ),
        (
            "Canopy/é",
            "EPSG:4326",
            (ARC_SECOND, 0, 20, 0, -ARC_SECOND, 80),
            random_pixels((1, 66, 70), "f4"),
            "complex",
            NAN,
        ),
        (
            "",
            "EPSG:3857",
            (40, 0, -80, 0, -40, 80),
            random_pixels((1, 4, 4), "f8", -9, 300),
            "uint8",
            NAN,
        ),
        (
            "rain",
            "EPSG:4269",
            (5, 0, 0, 0, 2.5, -90),
            random_pixels((1, 72, 72), "f4"),
            "float32",
            1e39,
        ),
        (
            "population",
            "EPSG:4326",
            (1, 2, 0, 2, 4, 0),
            random_pixels((1, 5, 5), "uint8"),
            "uint8",
            None,
        ),
        (
            "population",
            None,
            (None,) * 6,
            np.pad(np.ones((1, 3, 3)), ((0, 0), (1, 1), (1, 1))),
            "int32",
            None,
        ),
        ("population", "EPSG:4326", _SITE_AFFINE, np.ones((1, 0, 4)), "uint8", None),
        (
            "empty",
            "EPSG:4326",
            _SITE_AFFINE,
            np.full((2, 300, 2), NAN),
            "float32",
            -9999.9,
        ),
    ]
    headers = []
    cells = [
        (404, 1, 0, 0, 1.0),
        (1, 0, 0, 0, 1.0),
        (1, 1, -1, 0, 1.0),
        (4, 1, 60, 60, None),
    ]
    for raster_id, (layer, crs, affine, pixels, dtype, nodata) in enumerate(rasters, 1):
        bands, height, width = pixels.shape
        timestamp = BASE_TIME if raster_id % 3 else None
        headers.append(
            (
                raster_id,
                layer,
                timestamp,
                crs,
                width,
                height,
                *affine,
                dtype,
                bands,
                nodata,
            )
        )
        raster_cells = [
            (raster_id, b + 1, x, y, float(v))
            for (b, y, x), v in np.ndenumerate(pixels)
            if v == v
        ]
        out_of_bounds = [
            (1, width, 0),
            (1, 0, height),
            (bands + 1, 0, 0),
            (1, 2**31 - 1, 2**31 - 1),
        ]
        cells += (
            raster_cells
            + raster_cells[::7]
            + [(raster_id, *position, 1.0) for position in out_of_bounds]
        )
    return headers, cells


def _to_file_rows(contents):
    return [
        (path, BASE_TIME, len(content), content) for path, content in contents.items()
    ]


def _land_files():
    def make_tile(column_offset, nodata, seed):
        pixels = random_pixels((2, 6, 6), "int16", 0, 4, seed)
        return tiffs.build_geotiff(
            pixels, 32614, (30, 0, 5e5 + 30 * column_offset, 0, -30, 4e6), nodata
        )

    wide_tiff = tiffs.build_geotiff(
        random_pixels((1, 20, 1700), "uint8"),
        affine=_SITE_AFFINE,
        rows_per_strip=3,
        compression="deflate",
    )
    tags = {"a<b": ' "x" & y\n', "雨": ""}
    return {
        "top.tif": tiffs.build_geotiff(
            random_pixels((3, 5, 7), "uint32", 3e9, 4e9),
            tags=tags,
            planar=True,
            point=True,
        ),
        "odd/wide.tif": wide_tiff,
        "odd/torn.tif": wide_tiff[:30000] + bytes(50) + wide_tiff[30050:],
        "odd/_hidden/.a [1]+%20(b).tif": tiffs.build_geotiff(
            random_pixels((1, 1, 1), "f8"), nodata="nan"
        ),
        "odd/notes.tif.gz": b"II*",
        "odd/pole.tif": tiffs.build_geotiff(
            random_pixels((1, 5, 5), "f4"), affine=(1, 0, -100, 0, -1, 90)
        ),
        "odd/beyond.tif": tiffs.build_geotiff(
            random_pixels((1, 5, 5), "f4"), affine=(1, 0, -100, 0, -1, 91)
        ),
        "odd/set/a.tif": make_tile(4.5, 0, 1),
        "odd/set/b.tif": make_tile(0, 1, 2),
        "odd/set/top.tif": make_tile(1533, None, 3),
    }


def _rain_files():
    global_tiff = tiffs.build_geotiff(
        random_pixels((1, 9, 18), "int16", 0, 5), affine=(20, 0, -180, 0, -20, 90)
    )
    return {
        "2021.05.01.tif": global_tiff,
        "rain/odd/copy/2021.05.01.tif": global_tiff,
        "rain/odd/2021.05.01.tif": tiffs.build_geotiff(
            random_pixels((2, 4, 4), "f4"), affine=(9, 1, 0, 1, -9, 40)
        ),
        "rain/odd/2001.01.01.3IMERG.202105099.motif": global_tiff,
        "rain/odd/_3IMERG.00000101.tif": global_tiff,
        "rain/odd/3IMERG.20210229.tif": global_tiff,
        "rain/odd/3IMERG.20210503.tif": b"",
        "rain/2021.05.04/plain.tif": global_tiff,
    }


def _uploads():
    valid_tiff = tiffs.build_geotiff(random_pixels((1, 3, 3), "uint8"))
    wide_tiff = _land_files()["odd/wide.tif"]
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    events = [
        ("top.tif", "put", BASE_TIME, valid_tiff),
        ("new.tif", "delete", BASE_TIME + 12 * hour, None),
        ("new.tif", "put", BASE_TIME + 18 * hour + microsecond, wide_tiff),
        ("gone.tif", "put", BASE_TIME, valid_tiff),
        ("gone.tif", "delete", BASE_TIME, None),
        ("odd/wide.tif", "put", BASE_TIME + hour, None),
        ("odd/pole.tif", "PUT", BASE_TIME + hour, valid_tiff),
        ("gone.tif", "touch", BASE_TIME + 6 * hour, None),
    ]
    rows = [
        (k, path, event_type, event_time, datetime(2021, 4 + k, 9), content)
        for k, (path, event_type, event_time, content) in enumerate(events, 1)
    ]
    return rows + rows[:3]


def _requests():
    options = [
        ("*", "s3://b", "EPSG:32733", "lanczos", "+.5e1"),
        ("*/*/*", "S3://b//x//", " epsg:3857", "mode", "NaN"),
        ("odd/*/**p*.tif", "s3:///x", None, "average", " -0.9 "),
        ("odd/_hidden/.a [1]+%20(b).tif", "FILE://host/x", None, "cubic", "1e39"),
        ("odd/*e.tif", "file://", "EPSG:3857", "cubic_spline", None),
        ("odd/po.e.tif", "/", None, None, None),
        ("top*p.tif", "", None, None, None),
        ("top.tif", "a/s3://b", None, "Nearest", "1d"),
        ("top.tif", None, "", None, "inf"),
        ("odd/*", " s3://b", None, None, "0x10"),
    ]
    return [(k, BASE_TIME, *option) for k, option in enumerate(options, 1)] * 2


def _ground_points():
    points = [
        ("EPSG:4326", -100.0, 40.0),
        ("EPSG:4269", -100 + 64 * ARC_SECOND, 40 - 2 * ARC_SECOND),
        ("EPSG:4326", -179.999, 0.001),
        ("EPSG:5070", 0.0, 0.0),
        ("EPSG:5070", 120.0, 0.0),
        ("EPSG:5070", 0.0, 9e6),
        ("EPSG:4326", 10.0, -90.0),
        ("EPSG:3857", INF, 0.0),
        ("EPSG:32661", 5e5, 0.0),
        ("EPSG:4326\n", 0.0, 0.0),
    ]
    return [
        (k, BASE_TIME, BASE_TIME, *point, None) for k, point in enumerate(points, 1)
    ] * 2


def _control_points():
    grid_points = [(13, u, v) for u in (0.0, 2.5, 5.0) for v in (0.0, 5.0)]
    collinear_points = [(12, k / 3, 0.1 + k * 0.7) for k in range(6)]
    rows = [
        (raster_id, u, v, -100 + u * ARC_SECOND, 40 - v * ARC_SECOND)
        for raster_id, u, v in grid_points + collinear_points
    ]
    rows += [(404, NAN, 1.0, 0.0, 0.0), (404, 1.0, 1.0, 0.0, 91.0)]
    return [(k, *row) for k, row in enumerate(rows, 1)] * 2


def _areas():
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    radius = np.where(np.arange(400) % 2, 0.004, 0.012)
    rings = [
        zip(-99.982 + radius * np.cos(angles), 39.99 + radius * np.sin(angles)),
        [(-100.001, 40.001), (-99.96, 39.97), (-99.96, 40.001), (-100.001, 39.97)],
        [(-10, -80), (200, -80), (200, 89), (-10, 89), (-10, -80)],
        [(-101, 39), (-99, 39), (NAN, 41)],
        [],
    ]
    vertices = [[{"lon": lon, "lat": lat} for lon, lat in ring] for ring in rings]
    return [
        (k, None, ring) for k, ring in enumerate([*vertices, [*vertices[1], None]], 1)
    ]
