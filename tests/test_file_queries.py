"""Test file archive jobs against an independent TIFF parser and a whole-raster reference warp."""

import hashlib
import math
import re
from collections import Counter
from dataclasses import replace
from itertools import product
from operator import itemgetter

import numpy as np

from rasterloom.plans.names import find_missing_tiles
from rasterloom.queries import archives, land
from tests.support import earth
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain import group_by, warp_file
from tests.support.raster import METHODS, Raster, normalize_nodata

CHECKSUM_SCHEMA = "n_valid bigint, value_sum double, moment double"
TILE_SCHEMA = "path string, tile_row int, tile_col int, width int, height int"


def readable_files(tables, name="land_files"):
    return [
        (file["path"], file["raster"]) for file in tables.files(name) if file["raster"]
    ]


def matching_files(tables, request):
    glob = request["src_glob"]
    pattern = None if glob is None else "[^/]*".join(map(re.escape, glob.split("*")))
    return [
        f
        for f in tables.files("land_files")
        if pattern and re.fullmatch(pattern, f["path"])
    ]


def parse_override(request):
    text = (request["no_data_value"] or "").strip(" ").lower()
    try:
        return (
            float(text)
            if text == "nan" or set(text) <= set("0123456789+-.e")
            else "malformed"
        )
    except ValueError:
        return "malformed" if text else None


def test_raster_catalog(spark, tables):
    expected = [
        (
            source,
            path,
            r.crs,
            r.width,
            r.height,
            r.bands,
            r.dtype,
            r.sentinel,
            *r.affine,
        )
        + (r["compression"], *r["layout"], r["tags"])
        for source in ("rain", "land")
        for path, r in readable_files(tables, f"{source}_files")
    ]
    schema = (
        "source string, path string, crs string, width int, height int, band_count int, "
        "dtype string, nodata double, a double, b double, c double, d double, e double, f double, "
        "compression string, tiled boolean, block_width int, block_height int, "
        "interleave string, tags array<string>"
    )
    assert_rows(
        archives.raster_catalog(spark, tables.folder),
        expected,
        schema,
        key=2,
        rel=1e-15,
    )


def test_validate_files(spark, tables):
    expected = []
    for source in ("rain", "land"):
        for file in tables.files(f"{source}_files"):
            r, flags = file["raster"], [None] * 3
            if not r:
                has_magic = file["content"][:4] in (
                    b"II*\0",
                    b"MM\0*",
                    b"II+\0",
                    b"MM\0+",
                )
                status = (
                    "damaged"
                    if has_magic
                    else "not_tiff" if file["content"] else "empty"
                )
            elif not r.placed:
                status = "no_affine" if r.code else "unknown_crs" if r.crs else "no_crs"
            else:
                status = "ok"
                flags = (
                    r.sentinel is not None,
                    bool(r.default_grid(3857)),
                    not r.checksums()[0],
                )
            expected.append((source, file["path"], status, bool(file["token"]), *flags))
    schema = (
        "source string, path string, status string, has_date boolean, has_sentinel boolean, "
        "fits_mercator boolean, all_nodata boolean"
    )
    assert_rows(archives.validate_files(spark, tables.folder), expected, schema, key=2)


def test_read_cells(spark, tables):
    expected = []
    for path, raster in readable_files(tables):
        for band, pixels in enumerate(raster.values, 1):
            py, px = np.nonzero(~np.isnan(pixels))
            values = pixels[py, px]
            min_max = (values.min(), values.max()) if len(values) else (None, None)
            expected.append(
                (
                    path,
                    band,
                    len(values),
                    *min_max,
                    values.sum(),
                    values @ (px + 2 * py),
                )
            )
    schema = (
        "path string, band int, n_valid bigint, value_min double, value_max double, "
        "value_sum double, moment double"
    )
    assert_rows(archives.read_cells(spark, tables.folder), expected, schema, key=2)


def test_recompress_files(spark, tables):
    sizes = {file["path"]: len(file["content"]) for file in tables.files("land_files")}
    expected = [
        (
            path,
            sizes[path],
            "deflate",
            r.width,
            r.height,
            r.dtype,
            r.sentinel,
            r["tags"],
            *r.checksums(),
        )
        for path, r in readable_files(tables)
    ]
    result = archives.recompress_files(spark, tables.folder)
    assert result.dtypes[2] == ("bytes_after", "bigint")
    schema = (
        "path string, bytes_before bigint, compression string, width int, height int, "
        f"dtype string, nodata double, tags array<string>, {CHECKSUM_SCHEMA}"
    )
    assert_rows(result.where("bytes_after > 0").drop("bytes_after"), expected, schema)


def test_retile_files(spark, tables):
    expected = [
        (
            path,
            row,
            column,
            tile.width,
            tile.height,
            *tile.affine[2::3],
            *tile.checksums(),
        )
        for path, raster in readable_files(tables)
        for row, column, tile in raster.tiles(1024)
    ]
    schema = f"{TILE_SCHEMA}, x_origin double, y_origin double, {CHECKSUM_SCHEMA}"
    assert_rows(archives.retile_files(spark, tables.folder), expected, schema, key=3)


def test_merge_tiles(spark, tables):
    def mosaic_key(file):
        path, r = file
        return (
            path.rpartition("/")[0],
            r.crs,
            r.dtype,
            r.bands,
            r.affine[0],
            r.affine[4],
        )

    georeferenced = sorted((path, r) for path, r in readable_files(tables) if r.placed)
    north_up = [
        (p, r)
        for p, r in georeferenced
        if r.affine[1] == r.affine[3] == 0 < min(r.affine[0], -r.affine[4])
    ]
    expected = []
    for (*_, bands, a, e), files in group_by(north_up, mosaic_key).items():
        tiles = [raster for _, raster in files]
        left, top = min(t.affine[2] for t in tiles), max(t.affine[5] for t in tiles)
        xs = [math.floor((t.affine[2] - left) / a + 0.5) for t in tiles]
        ys = [math.floor((t.affine[5] - top) / e + 0.5) for t in tiles]
        width = max(x + t.width for x, t in zip(xs, tiles))
        height = max(y + t.height for y, t in zip(ys, tiles))
        mosaic = np.full((bands, height, width), np.nan)
        for x, y, tile in zip(xs, ys, tiles):
            window = mosaic[:, y : y + tile.height, x : x + tile.width]
            np.copyto(window, tile.values, where=np.isnan(window))
        expected.append(
            (
                files[0][0],
                len(files),
                left,
                top,
                width,
                height,
                *Raster(None, (), mosaic).checksums(),
            )
        )
    schema = (
        "first_path string, n_files bigint, x_min double, y_max double, width int, "
        f"height int, {CHECKSUM_SCHEMA}"
    )
    assert_rows(archives.merge_tiles(spark, tables.folder), expected, schema)


def test_copy_files(spark, tables):
    expected = [
        (
            f["path"],
            f"tiles/{f['path']}",
            len(f["content"]),
            hashlib.sha256(f["content"]).hexdigest(),
        )
        for f in tables.rows("land_files")
    ]
    schema = "path string, object_key string, n_bytes bigint, sha256 string"
    assert_rows(archives.copy_files(spark, tables.folder), expected, schema)


def test_sequencefile_roundtrip(spark, tables):
    expected = [
        (f["name"], len(f["content"]), hashlib.sha256(f["content"]).hexdigest())
        + ((r.width, r.height, r.bands) if (r := f["raster"]) else (None, None, None))
        for f in tables.files("land_files")
    ]
    schema = "record_key string, n_bytes bigint, sha256 string, width int, height int, band_count int"
    assert_rows(
        archives.sequencefile_roundtrip(spark, tables.folder), expected, schema, key=3
    )


def test_key_collisions(spark, tables):
    expected = [
        (
            name,
            len(files),
            len({f["content"] for f in files}),
            sum(len(f["content"]) for f in files),
        )
        + (
            min(f["path"] for f in files),
            max(map(itemgetter("modification_time", "path"), files))[1],
        )
        for name, files in group_by(
            tables.files("land_files"), itemgetter("name")
        ).items()
        if len(files) > 1
    ]
    schema = (
        "record_key string, n_files bigint, n_contents bigint, n_bytes bigint, "
        "first_path string, newest_path string"
    )
    assert_rows(archives.key_collisions(spark, tables.folder), expected, schema)


def test_tile_inventory(spark, tables):
    def folder_and_extension(file):
        return file["folder"], (
            file["name"].rpartition(".")[2] if "." in file["name"] else ""
        )

    expected = []
    for group_key, files in group_by(
        tables.files("land_files"), folder_and_extension
    ).items():
        sizes = [len(file["content"]) for file in files]
        expected.append(
            (*group_key, len(sizes), sizes.count(0), sum(sizes), max(sizes))
        )
    assert_rows(archives.tile_inventory(spark, tables.folder), expected, key=2)


def test_missing_tiles(spark, tables):
    matches = (
        (re.fullmatch(r"(?i)(.*)_(\d+)_(\d+)\.tiff?", f["path"]), f)
        for f in tables.rows("land_files")
    )
    tile_sizes = {
        (m[1], int(m[2]), int(m[3])): file["length"] for m, file in matches if m
    }
    expected = []
    for tile_set, tile_keys in group_by(tile_sizes, itemgetter(0)).items():
        _, *axes = zip(*tile_keys)
        full_grid = product(
            [tile_set], *(range(min(axis), max(axis) + 1) for axis in axes)
        )
        expected += [tile for tile in full_grid if not tile_sizes.get(tile)]
    missing_ranges = collect_rows(archives.missing_tiles(spark, tables.folder))
    actual = [
        tile
        for name, top, bottom, left, right in missing_ranges
        for tile in product([name], range(top, bottom + 1), range(left, right + 1))
    ]
    assert sorted(actual) == sorted(expected) != []


def test_missing_tiles_handles_large_indexes_and_subfolders(spark):
    names = "t_7_100000 t_7_100002 far_0_5 far_9000000000_5 scene.tif/0_0 scene.tif/1_2 3_1 3_3"
    files = [(f"{name}.tif", 1) for name in names.split()] + [("only_4_4.tif", 0)]
    expected = [
        ("", 3, 3, 2, 2),
        ("far", 1, 8999999999, 5, 5),
        ("only", 4, 4, 4, 4),
        ("scene.tif/", 0, 0, 1, 2),
        ("scene.tif/", 1, 1, 0, 1),
        ("t", 7, 7, 100001, 100001),
    ]
    actual = find_missing_tiles(
        spark.createDataFrame(files, "path string, length bigint")
    )
    assert_rows(actual, expected, key=2)


def test_plan_workload(spark, tables):
    expected = []
    for folder, files in group_by(
        tables.files("land_files"), itemgetter("folder")
    ).items():
        plans = [
            (r, grid)
            for f in files
            if (r := f["raster"]) and (grid := r.default_grid(5070))
        ]
        sizes = [
            (grid.width * grid.height * r.bands, r.stored.itemsize) for r, grid in plans
        ]
        stats = (
            len(files),
            sum(len(f["content"]) for f in files),
            max(f["modification_time"] for f in files),
        )
        pixels = sum(r.stored.size for r, _ in plans), sum(count for count, _ in sizes)
        n_crs = len({r.crs for r, _ in plans})
        expected.append(
            (folder, *stats, len(plans), *pixels, sum(map(math.prod, sizes)), n_crs)
        )
    schema = (
        "folder string, n_files bigint, n_bytes bigint, newest timestamp_ntz, n_warpable bigint, "
        "source_pixels bigint, target_pixels bigint, target_bytes bigint, n_crs int"
    )
    assert_rows(archives.plan_workload(spark, tables.folder), expected, schema)


def test_sequencefile_job(spark, tables):
    expected = []
    for file in tables.files("land_files"):
        status, out = warp_file(file["raster"], 5070)
        output_fields = [None] * 12
        if out:
            header = (
                out.width,
                out.height,
                out.bands,
                out.dtype,
                out.sentinel,
                *out.outline()[2:],
            )
            output_fields = file["name"], *header, *out.checksums()
        expected.append((file["path"], status, *output_fields))
    schema = (
        "path string, status string, record_key string, width int, height int, band_count int, "
        f"dtype string, nodata double, res double, x_min double, y_max double, {CHECKSUM_SCHEMA}"
    )
    assert_rows(land.job_sequencefile(spark, tables.folder), expected, schema)


def test_sequencefile_job_with_options(spark, tables):
    expected = []
    for file in tables.files("land_files"):
        status, out = warp_file(
            file["raster"] and replace(file["raster"], nodata=0.0), 3857, "bilinear"
        )
        output_fields = (
            (file["name"], out.width, out.height, 0.0, *out.checksums())
            if out
            else [None] * 7
        )
        expected.append((file["path"], status, *output_fields))
    schema = (
        "path string, status string, record_key string, width int, height int, "
        f"nodata double, {CHECKSUM_SCHEMA}"
    )
    assert_rows(
        land.job_sequencefile_options(spark, tables.folder), expected, schema, rel=1e-8
    )


def test_retile_and_reproject(spark, tables):
    expected = [
        (path, row, column, *out.outline(), *out.checksums())
        for path, raster in readable_files(tables)
        for row, column, tile in raster.tiles(1024)
        if (out := warp_file(tile, 3857)[1])
    ]
    schema = f"{TILE_SCHEMA}, res double, x_min double, y_max double, {CHECKSUM_SCHEMA}"
    assert_rows(
        land.job_retile_reproject(spark, tables.folder), expected, schema, key=3
    )


def test_reprojection_to_national_grids_preserves_file_mean(spark, tables):
    sources = {
        path: r
        for path, r in readable_files(tables)
        if r.default_grid(5070) and r.sentinel is not None
    }
    rows = collect_rows(land.job_any_epsg(spark, tables.folder))
    assert Counter(row[1] for row in rows)["EPSG:5069"] == len(
        tables.rows("land_files")
    )
    n_compared = Counter()
    for path, crs, status, *_, n_valid, value_sum, _ in rows:
        if path in sources and sources[path].checksums()[0] > 500:
            values = sources[path].values
            assert status == "written"
            assert (
                abs(value_sum / n_valid - np.nanmean(values))
                <= 0.1 * np.nanstd(values) + 1e-9
            )
            n_compared[crs] += 1
    assert n_compared["EPSG:5069"] == n_compared["EPSG:3978"] > 0


def test_refresh_outputs(spark, tables):
    snapshot = {file["path"]: file for file in tables.files("land_files")}
    changes = [
        e for e in tables.files("land_uploads") if e["event_type"] in ("put", "delete")
    ]
    latest = {
        e["path"]: e for e in sorted(changes, key=itemgetter("event_time", "event_id"))
    }
    expected = []
    for path in snapshot.keys() | {
        path for path, event in latest.items() if event["event_type"] == "put"
    }:
        event, file = latest.get(path), snapshot.get(path)
        if not event or (file and event["event_time"] <= file["modification_time"]):
            action, raster = "unchanged", file["raster"]
        elif event["event_type"] == "delete":
            action, raster = "removed", None
        else:
            action = "replaced" if file else "added"
            raster = event["raster"]
        _, out = warp_file(raster, 5070)
        output_fields = (out.width, out.height, *out.checksums()) if out else [None] * 5
        expected.append((path, action, bool(out), *output_fields))
    schema = f"path string, action string, has_output boolean, width int, height int, {CHECKSUM_SCHEMA}"
    assert_rows(land.job_refresh_outputs(spark, tables.folder), expected, schema)


def test_run_requests(spark, tables):
    expected = []
    for request in tables.rows("warp_requests"):
        method = (
            "nearest"
            if request["sampling_method"] is None
            else request["sampling_method"]
        )
        epsg = (
            5070
            if request["dst_crs"] is None
            else earth.get_epsg_code(request["dst_crs"])
        )
        override, files = parse_override(request), matching_files(tables, request)
        errors = {
            "bad_method": method not in METHODS,
            "bad_crs": not epsg,
            "bad_nodata": override == "malformed",
            "no_files": not files,
        }
        if any(errors.values()):
            expected.append(
                (request["request_id"], max(errors, key=errors.get), *[None] * 4)
            )
            continue
        sources = [file["raster"] for file in files if file["raster"]]
        if override is not None:
            sources = [
                replace(r, nodata=override)
                for r in sources
                if normalize_nodata(override, r.dtype) is not None
            ]
        checksums = [
            out.checksums() for r in sources if (out := warp_file(r, epsg, method)[1])
        ]
        totals = sum(n for n, _, _ in checksums), sum(
            total for _, total, _ in checksums
        )
        expected.append(
            (request["request_id"], "done", len(files), len(checksums), *totals)
        )
    schema = (
        "request_id bigint, status string, n_matched bigint, n_written bigint, "
        "n_valid bigint, value_sum double"
    )
    assert_rows(land.job_run_requests(spark, tables.folder), expected, schema, rel=1e-8)


def test_resolve_nodata(spark, tables):
    expected = []
    for request in tables.rows("warp_requests"):
        override = parse_override(request)
        for file in (
            file for file in matching_files(tables, request) if file["raster"]
        ):
            dtype = file["raster"].dtype
            source_nodata = file["raster"].sentinel
            if override is None:
                resolved = "none" if source_nodata is None else "source", source_nodata
            elif override == "malformed":
                resolved = "malformed", None
            else:
                normalized = normalize_nodata(override, dtype)
                resolved = (
                    "out_of_range" if normalized is None else "override"
                ), normalized
            expected.append(
                (request["request_id"], file["path"], dtype, source_nodata, *resolved)
            )
    schema = (
        "request_id bigint, path string, dtype string, source_nodata double, "
        "origin string, nodata double"
    )
    assert_rows(
        land.resolve_nodata(spark, tables.folder), expected, schema, key=2, rel=0
    )


def test_destination_uri(spark, tables):
    expected = []
    for request in tables.rows("warp_requests"):
        scheme = "file"
        host = None
        directory = request["dst_dir"] or ""
        if "://" in directory:
            scheme, rest = directory.split("://", 1)
            host = rest.split("/")[0]
            directory = rest.removeprefix(host)
        target = directory.rstrip("/") + "/a.tif"
        destination = ("rejected", None, None)
        if scheme.lower() == "s3" and host:
            destination = "s3", host, target.lstrip("/")
        elif scheme.lower() == "file" and directory:
            destination = "local", None, target
        expected.append((request["request_id"], *destination))
    schema = "request_id bigint, sink string, bucket string, target string"
    assert_rows(land.destination_uri(spark, tables.folder), expected, schema)
