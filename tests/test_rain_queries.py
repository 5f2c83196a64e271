"""Test the dated job and daily aggregates, batch and streaming, against Python reference code."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

import numpy as np

from rasterloom.queries import rainfall, streams
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain import group_by, warp_file
from tests.support.raster import grid

CHECKSUM_SCHEMA = "n_valid bigint, value_sum double, moment double"
RATE_SCHEMA = "n_files bigint, mean_rate double, max_rate double"
DAY = timedelta(days=1)


def dated_outputs(tables, extension):
    for file in tables.files("rain_files"):
        if file["path"].endswith(extension):
            yield file, *(
                warp_file(file["raster"], 3857, world=True)
                if file["token"]
                else ("no_date", None)
            )


def deduplicated_files(tables):
    valid_files = (
        f
        for f in tables.files("rain_files")
        if f["date"] and f["raster"] and f["raster"].placed
    )
    return {(file["name"], file["content"]): file for file in valid_files}.values()


def drop_unique_names(df, prefix_col, name_col):
    names = collect_rows(df.select(prefix_col, name_col).dropna(how="all"))
    assert len(set(names)) == len(names)
    assert all(
        name.startswith(prefix) and name.endswith(".tif") for prefix, name in names
    )
    return df.drop(name_col)


def test_dated_job(spark, tables):
    expected = []
    for file, status, out in dated_outputs(tables, "tif"):
        output_fields = [None] * 8
        if out:
            prefix = f"rainfall-wm-3IMERG.{file['token']}"
            output_fields = (
                prefix,
                out.width,
                out.height,
                out.sentinel,
                out["tags"],
                *out.checksums(),
            )
        expected.append((file["path"], status, *output_fields))
    result_df = drop_unique_names(
        rainfall.job_dated_files(spark, tables.folder), "prefix", "name"
    )
    schema = (
        "path string, status string, prefix string, width int, height int, nodata double, "
        f"tags array<string>, {CHECKSUM_SCHEMA}"
    )
    assert_rows(result_df, expected, schema)


def test_dated_job_writes_to_object_store(spark, tables):
    expected = []
    for file, status, out in dated_outputs(tables, ""):
        location = "grids.example", f"rain/3IMERG.{file['token']}"
        output_fields = (
            (*location, out.width, out.height, *out.checksums()) if out else [None] * 7
        )
        expected.append((file["path"], status, *output_fields))
    result_df = rainfall.job_dated_object_store(spark, tables.folder)
    schema = (
        "path string, status string, bucket string, key_prefix string, width int, "
        f"height int, {CHECKSUM_SCHEMA}"
    )
    assert_rows(
        drop_unique_names(result_df, "key_prefix", "object_key"), expected, schema
    )


def test_dated_stream(spark, tables):
    expected = [
        (file["path"], status)
        + (
            (f"rainfall-wm-3IMERG.{file['token']}", *out.checksums())
            if out
            else (None,) * 4
        )
        for file, status, out in dated_outputs(tables, "tif")
    ]
    result_df = drop_unique_names(
        streams.stream_dated_files(spark, tables.folder), "prefix", "name"
    )
    assert_rows(
        result_df,
        expected,
        f"path string, status string, prefix string, {CHECKSUM_SCHEMA}",
    )


def test_plan_output_names(spark, tables):
    files = tables.files("rain_files")
    token_counts = Counter(
        file["token"] for file in files if file["path"].endswith("tif")
    )
    expected = []
    for file in files:
        selected = file["path"].endswith("tif")
        token = file["token"]
        prefix_fields = (
            (f"rainfall-wm-3IMERG.{token}", token_counts[token])
            if selected and token
            else (None, None)
        )
        expected.append(
            (file["path"], file["name"], selected, token, file["date"], *prefix_fields)
        )
    schema = (
        "path string, name string, selected boolean, token string, file_date date, "
        "prefix string, n_same_prefix bigint"
    )
    assert_rows(rainfall.plan_output_names(spark, tables.folder), expected, schema)


def test_world_window(spark, tables):
    expected = []
    for file in tables.files("rain_files"):
        if (r := file["raster"]) and r.placed and r.in_degrees:
            (left, bottom, right, top), target = r.bounds, r.default_grid(
                3857, world=True
            )
            x_res = (right - left) / r.width
            y_res = (top - bottom) / r.height
            pixel_ratio = target.width * target.height / (r.width * r.height)
            window = 360 / x_res, 170.12 / y_res
            expected.append(
                (
                    file["path"],
                    x_res,
                    y_res,
                    *window,
                    *target.outline()[:3],
                    pixel_ratio,
                )
            )
    assert_rows(rainfall.world_window(spark, tables.folder), expected)


def test_daily_composite(spark, tables):
    world_grid = grid(4326, (5, 0, -180, 0, -5, 90), 72, 36)
    rates = defaultdict(list)
    for file in deduplicated_files(tables):
        for band, px, py, value in file["raster"].warp(world_grid).cells():
            if band == 1:
                rates[file["date"], px, py].append(value)
    expected = [
        (*pixel, len(values), sum(values) / len(values), max(values))
        for pixel, values in rates.items()
    ]
    schema = f"file_date date, px int, py int, {RATE_SCHEMA}"
    assert_rows(
        rainfall.rain_daily_composite(spark, tables.folder), expected, schema, key=3
    )


def test_station_series(spark, tables):
    ids, lon, lat = zip(
        *map(itemgetter("station_id", "lon", "lat"), tables.rows("rain_stations"))
    )
    rates = defaultdict(list)
    for file in deduplicated_files(tables):
        for station_id, value in zip(ids, file["raster"].under(4326, lon, lat)[0]):
            if not np.isnan(value):
                rates[station_id, file["date"]].append(value)
    expected = []
    for (station_id, day), values in rates.items():
        daily_means = [
            np.mean(day_rates)
            for lag in range(7)
            if (day_rates := rates.get((station_id, day - lag * DAY)))
        ]
        expected.append(
            (
                station_id,
                day,
                len(values),
                np.mean(values),
                max(values),
                np.mean(daily_means),
            )
        )
    schema = f"station_id bigint, file_date date, {RATE_SCHEMA}, week_mean double"
    assert_rows(
        rainfall.rain_station_series(spark, tables.folder), expected, schema, key=2
    )


def test_archive_gaps(spark, tables):
    valid_files = [
        f
        for f, _, out in dated_outputs(tables, "tif")
        if out and f["date"] and f["path"].count("/") > 1
    ]
    expected = [
        (feed, prev_date + DAY, next_date - DAY, (next_date - prev_date).days - 1)
        for feed, files in group_by(
            valid_files, lambda file: file["path"].split("/")[1]
        ).items()
        for prev_date, next_date in pairwise(sorted(file["date"] for file in files))
        if next_date - prev_date > DAY
    ]
    schema = "feed string, gap_start date, gap_end date, n_days int"
    assert_rows(
        rainfall.rain_archive_gaps(spark, tables.folder), expected, schema, key=2
    )


def test_daily_rain_stream(spark, tables):
    geographic_files = (
        file for file in deduplicated_files(tables) if file["raster"].in_degrees
    )
    expected = []
    for day, files in group_by(geographic_files, itemgetter("date")).items():
        rates, weights = [], []
        for raster in map(itemgetter("raster"), files):
            a, b, _, d, e, _ = raster.affine
            valid = ~np.isnan(raster.values[0])
            rates.extend(raster.values[0][valid])
            weights.extend(
                abs(a * e - b * d) * np.cos(np.radians(raster.centres()[1][valid]))
            )
        stats = (
            (max(rates), np.average(rates, weights=weights)) if rates else (None, None)
        )
        expected.append((day, len(files), len(rates), *stats))
    schema = "file_date date, n_files bigint, n_valid bigint, max_rate double, mean_rate double"
    assert_rows(streams.stream_daily_rain(spark, tables.folder), expected, schema)
