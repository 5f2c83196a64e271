"""Compare warp queries on decoded rasters with a brute-force, per-pixel reference warp."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from rasterloom.queries import warps
from tests.support import earth
from tests.support.compare import assert_rows, collect_rows
from tests.support.raster import METHODS

CELL_SCHEMA = "raster_id bigint, band int, px int, py int, value double"


@cache
def in_albers(tables, method):
    pairs = [(raster, raster.reproject(5070, method)) for raster in tables.regional()]
    return [(source, warped) for source, warped in pairs if warped]


def to_cell_rows(rasters):
    return [
        (raster["raster_id"], *cell)
        for raster in rasters
        if raster
        for cell in raster.cells()
    ]


@pytest.mark.parametrize("method", METHODS)
def test_albers_warp(spark, tables, method):
    query = (
        warps.warp_albers
        if method == "nearest"
        else getattr(warps, f"resample_{method}")
    )
    expected = to_cell_rows(warped for _, warped in in_albers(tables, method))
    float32_rtol = 0 if method in ("nearest", "mode") else 2e-7
    assert_rows(
        query(spark, tables.folder),
        expected,
        CELL_SCHEMA,
        4,
        float32_rtol,
        tolerance=1e-6,
    )


def test_world_mercator(spark, tables):
    expected = to_cell_rows(
        r.reproject(3857, world=True) for r in tables.rasters if r.is_global
    )
    assert_rows(
        warps.warp_world_mercator(spark, tables.folder), expected, CELL_SCHEMA, key=4
    )


def test_local_utm(spark, tables):
    expected = []
    for raster in tables.regional():
        lon, lat = earth.transform(
            raster.code, 4326, *raster.ground(raster.width / 2, raster.height / 2)
        )
        zone = min(max(math.floor((lon + 180) / 6 + 1e-9) + 1, 1), 60)
        warped = raster.reproject((32700 if lat < 0 else 32600) + zone)
        expected += [
            (raster["raster_id"], warped.crs, *cell) for cell in warped.cells()
        ]
    schema = CELL_SCHEMA.replace("band", "dst_crs string, band")
    assert_rows(warps.warp_local_utm(spark, tables.folder), expected, schema, key=5)


def test_approximate_warp_stays_within_an_eighth_of_a_pixel(spark, tables):
    rows_by_raster = defaultdict(list)
    for raster_id, *row in collect_rows(warps.warp_approximate(spark, tables.folder)):
        rows_by_raster[raster_id].append(row)
    max_error = 0
    for source, target in in_albers(tables, "nearest"):
        exact_u, exact_v = source.position(5070, *target.centres())
        rows = np.array(rows_by_raster.pop(source["raster_id"], [])).reshape(-1, 6)
        (band, px, py), (u, v, value) = rows.T[:3].astype(int), rows.T[3:]
        max_error = max(
            max_error, np.abs([u - exact_u[py, px], v - exact_v[py, px]]).max(initial=0)
        )
        source_values = source.at(np.floor(u + 1e-9), np.floor(v + 1e-9))
        assert (source_values[band - 1, np.arange(len(rows))] == value).all()

        rows_per_pixel = np.zeros(target.stored.shape, int)
        np.add.at(rows_per_pixel, (band - 1, py, px), 1)
        offsets = (-0.125, 0.125)
        neighbours = [
            source.at(np.floor(exact_u + i), np.floor(exact_v + j))
            for i in offsets
            for j in offsets
        ]
        assert (
            rows_per_pixel.max() <= 1
            and rows_per_pixel[~np.isnan(sum(neighbours))].all()
        )
    assert not rows_by_raster and 1e-6 < max_error <= 0.125


def test_roundtrip_error(spark, tables):
    expected = []
    for raster in tables.regional():
        if mercator := raster.reproject(3857):
            for band, (before, after) in enumerate(
                zip(raster.values, mercator.warp(raster).values), 1
            ):
                errors = np.abs(after - before)[~np.isnan(before)]
                valid_errors = errors[~np.isnan(errors)]
                error_stats = (
                    (valid_errors.mean(), valid_errors.max())
                    if len(valid_errors)
                    else (None, None)
                )
                if len(errors):
                    counts = (
                        len(errors),
                        len(errors) - len(valid_errors),
                        np.count_nonzero(valid_errors),
                    )
                    expected.append((raster["raster_id"], band, *counts, *error_stats))
    schema = (
        "raster_id bigint, band int, n_valid bigint, n_lost bigint, n_changed bigint, "
        "mean_abs_error double, max_abs_error double"
    )
    assert_rows(warps.roundtrip_error(spark, tables.folder), expected, schema, key=2)


def test_resampling_comparison(spark, tables):
    samples_by_key = defaultdict(list)
    for method in METHODS:
        for (source, warped), (_, nearest) in zip(
            in_albers(tables, method), in_albers(tables, "nearest")
        ):
            for before, after, baseline in zip(
                source.values, warped.stored, nearest.stored
            ):
                if (valid_mask := ~np.isnan(after)).any():
                    overshoot = np.maximum(
                        np.nanmin(before) - after, after - np.nanmax(before)
                    )
                    samples_by_key[source["layer"], method].append(
                        np.array([after, overshoot, after - baseline])[:, valid_mask]
                    )
    expected = []
    for key, samples in samples_by_key.items():
        values, overshoot, diffs = np.hstack(samples)
        expected.append(
            (
                *key,
                len(values),
                values.mean(),
                (overshoot > 0.001).sum(),
                np.nanmean(abs(diffs)),
            )
        )
    schema = (
        "layer string, method string, n_pixels bigint, value_mean double, n_overshoot bigint, "
        "mean_abs_diff double"
    )
    assert_rows(
        warps.resampling_comparison(spark, tables.folder),
        expected,
        schema,
        key=2,
        rel=1e-7,
    )
