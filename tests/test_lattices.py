"""Test aligned pixel grids, seams between unaligned tiles, and area-weighted regridding."""

import math
from collections import defaultdict
from itertools import permutations, product
from operator import itemgetter

import numpy as np
import pytest

from rasterloom.jobs.collection import CollectionJob
from rasterloom.jobs.seams import measure_seams
from rasterloom.queries import land, warps
from rasterloom.sources.folders import scan_files
from tests.support import earth, tiffs
from tests.support.compare import assert_rows, collect_rows
from tests.support.folders import read_tree, write_tree
from tests.support.oddities import ARC_SECOND, random_pixels
from tests.support.plain import group_by
from tests.support.raster import grid


def warp_to_aligned_grid(raster, resolution=30.0):
    left, bottom, right, top = raster.footprint(5070)
    left, bottom = (math.floor(edge / resolution + 1e-9) for edge in (left, bottom))
    right, top = (math.ceil(edge / resolution - 1e-9) for edge in (right, top))
    affine = resolution, 0.0, left * resolution, 0.0, -resolution, top * resolution
    return raster.warp(grid(5070, affine, right - left, top - bottom)).as_file()


def reference_seam(first, second):
    """Compute overlap and gap areas by splitting the plane at every pixel edge of both grids."""
    grids = [tile.default_grid(5070) for tile in (first, second)]
    xs = np.unique(
        [x for g in grids for x in g.ground(np.arange(-9, g.width + 10), 0)[0]]
    )
    ys = np.unique(
        [y for g in grids for y in g.ground(0, np.arange(-9, g.height + 10))[1]]
    )
    midpoints = (xs[1:] + xs[:-1]) / 2, (ys[1:] + ys[:-1]) / 2

    def valid_mask(tile, target_grid):
        res, _, left, _, _, top = target_grid.affine
        u, v = np.floor((midpoints[0] - left) / res), np.floor(
            (top - midpoints[1]) / res
        )
        (u, columns), (v, rows) = (
            np.unique(indices, return_inverse=True) for indices in (u, v)
        )
        values = tile.under(5070, *target_grid.ground(*np.meshgrid(u + 0.5, v + 0.5)))[
            0
        ]
        return ~np.isnan(values)[np.ix_(rows, columns)]

    tile_pairs = (first, second), (second, first)
    masks = (valid_mask(a, grids[0]) & valid_mask(b, grids[1]) for a, b in tile_pairs)
    return [np.diff(ys) @ mask @ np.diff(xs) for mask in masks]


def reference_seams(files):
    def grid_key(file):
        return (
            file[0].rpartition("/")[0],
            file[1].crs,
            *itemgetter(0, 1, 3, 4)(file[1].affine),
        )

    for tiles in group_by(
        [f for f in files if f[1] and f[1].default_grid(5070)], grid_key
    ).values():
        for (first_path, first), (second_path, second) in permutations(tiles, 2):
            corner = first.position(first.code, *map(np.array, second.affine[2::3]))
            for side, offset in (
                ("right", (first.width, 0)),
                ("below", (0, first.height)),
            ):
                if np.abs(np.subtract(corner, offset)).max() <= 0.001:
                    yield first_path, second_path, side, *reference_seam(first, second)


def clip_polygon(polygon, axis, limit, sign):
    """Clip a polygon to an axis-aligned half-plane using the Sutherland-Hodgman algorithm."""
    clipped = []
    for p, q in zip(polygon, polygon[1:] + polygon[:1]):
        a, b = sign * (p[axis] - limit), sign * (q[axis] - limit)
        clipped += [p] * (a >= 0)
        if a * b < 0:
            clipped.append([p[k] + (q[k] - p[k]) * a / (a - b) for k in (0, 1)])
    return clipped


def polygon_area(polygon):
    edges = zip(polygon, polygon[1:] + polygon[:1])
    return abs(sum(p[0] * q[1] - q[0] * p[1] for p, q in edges)) / 2


def intersecting_grid_cells(polygon):
    """Yield (gx, gy, overlap area, fraction of polygon) for each 100 m cell in its bounding box."""
    ranges = (
        range(int(min(coords) // 100), int(max(coords) // 100) + 1)
        for coords in zip(*polygon)
    )
    for gx, gy in product(*ranges):
        clipped = unclipped = [(x - 100 * gx, y - 100 * gy) for x, y in polygon]
        for half_plane in ((0, 0, 1), (0, 100, -1), (1, 0, 1), (1, 100, -1)):
            clipped = clip_polygon(clipped, *half_plane)
        yield gx, gy, polygon_area(clipped), polygon_area(clipped) / polygon_area(
            unclipped
        )


def test_warp_to_resolution(spark, tables):
    expected = []
    for file in tables.files("land_files"):
        raster, output_fields = file["raster"], [None] * 9
        status = (
            "no_grid"
            if raster and raster.placed
            else "unplaced" if raster else "unreadable"
        )
        if raster and raster.regional and raster.footprint(5070):
            status = "written"
            out = warp_to_aligned_grid(raster)
            output_fields = (
                out.width,
                out.height,
                out.sentinel,
                *out.outline()[2:],
                *out.checksums(),
            )
        expected.append((file["path"], status, *output_fields))
    schema = (
        "path string, status string, width int, height int, nodata double, res double, "
        "x_min double, y_max double, n_valid bigint, value_sum double, moment double"
    )
    assert_rows(land.warp_to_resolution(spark, tables.folder), expected, schema)


def test_adjacent_tiles_on_aligned_grid_have_no_gaps_or_overlaps(spark, tmp_path):
    pixels = random_pixels((1, 30, 80), "uint8")
    files = {
        "west.tif": tiffs.build_geotiff(
            pixels[..., :40], 4326, (ARC_SECOND, 0, -110, 0, -ARC_SECOND, 40), 0
        ),
        "east.tif": tiffs.build_geotiff(
            pixels[..., 40:],
            4326,
            (ARC_SECOND, 0, -110 + 40 * ARC_SECOND, 0, -ARC_SECOND, 40),
            0,
        ),
        "ready.tif": tiffs.build_geotiff(
            pixels, 5070, (30, 0, -1_200_030, 0, -30, 2_100_000), 0
        ),
    }
    job = CollectionJob(resolution=30)
    job.to_folder(
        scan_files(spark, write_tree(tmp_path / "in", files)), f"{tmp_path}/out"
    )
    outputs = {
        name: tiffs.parse(data) for name, data in read_tree(tmp_path / "out").items()
    }

    def georeferenced_cells(raster):
        return [(*raster.ground(px, py), value) for _, px, py, value in raster.cells()]

    reference = warp_to_aligned_grid(
        tiffs.parse(
            tiffs.build_geotiff(
                pixels, 4326, (ARC_SECOND, 0, -110, 0, -ARC_SECOND, 40), 0
            )
        )
    )
    tile_cells = georeferenced_cells(outputs["west.tif"]) + georeferenced_cells(
        outputs["east.tif"]
    )
    assert sorted(tile_cells) == sorted(georeferenced_cells(reference))
    assert outputs["ready.tif"].outline() == (80, 30, 30, -1_200_030, 2_100_000)
    assert np.array_equal(outputs["ready.tif"].stored, pixels)


def test_tile_seams(spark, tables):
    expected = list(
        reference_seams([(f["path"], f["raster"]) for f in tables.files("land_files")])
    )
    schema = "first_path string, second_path string, side string, overlap_m2 double, gap_m2 double"
    assert_rows(
        land.job_tile_seams(spark, tables.folder),
        expected,
        schema,
        key=2,
        tolerance=0.01,
    )
    assert sum(min(row[3:]) > 100 for row in expected) > 10


def test_measure_seams_handles_long_seams_and_aligned_grids(spark, tmp_path):
    small = random_pixels((1, 6, 8), "uint8")
    wide = random_pixels((1, 4, 1100), "uint8")
    files = {
        "even/a.tif": tiffs.build_geotiff(small, 5070, (30, 0, 15, 0, -30, 900)),
        "even/b.tif": tiffs.build_geotiff(small, 5070, (30, 0, 255, 0, -30, 900)),
        "even/nearly.tif": tiffs.build_geotiff(
            small, 5070, (30, 0, 14.98, 0, -30, 720)
        ),
        "even/too far.tif": tiffs.build_geotiff(
            small, 5070, (30, 0, 15.04, 0, -30, 720)
        ),
        "long/a.tif": tiffs.build_geotiff(
            wide, 4326, (ARC_SECOND, 0, -110, 0, -ARC_SECOND, 40)
        ),
        "long/b.tif": tiffs.build_geotiff(
            wide, 4326, (ARC_SECOND, 0, -110, 0, -ARC_SECOND, 40 - 4 * ARC_SECOND)
        ),
    }
    expected = list(
        reference_seams([(path, tiffs.parse(data)) for path, data in files.items()])
    )
    actual = measure_seams(spark, write_tree(tmp_path, files), "EPSG:5070")
    assert_rows(actual, expected, key=2, tolerance=0.01)
    assert len(expected) == 3 and expected[0][3:] == pytest.approx((0, 0), abs=1e-6)


def test_regrid_conservative(spark, tables):
    covered_area, totals, population_ids = defaultdict(float), defaultdict(float), set()
    for raster in (r for r in tables.regional() if r["layer"] != "landcover"):
        edges = np.meshgrid(np.arange(raster.width + 1), np.arange(raster.height + 1))
        corners = np.dstack(earth.transform(raster.code, 5070, *raster.ground(*edges)))
        population_ids |= (
            {raster["raster_id"]} if raster["layer"] == "population" else set()
        )
        for band, px, py, value in raster.cells():
            polygon = corners[
                [py, py, py + 1, py + 1], [px, px + 1, px + 1, px]
            ].tolist()
            for gx, gy, area, fraction in intersecting_grid_cells(polygon):
                key = raster["raster_id"], band, gx, gy
                covered_area[key] += area
                totals[key] += value * (fraction if key[0] in population_ids else area)
    expected = [
        (*key, area, totals[key] / (1 if key[0] in population_ids else area))
        for key, area in covered_area.items()
        if area > 0.01
    ]
    result = warps.regrid_conservative(spark, tables.folder).checkpoint()
    schema = (
        "raster_id bigint, band int, gx int, gy int, covered_m2 double, value double"
    )
    assert_rows(result, expected, schema, key=4, rel=1e-6, tolerance=1e-3)
    total_population = sum(
        value
        for raster_id, *_, value in collect_rows(result)
        if raster_id in population_ids
    )
    assert total_population == pytest.approx(
        sum(r.checksums()[1] for r in tables.regional("population"))
    )
