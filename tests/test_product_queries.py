"""Test mosaics, tiles and other products against in-memory reference implementations."""

import math
from collections import defaultdict
from functools import cache

import numpy as np

from rasterloom.queries import products
from tests.support import earth
from tests.support.compare import assert_rows
from tests.support.plain import (
    four_neighbours,
    group_by,
    mode_with_count,
    group_observations,
)

CHECKSUM_SCHEMA = "n_valid bigint, value_sum double, moment double"
TILE_SCHEMA = "raster_id bigint, tile_row int, tile_col int, width int, height int"


@cache
def clipped(tables):
    """Return (area_id, raster, cell) for every cell inside a clip area."""
    rings = {
        area["area_id"]: np.array(
            [(p["lon"], p["lat"]) if p else (None, None) for p in area["ring"]], float
        )
        for area in tables.rows("clip_areas")
        if len(area["ring"] or []) >= 3
    }
    rows = []
    for raster in tables.regional():
        lon, lat = earth.transform(raster.code, 4326, *raster.centres())
        bbox_min = (lon.min(), lat.min())
        bbox_max = (lon.max(), lat.max())
        for area_id, ring in rings.items():
            if (
                np.isfinite(ring).all()
                and (ring.min(0) <= bbox_max).all()
                and (ring.max(0) >= bbox_min).all()
            ):
                inside = np.zeros(lon.shape, bool)
                for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, 1, axis=0)):
                    if y1 != y2:
                        inside ^= ((y1 > lat) != (y2 > lat)) & (
                            lon > x1 + (x2 - x1) * (lat - y1) / (y2 - y1)
                        )
                rows += [
                    (area_id, raster, cell)
                    for cell in raster.cells()
                    if inside[cell[2], cell[1]]
                ]
    return rows


def test_mosaic(spark, tables):
    expected = [
        (
            *pixel,
            observations[-1][0]["raster_id"],
            observations[-1][1],
            len(observations),
        )
        for pixel, observations in group_observations(
            tables.regional(), 5070, 30, 30
        ).items()
    ]
    schema = "layer string, band int, gx int, gy int, raster_id bigint, value double, n_rasters int"
    assert_rows(products.mosaic_albers(spark, tables.folder), expected, schema, key=4)


def test_web_tiles(spark, tables):
    half_extent = math.pi * earth.R
    tiles = defaultdict(list)
    for zoom in (10, 11, 12):
        pixel_size = 2 * half_extent / (256 << zoom)
        for (layer, band, x, y), observations in group_observations(
            tables.regional(), 3857, pixel_size, -pixel_size, -half_extent, half_extent
        ).items():
            if 0 <= min(x, y) and max(x, y) < 256 << zoom:
                value = observations[-1][1]
                weight = x % 256 + 2 * (y % 256) + 3 * band
                tiles[layer, zoom, x // 256, y // 256].append(
                    (1, value, value * weight)
                )
    expected = [(*tile, *map(sum, zip(*terms))) for tile, terms in tiles.items()]
    schema = f"layer string, zoom int, tile_x int, tile_y int, {CHECKSUM_SCHEMA}"
    assert_rows(products.web_tiles(spark, tables.folder), expected, schema, key=4)


def test_retile_cells(spark, tables):
    expected = [
        (r["raster_id"], row, column, tile.width, tile.height)
        + (tile.affine[2::3] if r.placed else (None, None))
        + tile.checksums()
        for r in tables.rasters
        for row, column, tile in r.tiles(32)
    ]
    schema = f"{TILE_SCHEMA}, x_origin double, y_origin double, {CHECKSUM_SCHEMA}"
    assert_rows(products.retile_cells(spark, tables.folder), expected, schema, key=3)


def test_write_geotiffs(spark, tables):
    expected = []
    for r in (raster for raster in tables.rasters if raster.placed):
        dtype = r.dtype if "int" in r.dtype or r.dtype == "float32" else "float64"
        header = (
            f"EPSG:{r.code}",
            r.width,
            r.height,
            r.bands,
            dtype,
            r.sentinel,
            *r.affine,
        )
        expected.append(
            (r["raster_id"], f"{r['raster_id']}.tif", *header, *r.as_file().checksums())
        )
    schema = (
        "raster_id bigint, name string, crs string, width int, height int, band_count int, "
        "dtype string, nodata double, a double, b double, c double, d double, e double, f double, "
        f"{CHECKSUM_SCHEMA}"
    )
    assert_rows(products.write_geotiffs(spark, tables.folder), expected, schema)


def test_seamless_tiles(spark, tables):
    expected = [
        (warped["raster_id"], row, column, *tile.outline(), *tile.as_file().checksums())
        for warped in filter(
            None, (raster.reproject(3857) for raster in tables.regional())
        )
        for row, column, tile in warped.tiles(64)
        if tile.cells()
    ]
    schema = f"{TILE_SCHEMA}, res double, x_min double, y_max double, {CHECKSUM_SCHEMA}"
    assert_rows(
        products.warp_to_seamless_tiles(spark, tables.folder), expected, schema, key=3
    )


def test_overview_pyramid(spark, tables):
    expected = []
    for raster in tables.rasters:
        for level in range(
            1, math.ceil(math.log2(max(raster.width, raster.height, 1))) + 1
        ):
            values_by_pixel = defaultdict(list)
            for band, px, py, value in raster.cells():
                values_by_pixel[band, px >> level, py >> level].append(value)
            for pixel, values in values_by_pixel.items():
                value = (
                    mode_with_count(values)[0]
                    if raster["layer"] == "landcover"
                    else sum(values) / len(values)
                )
                expected.append(
                    (raster["raster_id"], level, *pixel, len(values), value)
                )
    schema = "raster_id bigint, level int, band int, px int, py int, n_cells bigint, value double"
    assert_rows(
        products.overview_pyramid(spark, tables.folder), expected, schema, key=5
    )


def test_terrain_slope(spark, tables):
    expected = []
    for warped in filter(
        None, (raster.reproject(5070) for raster in tables.regional("elevation"))
    ):
        elevations = {
            (px, py): value for band, px, py, value in warped.cells() if band == 1
        }
        for pixel, elevation in elevations.items():
            left, right, upper, lower = neighbour_values = [
                elevations.get(neighbour) for neighbour in four_neighbours(pixel)
            ]
            if None not in neighbour_values:
                slope = math.atan(
                    math.hypot(right - left, lower - upper) / (2 * warped.affine[0])
                )
                expected.append(
                    (warped["raster_id"], *pixel, elevation, math.degrees(slope))
                )
    schema = "raster_id bigint, px int, py int, elevation double, slope_degrees double"
    assert_rows(products.terrain_slope(spark, tables.folder), expected, schema, key=3)


def test_fill_nodata_gaps(spark, tables):
    expected = []
    for raster in (
        raster for raster in tables.rasters if raster["layer"] != "landcover"
    ):
        for band, values in enumerate(raster.values, 1):
            known = {
                (x, y): value
                for (y, x), value in np.ndenumerate(values)
                if not math.isnan(value)
            }
            missing = set(np.ndindex(raster.width, raster.height)) - known.keys()
            for fill_round in range(1, 6):
                neighbour_values = {
                    p: [known[q] for q in four_neighbours(p) if q in known]
                    for p in missing
                }
                filled = {
                    pixel: sum(samples) / len(samples)
                    for pixel, samples in neighbour_values.items()
                    if samples
                }
                expected += [
                    (raster["raster_id"], band, *p, fill_round, value)
                    for p, value in filled.items()
                ]
                known, missing = known | filled, missing - filled.keys()
    schema = "raster_id bigint, band int, px int, py int, fill_round int, value double"
    assert_rows(
        products.fill_nodata_gaps(spark, tables.folder), expected, schema, key=4
    )


def test_align_layers(spark, tables):
    layers = [
        [(source, source.footprint(4326)) for source in tables.regional(layer)]
        for layer in ("elevation", "landcover", "canopy")
    ]
    expected = []
    for image in tables.regional("imagery"):
        aligned, image_footprint = np.full(
            (3, image.height, image.width), None
        ), image.footprint(4326)
        for aligned_layer, sources in zip(aligned, layers):
            for source in (
                source
                for source, footprint in sources
                if math.dist(image_footprint, footprint) < 8
            ):
                values = source.under(image.code, *image.centres())[0]
                aligned_layer[~np.isnan(values)] = values[~np.isnan(values)]
        cells = (cell for cell in image.cells() if cell[0] == 1)
        expected += [
            (image["raster_id"], px, py, *aligned[:, py, px]) for _, px, py, _ in cells
        ]
    schema = "raster_id bigint, px int, py int, elevation double, landcover double, canopy double"
    assert_rows(products.align_layers(spark, tables.folder), expected, schema, key=3)


def test_sample_points(spark, tables):
    expected = [
        (
            point["point_id"],
            raster["raster_id"],
            band + 1,
            *cell,
            value,
            raster.interpolate(u, v, "bilinear")[band],
        )
        for point, raster, u, v, cell in tables.points_on_rasters
        for band, value in enumerate(raster.values[:, cell[1], cell[0]])
        if not math.isnan(value)
    ]
    schema = (
        "point_id bigint, raster_id bigint, band int, px int, py int, "
        "nearest_value double, bilinear_value double"
    )
    assert_rows(
        products.sample_points(spark, tables.folder),
        expected,
        schema,
        key=3,
        tolerance=1e-6,
    )


def test_clip_to_areas(spark, tables):
    expected = [
        (area_id, raster["raster_id"], *cell)
        for area_id, raster, cell in clipped(tables)
    ]
    schema = "area_id bigint, raster_id bigint, band int, px int, py int, value double"
    assert_rows(products.clip_to_areas(spark, tables.folder), expected, schema, key=5)


def test_zonal_statistics(spark, tables):
    expected = []
    for zone, rows in group_by(
        clipped(tables), lambda row: (row[0], row[1]["layer"], row[2][0])
    ).items():
        values = [cell[3] for *_, cell in rows]
        raster_ids = {raster["raster_id"] for _, raster, _ in rows}
        expected.append(
            (
                *zone,
                len(raster_ids),
                len(values),
                min(values),
                max(values),
                np.mean(values),
            )
        )
    schema = (
        "area_id bigint, layer string, band int, n_rasters bigint, n_cells bigint, "
        "value_min double, value_max double, value_mean double"
    )
    assert_rows(
        products.zonal_statistics(spark, tables.folder), expected, schema, key=3
    )
