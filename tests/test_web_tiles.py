"""Test that web tiles are shuffled in patches and each pixel still gets its latest value."""

from datetime import datetime
from itertools import product

from rasterloom.operators.mosaic import render_web_tiles
from rasterloom.plans.grids import HALF_WORLD_METRES, normalise_headers
from rasterloom.queries.products import web_tiles
from rasterloom.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.shuffles import run_with_shuffles

ZOOM = 12
PIXEL_SIZE = 2 * HALF_WORLD_METRES / (256 << ZOOM)
CORNER = 1000 * 256 - 3


def make_header(raster_id, layer, year, size):
    """Build a header for a raster aligned to the map's pixel grid and spanning four tiles."""
    affine = (
        PIXEL_SIZE,
        0.0,
        CORNER * PIXEL_SIZE - HALF_WORLD_METRES,
        0.0,
        -PIXEL_SIZE,
        HALF_WORLD_METRES - CORNER * PIXEL_SIZE,
    )
    acquired_at = year and datetime(year, 1, 1)
    return (
        raster_id,
        layer,
        acquired_at,
        "EPSG:3857",
        size,
        size,
        *affine,
        "float64",
        2,
        -1.0,
    )


def make_pixel_row(layer, band, x, y, value):
    (tile_x, px), (tile_y, py) = divmod(CORNER + x, 256), divmod(CORNER + y, 256)
    return layer, ZOOM, tile_x, tile_y, band, px, py, value


def render(spark, headers, cells):
    rasters_df = normalise_headers(
        spark.createDataFrame(headers, SCHEMAS["raster_headers"])
    )
    return render_web_tiles(
        spark.createDataFrame(cells, SCHEMAS["raster_cells"]), rasters_df, [ZOOM]
    )


def test_pixels_are_shuffled_in_patches(spark, scattered):
    cells = [(1, 1, x, y, 64.0 * y + x) for x, y in product(range(64), repeat=2)]
    rows, shuffles = run_with_shuffles(
        render(spark, [make_header(1, "a", 2020, 64)], cells)
    )
    assert sorted(rows) == sorted(make_pixel_row("a", *cell[1:]) for cell in cells)
    (merge_shuffle,) = (
        shuffle for shuffle in shuffles if {"zoom", "band"} <= set(shuffle.columns)
    )
    assert 0 < merge_shuffle.rows < len(rows) / 10


def test_latest_valid_value_is_selected_per_pixel(spark, scattered):
    year_by_raster = {1: 2021, 2: 2021, 3: 2020, 4: None, None: 2030}
    headers = [
        make_header(raster_id, "a", year, 6)
        for raster_id, year in year_by_raster.items()
    ]
    headers += [headers[0], make_header(5, None, None, 6), make_header(6, "", None, 6)]
    coords = list(product(range(6), repeat=2))
    cells = [
        *[(4, 1, x, y, 4.0) for x, y in coords] * 2,
        *[(3, 1, x, 0, 3.0) for x in range(3)],
        *[(1, 1, x, 0, 1.0) for x in range(2)],
        *[
            (2, 1, x, 0, value)
            for x, value in enumerate([0.0, -1.0, None, float("nan")])
        ],
        (3, 2, 5, 5, 7.0),
        (5, 1, 0, 0, 5.0),
        (6, 1, 0, 0, 6.0),
        (None, 1, 0, 0, 9.0),
    ]
    latest_values = dict.fromkeys(coords, 4.0) | {(0, 0): 0.0, (1, 0): 1.0, (2, 0): 3.0}
    expected = [
        make_pixel_row("a", 1, *coord, value) for coord, value in latest_values.items()
    ]
    expected += [
        make_pixel_row("a", 2, 5, 5, 7.0),
        make_pixel_row(None, 1, 0, 0, 5.0),
        make_pixel_row("", 1, 0, 0, 6.0),
    ]
    assert_rows(render(spark, headers, cells), expected, key=7)


def test_empty_input_returns_no_pixels(spark):
    assert_rows(render(spark, [make_header(1, "a", 2020, 6)], []), [])


def test_partitions_are_not_coalesced_when_unpacking_small_patches(spark, data_root):
    files = web_tiles(spark, str(data_root / "sf0.001")).inputFiles()
    partition_ids = {name.rpartition("/part-")[2][:5] for name in files}
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
