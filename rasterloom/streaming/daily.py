"""Streaming daily aggregates of rain files and ground points, handling late and duplicate data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rasterloom.functions.coordinates import WEB_MERCATOR_EPSG, try_parse_epsg
from rasterloom.functions.sql import aggregate, compute, double
from rasterloom.model import EDGE_EPSILON
from rasterloom.operators import rain
from rasterloom.operators.transform import transform_columns
from rasterloom.plans.grids import HALF_WORLD_METRES
from rasterloom.sinks.tables import KeyedTable
from rasterloom.streaming.sink import for_each_batch


def rain_table(folder: str) -> KeyedTable:
    """Return the daily rain table, with one row per date found in the file names."""
    schema = "file_date date, n_files bigint, n_valid bigint, max_rate double, mean_rate double"
    return KeyedTable(f"{folder}/days", ["file_date"], schema)


def track_daily_rain(files: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each day's maximum and area-weighted mean rain rate into :func:`rain_table`.

    Files are deduplicated and grouped by the date in their name, regardless of arrival time.
    """
    file_stats = rain.compute_area_weighted_sums(
        rain.build_dated_catalog(files)
    ).dropDuplicates(rain.DELIVERY_KEY)
    daily_stats = aggregate(
        file_stats,
        ["file_date"],
        n_files="count(*)",
        n_valid="sum(n_rates)",
        max_rate="max(peak)",
        mean_rate="try_divide(sum(volume), sum(area))",
    )
    return for_each_batch(daily_stats, folder, rain_table(folder).merge)


def point_table(folder: str) -> KeyedTable:
    """Return the point count table, with one row per day and non-empty map tile."""
    schema = (
        "observed_date date, tile_x int, tile_y int, n_points bigint, n_labelled bigint"
    )
    return KeyedTable(f"{folder}/tiles", ["observed_date", "tile_x", "tile_y"], schema)


def track_point_tiles(
    points: DataFrame, folder: str, zoom: int = 10
) -> DataStreamWriter:
    """Upsert point counts per day and Web Mercator tile into :func:`point_table`.

    Points with a null timestamp or outside the tile grid are dropped.
    """
    timestamped = compute(
        points.where("observed_at IS NOT NULL"), epsg=try_parse_epsg("crs")
    )
    half_extent = double(HALF_WORLD_METRES)
    max_index = 2**zoom - 1
    epsilon = double(EDGE_EPSILON)
    tile_x_expr, tile_y_expr = (
        f"try_cast(floor({double(2**zoom / 2)} * ({offset}) / {half_extent} + {epsilon}) AS int)"
        for offset in (f"x + {half_extent}", f"{half_extent} - y")
    )
    tiled = transform_columns(
        timestamped, ("x", "y"), "epsg", WEB_MERCATOR_EPSG
    ).selectExpr(
        "point_id",
        "land_class",
        "date(observed_at) AS observed_date",
        f"{tile_x_expr} AS tile_x",
        f"{tile_y_expr} AS tile_y",
    )
    in_bounds = tiled.where(
        f"tile_x BETWEEN 0 AND {max_index} AND tile_y BETWEEN 0 AND {max_index}"
    )
    table = point_table(folder)
    counts = aggregate(
        in_bounds.dropDuplicates(["point_id"]),
        table.keys,
        n_points="count(*)",
        n_labelled="count(land_class)",
    )
    return for_each_batch(counts, folder, table.merge)
