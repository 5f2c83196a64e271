"""Compute daily statistics from an archive of dated files whose first band is a rain rate."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.paths import file_name, has_suffix
from rasterloom.functions.sql import aggregate, assign
from rasterloom.geodesy.systems import STANDARD, transform_arrays
from rasterloom.model import EDGE_EPSILON, Grid
from rasterloom.operators.resampling import resample_window
from rasterloom.operators.side_tables import SideTable
from rasterloom.plans.names import with_dates
from rasterloom.sinks.geotiff import PART_SIDE
from rasterloom.sources.geotiff import inspect_files, make_source_opener
from rasterloom.storage import DEFAULT_STORAGE
from rasterloom.tasks import Record, extend_records, batch_records, map_records

# Deduplication key: files with the same name and content count as one delivery.
DELIVERY_KEY = ["file_date", "delivery"]
STATION_BATCH_SIZE = 200_000

_DAILY_RATE_AGGREGATES = {
    "n_files": "count(*)",
    "mean_rate": "avg(rate)",
    "max_rate": "max(rate)",
}


def build_dated_catalog(files: DataFrame) -> DataFrame:
    """Catalog the files that are georeferenced and dated. ``files`` must include ``content``.

    ``delivery`` is a hash of the file name and content. It is used to deduplicate only after each
    file has been reduced to its results, so file contents are never shuffled.
    """
    dated_files = with_dates(files).where("file_date IS NOT NULL")
    delivery_hash = f"sha2(concat(sha2(content, 256), {file_name('path')}), 256)"
    return inspect_files(assign(dated_files, delivery=delivery_hash)).where("placed")


def build_daily_composites(catalog: DataFrame, grid: Grid) -> DataFrame:
    """Regrid every file onto ``grid`` and aggregate the rates by day and pixel."""

    def regrid(files: Iterator[Record]) -> Iterator[Record]:
        open_source = make_source_opener(DEFAULT_STORAGE)
        for file in files:
            source = open_source(file.pop("source"))
            output_profile = source.profile._replace(grid=grid)
            for window in grid.window.split(PART_SIDE, PART_SIDE):
                rates = np.full((1, window.height, window.width), np.nan)
                resample_window(source, output_profile, window, "nearest", rates)
                yield {**file, **window._asdict(), "rates": rates.ravel()}

    schema = (
        "file_date date, delivery string, x int, y int, width int, rates array<double>"
    )
    windows = map_records(catalog.select(*DELIVERY_KEY, "source"), regrid, schema)
    rates = (
        windows.dropDuplicates([*DELIVERY_KEY, "x", "y"])
        .selectExpr("*", "posexplode(rates) AS (slot, rate)")
        .where("NOT isnan(rate)")
        .selectExpr(
            "file_date",
            "x + slot % width AS px",
            "y + int(slot div width) AS py",
            "rate",
        )
    )
    return aggregate(rates, ["file_date", "px", "py"], **_DAILY_RATE_AGGREGATES)


def build_station_series(
    catalog: DataFrame, stations: DataFrame, stations_at_once: int = STATION_BATCH_SIZE
) -> DataFrame:
    """Compute daily rates at each station and ``week_mean``, their seven-day rolling mean.

    The rolling mean covers only days with data. To avoid shuffling the files, each task streams
    the stations in batches of ``stations_at_once``.
    """
    station_table = SideTable.of(
        stations.select("station_id", "lon", "lat").dropna(), "stations"
    )

    def sample_partition(files: Iterator[Record]) -> Iterator[Record]:
        for file_batch in batch_records(files):
            for station_batch in station_table.batches(stations_at_once):
                yield from _sample_stations(file_batch, *station_batch)

    schema = (
        "file_date date, delivery string, station_id array<bigint>, rate array<double>"
    )
    samples = map_records(
        catalog.select(*DELIVERY_KEY, "source.*"), sample_partition, schema
    )
    readings = samples.selectExpr(*DELIVERY_KEY, "inline(arrays_zip(station_id, rate))")
    daily_rates = aggregate(
        readings.distinct(), ["station_id", "file_date"], **_DAILY_RATE_AGGREGATES
    )
    week_window = (
        "PARTITION BY station_id ORDER BY unix_date(file_date) RANGE 6 PRECEDING"
    )
    return assign(daily_rates, week_mean=f"avg(mean_rate) OVER ({week_window})")


def find_feed_gaps(files: DataFrame, extension: str) -> DataFrame:
    """Find the date ranges in which a feed has no dated file georeferenced in degrees.

    A file's feed is the second directory in its path.
    """
    feed_files = files.where(
        f"size(split(path, '/')) >= 3 AND {has_suffix('path', extension)}"
    )
    valid_files = build_dated_catalog(feed_files).where("in_degrees")
    feed_dates = valid_files.selectExpr(
        "split_part(path, '/', 2) AS feed", "file_date"
    ).distinct()
    gaps = feed_dates.selectExpr(
        "feed",
        "date_add(lag(file_date) OVER (PARTITION BY feed ORDER BY file_date), 1) AS gap_start",
        "date_sub(file_date, 1) AS gap_end",
    )
    return assign(gaps, n_days="datediff(gap_end, gap_start) + 1").where("n_days > 0")


def compute_area_weighted_sums(catalog: DataFrame) -> DataFrame:
    """Compute area-weighted sums of the valid band-1 pixels of each file in a geographic CRS."""

    def summarise_file(file: Record) -> Record:
        tiff = make_source_opener(DEFAULT_STORAGE)(file["source"])
        grid = tiff.profile.grid
        count, peaks, area, volume = 0, [], 0.0, 0.0
        for window, pixels, valid in tiff.chunks():
            rows, columns = np.nonzero(valid[0])
            _, latitude = grid.to_ground(
                columns + window.x + 0.5, rows + window.y + 0.5
            )
            weights = abs(grid.a * grid.e - grid.b * grid.d) * np.cos(
                np.radians(latitude)
            )
            rates = pixels[0][valid[0]].astype(np.float64)
            count = count + len(rates)
            area = area + weights.sum()
            volume = volume + weights @ rates
            peaks += [rates.max()] if len(rates) else []
        return {
            "n_rates": count,
            "peak": max(peaks, default=None),
            "area": area,
            "volume": volume,
        }

    files = catalog.where("in_degrees").select(*DELIVERY_KEY, "source")
    schema = "n_rates bigint, peak double, area double, volume double"
    return extend_records(files, ["source"], summarise_file, schema).drop("source")


def _sample_stations(
    files: list[Record], station_ids: np.ndarray, lon: np.ndarray, lat: np.ndarray
) -> Iterator[Record]:
    @lru_cache(maxsize=16)
    def get_station_cells(grid: Grid) -> np.ndarray:
        x, y = transform_arrays(
            STANDARD.find("EPSG:4326"), STANDARD.find(grid.crs), lon, lat
        )
        return np.floor(np.add(grid.to_pixel(x, y), EDGE_EPSILON))

    for file in files:
        tiff = make_source_opener(DEFAULT_STORAGE)(file)
        delivery_key = {key: file[key] for key in DELIVERY_KEY}
        for window, pixels, valid in tiff.chunks():
            i, j = get_station_cells(tiff.profile.grid) - [[window.x], [window.y]]
            in_window = (i >= 0) & (i < window.width) & (j >= 0) & (j < window.height)
            cell_index = 0, j[in_window].astype(int), i[in_window].astype(int)
            rates = pixels[cell_index][valid[cell_index]].astype(np.float64)
            yield {
                **delivery_key,
                "station_id": station_ids[in_window][valid[cell_index]],
                "rate": rates,
            }
