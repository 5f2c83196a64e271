"""Jobs and queries over the archive of dated rainfall files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import assign, double, quote
from rasterloom.jobs.dated import DEFAULT_CRS, reproject_dated_files
from rasterloom.model import Grid
from rasterloom.operators import rain
from rasterloom.operators.statistics import CHECKSUM_AGGREGATES
from rasterloom.plans.grids import WORLD_WINDOW
from rasterloom.plans.names import preview_names
from rasterloom.plans.workload import estimate_window_sizes
from rasterloom.queries.archives import BUCKET, create_mock_storage, unpack_archive
from rasterloom.runtime import checkpoint, new_scratch_dir
from rasterloom.sinks.cells import export_rasters
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import describe_outputs, inspect_files
from rasterloom.sources.tables import read_file_table, read_table

logger = logging.getLogger(__name__)

DATA_NAME = "rainfall-wm"
EXTENSION = "tif"
COMPOSITE_GRID = Grid("EPSG:4326", 72, 36, 5.0, 0.0, -180.0, 0.0, -5.0, 90.0)


def job_dated_files(spark: SparkSession, tables: str) -> DataFrame:
    """Reproject the rainfall files to Web Mercator, writing one named output per input."""
    source_dir = unpack_archive(spark, tables, "rain_files")
    destination = new_scratch_dir(spark, DATA_NAME)
    result = reproject_dated_files(
        spark, source_dir, destination, DATA_NAME, extension=EXTENSION
    )
    logger.info("wrote %d files to %s", result.n_written, destination)
    summary_df = describe_outputs(
        result.manifest, scan_files(spark, destination), "name"
    )
    return summary_df.select(
        *"path status prefix name width height nodata tags".split(),
        *CHECKSUM_AGGREGATES,
    )


def job_dated_object_store(spark: SparkSession, tables: str) -> DataFrame:
    """Run the dated job with default options and write the outputs under a bucket prefix."""
    storage = create_mock_storage(spark)
    destination = f"s3://{BUCKET}/rain/"
    source_dir = unpack_archive(spark, tables, "rain_files")
    result = reproject_dated_files(spark, source_dir, destination, storage=storage)
    logger.info("wrote %d objects to %s", result.n_written, destination)
    manifest = assign(
        result.manifest,
        bucket="split_part(uri, '/', 3)",
        object_key="split(uri, '/', 4)[3]",
        key_prefix="replace(object_key, name, prefix)",
    )
    objects = scan_files(spark, f"s3://{BUCKET}", storage)
    columns = "path status bucket key_prefix object_key width height".split()
    return describe_outputs(manifest, objects, "object_key", storage=storage).select(
        *columns, *CHECKSUM_AGGREGATES
    )


def plan_output_names(spark: SparkSession, tables: str) -> DataFrame:
    """Preview the dated job's output names using only the input paths."""
    return preview_names(read_table(spark, tables, "rain_files"), DATA_NAME, EXTENSION)


def world_window(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the dated job's output size for each rainfall file."""
    catalog = inspect_files(
        read_file_table(spark, tables, "rain_files"), headers_only=True
    )
    return estimate_window_sizes(catalog, DEFAULT_CRS, WORLD_WINDOW)


def rain_daily_composite(spark: SparkSession, tables: str) -> DataFrame:
    """Composite daily rainfall on a five-degree global grid and write means to ``<date>.tif``."""
    catalog = rain.build_dated_catalog(read_file_table(spark, tables, "rain_files"))
    composites = checkpoint(rain.build_daily_composites(catalog, COMPOSITE_GRID))
    crs, width, height, *affine = COMPOSITE_GRID
    rasters = assign(
        composites.selectExpr("file_date AS raster_id").distinct(),
        crs=quote(crs),
        width=width,
        height=height,
        **dict(zip("abcdef", map(double, affine))),
        dtype="'float64'",
        band_count=1,
        nodata="double('NaN')",
    )
    cells = composites.selectExpr(
        "file_date AS raster_id", "1 AS band", "px", "py", "mean_rate AS value"
    )
    export_rasters(cells, rasters, new_scratch_dir(spark, "composites"))
    return composites


def rain_station_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build a daily rainfall time series for each station."""
    catalog = rain.build_dated_catalog(read_file_table(spark, tables, "rain_files"))
    return rain.build_station_series(
        catalog, read_table(spark, tables, "rain_stations")
    )


def rain_archive_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the date ranges in which a feed delivered no usable files."""
    return rain.find_feed_gaps(read_file_table(spark, tables, "rain_files"), EXTENSION)
