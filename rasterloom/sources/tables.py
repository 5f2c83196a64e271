"""Schemas and readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterloom.operators.blocks import prefilter_cells
from rasterloom.plans.grids import normalise_headers
from rasterloom.runtime import ensure_min_partitions

_FILE_SCHEMA = (
    "path string, modification_time timestamp_ntz, length bigint, content binary"
)

SCHEMAS = {
    "rain_files": _FILE_SCHEMA,
    "land_files": _FILE_SCHEMA,
    "land_uploads": (
        "event_id bigint, path string, event_type string, event_time timestamp_ntz, "
        "received_at timestamp_ntz, content binary"
    ),
    "warp_requests": (
        "request_id bigint, submitted_at timestamp_ntz, src_glob string, dst_dir string, "
        "dst_crs string, sampling_method string, no_data_value string"
    ),
    "raster_headers": (
        "raster_id bigint, layer string, acquired_at timestamp_ntz, crs string, "
        "width int, height int, a double, b double, c double, d double, e double, f double, "
        "dtype string, band_count int, nodata double"
    ),
    "raster_cells": "raster_id bigint, band int, px int, py int, value double",
    "ground_points": (
        "point_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, crs string, "
        "x double, y double, land_class int"
    ),
    "control_points": "gcp_id bigint, raster_id bigint, u double, v double, lon double, lat double",
    "clip_areas": "area_id bigint, area_name string, ring array<struct<lon: double, lat: double>>",
    "rain_stations": "station_id bigint, station_name string, lon double, lat double",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_file_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with one file per row, with enough partitions to decode on every core."""
    return ensure_min_partitions(read_table(spark, folder, name), "path")


def read_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raster headers and normalise them for planning."""
    return normalise_headers(read_table(spark, folder, "raster_headers"))


def read_cells_and_rasters(
    spark: SparkSession, folder: str, condition: str = "true", band: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the cells, optionally for one ``band``, and the rasters matching the SQL ``condition``."""
    cells = read_table(spark, folder, "raster_cells")
    if band is not None:
        cells = cells.where(f"band = {band}")
    return cells, read_rasters(spark, folder).where(condition)


def read_selected_rasters(
    spark: SparkSession, folder: str, condition: str, band: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`read_cells_and_rasters`, but prefilter cells for a selective ``condition``."""
    cells, rasters = read_cells_and_rasters(spark, folder, condition, band)
    return prefilter_cells(cells, rasters), rasters
