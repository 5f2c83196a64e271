"""Queries on the two GeoTIFF archives, ``rain_files`` and ``land_files``.

An archive table stores a folder tree with one file per row. For jobs that read folders, it is
unpacked into the shared folder. Job output is written there too, then read back to summarise it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import aggregate, assign
from rasterloom.jobs import archive, merge, retile
from rasterloom.operators.blocks import explode_bands
from rasterloom.operators.statistics import CHECKSUM_AGGREGATES
from rasterloom.plans import names, workload
from rasterloom.runtime import checkpoint, new_scratch_dir
from rasterloom.sinks.files import add_file_digests, write_files
from rasterloom.sinks.sequencefile import write_sequencefile
from rasterloom.sinks.tables import write_table
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files, read_file_cells
from rasterloom.sources.sequencefile import read_sequencefile
from rasterloom.sources.tables import read_file_table, read_table
from rasterloom.storage import Storage

BUCKET = "grids.example"


def unpack_archive(spark: SparkSession, tables: str, table_name: str) -> str:
    """Extract an archive table into a scratch directory and return its path."""
    root = new_scratch_dir(spark, table_name)
    write_files(read_file_table(spark, tables, table_name), root)
    return root


def scan_archive(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Unpack an archive table and list the extracted files."""
    return scan_files(spark, unpack_archive(spark, tables, table_name))


def create_mock_storage(spark: SparkSession) -> Storage:
    """Create a ``Storage`` that mocks S3 with a new, empty scratch directory."""
    return Storage(bucket_root=new_scratch_dir(spark, "buckets"))


def raster_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Write the headers of all readable files in both archives to a catalog table."""
    catalog = _inspect_archives(spark, tables).where("readable")
    columns = "path crs width height band_count dtype nodata a b c d e f compression layout.* tags"
    return write_table(
        catalog.selectExpr("archive AS source", *columns.split()),
        new_scratch_dir(spark, "catalog"),
    )


def validate_files(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every file in both archives and record the failures in a quarantine table."""
    columns = (
        "path status reason has_date has_sentinel fits_mercator all_nodata".split()
    )
    validated = archive.validate(_inspect_archives(spark, tables))
    report = checkpoint(validated.selectExpr("archive AS source", *columns))
    quarantined = report.where("status != 'ok'").selectExpr(
        "source", "path", "status", "coalesce(reason, status) AS reason"
    )
    write_table(quarantined, new_scratch_dir(spark, "quarantine"))
    return report.drop("reason")


def read_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Write one row per valid pixel in the land archive and return statistics by file and band."""
    catalog = checkpoint(inspect_files(scan_archive(spark, tables, "land_files")))
    band_stats = aggregate(
        write_table(read_file_cells(catalog), new_scratch_dir(spark, "cells")),
        ["path", "band"],
        n_valid="count(*)",
        value_min="min(value)",
        value_max="max(value)",
        value_sum="sum(value)",
        moment="sum(value * (px + 2D * py))",
    )
    bands = explode_bands(catalog).select("path", "band")
    return bands.join(band_stats.hint("merge"), ["path", "band"], "left").fillna(
        0, list(CHECKSUM_AGGREGATES)
    )


def recompress_files(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the land archive with DEFLATE compression."""
    catalog = inspect_files(
        scan_archive(spark, tables, "land_files"), headers_only=True
    )
    recompressed = archive.recompress(catalog, new_scratch_dir(spark, "recompressed"))
    columns = "compression width height dtype nodata tags".split()
    return inspect_files(recompressed.files).selectExpr(
        "path", "bytes_before", "length AS bytes_after", *columns, *CHECKSUM_AGGREGATES
    )


def retile_files(
    spark: SparkSession, tables: str, tile_size: int = retile.DEFAULT_TILE_SIZE
) -> DataFrame:
    """Split the rasters in the land archive into compressed tiles."""
    catalog = inspect_files(
        scan_archive(spark, tables, "land_files"), decode_above=tile_size
    )
    tiles = retile.split_into_tiles(catalog, new_scratch_dir(spark, "tiles"), tile_size)
    columns = (
        "tile_row",
        "tile_col",
        "width",
        "height",
        "c AS x_origin",
        "f AS y_origin",
    )
    return inspect_files(tiles.files).selectExpr(
        "parent AS path", *columns, *CHECKSUM_AGGREGATES
    )


def merge_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the tiles in each folder of the land archive."""
    catalog = inspect_files(scan_archive(spark, tables, "land_files"))
    merged = merge.merge_tile_sets(catalog, new_scratch_dir(spark, "merged"))
    return inspect_files(merged.files).selectExpr(
        "path AS first_path",
        "n_files",
        "c AS x_min",
        "f AS y_max",
        "width",
        "height",
        *CHECKSUM_AGGREGATES,
    )


def copy_files(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the land archive to a bucket byte for byte, preserving relative paths."""
    storage = create_mock_storage(spark)
    write_files(
        scan_archive(spark, tables, "land_files"), f"s3://{BUCKET}/tiles/", storage
    )
    objects = add_file_digests(scan_files(spark, f"s3://{BUCKET}", storage), storage)
    return objects.selectExpr(
        "regexp_replace(path, '^tiles/', '') AS path",
        "path AS object_key",
        "length AS n_bytes",
        "sha256",
    )


def sequencefile_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the land archive to a SequenceFile dataset and read it back as a raster source."""
    output_dir = new_scratch_dir(spark, "records")
    write_sequencefile(read_file_table(spark, tables, "land_files"), output_dir)
    records = assign(read_sequencefile(spark, output_dir), sha256="sha2(content, 256)")
    return inspect_files(records).selectExpr(
        "path AS record_key",
        "source.length AS n_bytes",
        "sha256",
        "width",
        "height",
        "band_count",
    )


def tile_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the unpacked land archive by folder from its listing, without opening any files."""
    return workload.count_by_folder(scan_archive(spark, tables, "land_files"))


def missing_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the rectangular ranges of missing tiles in each tile set of the land archive."""
    return names.find_missing_tiles(read_table(spark, tables, "land_files"))


def key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find file names in the land archive that would produce duplicate record keys."""
    return names.find_key_collisions(read_table(spark, tables, "land_files"))


def plan_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the input and output size per folder of warping the land archive to Albers."""
    catalog = inspect_files(read_file_table(spark, tables, "land_files"))
    return workload.estimate_folder_sizes(catalog, "EPSG:5070")


def _inspect_archives(spark: SparkSession, tables: str) -> DataFrame:
    rain_files, land_files = (
        assign(scan_archive(spark, tables, f"{name}_files"), archive=f"'{name}'")
        for name in ("rain", "land")
    )
    return inspect_files(rain_files.union(land_files))
