"""Reprojection jobs over the land tile archive and its warp requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.paths import destination
from rasterloom.functions.sql import aggregate, assign
from rasterloom.geodesy.systems import EXTENDED
from rasterloom.jobs.collection import CollectionJob, reproject_to_sequencefile
from rasterloom.jobs.national import registry_table, reproject_by_table
from rasterloom.jobs.refresh import WarpedTree
from rasterloom.jobs.requests import run_requests
from rasterloom.jobs.retile import retile_and_reproject
from rasterloom.jobs.seams import measure_seams
from rasterloom.operators.statistics import CHECKSUM_AGGREGATES
from rasterloom.plans.requests import validate_requests, choose_nodata, match_catalog
from rasterloom.queries.archives import scan_archive, unpack_archive
from rasterloom.queries.products import NORTH_UP_GRID_COLUMNS
from rasterloom.queries.warps import ALBERS, WEB_MERCATOR
from rasterloom.runtime import new_scratch_dir
from rasterloom.sinks.tables import write_table
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import describe_outputs, inspect_files
from rasterloom.sources.sequencefile import read_sequencefile
from rasterloom.sources.tables import read_file_table, read_table

# EPSG codes for NAD27 / Conus Albers and NAD83 / Canada Atlas Lambert, in that order.
NATIONAL_GRIDS = (5069, 3978)


def job_sequencefile(spark: SparkSession, tables: str) -> DataFrame:
    """Reproject the land files to Albers and write them to a single SequenceFile dataset."""
    columns = "path status record_key width height band_count dtype nodata".split()
    return _run_sequencefile_job(spark, tables).selectExpr(
        *columns, *NORTH_UP_GRID_COLUMNS[2:], *CHECKSUM_AGGREGATES
    )


def job_sequencefile_options(spark: SparkSession, tables: str) -> DataFrame:
    """Run the SequenceFile job with Web Mercator, bilinear, nodata 0 and up to 16 part files."""
    summary_df = _run_sequencefile_job(
        spark,
        tables,
        dst_crs=WEB_MERCATOR,
        partitions=16,
        method="bilinear",
        nodata="0",
    )
    return summary_df.select(
        "path",
        "status",
        "record_key",
        "width",
        "height",
        "nodata",
        *CHECKSUM_AGGREGATES,
    )


def job_retile_reproject(spark: SparkSession, tables: str) -> DataFrame:
    """Split the land files into tiles and reproject each tile to its own Web Mercator file."""
    work_dir = new_scratch_dir(spark, "retiled")
    source_dir = unpack_archive(spark, tables, "land_files")
    job = CollectionJob(WEB_MERCATOR)
    result = retile_and_reproject(
        spark, source_dir, f"{work_dir}/tiles", f"{work_dir}/warped", job
    )
    write_table(result.skipped, f"{work_dir}/skipped")
    written_df = result.manifest.where("uri IS NOT NULL")
    return describe_outputs(
        written_df, scan_files(spark, f"{work_dir}/warped"), "path"
    ).selectExpr(
        "parent AS path",
        "tile_row",
        "tile_col",
        *NORTH_UP_GRID_COLUMNS,
        *CHECKSUM_AGGREGATES,
    )


def warp_to_resolution(
    spark: SparkSession, tables: str, dst_crs: str = ALBERS, resolution: float = 30.0
) -> DataFrame:
    """Warp each land file independently to a common square-pixel grid so the outputs align."""
    output_dir = new_scratch_dir(spark, "lattice")
    job = CollectionJob(dst_crs, resolution=resolution)
    manifest, _ = job.to_folder(scan_archive(spark, tables, "land_files"), output_dir)
    return describe_outputs(manifest, scan_files(spark, output_dir), "path").selectExpr(
        "path",
        "status",
        "width",
        "height",
        "nodata",
        *NORTH_UP_GRID_COLUMNS[2:],
        *CHECKSUM_AGGREGATES,
    )


def job_tile_seams(spark: SparkSession, tables: str) -> DataFrame:
    """Measure gaps and overlaps between adjacent land tiles, each on its own Albers grid."""
    return measure_seams(spark, unpack_archive(spark, tables, "land_files"), ALBERS)


def job_any_epsg(
    spark: SparkSession, tables: str, srids: Sequence[int] = NATIONAL_GRIDS
) -> DataFrame:
    """Reproject the land files through each CRS in ``srids`` in order, applying datum shifts.

    CRS definitions come from the extended registry. Returns one row per input file per step.
    """
    crs_registry = registry_table(spark, EXTENDED)
    files = scan_archive(spark, tables, "land_files")
    step_dfs = []
    for srid in srids:
        output_dir = new_scratch_dir(spark, "national")
        manifest, _ = reproject_by_table(files, crs_registry, srid, output_dir)
        files = scan_files(spark, output_dir)
        step_dfs.append(
            describe_outputs(assign(manifest, dst_crs=f"'EPSG:{srid}'"), files, "path")
        )
    columns = "path", "dst_crs", "status", *NORTH_UP_GRID_COLUMNS, *CHECKSUM_AGGREGATES
    return reduce(DataFrame.union, (df.selectExpr(*columns) for df in step_dfs))


def job_refresh_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Reproject the land files to Albers, then refresh the outputs from the upload events."""
    tree = WarpedTree(new_scratch_dir(spark, "warped"), CollectionJob(ALBERS))
    tree.load(read_file_table(spark, tables, "land_files"))
    tree.refresh(read_table(spark, tables, "land_uploads"))
    manifest = assign(tree.manifest(spark), has_output="uri IS NOT NULL")
    outputs = scan_files(spark, tree.output_folder)
    summary_df = describe_outputs(manifest, outputs, "path")
    return summary_df.select(
        "path", "action", "has_output", "width", "height", *CHECKSUM_AGGREGATES
    )


def job_run_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Run every warp request on the land files and aggregate the outputs per request."""
    report, outputs = run_requests(
        read_table(spark, tables, "warp_requests"),
        scan_archive(spark, tables, "land_files"),
        new_scratch_dir(spark, "requests"),
    )
    totals_df = aggregate(
        inspect_files(outputs.files),
        ["request_id"],
        n_valid="sum(n_valid)",
        value_sum="sum(value_sum)",
    )
    return report.join(totals_df.hint("merge"), "request_id", "left").selectExpr(
        *report.columns,
        *(
            f"if(status = 'done', coalesce({name}, 0), NULL) AS {name}"
            for name in totals_df.columns[1:]
        ),
    )


def resolve_nodata(spark: SparkSession, tables: str) -> DataFrame:
    """Return the nodata value each request would assign to each of its readable files."""
    requests = validate_requests(read_table(spark, tables, "warp_requests"))
    matched_df = match_catalog(
        requests, scan_archive(spark, tables, "land_files")
    ).where("readable")
    return choose_nodata(matched_df).selectExpr(
        "request_id",
        "path",
        "dtype",
        "source_nodata",
        "nodata_origin AS origin",
        "nodata",
    )


def destination_uri(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve the location of an output named ``a.tif`` under each request's destination."""
    requests = (
        read_table(spark, tables, "warp_requests")
        .select("request_id", "dst_dir")
        .distinct()
    )
    return assign(requests, place=destination("dst_dir", "'a.tif'")).select(
        "request_id", "place.*"
    )


def _run_sequencefile_job(spark: SparkSession, tables: str, **options) -> DataFrame:
    source_dir = unpack_archive(spark, tables, "land_files")
    output_dir = new_scratch_dir(spark, "records")
    result = reproject_to_sequencefile(spark, source_dir, output_dir, **options)
    return describe_outputs(
        result.manifest, read_sequencefile(spark, output_dir), "path", "origin"
    )
