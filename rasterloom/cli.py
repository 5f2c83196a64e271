"""Run the file jobs from the command line, with ``python -m rasterloom`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.kernels import METHODS
from rasterloom.geodesy.systems import EXTENDED, Registry
from rasterloom.jobs import archive, audit, dated, merge, retile, seams
from rasterloom.jobs.collection import CollectionJob
from rasterloom.jobs.outcome import Outcome
from rasterloom.plans.requests import DEFAULT_CRS, DEFAULT_METHOD
from rasterloom.sinks.files import write_files
from rasterloom.sinks.sequencefile import DEFAULT_PARTITIONS
from rasterloom.sinks.tables import write_table
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files
from rasterloom.storage import Storage
from rasterloom.streaming.reproject import FolderWatcher

Options = argparse.Namespace
Report = dict[str, object]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and print what it did as a line of JSON."""
    options = _build_parser().parse_args(arguments)
    options.storage = Storage(options.region, options.bucket_root)
    spark = SparkSession.builder.appName(f"rasterloom {options.command}").getOrCreate()
    try:
        print(json.dumps(options.run(spark, options)))
    except (ValueError, OSError) as error:
        print(f"rasterloom: {error}", file=sys.stderr)
        return 1
    return 0


def _dated(spark: SparkSession, options: Options) -> Report:
    """Reproject dated worldwide files to one named file each."""
    job = _build_dated_job(options)
    files = _files(spark, options)
    return _build_report(
        job.resume(files) if options.resume else job.run(files), options
    )


def _watch(spark: SparkSession, options: Options) -> Report:
    """Run the dated job on files as they arrive in a folder."""
    watch = FolderWatcher(options.source, _build_dated_job(options), options.state)
    if options.once:
        watch.catch_up(spark)
    else:
        watch.follow(spark)
    return {"manifest": f"{options.state}/manifest"}


def _sequencefile(spark: SparkSession, options: Options) -> Report:
    """Reproject any files into one SequenceFile data set."""
    job = _build_collection_job(options)
    files = _files(spark, options)
    return _build_report(
        job.to_sequencefile(files, options.destination, options.partitions), options
    )


def _reproject(spark: SparkSession, options: Options) -> Report:
    """Reproject any files to a folder, cutting them into tiles first if --tile-folder is given."""
    job = _build_collection_job(options)
    if not options.tile_folder:
        return _build_report(
            job.to_folder(_files(spark, options), options.destination), options
        )
    manifest, n_written, skipped = retile.retile_and_reproject(
        spark,
        options.source,
        options.tile_folder,
        options.destination,
        job,
        options.tile_size,
    )
    return _build_report(Outcome(manifest, n_written), options) | {
        "skipped": _count_statuses(skipped)
    }


def _retile(spark: SparkSession, options: Options) -> Report:
    """Cut files into compressed tiles in their own coordinate system."""
    catalog = _build_catalog(spark, options, decode_above=options.tile_size)
    tiles = retile.split_into_tiles(
        catalog, options.destination, options.tile_size, options.storage
    )
    return {"written": tiles.count}


def _merge(spark: SparkSession, options: Options) -> Report:
    """Put the tiles of each folder back together."""
    merged = merge.merge_tile_sets(
        _build_catalog(spark, options), options.destination, options.storage
    )
    return {"written": merged.count}


def _recompress(spark: SparkSession, options: Options) -> Report:
    """Rewrite files with DEFLATE compression."""
    headers = _build_catalog(spark, options, headers_only=True)
    rewritten = archive.recompress(headers, options.destination, options.storage)
    return {"written": rewritten.count}


def _copy(spark: SparkSession, options: Options) -> Report:
    """Copy a tree to a folder or bucket, byte for byte."""
    copies = write_files(_files(spark, options), options.destination, options.storage)
    return {"written": copies.count}


def _validate(spark: SparkSession, options: Options) -> Report:
    """Check every file, and store its header and status as a Parquet table."""
    catalog = _build_catalog(spark, options, headers_only=options.headers_only)
    checked = archive.validate(catalog, options.registry).drop("source", "target")
    return {"inputs": _count_statuses(write_table(checked, options.destination))}


def _audit(spark: SparkSession, o: Options) -> Report:
    """Compare the reprojected files in the destination with their sources, pixel by pixel."""
    found = audit.audit_outputs(
        spark, o.source, o.destination, o.dst_crs, o.storage, o.registry
    )
    return {
        "outputs": _count_statuses(write_table(found, o.report) if o.report else found)
    }


def _seams(spark: SparkSession, o: Options) -> Report:
    """Store the gaps and overlaps that separate warps would leave between tiles, as a table."""
    measured = seams.measure_seams(spark, o.source, o.dst_crs, o.storage, o.registry)
    return {"seams": write_table(measured, o.destination).count()}


def _files(spark: SparkSession, options: Options) -> DataFrame:
    return scan_files(spark, options.source, options.storage)


def _build_catalog(spark: SparkSession, options: Options, **depth: int) -> DataFrame:
    files = _files(spark, options)
    return inspect_files(files, options.storage, options.registry, **depth)


def _build_dated_job(o: Options) -> dated.DatedJob:
    return dated.DatedJob(
        o.destination,
        o.data_name,
        o.dst_crs,
        o.extension,
        o.strict,
        o.storage,
        o.registry,
    )


def _build_collection_job(o: Options) -> CollectionJob:
    return CollectionJob(
        o.dst_crs,
        o.sampling_method,
        o.no_data_value,
        o.strict,
        o.storage,
        o.registry,
        o.resolution,
    )


def _build_report(outcome: Outcome, options: Options) -> Report:
    if options.manifest:
        write_table(outcome.manifest, options.manifest)
    return {"written": outcome.n_written, "inputs": _count_statuses(outcome.manifest)}


def _count_statuses(files: DataFrame) -> dict[str, int]:
    return dict(sorted(files.groupBy("status").count().collect()))


def _read_registry(path: str) -> Registry:
    definitions = json.loads(Path(path).read_text())
    return EXTENDED.extended({int(code): text for code, text in definitions.items()})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rasterloom", description="Reproject GeoTIFFs with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Options], Report],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("source", help="folder, file or glob; a path or a URI")
        sub.add_argument("destination", help="folder, or s3://bucket/prefix")
        sub.add_argument("--region", help="region of the object store")
        sub.add_argument(
            "--bucket-root", help="folder that stands in for the object store"
        )
        sub.add_argument(
            "--registry",
            type=_read_registry,
            default=EXTENDED,
            metavar="FILE",
            help="JSON object of further EPSG codes and their PROJ definitions",
        )
        return sub

    by_date, watch, records, folder = map(
        command, (_dated, _watch, _sequencefile, _reproject)
    )
    tiles, *_, check = map(command, (_retile, _merge, _recompress, _copy, _validate))
    comparison = command(_audit)
    comparison.add_argument(
        "--report", help="new folder for a table of each file's status"
    )
    for sub in (by_date, watch):
        sub.add_argument(
            "--data-name", default="", help="put before each output's name"
        )
        sub.add_argument("--dst-crs", default=dated.DEFAULT_CRS)
        sub.add_argument(
            "--extension", default="", help="only take paths that end in this"
        )
    for sub in (records, folder, comparison, command(_seams)):
        sub.add_argument("--dst-crs", default=DEFAULT_CRS)
    for sub in (records, folder):
        sub.add_argument(
            "--resolution", type=float, help="pixel size of a lattice for all outputs"
        )
        sub.add_argument("--sampling-method", default=DEFAULT_METHOD, choices=METHODS)
        sub.add_argument(
            "--no-data-value", help="replaces the nodata value of every file"
        )
    for sub in (by_date, records, folder):
        sub.add_argument(
            "--strict", action="store_true", help="stop at the first bad file"
        )
        sub.add_argument(
            "--manifest", help="new folder for a table of each input's status"
        )
    for sub in (folder, tiles):
        sub.add_argument("--tile-size", type=int, default=retile.DEFAULT_TILE_SIZE)
    by_date.add_argument(
        "--resume", action="store_true", help="keep outputs that are complete"
    )
    watch.add_argument(
        "--state", required=True, help="folder for the progress and the manifest"
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when nothing new is left"
    )
    watch.set_defaults(strict=False)
    records.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help="most part files"
    )
    folder.add_argument("--tile-folder", help="where to keep the tiles")
    check.add_argument(
        "--headers-only", action="store_true", help="do not decode the pixels"
    )
    return parser
