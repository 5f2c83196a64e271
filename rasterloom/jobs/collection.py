"""Reproject a heterogeneous collection of GeoTIFFs, each onto its own target grid."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions import kernels
from rasterloom.functions.nodata import sentinel
from rasterloom.functions.paths import file_name
from rasterloom.functions.sql import assign, quote
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.jobs.outcome import (
    Outcome,
    filter_writable,
    null_unless_written,
    resolve_statuses,
    with_failure_statuses,
)
from rasterloom.operators.file_warp import (
    make_warp_painter,
    plan_warp_parts,
    warp_status_sql,
    warped_profile_sql,
)
from rasterloom.operators.staging import spool_contents
from rasterloom.plans.grids import with_file_grid
from rasterloom.plans.requests import DEFAULT_CRS, DEFAULT_METHOD
from rasterloom.sinks.geotiff import (
    source_layout_sql,
    repartition_parts,
    write_geotiffs,
)
from rasterloom.sinks.sequencefile import (
    DEFAULT_PARTITIONS,
    write_geotiff_sequencefile,
    validate_destination,
)
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files
from rasterloom.storage import DEFAULT_STORAGE, Storage, to_absolute_uri

_FILE_SOURCE_COLUMNS = ("uri", "length", "content", "modification_time")


def reproject_to_sequencefile(
    spark: SparkSession,
    source: str,
    destination: str,
    dst_crs: str = DEFAULT_CRS,
    partitions: int = DEFAULT_PARTITIONS,
    method: str = DEFAULT_METHOD,
    nodata: str | float | None = None,
    *,
    region: str | None = None,
    strict: bool = False,
    storage: Storage = DEFAULT_STORAGE,
    registry: Registry = STANDARD,
) -> Outcome:
    """Run :class:`CollectionJob` over a folder or glob and write one SequenceFile dataset.

    The source and destination may be in object store buckets in ``region``.
    """
    if partitions < 1:
        raise ValueError("there must be at least one partition")
    storage = replace(storage, region=region or storage.region)
    job = CollectionJob(dst_crs, method, nodata, strict, storage, registry)
    return job.to_sequencefile(
        scan_files(spark, source, storage), destination, partitions
    )


@dataclass(frozen=True)
class CollectionJob:
    """Warps files of any CRS, size and dtype into ``dst_crs`` with one resampling ``method``.

    ``nodata``, if given, overrides the nodata value of every source and output, and the original
    value is treated as valid data. A file that cannot be warped is reported as ``unreadable``,
    ``unplaced``, ``bad_nodata`` (its dtype cannot represent the override) or ``no_grid``. In
    ``strict`` mode, such a file fails the job before anything is written. Manifests keep the
    columns that identify the inputs.

    Each file uses its default grid or, if ``resolution`` is set, a grid of that pixel size aligned
    across all outputs. Pixels are read once, plus a validation pass in strict mode.
    """

    dst_crs: str = DEFAULT_CRS
    method: str = DEFAULT_METHOD
    nodata: str | float | None = None
    strict: bool = False
    storage: Storage = DEFAULT_STORAGE
    registry: Registry = STANDARD
    resolution: float | None = None

    def __post_init__(self) -> None:
        kernels.validate_method(self.method)
        self.registry.require(self.dst_crs)
        self._override()
        if self.resolution is not None and not 0 < self.resolution < math.inf:
            raise ValueError("the resolution must be a positive number")

    def to_sequencefile(
        self,
        files: DataFrame,
        destination: str,
        partitions: int = DEFAULT_PARTITIONS,
        identity: str = "path",
    ) -> Outcome:
        """Write each output as a record keyed by source file name, in at most ``partitions`` files.

        Outputs keep the source's block layout but none of its tags. Keys may not be unique, so the
        SQL expression ``identity`` is evaluated for each input and stored as the output's TIFF
        document name. A failed run can be retried with the same ``destination``; a completed run
        is never overwritten.
        """
        validate_destination(destination, self.storage)
        plans = self._plan(files, self.strict)
        profile_overrides = {
            "layout": source_layout_sql("target"),
            "metadata": "string(NULL)",
            "origin": identity,
        }
        profile = warped_profile_sql(self.dst_crs, self.registry, **profile_overrides)
        key = file_name("path")
        output_sql = f"concat({identity}, '/', {key})"
        parts = plan_warp_parts(
            filter_writable(plans),
            self.storage,
            output_sql,
            profile,
            quote(self.method),
        )
        render = make_warp_painter(self.storage, self.registry)
        write_result = write_geotiff_sequencefile(
            parts, render, destination, partitions, self.storage
        )
        manifest = _build_manifest(
            files,
            with_failure_statuses(plans, output_sql, write_result),
            record_key=key,
        )
        return Outcome(manifest, write_result.count)

    def preview_records(self, files: DataFrame) -> Outcome:
        """Return the manifest that :meth:`to_sequencefile` would produce, as a dry run."""
        plans = self._plan(files, decode=True)
        return Outcome(_build_manifest(files, plans, record_key=file_name("path")), 0)

    def to_folder(self, files: DataFrame, destination: str) -> Outcome:
        """Write each output to ``destination``, preserving its source's relative path and tags."""
        self.storage.require_writable(destination)
        plans = self._plan(files, self.strict)
        profile = warped_profile_sql(self.dst_crs, self.registry)
        parts = plan_warp_parts(
            filter_writable(plans), self.storage, "path", profile, quote(self.method)
        )
        render = make_warp_painter(self.storage, self.registry)
        write_result = write_geotiffs(
            repartition_parts(parts), render, destination, self.storage
        )
        uri = f"concat({quote(to_absolute_uri(destination))}, '/', path)"
        manifest = _build_manifest(
            files, with_failure_statuses(plans, "path", write_result), uri=uri
        )
        return Outcome(manifest, write_result.count)

    def _override(self) -> str | None:
        if self.nodata is None or not str(self.nodata).strip():
            return None
        return f"double('{float(self.nodata)}')"

    def _plan(self, files: DataFrame, decode: bool) -> DataFrame:
        staged_files = spool_contents(files, self.storage)
        catalog = inspect_files(
            staged_files, self.storage, self.registry, headers_only=not decode
        )
        dst_crs = quote(self.registry.require(self.dst_crs))
        plans = with_file_grid(catalog, dst_crs, None, self.registry, self.resolution)
        status = warp_status_sql()
        if nodata_override := self._override():
            plans = assign(plans, nodata=sentinel(nodata_override, "dtype"))
            status = warp_status_sql(bad_nodata="nodata IS NULL")
        return resolve_statuses(assign(plans, status=status), self.storage, self.strict)


def _build_manifest(
    files: DataFrame, plans: DataFrame, **output_columns: str
) -> DataFrame:
    id_columns = [name for name in files.columns if name not in _FILE_SOURCE_COLUMNS]
    return plans.selectExpr(
        *id_columns, "status", *null_unless_written(**output_columns)
    )
