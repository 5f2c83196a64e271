"""Reproject dated global GeoTIFFs, writing one compressed, date-stamped file per source."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions import paths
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
from rasterloom.plans.grids import WORLD_WINDOW, Box, with_file_grid
from rasterloom.runtime import checkpoint
from rasterloom.sinks.geotiff import repartition_parts, write_geotiffs
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files
from rasterloom.storage import DEFAULT_STORAGE, Storage, to_absolute_uri

DEFAULT_CRS = "EPSG:3857"
MANIFEST_SCHEMA = "path string, status string, prefix string, name string, uri string"


def reproject_dated_files(
    spark: SparkSession,
    source: str,
    destination: str,
    data_name: str = "",
    dst_crs: str = DEFAULT_CRS,
    extension: str = "",
    region: str | None = None,
    *,
    strict: bool = False,
    resume: bool = False,
    storage: Storage = DEFAULT_STORAGE,
    registry: Registry = STANDARD,
) -> Outcome:
    """Run :class:`DatedJob` over a folder or glob. ``region`` is the object store region."""
    storage = replace(storage, region=region or storage.region)
    job = DatedJob(
        destination, data_name, dst_crs, extension, strict, storage, registry
    )
    files = scan_files(spark, source, storage)
    return job.resume(files) if resume else job.run(files)


@dataclass(frozen=True)
class DatedJob:
    """Warps files in a geographic CRS onto a fixed ``window`` with nearest-neighbour resampling.

    Only paths that end in ``extension`` are processed. Each output keeps its source's bands, dtype,
    nodata value and tags, and is named ``[<data_name>-]<label>.<date>_<hash of the path>.tif``.
    A file that cannot be warped is reported as ``no_date``, ``unreadable``, ``unplaced``,
    ``not_degrees`` or ``no_grid``. In ``strict`` mode, such a file fails the job before anything
    is written.

    Each source's pixels are read once, plus a validation pass in strict mode. Files without a date
    are never opened.
    """

    destination: str
    data_name: str = ""
    dst_crs: str = DEFAULT_CRS
    extension: str = ""
    strict: bool = False
    storage: Storage = DEFAULT_STORAGE
    registry: Registry = STANDARD
    window: Box = WORLD_WINDOW
    label: str = paths.PRODUCT_LABEL

    def __post_init__(self) -> None:
        to_absolute_uri(self.destination)
        self.registry.require(self.dst_crs)

    def run(self, files: DataFrame) -> Outcome:
        """Write an output for every selected file that can be warped."""
        return self._write(self._name(files))

    def resume(self, files: DataFrame) -> Outcome:
        """Like :meth:`run`, but skip outputs that are already complete.

        Completeness is checked from the headers in the destination, which is enough to detect
        truncation. Complete outputs get the status ``kept`` and their sources are not read.
        Partially written outputs are overwritten.
        """
        if not self.storage.exists(self.destination):
            return self.run(files)
        named_files = self._name(files)
        existing = scan_files(files.sparkSession, self.destination, self.storage)
        candidates = existing.join(
            named_files.selectExpr("name AS path").hint("merge"), "path", "left_semi"
        )
        headers = inspect_files(
            candidates, self.storage, self.registry, headers_only=True
        )
        valid_headers = headers.where(f"crs = {self._crs}")
        completed = checkpoint(valid_headers.selectExpr("path AS name", "uri")).hint(
            "merge"
        )

        result = self._write(named_files.join(completed, "name", "left_anti"))
        skipped = named_files.select("path", "prefix", "name").join(completed, "name")
        manifest = result.manifest.unionByName(assign(skipped, status="'kept'"))
        return Outcome(manifest, result.n_written)

    def select(self, files: DataFrame) -> DataFrame:
        """Return the files whose path ends in ``extension``."""
        return files.where(paths.has_suffix("path", self.extension))

    @property
    def _crs(self) -> str:
        return quote(self.registry.require(self.dst_crs))

    def _name(self, files: DataFrame) -> DataFrame:
        return assign(
            self.select(files),
            prefix=paths.output_prefix(
                paths.extract_date_token("path"), self.data_name, self.label
            ),
            name=paths.output_name("coalesce(prefix, '')", "path"),
        )

    def _write(self, named_files: DataFrame) -> Outcome:
        self.storage.require_writable(self.destination)
        staged_files = assign(
            spool_contents(named_files, self.storage),
            uri="if(prefix IS NULL, NULL, uri)",
        )
        catalog = inspect_files(
            staged_files, self.storage, self.registry, headers_only=not self.strict
        )
        status = f"if(prefix IS NULL, 'no_date', {warp_status_sql(not_degrees='NOT in_degrees')})"
        with_grids = with_file_grid(catalog, self._crs, self.window, self.registry)
        plans = resolve_statuses(
            assign(with_grids, status=status), self.storage, self.strict
        )

        profile = warped_profile_sql(self.dst_crs, self.registry)
        parts = plan_warp_parts(filter_writable(plans), self.storage, "name", profile)
        render = make_warp_painter(self.storage, self.registry)
        write_result = write_geotiffs(
            repartition_parts(parts), render, self.destination, self.storage
        )

        uri = f"concat({quote(to_absolute_uri(self.destination))}, '/', name)"
        columns = null_unless_written(prefix="prefix", name="name", uri=uri)
        manifest = with_failure_statuses(plans, "name", write_result).selectExpr(
            "path", "status", *columns
        )
        return Outcome(manifest, write_result.count)
