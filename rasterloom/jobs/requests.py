"""Run a batch of reprojection requests, each with its own options, as one Spark job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate, assign
from rasterloom.geodesy.systems import STANDARD
from rasterloom.operators.file_warp import make_warp_painter, plan_warp_parts
from rasterloom.plans.grids import with_file_grid
from rasterloom.plans.requests import validate_requests, choose_nodata, match_catalog
from rasterloom.runtime import checkpoint
from rasterloom.sinks.files import WriteResult
from rasterloom.sinks.geotiff import (
    output_profile_sql,
    repartition_parts,
    write_geotiffs,
)
from rasterloom.storage import DEFAULT_STORAGE, Storage


class RequestResult(NamedTuple):
    """``report`` has one row per request; ``outputs`` lists written files with ``request_id``."""

    report: DataFrame
    outputs: WriteResult


def run_requests(
    requests: DataFrame,
    files: DataFrame,
    output_root: str,
    storage: Storage = DEFAULT_STORAGE,
) -> RequestResult:
    """Warp the files matched by each valid request to ``<output_root>/<request_id>/<path>``.

    A request's ``status`` is ``bad_method``, ``bad_crs``, ``bad_nodata``, ``no_files`` or
    ``done``. ``n_matched`` and ``n_written`` are null unless it is ``done``. Files that cannot be
    warped, or whose dtype cannot represent the nodata override, count as matched but not written.
    """
    checked_requests = checkpoint(validate_requests(requests))
    valid_requests = checked_requests.where("fault IS NULL")
    request_files = choose_nodata(
        match_catalog(valid_requests, files, storage, headers_only=True)
    )
    is_writable = "target IS NOT NULL AND nodata_origin != 'out_of_range'"
    plans = checkpoint(
        assign(with_file_grid(request_files, "dst_crs"), writable=is_writable)
    )

    parts = plan_warp_parts(
        plans.where("writable"),
        storage,
        output="concat(request_id, '/', path)",
        profile=output_profile_sql("target"),
        method="method",
        label="struct(request_id)",
    )
    render = make_warp_painter(storage, STANDARD)
    outputs = write_geotiffs(repartition_parts(parts), render, output_root, storage)

    matched = plans.selectExpr("request_id", "false AS stored")
    written = outputs.files.selectExpr("request_id", "true AS stored")
    counts = aggregate(
        matched.union(written),
        ["request_id"],
        n_matched="count_if(NOT stored)",
        n_written="count_if(stored)",
    )
    report = checked_requests.join(
        counts.hint("merge"), "request_id", "left"
    ).selectExpr(
        "request_id",
        "coalesce(fault, if(n_matched IS NULL, 'no_files', 'done')) AS status",
        "n_matched",
        "n_written",
    )
    return RequestResult(report, outputs)
