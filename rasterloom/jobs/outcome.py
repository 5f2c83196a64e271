"""Per-input status resolution and result reporting for jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import assign
from rasterloom.operators.file_warp import WRITTEN
from rasterloom.runtime import checkpoint_with_metrics
from rasterloom.sinks.files import WriteResult
from rasterloom.sources.geotiff import UNREADABLE, is_decodable
from rasterloom.storage import Storage
from rasterloom.tasks import Record, extend_records


class BadFileError(ValueError):
    """Raised in strict mode when a file cannot be reprojected."""


class Outcome(NamedTuple):
    """``manifest`` has a ``status`` for every input; ``n_written`` counts this run's outputs."""

    manifest: DataFrame
    n_written: int


def resolve_statuses(
    plans: DataFrame, storage: Storage, strict: bool = False
) -> DataFrame:
    """Resolve and checkpoint the ``status`` of every input before any output is written.

    Files rejected on their header alone are never read by the warp, so they are decoded here to
    check whether they are also unreadable. In ``strict`` mode, raises :class:`BadFileError` for the
    first invalid file in path order.
    """

    def check_corruption(file: Record) -> Record:
        return {"damaged": file["source"] and not is_decodable(file["source"], storage)}

    needs_decode = f"readable AND n_valid IS NULL AND status != '{WRITTEN}'"
    source_to_check = F.expr(f"if({needs_decode}, source, NULL) AS source")
    checked = extend_records(
        plans, [source_to_check], check_corruption, "damaged boolean"
    )
    first_invalid = f"min(if(status = '{WRITTEN}', NULL, struct(path, status)))"
    resolved, metrics = checkpoint_with_metrics(
        assign(checked, status=f"if(damaged, '{UNREADABLE}', status)").drop("damaged"),
        bad_path=f"{first_invalid}.path",
        bad_status=f"{first_invalid}.status",
    )
    if strict and metrics["bad_path"] is not None:
        raise BadFileError(
            f"cannot reproject {metrics['bad_path']}: {metrics['bad_status']}"
        )
    return resolved


def with_failure_statuses(
    plans: DataFrame, output_sql: str, write_result: WriteResult
) -> DataFrame:
    """Update the ``status`` of inputs whose output was rejected during the write.

    ``output_sql`` is the SQL expression for each input's output path, used as the join key.
    """
    if write_result.rejected is None:
        return plans
    failures = write_result.rejected.selectExpr("path AS output", "fault").hint("merge")
    joined = assign(plans, output=output_sql).join(failures, "output", "left")
    return assign(joined, status="coalesce(fault, status)").drop("output", "fault")


def filter_writable(plans: DataFrame) -> DataFrame:
    """Return the inputs for which an output will be written."""
    return plans.where(f"status = '{WRITTEN}'")


def null_unless_written(**columns: str) -> list[str]:
    """Return SQL expressions for manifest columns that are null for inputs without an output."""
    return [
        f"if(status = '{WRITTEN}', {sql}, NULL) AS {name}"
        for name, sql in columns.items()
    ]
