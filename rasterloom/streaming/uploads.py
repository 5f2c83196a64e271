"""Maintain a file catalog and activity sessions from out-of-order upload and delete events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rasterloom.functions.paths import parent_folder
from rasterloom.functions.sql import aggregate, assign
from rasterloom.jobs.refresh import CHANGE_EVENT_FILTER
from rasterloom.operators.skew import lookup_join
from rasterloom.runtime import checkpoint
from rasterloom.sinks.tables import KeyedTable
from rasterloom.sources.geotiff import inspect_files
from rasterloom.streaming.sink import for_each_batch

SESSION_GAP = timedelta(hours=6)

_HEADER_COLUMNS = "readable, crs, width, height, band_count, dtype, nodata"


def catalog_table(folder: str) -> KeyedTable:
    """Return the table of the latest event per path. Current files have ``event_type = 'put'``."""
    schema = (
        "path string, event_id bigint, event_time timestamp_ntz, event_type string, "
        "readable boolean, crs string, width int, height int, band_count int, dtype string, "
        "nodata double"
    )
    return KeyedTable(f"{folder}/catalog", ["path"], schema)


def maintain_catalog(events: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the latest event per path into :func:`catalog_table`.

    Events are ordered by ``event_time``, then ``event_id``. Deletes stay in state as tombstones, so
    an older upload that arrives late never restores a path. File contents are reduced to headers
    before the shuffle.
    """
    headers = inspect_files(events.where(CHANGE_EVENT_FILTER))
    latest = aggregate(
        headers,
        ["path"],
        winner=f"max(struct(event_time, event_id, event_type, {_HEADER_COLUMNS}))",
    )
    return for_each_batch(
        latest.select("path", "winner.*"), folder, catalog_table(folder).merge
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read each tile folder's sessions as of the last batch of :func:`track_sessions`.

    A session is closed, and its folder is ready for reprojection, once the gap has elapsed since
    ``session_end``. A late event may still extend it or merge it with the next session.
    """
    return (
        _session_table(folder)
        .read(spark)
        .where("session_start IS NOT NULL")
        .drop("period")
    )


def track_sessions(
    events: DataFrame, folder: str, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Sessionize events per tile folder, splitting on inactivity longer than ``gap``.

    State is keyed by path and by fixed period of length ``gap``, so no tile folder becomes a hot
    key. Each batch recomputes and upserts sessions only for the tile folders it affects.
    """

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        changes = checkpoint(assign(changes, folder=parent_folder("path")))
        _activity_table(folder).merge(changes, batch_id)
        affected_folders = changes.select("folder").distinct()
        folder_activity = _activity_table(folder).read(
            changes.sparkSession, matching=affected_folders
        )
        _session_table(folder).merge(
            _sessions_by_period(checkpoint(folder_activity), gap), batch_id
        )

    event_micros_expr = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'0001-01-01 00:00:00', event_time)"
    )
    bucketed_events = events.selectExpr(
        "event_id",
        "path",
        "event_time",
        f"{event_micros_expr} div {_microseconds_sql(gap)} AS period",
        "event_type = 'delete' AS is_delete",
        "coalesce(length(content), 0) AS size",
    )
    activity = aggregate(
        bucketed_events.dropDuplicates(["event_id"]),
        ["path", "period"],
        first_time="min(event_time)",
        last_time="max(event_time)",
        n_events="count(*)",
        n_deletes="count_if(is_delete)",
        n_bytes="sum(size)",
    )
    return for_each_batch(activity, folder, process_batch)


def _activity_table(folder: str) -> KeyedTable:
    schema = (
        "folder string, period bigint, path string, first_time timestamp_ntz, "
        "last_time timestamp_ntz, n_events bigint, n_deletes bigint, n_bytes bigint"
    )
    return KeyedTable(f"{folder}/activity", ["folder", "period", "path"], schema)


def _session_table(folder: str) -> KeyedTable:
    schema = (
        "folder string, period bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "n_events bigint, n_paths bigint, n_deletes bigint, n_bytes bigint"
    )
    return KeyedTable(f"{folder}/sessions", ["folder", "period"], schema)


def _sessions_by_period(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Return each active period with the session that starts in it, or with nulls to overwrite any
    session that previously started there.

    A period cannot contain inactivity longer than ``gap``, so the window function that detects
    session boundaries runs over one row per folder and period, regardless of event volume.
    """
    periods = aggregate(
        activity, ["folder", "period"], opens="min(first_time)", closes="max(last_time)"
    )
    window_spec = "OVER (PARTITION BY folder ORDER BY period)"
    idle_time_expr = f"timestampdiff(MICROSECOND, lag(closes) {window_spec}, opens)"
    session_ids = assign(periods, pause=idle_time_expr).selectExpr(
        "folder",
        "period",
        f"count_if(pause > {_microseconds_sql(gap)}) {window_spec} AS session",
    )
    sessions = aggregate(
        lookup_join(activity, session_ids, ["folder", "period"], "path"),
        ["folder", "session"],
        period="min(period)",
        session_start="min(first_time)",
        session_end="max(last_time)",
        n_events="sum(n_events)",
        n_paths="count(DISTINCT path)",
        n_deletes="sum(n_deletes)",
        n_bytes="sum(n_bytes)",
    )
    return periods.join(sessions.hint("merge"), ["folder", "period"], "left")


def _microseconds_sql(span: timedelta) -> str:
    return f"{span // timedelta(microseconds=1)}L"
