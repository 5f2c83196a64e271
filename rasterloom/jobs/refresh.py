"""Incrementally refresh a folder of reprojected files and its manifest from change events."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import aggregate, assign, first_matching_case, quote
from rasterloom.jobs.collection import CollectionJob
from rasterloom.jobs.outcome import null_unless_written
from rasterloom.operators.file_warp import WRITTEN
from rasterloom.operators.skew import prefilter_by_keys
from rasterloom.operators.staging import spool_contents
from rasterloom.runtime import checkpoint_with_metrics, repartition_by_keys
from rasterloom.sinks.files import WRITE_RESULT_SCHEMA, materialize_writes
from rasterloom.sinks.tables import KeyedTable
from rasterloom.sources.folders import scan_files
from rasterloom.storage import safe_join_uri, to_absolute_uri
from rasterloom.tasks import Record, map_records

CHANGE_EVENT_FILTER = "event_type IN ('put', 'delete')"

_MANIFEST_SCHEMA = "path string, changed_at timestamp_ntz, event_id bigint, in_base boolean, status string"
_FIRST_GENERATION = "files"


@dataclass(frozen=True)
class WarpedTree:
    """Manages a published :attr:`output_folder` and its manifest, both under ``folder``.

    The published folder contains exactly the current outputs. New and updated outputs are written
    in place. Removing an output publishes a new generation without it, with the remaining files
    hard-linked, or copied if hard links are unsupported. The pointer file ``<folder>/CURRENT`` is
    then updated to name that generation. Old generations are never deleted, since readers may
    still be using them; the owner is responsible for expiring them.
    """

    folder: str
    job: CollectionJob

    def load(self, files: DataFrame) -> int:
        """Reproject the base collection, recording ``modification_time`` as each change time.

        Returns the number of outputs written.
        """
        base_files = assign(
            files,
            changed_at="modification_time",
            event_id="bigint(NULL)",
            in_base="true",
        )
        manifest, n_written = self.job.to_folder(base_files, self.output_folder)
        self._merge(manifest)
        return n_written

    def refresh(self, events: DataFrame) -> int:
        """Apply ``put`` and ``delete`` events, and return the number of outputs written.

        Events are deduplicated to the latest per path, ordered by ``event_time`` and then
        ``event_id``, and applied only if newer than the manifest entry. Deleted paths keep a
        tombstone row, so duplicate and out-of-order events do not affect the result. File contents
        are read only after deduplication and are never shuffled.
        """
        changes = events.where(CHANGE_EVENT_FILTER)
        latest_changes, metrics = checkpoint_with_metrics(
            self._newer_winners(changes), size="count(*)"
        )
        if not metrics["size"]:
            return 0

        puts = latest_changes.where("event_type = 'put'")
        contents = prefilter_by_keys(
            changes.select("event_id", "content"), puts, "event_id"
        )
        staged_files = spool_contents(contents, self.job.storage).distinct()
        manifest, n_written = self.job.to_folder(
            staged_files.join(puts.hint("merge"), "event_id"), self.output_folder
        )
        tombstones = assign(
            latest_changes.where("event_type = 'delete'"), status="'deleted'"
        )
        updates = manifest.unionByName(tombstones, allowMissingColumns=True)
        self._publish_without(updates.where(f"status != '{WRITTEN}'").select("path"))
        self._merge(updates)
        return n_written

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return every base or currently existing path, with its output ``uri``, if any.

        ``action`` is the change relative to the base: added, replaced, removed or unchanged.
        """
        action = first_matching_case(
            "added",
            unchanged="event_id IS NULL",
            removed="status = 'deleted'",
            replaced="in_base",
        )
        uri = f"concat({quote(self.output_folder)}, '/', path)"
        entries = self._table.read(spark).where("in_base OR status != 'deleted'")
        return entries.selectExpr(
            "*", *null_unless_written(uri=uri), f"{action} AS action"
        )

    @property
    def output_folder(self) -> str:
        """The URI of the currently published generation."""
        storage = self.job.storage
        generation_name = (
            storage.read(self._pointer).decode()
            if storage.exists(self._pointer)
            else None
        )
        return f"{to_absolute_uri(self.folder)}/{generation_name or _FIRST_GENERATION}"

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/CURRENT"

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(f"{self.folder}/manifest", ["path"], _MANIFEST_SCHEMA)

    def _merge(self, updates: DataFrame) -> None:
        self._table.merge(updates, self._table.next_version(updates.sparkSession))

    def _newer_winners(self, changes: DataFrame) -> DataFrame:
        latest_events = aggregate(
            changes, ["path"], winner="max(struct(event_time, event_id, event_type))"
        )
        current_manifest = self._table.read(changes.sparkSession).hint("merge")
        newer_events = latest_events.join(current_manifest, "path", "left").where(
            "changed_at IS NULL OR winner.event_time > changed_at"
            " OR (winner.event_time = changed_at AND winner.event_id > event_id)"
        )
        return newer_events.selectExpr(
            "path",
            "winner.event_time AS changed_at",
            "winner.event_id",
            "winner.event_type",
            "coalesce(in_base, false) AS in_base",
        )

    def _publish_without(self, removed_paths: DataFrame) -> None:
        """Publish a new generation without ``removed_paths``, if any are in the current one."""
        if removed_paths.isEmpty():
            return
        storage = self.job.storage
        removed_paths = removed_paths.hint("merge")
        current_files = scan_files(
            removed_paths.sparkSession, self.output_folder, storage
        )
        if current_files.join(removed_paths, "path", "left_semi").isEmpty():
            return
        generation_name = f"{_FIRST_GENERATION}-{uuid.uuid4().hex[:12]}"
        generation_uri = storage.prepare(f"{self.folder}/{generation_name}")

        def link_or_copy(files: Iterator[Record]) -> Iterator[Record]:
            for file in files:
                storage.duplicate(
                    file["uri"], safe_join_uri(generation_uri, file["path"])
                )
                yield {"path": file["path"]}

        remaining = current_files.join(removed_paths, "path", "left_anti").select(
            "path", "uri"
        )
        materialize_writes(
            map_records(
                repartition_by_keys(remaining, "path"),
                link_or_copy,
                WRITE_RESULT_SCHEMA,
            )
        )
        storage.write(self._pointer, [generation_name.encode()])
