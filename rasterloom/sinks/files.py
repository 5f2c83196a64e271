"""Write a DataFrame of files to a directory or an object store, one file per row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from rasterloom.runtime import checkpoint_with_metrics, repartition_by_keys
from rasterloom.storage import DEFAULT_STORAGE, Storage, safe_join_uri
from rasterloom.tasks import Record, extend_records, map_records

WRITE_RESULT_SCHEMA = "path string, uri string, length bigint, fault string"

_COPY_BUFFER_BYTES = 8 << 20


class OutputFile(NamedTuple):
    """An executor-side file ready to be written, or the error (``fault``) that prevents it."""

    path: str
    label: Record | None
    size: int = 0
    chunks: Iterable[bytes] = ()
    fault: str | None = None

    def receipt(self, uri: str) -> Record:
        return self._asdict() | {"uri": uri, "length": self.size, "chunks": None}


class WriteResult(NamedTuple):
    """The written ``files``, as a DataFrame usable like any file scan, and their ``count``.

    ``rejected`` holds the ``path`` and ``fault`` of each failed file, or is None if none failed.
    """

    files: DataFrame
    count: int
    rejected: DataFrame | None


def write_files(
    files: DataFrame, destination: str, storage: Storage = DEFAULT_STORAGE
) -> WriteResult:
    """Write each file, byte for byte, to its ``path`` under ``destination``.

    Files referenced by URI are streamed, so they need not fit in memory. Writes are idempotent
    across reruns and task retries.
    """
    output_dir = storage.prepare(destination)

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for file in rows:
            uri = safe_join_uri(output_dir, file["path"])
            length = storage.write(uri, _pieces(file, storage))
            yield {"path": file["path"], "uri": uri, "length": length}

    if "content" in files.columns:
        selected_df = files.select("path", "content")
    else:
        selected_df = repartition_by_keys(files.select("path", "uri", "length"), "path")
    return materialize_writes(
        map_records(selected_df, write_partition, WRITE_RESULT_SCHEMA)
    )


def add_file_digests(files: DataFrame, storage: Storage = DEFAULT_STORAGE) -> DataFrame:
    """Add a ``sha256`` column with each stored file's digest, for verifying copies."""

    def compute_digest(file: Record) -> Record:
        hasher = hashlib.sha256()
        for chunk in _pieces(file, storage):
            hasher.update(chunk)
        return {"sha256": hasher.hexdigest()}

    return extend_records(
        repartition_by_keys(files, "path"),
        ["uri", "length"],
        compute_digest,
        "sha256 string",
    )


def materialize_writes(results_df: DataFrame) -> WriteResult:
    """Trigger the writes by checkpointing ``results_df``, so later actions do not repeat them."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        results_df, tried="count(*)", failed="count(fault)"
    )
    rejected_df = (
        checkpointed_df.where("fault IS NOT NULL") if metrics["failed"] else None
    )
    written_df = checkpointed_df.where("fault IS NULL").drop("fault")
    return WriteResult(written_df, metrics["tried"] - metrics["failed"], rejected_df)


def _pieces(file: Record, storage: Storage) -> Iterator[bytes]:
    if "content" in file:
        yield file["content"] or b""
        return
    filesystem, path = storage.locate(file["uri"])
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter(
            lambda: stream.read(min(file["length"] + 1, _COPY_BUFFER_BYTES)), b""
        )
