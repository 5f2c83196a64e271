"""Write files to a Hadoop SequenceFile dataset of names and bytes, in a folder or a bucket.

Each task streams its records into one part file through :class:`Storage`, so outputs go directly
from the producing task to storage, with the same region and atomic writes as individual files.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from tempfile import SpooledTemporaryFile
from typing import IO

from pyspark import TaskContext
from pyspark.sql import DataFrame

from rasterloom.runtime import get_parallelism
from rasterloom.sinks.files import (
    WRITE_RESULT_SCHEMA,
    OutputFile,
    WriteResult,
    materialize_writes,
)
from rasterloom.sinks.geotiff import (
    CHUNK_SORT_COLUMNS,
    IS_SINGLE_PART,
    Renderer,
    assemble_files,
    compress,
    render_single_part_outputs,
)
from rasterloom.sources.sequencefile import HEADER, SYNC_ESCAPE
from rasterloom.storage import DEFAULT_STORAGE, PARTIAL_SUFFIX, Storage
from rasterloom.tasks import Record, map_records

DEFAULT_PARTITIONS = 250

# The format stores the record length as a signed 32-bit integer.
MAX_RECORD_BYTES = 2**31 - 1

_SUCCESS_MARKER = "_SUCCESS"
_MAX_BUFFERED_RESULT_BYTES = 1 << 20

# The suffix distinguishes this library's incomplete output from part files written by other tools.
_PART_NAME_TEMPLATE = "part-{:05d}-rasterloom"
_PART_NAME_PATTERN = re.compile("part-[0-9]+-rasterloom")


def validate_destination(
    destination: str, storage: Storage = DEFAULT_STORAGE
) -> list[str]:
    """Raise unless ``destination`` is writable and is either new or left by an incomplete run.

    Returns the names of that run's part files.
    """
    storage.require_writable(destination)
    names = [
        name
        for name in storage.names_in(destination)
        if not name.endswith(PARTIAL_SUFFIX)
    ]
    if not all(map(_PART_NAME_PATTERN.fullmatch, names)):
        raise FileExistsError(f"{destination} exists already")
    return names


def write_sequencefile(
    files: DataFrame,
    destination: str,
    partitions: int = DEFAULT_PARTITIONS,
    storage: Storage = DEFAULT_STORAGE,
) -> WriteResult:
    """Write each ``content`` keyed by its ``path`` basename, in at most ``partitions`` part files.

    Records with duplicate keys are all kept.
    """

    def to_outputs(rows: Iterator[Record]) -> Iterator[OutputFile]:
        for file in rows:
            content = file["content"] or b""
            yield OutputFile(file["path"], None, len(content), [content])

    records_df = files.select("path", "content").coalesce(partitions)
    return _write_part_files(records_df, to_outputs, destination, storage)


def write_geotiff_sequencefile(
    parts: DataFrame,
    render: Renderer,
    destination: str,
    partitions: int,
    storage: Storage,
) -> WriteResult:
    """Render each output of ``parts`` into a record, in at most ``partitions`` part files."""

    def to_outputs(rows: Iterator[Record]) -> Iterator[OutputFile]:
        for needs_render, group in groupby(rows, lambda row: row["window"] is not None):
            yield from (
                render_single_part_outputs(group, render)
                if needs_render
                else assemble_files(group, storage)
            )

    return _write_part_files(
        partition_for_writers(parts, render, partitions),
        to_outputs,
        destination,
        storage,
    )


def partition_for_writers(
    parts: DataFrame, render: Renderer, partitions: int
) -> DataFrame:
    """Build one partition per part file, holding unrendered outputs and compressed chunks.

    Rendering of a single-part output is deferred to its writer task, so only its metadata is
    shuffled. If ``partitions`` is below the available parallelism, everything is rendered first.
    """
    parallelism = get_parallelism(parts.sparkSession)
    defer_condition = IS_SINGLE_PART if parallelism <= partitions else "false"
    chunks_df = compress(parts.where(f"NOT {defer_condition}"), render)
    combined_df = parts.where(defer_condition).unionByName(
        chunks_df, allowMissingColumns=True
    )
    return combined_df.repartition(
        min(parallelism, partitions), "output"
    ).sortWithinPartitions(*CHUNK_SORT_COLUMNS)


def _write_part_files(
    df: DataFrame,
    to_outputs: Callable[[Iterator[Record]], Iterable[OutputFile]],
    destination: str,
    storage: Storage,
) -> WriteResult:
    """Write one part file per partition, then the success marker.

    Stale part files from an incomplete run are emptied unless this run overwrites them, to avoid
    duplicate records. A part file's record count is unbounded, so write results spill to local disk.
    """
    existing_parts = validate_destination(destination, storage)
    folder = storage.prepare(destination)
    sync_marker = uuid.uuid4().bytes

    def serialize_records(
        outputs: Iterable[OutputFile], result_buffer: IO[bytes]
    ) -> Iterator[bytes]:
        yield HEADER + sync_marker
        separator = b""
        for output in outputs:
            key = _encode_hadoop_text(output.path.rpartition("/")[2])
            length = len(key) + 4 + output.size
            error = output.fault or ("too_large" if length > MAX_RECORD_BYTES else None)
            result = {"path": output.path, "length": int(output.size), "fault": error}
            result_buffer.write(f"{json.dumps(result)}\n".encode())
            if not error:
                yield separator + struct.pack(">ii", length, len(key)) + key
                yield struct.pack(">i", output.size)
                yield from output.chunks
                separator = SYNC_ESCAPE + sync_marker

    def write_partition(partition: Iterator[Record]) -> Iterator[Record]:
        uri = f"{folder}/{_PART_NAME_TEMPLATE.format(TaskContext.get().partitionId())}"
        with SpooledTemporaryFile(_MAX_BUFFERED_RESULT_BYTES) as result_buffer:
            storage.write(uri, serialize_records(to_outputs(partition), result_buffer))
            result_buffer.seek(0)
            yield from (json.loads(line) | {"uri": uri} for line in result_buffer)

    write_result = materialize_writes(
        map_records(df, write_partition, WRITE_RESULT_SCHEMA)
    )
    if existing_parts or not write_result.count:
        written_uris = {
            row.uri for row in write_result.files.select("uri").distinct().collect()
        }
        for uri in {
            f"{folder}/{name}"
            for name in [_PART_NAME_TEMPLATE.format(0), *existing_parts]
        } - written_uris:
            storage.write(uri, [HEADER + sync_marker])
    storage.write(f"{folder}/{_SUCCESS_MARKER}", [])
    return write_result


def _encode_hadoop_text(text: str) -> bytes:
    """Encode a Hadoop Text value: the length as a variable-length integer (VInt), then UTF-8."""
    encoded = text.encode()
    if len(encoded) < 128:
        return bytes([len(encoded)]) + encoded
    num_length_bytes = (len(encoded).bit_length() + 7) // 8
    return (
        bytes([0x90 - num_length_bytes])
        + len(encoded).to_bytes(num_length_bytes)
        + encoded
    )
