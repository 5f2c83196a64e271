"""List a folder tree or a glob as a DataFrame, on the executors.

A table of *files* has ``path``, relative to the tree's root, and either references the data with
``uri`` and ``length`` or holds it inline as ``content``.

Spark's ``binaryFile`` source is unsuitable here. It skips empty files, which must be reported,
cannot read byte ranges or files over 2 GiB, and holds the whole listing in one JVM.
"""

from __future__ import annotations

import os
import posixpath
import re
import time
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import quote
from rasterloom.runtime import checkpoint_with_metrics, repartition_by_keys
from rasterloom.storage import DEFAULT_STORAGE, PARTIAL_SUFFIX, Storage, to_absolute_uri
from rasterloom.tasks import Record, map_records

SECONDS_PER_TASK = 1.0

_ENTRY_SCHEMA = (
    "path string, pending boolean, is_folder boolean, "
    "length bigint, modification_time timestamp_ntz"
)
_WILDCARD_PATTERN = re.compile(r"[*?\[{]")
_BRACE_PATTERN = re.compile(r"(.*?)\{([^{}]*)\}(.*)", re.DOTALL)


def scan_files(
    spark: SparkSession,
    source: str,
    storage: Storage = DEFAULT_STORAGE,
    seconds_per_task: float = SECONDS_PER_TASK,
) -> DataFrame:
    """List files under ``source`` with ``path``, ``uri``, ``length`` and ``modification_time``.

    ``source`` is a folder, a file, or a glob with ``*``, ``?``, ``[...]`` or ``{a,b}``. Paths
    are relative to the last folder before the first wildcard.

    After ``seconds_per_task``, a task returns its unprocessed subfolders and files to be
    repartitioned, so skewed trees and flat folders are still scanned in parallel. The listing is
    checkpointed, so files that arrive later do not change it.
    """
    root, patterns = _split_glob(to_absolute_uri(source), storage)
    walk = partial(
        _walk, root=root, patterns=patterns, storage=storage, seconds=seconds_per_task
    )
    pending_df = spark.range(0, 1, 1, 1).selectExpr("'' AS path", "true AS is_folder")
    listings = []
    while True:
        entries_df, metrics = checkpoint_with_metrics(
            map_records(pending_df, walk, _ENTRY_SCHEMA), pending="count_if(pending)"
        )
        listings.append(entries_df.where("NOT pending"))
        if not metrics["pending"]:
            break
        pending_df = repartition_by_keys(
            entries_df.where("pending").select("path", "is_folder"), "path"
        )
    return reduce(DataFrame.union, listings).selectExpr(
        "path",
        f"concat({quote(f'{root}/')}, path) AS uri",
        "length",
        "modification_time",
    )


def _split_glob(source: str, storage: Storage) -> tuple[str, list[str]]:
    """Split ``source`` into a root folder and one glob pattern per level below it."""
    file_type = storage.kind(source)
    if file_type == fs.FileType.Directory:
        return source, []
    if file_type == fs.FileType.File:
        root, _, name = source.rpartition("/")
        return root, [_WILDCARD_PATTERN.sub(r"[\g<0>]", name)]
    if not _WILDCARD_PATTERN.search(source):
        raise FileNotFoundError(f"there is nothing at {source}")
    parent, _, pattern = source.rpartition("/")
    root, patterns = _split_glob(parent, storage)
    return root, [*patterns, pattern]


def _walk(
    entries: Iterator[Record],
    root: str,
    patterns: list[str],
    storage: Storage,
    seconds: float,
) -> Iterator[Record]:
    """Scan ``entries``, recursing for up to ``seconds``. Unvisited descendants are marked pending."""
    filesystem, base_path = storage.locate(root)
    deadline = time.monotonic() + seconds

    def stat_file(path: str, info: fs.FileInfo | None = None) -> Iterator[Record]:
        info = info or filesystem.get_file_info(f"{base_path}/{path}")
        if info.is_file:
            yield {
                "path": path,
                "pending": False,
                "length": info.size,
                "modification_time": info.mtime,
            }

    def list_folder(folder: str, queue: deque[str]) -> Iterator[Record]:
        depth = folder.count("/") + 1 if folder else 0
        for name, is_folder, info in _list_children(
            filesystem, f"{base_path}/{folder}".rstrip("/")
        ):
            path = posixpath.join(folder, name)
            if depth < len(patterns) and not _matches_glob(name, patterns[depth]):
                continue
            if not is_folder and (
                depth + 1 < len(patterns) or name.endswith(PARTIAL_SUFFIX)
            ):
                continue
            if (is_folder or not info) and time.monotonic() > deadline:
                yield {"path": path, "pending": True, "is_folder": is_folder}
            elif is_folder:
                queue.append(path)
            else:
                yield from stat_file(path, info)

    for entry in entries:
        queue: deque[str] = deque()
        yield from (
            list_folder(entry["path"], queue)
            if entry["is_folder"]
            else stat_file(entry["path"])
        )
        while queue and time.monotonic() <= deadline:
            yield from list_folder(queue.popleft(), queue)
        yield from (
            {"path": path, "pending": True, "is_folder": True} for path in queue
        )


def _list_children(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, fs.FileInfo | None]]:
    """Yield ``(name, is_folder, info)`` for each child of ``folder``.

    Local folders are streamed, with None for ``info``. PyArrow lists remote folders all at once.
    """
    if filesystem.type_name == "local":
        with os.scandir(folder) as entries:
            yield from ((entry.name, entry.is_dir(), None) for entry in entries)
    else:
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, info.type == fs.FileType.Directory, info


def _matches_glob(name: str, pattern: str) -> bool:
    if not (brace_match := _BRACE_PATTERN.fullmatch(pattern)):
        return fnmatchcase(name, pattern)
    prefix, options, suffix = brace_match.groups()
    return any(
        _matches_glob(name, prefix + option + suffix) for option in options.split(",")
    )
