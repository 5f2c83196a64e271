"""Executor-side access to file systems and object stores through ``pyarrow.fs``."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyarrow import fs

S3_SCHEMES = ("s3", "s3a")
OTHER_SCHEMES = ("hdfs", "viewfs", "gs", "abfs", "abfss")
PARTIAL_SUFFIX = ".rasterloom-partial"

# Object stores implement a move as a copy, and this is S3's size limit for a single copy request.
LARGEST_OBJECT_MOVE = 5 << 30

_DIRECTORY_FILESYSTEMS = ("local", "hdfs")
_STREAM_BUFFER_BYTES = 8 << 20
_URI_PATTERN = re.compile(r"(?P<scheme>.*?)://(?P<host>[^/]*)(?P<path>.*)", re.DOTALL)
_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


@dataclass(frozen=True)
class Storage:
    """Selects a file system by URI scheme. Paths are used verbatim and never URL-decoded.

    ``region`` is passed to S3. If ``bucket_root`` is set, S3 is replaced by a
    :class:`MockObjectStore` backed by that directory.
    """

    region: str | None = None
    bucket_root: str | None = None

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``uri`` to a file system and a path within it."""
        scheme, host, path = split_uri(uri)
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme in S3_SCHEMES:
            return (
                _get_s3_filesystem(self.region or None, self.bucket_root),
                host + path,
            )
        filesystem, root = _get_filesystem(scheme, host)
        return filesystem, root.rstrip("/") + path

    def kind(self, uri: str) -> fs.FileType:
        filesystem, path = self.locate(uri)
        return filesystem.get_file_info(path).type

    def exists(self, uri: str) -> bool:
        return self.kind(uri) != fs.FileType.NotFound

    def names_in(self, folder: str) -> list[str]:
        """List the entry names of a small directory, non-recursively. Empty if it is missing."""
        filesystem, path = self.locate(folder)
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(entry.base_name for entry in entries)

    def require_writable(self, folder: str) -> None:
        """Raise if ``folder`` is not writable. The probe file is deleted afterwards."""
        filesystem, path = self.locate(to_absolute_uri(folder))
        if filesystem.type_name in _DIRECTORY_FILESYSTEMS:
            while filesystem.get_file_info(path).type == fs.FileType.NotFound:
                path = posixpath.dirname(path)
        probe_path = _staging_path(path)
        _write_stream(filesystem, probe_path, [])
        filesystem.delete_file(probe_path)

    def prepare(self, folder: str) -> str:
        """Validate an output directory, create it if needed, and return its absolute URI."""
        uri = to_absolute_uri(folder)
        _ensure_dir(*self.locate(uri))
        return uri

    def read(self, uri: str) -> bytes:
        """Read a small file fully into memory."""
        filesystem, path = self.locate(uri)
        with filesystem.open_input_file(path) as stream:
            return stream.read()

    def write(self, uri: str, chunks: Iterable[bytes]) -> int:
        """Write ``chunks`` to one file, overwriting any existing file, and return its size.

        Data is written to a staging path and moved into place only when complete, so a failed write
        leaves the existing file intact and task retries cannot corrupt each other's output.
        """
        filesystem, path = self.locate(uri)
        _ensure_dir(filesystem, posixpath.dirname(path))
        temp_path = _staging_path(posixpath.dirname(path))
        try:
            size = _write_stream(filesystem, temp_path, chunks)
            _commit_file(filesystem, temp_path, path, size)
        except BaseException:
            if filesystem.get_file_info(temp_path).is_file:
                filesystem.delete_file(temp_path)
            raise
        return size

    def duplicate(self, source: str, destination: str) -> None:
        """Hard-link a local file or copy a remote one. The file must never be modified in place."""
        (filesystem, source_path), (_, path) = self.locate(source), self.locate(
            destination
        )
        _ensure_dir(filesystem, posixpath.dirname(path))
        if filesystem.type_name != "local":
            filesystem.copy_file(source_path, path)
        elif not os.path.exists(path):
            os.link(source_path, path)


DEFAULT_STORAGE = Storage()


@fs.FileSystemHandler.register
class MockObjectStore:
    """An in-process object store, addressed by ``bucket/key``, for trial runs without S3.

    Like S3, it needs no parent directories, and partial writes are visible if the writer fails.
    """

    def __init__(self, root: str, region: str | None):
        filesystem, path = DEFAULT_STORAGE.locate(root)
        self.region = region
        self._objects = fs.SubTreeFileSystem(path, filesystem)

    def __getattr__(self, name: str) -> Any:
        return getattr(self._objects, name)

    def get_type_name(self) -> str:
        return "rehearsal"

    def get_file_info_selector(self, selector: fs.FileSelector) -> list[fs.FileInfo]:
        return self._objects.get_file_info(selector)

    def open_input_stream(self, key: str) -> pa.NativeFile:
        return self._objects.open_input_stream(key, compression=None)

    def open_output_stream(self, key: str, metadata: object) -> pa.NativeFile:
        self._objects.create_dir(posixpath.dirname(key))
        return self._objects.open_output_stream(key, compression=None)

    def copy_file(self, source: str, key: str) -> None:
        self._objects.create_dir(posixpath.dirname(key))
        self._objects.copy_file(source, key)


def split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into scheme, host and path, rejecting unsupported schemes and empty locations."""
    uri_match = _URI_PATTERN.fullmatch(uri)
    scheme, host, path = (
        uri_match.groups() if uri_match else ("file", "", uri.removeprefix("file:"))
    )
    scheme = scheme.lower()
    if scheme == "file" and path:
        return scheme, "", posixpath.abspath(path)
    if scheme in OTHER_SCHEMES or (scheme in S3_SCHEMES and host):
        return scheme, host, path
    raise ValueError(
        f"cannot read or write {uri!r}: unsupported scheme or empty location"
    )


def to_absolute_uri(uri: str) -> str:
    """Validate and normalize ``uri`` so that it resolves to the same location on every executor."""
    scheme, host, path = split_uri(uri)
    return f"{scheme}://{host}{path.rstrip('/')}"


def to_hadoop_uri(place: str) -> str:
    """Convert ``place`` to a URI for Spark's built-in readers and writers.

    This library treats a bare path as a mounted directory, whereas Hadoop would resolve it against
    its default file system. URIs that already have a scheme are returned unchanged.
    """
    return place if _SCHEME_PATTERN.match(place) else to_absolute_uri(place)


def safe_join_uri(folder: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``folder``, rejecting path traversal."""
    if any(part in ("", ".", "..") for part in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a plain relative path")
    return f"{folder}/{relative_path}"


def _staging_path(folder: str) -> str:
    return posixpath.join(folder, f".{uuid.uuid4().hex}{PARTIAL_SUFFIX}")


def _ensure_dir(filesystem: fs.FileSystem, path: str) -> None:
    if filesystem.type_name in _DIRECTORY_FILESYSTEMS:
        filesystem.create_dir(path)


def _write_stream(filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    with filesystem.open_output_stream(path, compression=None) as stream:
        return sum(stream.write(chunk) for chunk in chunks)


def _commit_file(
    filesystem: fs.FileSystem, temp_path: str, path: str, size: int
) -> None:
    if filesystem.type_name in _DIRECTORY_FILESYSTEMS or size <= LARGEST_OBJECT_MOVE:
        filesystem.move(temp_path, path)
        return
    with filesystem.open_input_stream(temp_path, compression=None) as stream:
        _write_stream(
            filesystem, path, iter(lambda: stream.read(_STREAM_BUFFER_BYTES), b"")
        )
    filesystem.delete_file(temp_path)


@lru_cache
def _get_s3_filesystem(region: str | None, bucket_root: str | None) -> fs.FileSystem:
    if bucket_root:
        return fs.PyFileSystem(MockObjectStore(bucket_root, region))
    return fs.S3FileSystem(region=region)


@lru_cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")
