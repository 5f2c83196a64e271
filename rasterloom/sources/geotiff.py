"""Read a table of files as GeoTIFFs, into either a catalog or cells.

A *catalog* is a table of rasters with one row per file. Its ``source`` column locates the data,
so planning can filter, join and shuffle catalog rows while the pixels stay in storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate, assign, first_matching_case, struct
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.model import PROFILE_TYPE, Profile
from rasterloom.plans.grids import with_placement
from rasterloom.runtime import repartition_by_keys
from rasterloom.storage import DEFAULT_STORAGE, Storage
from rasterloom.tasks import Record, extend_records, map_records
from rasterloom.tiff.codecs import DECODE_ERRORS
from rasterloom.tiff.reader import GeoTiff

BYTES_PER_SPLIT = 32 << 20
VALUES_PER_SPLIT = 1 << 21
UNREADABLE = "unreadable"
SOURCE_TYPE = "struct<uri: string, length: bigint, content: binary>"
STORED_SOURCE = struct(uri="uri", length="length", content="binary(NULL)")

_PAGE_BYTES = 2 << 20
_HEADER_PAGE_BYTES = 4 << 10
_MAX_CACHED_PAGES = 16
_CHECKSUM_COLUMNS = ("n_valid", "value_sum", "moment")
_INSPECTION_SCHEMA = (
    "fault struct<problem: string, reason: string>, "
    f"header struct<profile: {PROFILE_TYPE}, compression: string, tags: array<string>, "
    "crs_known: boolean, in_degrees: boolean>, n_valid bigint, value_sum double, moment double"
)


def inspect_files(
    files: DataFrame,
    storage: Storage = DEFAULT_STORAGE,
    registry: Registry = STANDARD,
    bytes_per_share: int = BYTES_PER_SPLIT,
    headers_only: bool = False,
    decode_above: int = 0,
) -> DataFrame:
    """Build the catalog of ``files``, keeping their other columns. Invalid files do not raise.

    A file is ``readable`` if it is a complete TIFF and all its pixels decode; otherwise ``problem``
    and ``reason`` describe the error. A readable file gets its profile fields, its placement,
    ``compression``, ``tags``, and the checksums ``n_valid``, ``value_sum`` and ``moment``.

    A stored file is validated in parallel, in splits of about ``bytes_per_share``. Files with
    inline ``content`` are validated without a shuffle, so they can also be a streaming DataFrame.

    With ``headers_only``, no pixels are decoded. Truncated files are still detected, but corruption
    inside a block is not, and the checksums are null. ``decode_above`` applies this header-only
    check just to files whose width and height are both at most that many pixels.
    """
    decode_threshold = math.inf if headers_only else decode_above
    inspect_split = partial(
        _inspect_file, storage=storage, registry=registry, decode_above=decode_threshold
    )
    input_columns = ["source", "share", "shares"]
    if "content" in files.columns:
        source = struct(
            uri="string(NULL)", length="bigint(length(content))", content="content"
        )
        unsplit_df = assign(files, source=source, share=0, shares=1).drop("content")
        inspected_df = extend_records(
            unsplit_df, input_columns, inspect_split, _INSPECTION_SCHEMA
        ).drop("share", "shares")
    elif headers_only:
        unsplit_df = repartition_by_keys(
            assign(files, source=STORED_SOURCE, share=0, shares=1), "path"
        )
        inspected_df = extend_records(
            unsplit_df, input_columns, inspect_split, _INSPECTION_SCHEMA
        ).drop("share", "shares")
    else:
        stored_df = assign(files, source=STORED_SOURCE)
        splits_df = _explode_splits(stored_df, f"length / {bytes_per_share}")
        inspected_df = aggregate(
            repartition_by_keys(
                extend_records(
                    splits_df, input_columns, inspect_split, _INSPECTION_SCHEMA
                ),
                "path",
            ),
            stored_df.columns,
            fault="min(fault)",
            header="if(min(fault) IS NULL, any_value(header, true), NULL)",
            **{
                name: f"if(min(fault) IS NULL, sum({name}), NULL)"
                for name in _CHECKSUM_COLUMNS
            },
        )
    catalog = inspected_df.selectExpr(
        "* EXCEPT (fault, header)",
        "fault IS NULL AS readable",
        "fault.*",
        "header.profile.grid.*",
        *(f"header.profile.{name}" for name in Profile._fields if name != "grid"),
        *(
            f"header.{name}"
            for name in ("compression", "tags", "crs_known", "in_degrees")
        ),
    )
    return with_placement(catalog)


def describe_outputs(
    manifest: DataFrame,
    outputs: DataFrame,
    manifest_key: str,
    output_key: str = "path",
    storage: Storage = DEFAULT_STORAGE,
) -> DataFrame:
    """Read a job's ``outputs`` back and left-join their catalog columns to the manifest.

    The join keys are SQL expressions over the manifest and the outputs' catalog, respectively.
    """
    catalog = assign(inspect_files(outputs, storage), link=output_key).drop(
        *manifest.columns
    )
    # Rows without an output get a non-matching join key derived from the path, to avoid null skew.
    keyed_manifest = assign(
        manifest, link=f"coalesce({manifest_key}, concat('/', path))"
    )
    return keyed_manifest.join(catalog.hint("merge"), "link", "left").drop("link")


def georeference_status_sql() -> str:
    """Return SQL for the first error that prevents georeferencing a catalogued file, or ``ok``."""
    status_sql = first_matching_case(
        "ok", no_crs="crs IS NULL", unknown_crs="NOT crs_known", no_affine="NOT placed"
    )
    return f"coalesce(problem, {status_sql})"


def read_file_cells(
    catalog: DataFrame, storage: Storage = DEFAULT_STORAGE
) -> DataFrame:
    """Return one row of ``path``, ``band``, ``px``, ``py`` and ``value`` per valid pixel.

    Python emits pixels as flat arrays; the JVM computes their coordinates and drops missing values.
    """

    def decode_splits(splits: Iterator[Record]) -> Iterator[Record]:
        open_source = make_source_opener(storage)
        for split in splits:
            chunks = open_source(split["source"]).chunks(
                split["share"], split["shares"]
            )
            for window, pixels, valid_mask in chunks:
                for band, values in enumerate(
                    np.where(valid_mask, pixels, np.float64("nan")), 1
                ):
                    metadata = {"path": split["path"], "band": band, **window._asdict()}
                    yield {**metadata, "pixels": values.ravel()}

    num_splits_sql = f"if(source.uri IS NULL, 1, 1D * width * height * band_count / {VALUES_PER_SPLIT})"
    splits_df = _explode_splits(
        catalog.where("readable AND NOT n_valid <=> 0"), num_splits_sql
    )
    schema = "path string, band int, x int, y int, width int, height int, pixels array<double>"
    return (
        map_records(
            splits_df.select("path", "source", "share", "shares"), decode_splits, schema
        )
        .selectExpr("*", "posexplode(pixels) AS (slot, value)")
        .where("NOT isnan(value)")
        .selectExpr(
            "path",
            "band",
            "x + slot % width AS px",
            "y + int(slot div width) AS py",
            "value",
        )
    )


def make_source_opener(storage: Storage) -> Callable[[Record], GeoTiff]:
    """Return an executor-side function that opens a ``source``, caching the last stored file."""

    @lru_cache(maxsize=1)
    def open_stored(uri: str) -> GeoTiff:
        tiff = GeoTiff(paged_file := _PagedFile(storage, uri))
        paged_file.page_bytes = _PAGE_BYTES
        return tiff

    def open_source(source: Record) -> GeoTiff:
        return (
            open_stored(source["uri"])
            if source["uri"]
            else GeoTiff(source["content"] or b"")
        )

    return open_source


def is_decodable(
    source: Record, storage: Storage, verified_blocks: Iterable[int] = ()
) -> bool:
    """Return whether the whole file decodes, skipping ``verified_blocks``. Runs on an executor."""
    try:
        make_source_opener(storage)(source).check(verified_blocks)
    except DECODE_ERRORS:
        return False
    return True


def _explode_splits(files: DataFrame, num_splits_sql: str) -> DataFrame:
    split_counts_df = assign(files, shares=f"int(greatest(ceil({num_splits_sql}), 1))")
    return repartition_by_keys(
        split_counts_df.selectExpr("*", "explode(sequence(0, shares - 1)) AS share"),
        "path",
        "share",
    )


def _inspect_file(
    file: Record, storage: Storage, registry: Registry, decode_above: float
) -> Record:
    try:
        tiff = make_source_opener(storage)(file["source"])
        should_decode = (
            max(tiff.profile.grid.width, tiff.profile.grid.height) > decode_above
        )
        result = (
            _compute_checksums(tiff, file["share"], file["shares"])
            if should_decode
            else {}
        )
    except DECODE_ERRORS as error:
        return {"fault": (getattr(error, "problem", "damaged"), str(error))}
    if file["share"] == 0:
        system = registry.find(tiff.profile.grid.crs)
        crs_known = bool(system)
        in_degrees = bool(system and system.in_degrees)
        result["header"] = (
            tiff.profile,
            tiff.compression,
            tiff.tags(),
            crs_known,
            in_degrees,
        )
    return result


def _compute_checksums(tiff: GeoTiff, split_index: int, num_splits: int) -> Record:
    """Return the count, sum and sum of ``value * (px + 2*py + 3*band)`` over the valid pixels."""
    n_valid, value_sum, moment = 0, 0.0, 0.0
    num_bands = tiff.profile.band_count - tiff.profile.colour.alpha
    for window, pixels, valid_mask in tiff.chunks(split_index, num_splits):
        values = np.where(valid_mask[:num_bands], pixels[:num_bands], 0)
        column_sums, row_sums = (values.sum(axis, dtype=np.float64) for axis in (1, 2))
        n_valid += np.count_nonzero(valid_mask[:num_bands])
        value_sum += row_sums.sum()
        moment += column_sums.sum(0) @ (window.x + np.arange(window.width))
        moment += row_sums.sum(0) @ (window.y + np.arange(window.height)) * 2
        moment += row_sums.sum(1) @ (1 + np.arange(num_bands)) * 3
    return {"n_valid": n_valid, "value_sum": value_sum, "moment": moment}


class _PagedFile:
    """A stored file read through a page cache, so that adjacent blocks share one request.

    The initial page size is small, so that reading the header does not also fetch pixel data.
    """

    def __init__(self, storage: Storage, uri: str):
        filesystem, path = storage.locate(uri)
        stream = filesystem.open_input_file(path)
        self.page_bytes = _HEADER_PAGE_BYTES
        self._size = size = stream.size()
        self._page = lru_cache(_MAX_CACHED_PAGES)(
            lambda start, length: stream.read_at(min(length, size - start), start)
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        (start, stop, _), page_size = byte_range.indices(self._size), self.page_bytes
        page_offsets = range(start - start % page_size, stop, page_size)
        return b"".join(
            self._page(offset, page_size)[max(start - offset, 0) : stop - offset]
            for offset in page_offsets
        )
