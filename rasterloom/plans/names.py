"""Derive dates and output names from file names, and detect missing tiles and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions import paths
from rasterloom.functions.sql import aggregate, assign, compute
from rasterloom.operators.skew import lookup_join

_TILE_NAME_PATTERN = r"(?is)^(?:(.*)_|(.*/))?([0-9]+)_([0-9]+)\.tiff?\z"


def with_dates(files: DataFrame) -> DataFrame:
    """Extract the date ``token`` from each file name and parse it into ``file_date``."""
    tokens = compute(files, token=paths.extract_date_token("path"))
    return assign(tokens, file_date=paths.parse_date_token("token"))


def preview_names(
    files: DataFrame, data_name: str = "", extension: str = ""
) -> DataFrame:
    """Preview the dated job's file selection and count files per output prefix, using only paths."""
    preview = with_dates(files.select("path")).selectExpr(
        "path",
        f"{paths.file_name('path')} AS name",
        f"{paths.has_suffix('path', extension)} AS selected",
        "token",
        "file_date",
        f"if(selected, {paths.output_prefix('token', data_name)}, NULL) AS prefix",
    )
    prefixed = preview.where("prefix IS NOT NULL")
    prefix_counts = aggregate(prefixed, ["prefix"], n_same_prefix="count(*)")
    return preview.where("prefix IS NULL").unionByName(
        lookup_join(prefixed, prefix_counts, ["prefix"], "path"),
        allowMissingColumns=True,
    )


def find_missing_tiles(files: DataFrame) -> DataFrame:
    """Return missing tiles as ranges: ``first_row`` to ``last_row``, ``first_col`` to ``last_col``.

    Tiles are named ``<tile_set>_<row>_<column>.tif`` or ``<row>_<column>.tif``. In the second form,
    the tile set is the folder, including its trailing slash. Each set is expected to fill the
    rectangle between its minimum and maximum row and column; empty files count as missing. Each
    gap within a row yields one result, as does each run of consecutive rows with no files. Window
    partitions hold at most one row of tiles, or one record per tile row.
    """
    prefix, folder, row, column = (
        f"regexp_extract(path, r'{_TILE_NAME_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    tiles = files.selectExpr(
        f"concat({prefix}, {folder}) AS tile_set",
        f"try_cast({row} AS bigint) AS tile_row",
        f"try_cast({column} AS bigint) AS tile_col",
        "length",
    ).dropna()
    row_ranges = assign(
        aggregate(
            tiles, ["tile_set", "tile_row"], low="min(tile_col)", high="max(tile_col)"
        ),
        first_col="min(low) OVER (PARTITION BY tile_set)",
        last_col="max(high) OVER (PARTITION BY tile_set)",
        first_row="lag(tile_row) OVER (PARTITION BY tile_set ORDER BY tile_row) + 1",
        last_row="tile_row - 1",
    )
    boundary_sentinels = row_ranges.selectExpr(
        "tile_set",
        "tile_row",
        "stack(2, first_col - 1, first_col - 1, last_col, last_col)",
    )
    nonempty_tiles = tiles.where("length > 0").selectExpr(
        "tile_set", "tile_row", "tile_col - 1 AS last_col", "tile_col"
    )
    row_window = "PARTITION BY tile_set, tile_row ORDER BY last_col, tile_col"
    column_ranges = assign(
        nonempty_tiles.union(boundary_sentinels),
        first_col=f"try_add(lag(tile_col) OVER ({row_window}), 1)",
        first_row="tile_row",
        last_row="tile_row",
    )
    columns = "tile_set", "first_row", "last_row", "first_col", "last_col"
    gaps = row_ranges.select(*columns).union(column_ranges.select(*columns))
    return gaps.where("first_row <= last_row AND first_col <= last_col")


def find_key_collisions(files: DataFrame) -> DataFrame:
    """Find duplicate file names and count the distinct contents for each.

    Contents are compared by SHA-256, so only digests are shuffled.
    """
    stats_by_digest = aggregate(
        assign(files, record_key=paths.file_name("path"), digest="sha2(content, 256)"),
        ["record_key", "digest"],
        n_files="count(*)",
        n_bytes="sum(length(content))",
        first_path="min(path)",
        newest="max(struct(modification_time, path))",
    )
    stats_by_key = aggregate(
        stats_by_digest,
        ["record_key"],
        n_files="sum(n_files)",
        n_contents="count(*)",
        n_bytes="sum(n_bytes)",
        first_path="min(first_path)",
        newest_path="max(newest).path",
    )
    return stats_by_key.where("n_files > 1")
