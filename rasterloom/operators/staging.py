"""Stage source files for efficient parallel windowed reads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from rasterloom.functions.sql import assign
from rasterloom.operators.skew import lookup_join
from rasterloom.plans.grids import SOURCE_GRID_SQL
from rasterloom.runtime import new_scratch_dir
from rasterloom.sinks.files import WriteResult
from rasterloom.sinks.geotiff import (
    PART_SIDE,
    output_profile_sql,
    make_source_renderer,
    split_into_parts,
    repartition_parts,
    write_geotiffs,
)
from rasterloom.sources.geotiff import STORED_SOURCE
from rasterloom.storage import Storage
from rasterloom.tasks import Record, extend_records

MAX_STRIP_SIDE = 4 * PART_SIDE

_MAX_READ_WIDTH = 1 << 16


def rewrite_files(
    outputs: DataFrame,
    destination: str,
    storage: Storage,
    max_part_width: int = PART_SIDE,
) -> WriteResult:
    """Copy the ``source`` pixels unchanged to each output, in parts up to ``max_part_width``."""
    renderer = make_source_renderer(
        lambda source, part: source.read(part["window"]), storage
    )
    parts = repartition_parts(split_into_parts(outputs, max_part_width))
    return write_geotiffs(parts, renderer, destination, storage)


def retile_oversized_strips(plans: DataFrame, storage: Storage) -> DataFrame:
    """Replace sources that have very wide or tall strips with tiled copies in scratch storage.

    A strip can only be decoded from its start. Without retiling, every window that intersects it
    would decode the whole strip, and the cost would grow superlinearly with image size.
    """
    is_oversized = (
        f"greatest(layout.block_width, layout.block_height) > {MAX_STRIP_SIDE}"
    )
    oversized_plans = plans.where(
        f"source.uri IS NOT NULL AND NOT layout.tiled AND {is_oversized}"
    )
    if oversized_plans.isEmpty():
        return plans
    outputs = assign(oversized_plans, grid=SOURCE_GRID_SQL).selectExpr(
        "source",
        "concat(md5(source.uri), '.tif') AS output",
        f"{output_profile_sql('grid')} AS profile",
        "struct(source.uri AS original) AS label",
    )
    scratch_dir = new_scratch_dir(plans.sparkSession, "tiled")
    copies = rewrite_files(
        outputs.dropDuplicates(["output"]), scratch_dir, storage, _MAX_READ_WIDTH
    ).files
    joined_df = lookup_join(
        assign(plans, original="coalesce(source.uri, path)"),
        copies.selectExpr("original", f"{STORED_SOURCE} AS copy"),
        ["original"],
        "target",
        "left",
    )
    return assign(joined_df, source="coalesce(copy, source)").drop("original", "copy")


def spool_contents(
    files: DataFrame, storage: Storage, spool_dir: str | None = None
) -> DataFrame:
    """Write each ``content`` to storage in the scan task; replace it with ``uri`` and ``length``.

    Joins, checkpoints and streaming state then carry URIs instead of file contents. Files are
    content-addressed, so retries are idempotent. ``spool_dir`` defaults to a new shared scratch
    directory. Input without a ``content`` column is already stored and is returned unchanged.
    """
    if "content" not in files.columns:
        return files
    spool_dir = spool_dir or new_scratch_dir(files.sparkSession, "spool")

    def write_content(file: Record) -> Record:
        content = file["content"] or b""
        digest = hashlib.sha256(content).hexdigest()
        uri = f"{spool_dir}/{digest[:2]}/{digest}"
        return {"uri": uri, "length": storage.write(uri, [content])}

    spooled = extend_records(
        files.drop("length"), ["content"], write_content, "uri string, length bigint"
    )
    return spooled.drop("content")
