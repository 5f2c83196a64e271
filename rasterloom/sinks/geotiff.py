"""Write DEFLATE GeoTIFFs of any size from a table of parts.

An *output* row has ``output``, the file's relative path; ``profile``; and ``label``, a struct that
is passed through to the result. A *part* row adds ``window``, which covers whole blocks or, for
very large strips, whole rows. A *renderer* runs in a task and returns the pixels of each part, or
None for a blank part.

A single-part output is written by the task that rendered it, so tile-sized outputs never shuffle
pixel data. The parts of a larger file are rendered and compressed in parallel. Only the compressed
blocks are shuffled to a single task, which streams them to storage without buffering them.

A renderer that reads a ``source`` file also validates it, which avoids a separate validation pass.
It flags a part as ``damaged``, or lists the blocks it decoded in ``sound_blocks``. The few blocks
that no part read are decoded before the file is written, and a corrupt source produces no output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.sql import assign, double, struct
from rasterloom.geodesy.systems import CoordinateSystem
from rasterloom.model import GEOKEYS_TYPE, PROFILE_TYPE, Profile, Window
from rasterloom.runtime import repartition_by_keys
from rasterloom.sinks.files import (
    WRITE_RESULT_SCHEMA,
    OutputFile,
    WriteResult,
    materialize_writes,
)
from rasterloom.sources.geotiff import (
    SOURCE_TYPE,
    UNREADABLE,
    is_decodable,
    make_source_opener,
)
from rasterloom.storage import Storage, safe_join_uri
from rasterloom.tasks import Record, map_records
from rasterloom.tiff.directory import TiffError
from rasterloom.tiff.geokeys import build_geokeys
from rasterloom.tiff.reader import GeoTiff
from rasterloom.tiff.writer import Chunk, encode_file, encode_chunks, concat_chunks

Renderer = Callable[[Iterator[Record]], Iterable[tuple[Record, np.ndarray | None]]]

TILE_SIZE = 256
PART_SIDE = 6 * TILE_SIZE
DEFAULT_COLOUR = struct(photometric=1, palette="cast(NULL AS array<int>)", alpha=False)
IS_SINGLE_PART = (
    "(window.width = profile.grid.width AND window.height = profile.grid.height)"
)

# Sort order for the rows of a multi-part file: the status report of each part, then the metadata
# of each chunk, then the bytes of each chunk.
CHUNK_SORT_COLUMNS = ("output", "kind", "first_block", "y")
_REPORT, _DESCRIPTION, _CONTENT = range(3)
_CHUNK_SCHEMA = (
    f"output string, kind int, first_block bigint, y int, profile {PROFILE_TYPE}, damaged boolean, "
    f"source {SOURCE_TYPE}, sound_blocks array<bigint>, blocks array<bigint>, sizes array<bigint>, "
    "raw_size bigint, checksum bigint, content binary"
)


def output_profile_sql(grid: str, **overrides: str) -> str:
    """Return SQL for the profile of a catalogued raster on a different ``grid``.

    Dtype, bands, nodata value, colours and tags are preserved unless ``overrides`` supplies SQL for
    the field. The layout is tiled, or a single strip if the grid fits in one tile.
    """
    tiled_layout = struct(
        tiled=True, block_width=TILE_SIZE, block_height=TILE_SIZE, interleave="'pixel'"
    )
    strip_layout = struct(
        tiled=False,
        block_width=f"{grid}.width",
        block_height=f"{grid}.height",
        interleave="'pixel'",
    )
    layout = f"if(greatest({grid}.width, {grid}.height) > {TILE_SIZE}, {tiled_layout}, {strip_layout})"
    null_fields = {"origin": "string(NULL)", "geokeys": f"cast(NULL AS {GEOKEYS_TYPE})"}
    fields = {"grid": grid, "layout": layout, **null_fields, **overrides}
    return struct(**{name: fields.get(name, name) for name in Profile._fields})


def geokeys_sql(crs: str, system: CoordinateSystem) -> str:
    """Return SQL for the ``geokeys`` of a target CRS, so the writer does not need to resolve it."""
    directory, doubles, _ = build_geokeys(crs, system)
    directory = ", ".join(map(str, directory))
    doubles = ", ".join(map(double, doubles))
    return f"cast(struct(array({directory}), array({doubles}), X'') AS {GEOKEYS_TYPE})"


def source_layout_sql(grid: str) -> str:
    """Return SQL for a catalogued file's original layout, adapted to ``grid``."""
    strip_height = f"least(layout.block_height, {grid}.height)"
    strip_layout = struct(
        tiled=False,
        block_width=f"{grid}.width",
        block_height=strip_height,
        interleave="layout.interleave",
    )
    return f"if(layout.tiled, layout, {strip_layout})"


def split_into_parts(outputs: DataFrame, max_width: int = PART_SIDE) -> DataFrame:
    """Split each output evenly into parts of about ``PART_SIDE**2`` pixels."""

    def part_size_sql(dimension: str, max_size: str, alignment: str) -> str:
        full_size = f"profile.grid.{dimension}"
        return f"int(ceil({full_size} / ceil({full_size} / ({max_size})) / {alignment}) * {alignment})"

    block_width = "profile.layout.block_width"
    block_height = "profile.layout.block_height"
    row_alignment = f"if(profile.layout.tiled OR 1L * {block_width} * {block_height} <= {PART_SIDE**2}, {block_height}, 1)"
    sized_df = assign(
        outputs,
        part_width=part_size_sql("width", str(max_width), block_width),
        part_height=part_size_sql(
            "height", f"{PART_SIDE**2} / part_width", row_alignment
        ),
    )
    window = struct(
        x="part_x",
        y="part_y",
        width="least(part_width, profile.grid.width - part_x)",
        height="least(part_height, profile.grid.height - part_y)",
    )
    return (
        sized_df.selectExpr(
            "*", "explode(sequence(0, profile.grid.height - 1, part_height)) AS part_y"
        )
        .selectExpr(
            "*", "explode(sequence(0, profile.grid.width - 1, part_width)) AS part_x"
        )
        .selectExpr(*outputs.columns, f"{window} AS window")
    )


def make_source_renderer(
    render_part: Callable[[GeoTiff, Record], np.ndarray | None], storage: Storage
) -> Renderer:
    """Build a renderer that calls ``render_part`` on each part's ``source`` and validates it."""

    def render(parts: Iterator[Record]) -> Iterator[tuple[Record, np.ndarray | None]]:
        open_source = make_source_opener(storage)
        for part in parts:
            source = open_source(part["source"])
            try:
                pixels = render_part(source, part)
                if _is_single_part(part):
                    source.check()
            except TiffError:
                yield part | {"damaged": True}, None
            else:
                yield part | {"sound_blocks": source.take_sound_blocks()}, pixels

    return render


def write_geotiffs(
    parts: DataFrame, render: Renderer, destination: str, storage: Storage
) -> WriteResult:
    """Write each output as a file or object. The result includes the fields of its ``label``."""
    folder = storage.prepare(destination)

    def write_output(output: OutputFile) -> Record:
        uri = safe_join_uri(folder, output.path)
        if not output.fault:
            storage.write(uri, output.chunks)
        return output.receipt(uri) | {"output": output.path}

    def write_or_compress(rows: Iterator[Record]) -> Iterator[Record]:
        for part, pixels in render(map(typed_part, rows)):
            yield from (
                [write_output(_encode_output(part, pixels))]
                if _is_single_part(part)
                else _pieces(part, pixels)
            )

    def assemble_and_write(rows: Iterator[Record]) -> Iterator[Record]:
        for is_written, group in groupby(rows, lambda row: row["kind"] is None):
            yield from (
                group
                if is_written
                else map(write_output, assemble_files(group, storage))
            )

    result_schema = f"{WRITE_RESULT_SCHEMA}, {_label_column_ddl(parts)}"
    chunks_df = map_records(
        parts, write_or_compress, f"{result_schema}, {_CHUNK_SCHEMA}"
    )
    sorted_df = repartition_by_keys(chunks_df, "output").sortWithinPartitions(
        *CHUNK_SORT_COLUMNS
    )
    results_df = map_records(sorted_df, assemble_and_write, result_schema)
    return materialize_writes(results_df.selectExpr("*", "label.*").drop("label"))


def render_single_part_outputs(
    parts: Iterator[Record], render: Renderer
) -> Iterator[OutputFile]:
    """Render and encode single-part outputs. Runs on an executor."""
    return (
        _encode_output(part, pixels) for part, pixels in render(map(typed_part, parts))
    )


def compress(parts: DataFrame, render: Renderer) -> DataFrame:
    """Repartition, render and compress ``parts`` into chunk rows for :func:`assemble_files`."""

    def compress_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for part, pixels in render(map(typed_part, rows)):
            yield from _pieces(part, pixels)

    return map_records(
        repartition_parts(parts),
        compress_partition,
        f"{_label_column_ddl(parts)}, {_CHUNK_SCHEMA}",
    )


def assemble_files(rows: Iterator[Record], storage: Storage) -> Iterator[OutputFile]:
    """Assemble rows sorted by ``CHUNK_SORT_COLUMNS`` into streamed files. Runs on an executor."""
    for path, file_rows in groupby(rows, itemgetter("output")):
        kind_groups = (group for _, group in groupby(file_rows, itemgetter("kind")))
        first_report, *_ = reports = list(next(kind_groups))
        if _is_source_corrupt(reports, storage):
            yield OutputFile(path, first_report["label"], fault=UNREADABLE)
            continue
        chunks = [
            Chunk(*itemgetter(*Chunk._fields)(row)) for row in next(kind_groups, ())
        ]
        contents = map(itemgetter("content"), next(kind_groups, ()))
        profile = Profile.from_record(first_report["profile"])
        yield OutputFile(
            path, first_report["label"], *concat_chunks(profile, chunks, contents)
        )


def repartition_parts(parts: DataFrame) -> DataFrame:
    """Distribute parts across tasks, sorted so each reads one ``source`` at a time, top down."""
    return repartition_by_keys(parts, "output", "window").sortWithinPartitions(
        "source.uri", "window.y"
    )


def typed_part(part: Record) -> Record:
    profile = Profile.from_record(part["profile"])
    window = Window(**part["window"])
    return part | {"profile": profile, "window": window}


def pixels_or_blank(part: Record, pixels: np.ndarray | None) -> np.ndarray:
    """Return the rendered pixels, or a blank array if the renderer returned None."""
    window = part["window"]
    return (
        part["profile"].blank(window.height, window.width) if pixels is None else pixels
    )


def _is_single_part(part: Record) -> bool:
    return part["window"] == part["profile"].grid.window


def _label_column_ddl(parts: DataFrame) -> str:
    return f"label {parts.schema['label'].dataType.simpleString()}"


def _encode_output(part: Record, pixels: np.ndarray | None) -> OutputFile:
    if part.get("damaged"):
        return OutputFile(part["output"], part["label"], fault=UNREADABLE)
    content = encode_file(part["profile"], pixels_or_blank(part, pixels))
    return OutputFile(part["output"], part["label"], len(content), [content])


def _pieces(part: Record, pixels: np.ndarray | None) -> Iterator[Record]:
    """Yield a part's report and chunk rows. Blank tiles are skipped, as they share one block."""
    report_columns = "output", "label", "profile", "damaged", "source", "sound_blocks"
    yield {"kind": _REPORT, **{name: part.get(name) for name in report_columns}}
    if part.get("damaged") or (pixels is None and part["profile"].layout.tiled):
        return
    for chunk, content in encode_chunks(
        part["profile"], part["window"], pixels_or_blank(part, pixels)
    ):
        sort_keys = {
            "output": part["output"],
            "first_block": chunk.blocks[0],
            "y": part["window"].y,
        }
        yield {**sort_keys, "kind": _DESCRIPTION, **chunk._asdict()}
        yield {**sort_keys, "kind": _CONTENT, "content": content}


def _is_source_corrupt(reports: list[Record], storage: Storage) -> bool:
    if any(report["damaged"] for report in reports):
        return True
    if reports[0]["sound_blocks"] is None:
        return False
    verified_blocks = np.concatenate([report["sound_blocks"] for report in reports])
    return not is_decodable(reports[0]["source"], storage, verified_blocks.tolist())
