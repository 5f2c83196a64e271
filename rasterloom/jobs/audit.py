"""Check a folder of reprojected files against their current sources, pixel by pixel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import (
    aggregate,
    assign,
    double,
    first_matching_case,
    quote,
)
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.model import GRID_COLUMNS
from rasterloom.operators.file_warp import make_warp_painter, plan_warp_parts
from rasterloom.plans.grids import with_file_grid
from rasterloom.runtime import checkpoint, repartition_by_keys
from rasterloom.sinks.geotiff import (
    pixels_or_blank,
    output_profile_sql,
    repartition_parts,
    typed_part,
)
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files, is_decodable, make_source_opener
from rasterloom.storage import DEFAULT_STORAGE, Storage
from rasterloom.tasks import Record, extend_records, map_records
from rasterloom.tiff.directory import TiffError

AFFINE_TOLERANCE = 0.001

_SIDES = ("source", "output")
_COMPARISON_SCHEMA = "path string, n_different bigint, source_blocks array<bigint>, output_blocks array<bigint>"


def audit_outputs(
    spark: SparkSession,
    source: str,
    destination: str,
    dst_crs: str,
    storage: Storage = DEFAULT_STORAGE,
    registry: Registry = STANDARD,
) -> DataFrame:
    """Return one audit row per path that exists or is expected in ``destination``.

    An output is expected for each source that is georeferenced and has a default grid in
    ``dst_crs``, at the same relative path and with nearest-neighbour resampling. ``status`` is the
    first match among ``missing``, ``orphan``, ``damaged``, ``wrong_header``, ``wrong_pixels`` and
    ``ok``. Only the last two have ``n_pixels`` and ``n_different``. Compression, layout and tags
    are ignored.

    The audit uses only the stored files and modifies neither folder. Headers are compared first.
    Each source and output block is then decoded once, either in the pixel comparison or in a final
    readability check.
    """
    sources, outputs = (
        inspect_files(
            scan_files(spark, folder, storage), storage, registry, headers_only=True
        )
        for folder in (source, destination)
    )
    expected = with_file_grid(
        sources, quote(registry.require(dst_crs)), registry=registry
    )
    header_columns = ", ".join((*GRID_COLUMNS, "band_count", "dtype", "nodata"))
    actual = outputs.selectExpr(
        "path", "source AS output", f"struct({header_columns}) AS found"
    )
    joined = expected.where("target IS NOT NULL").join(actual, "path", "full")
    pairs = checkpoint(assign(joined, same_header=_headers_match()))

    pixel_diffs = _compare_pixels(pairs.where("same_header"), storage, registry)
    with_diffs = repartition_by_keys(
        pairs.join(pixel_diffs.hint("merge"), "path", "left"), "path"
    )
    status = first_matching_case(
        "ok",
        missing="output IS NULL",
        orphan="NOT source_sound",
        damaged="NOT output_sound",
        wrong_header="NOT same_header",
        wrong_pixels="n_different > 0",
    )
    audited = assign(_with_readability_flags(with_diffs, storage), status=status)
    counts = {
        "n_pixels": "1L * found.width * found.height * band_count",
        "n_different": "n_different",
    }
    return audited.where("source_sound OR output IS NOT NULL").selectExpr(
        "path",
        "status",
        *(
            f"if(status IN ('ok', 'wrong_pixels'), {sql}, NULL) AS {name}"
            for name, sql in counts.items()
        ),
    )


def _headers_match() -> str:
    conditions = [
        *(f"found.{name} = target.{name}" for name in ("crs", "width", "height")),
        *(f"found.{name} <=> {name}" for name in ("band_count", "dtype", "nodata")),
        *(
            f"abs(found.{term} - target.{term}) <= {double(AFFINE_TOLERANCE)}"
            for term in "abcdef"
        ),
    ]
    return f"coalesce({' AND '.join(conditions)}, false)"


def _compare_pixels(
    pairs: DataFrame, storage: Storage, registry: Registry
) -> DataFrame:
    """Warp each source part by part and count the values that differ from the stored output."""
    render = make_warp_painter(storage, registry)

    def compare_parts(parts: Iterator[Record]) -> Iterator[Record]:
        open_output = make_source_opener(storage)
        for part, pixels in render(map(typed_part, parts)):
            output = open_output(part["label"]["stored"])
            expected = pixels_or_blank(part, pixels)
            try:
                actual = output.read(part["window"])
            except TiffError:
                continue
            diff_mask = (actual != expected) & ~(np.isnan(actual) & np.isnan(expected))
            yield {
                "path": part["output"],
                "n_different": np.count_nonzero(diff_mask),
                "source_blocks": part.get("sound_blocks"),
                "output_blocks": output.take_sound_blocks(),
            }

    plans = pairs.withColumnRenamed("output", "stored")
    parts = plan_warp_parts(
        plans, storage, "path", output_profile_sql("target"), label="struct(stored)"
    )
    return aggregate(
        map_records(repartition_parts(parts), compare_parts, _COMPARISON_SCHEMA),
        ["path"],
        n_different="sum(n_different)",
        **{
            f"{side}_blocks": f"flatten(collect_list({side}_blocks))" for side in _SIDES
        },
    )


def _with_readability_flags(pairs: DataFrame, storage: Storage) -> DataFrame:
    """Flag whether each source and output exists and decodes, skipping already verified blocks."""

    def check_readability(pair: Record) -> Record:
        flags = {}
        for side in _SIDES:
            verified_blocks = (
                ()
                if pair[f"{side}_blocks"] is None
                else pair[f"{side}_blocks"].tolist()
            )
            flags[f"{side}_sound"] = bool(pair[side]) and is_decodable(
                pair[side], storage, verified_blocks
            )
        return flags

    input_columns = [*_SIDES, "source_blocks", "output_blocks"]
    return extend_records(
        pairs,
        input_columns,
        check_readability,
        "source_sound boolean, output_sound boolean",
    )
