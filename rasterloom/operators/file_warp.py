"""Reproject catalogued files in parts of bounded size, which Spark distributes across the cluster.

Each part reads only the source byte ranges that it needs, so files can be arbitrarily large.
Planning reads only headers, so corrupt data inside a file is detected by the tasks that warp it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.sql import first_matching_case
from rasterloom.geodesy.systems import Registry
from rasterloom.operators.resampling import resample_window
from rasterloom.operators.staging import retile_oversized_strips
from rasterloom.sinks.geotiff import (
    Renderer,
    output_profile_sql,
    make_source_renderer,
    split_into_parts,
    geokeys_sql,
)
from rasterloom.storage import Storage
from rasterloom.tasks import Record
from rasterloom.tiff.reader import GeoTiff

WRITTEN = "written"


def warp_status_sql(**extra_conditions: str) -> str:
    """Return SQL for the first reason to skip warping a file to its ``target``, or ``written``."""
    return first_matching_case(
        WRITTEN,
        unreadable="NOT readable",
        unplaced="NOT placed",
        **extra_conditions,
        no_grid="target IS NULL",
    )


def warped_profile_sql(dst_crs: str, registry: Registry, **overrides: str) -> str:
    """Return SQL for a file's profile on its ``target`` grid in ``dst_crs``."""
    geokeys = geokeys_sql(registry.require(dst_crs), registry.find(dst_crs))
    return output_profile_sql("target", geokeys=geokeys, **overrides)


def plan_warp_parts(
    plans: DataFrame,
    storage: Storage,
    output: str,
    profile: str,
    method: str = "'nearest'",
    label: str = "struct(path AS parent)",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Plan one output file per row of ``plans`` and split it into parts.

    String arguments are SQL expressions evaluated against ``plans``.
    """
    outputs = retile_oversized_strips(plans, storage).selectExpr(
        "source",
        f"{output} AS output",
        f"{profile} AS profile",
        f"{method} AS method",
        f"{label} AS label",
        *keep,
    )
    return split_into_parts(outputs)


def make_warp_painter(storage: Storage, registry: Registry) -> Renderer:
    """Create a renderer for the parts from :func:`plan_warp_parts`.

    The output's nodata value also marks missing pixels in the source.
    """

    def render_part(source: GeoTiff, part: Record) -> np.ndarray | None:
        profile, window = part["profile"], part["window"]
        pixels = profile.blank(window.height, window.width)
        overlaps_source = resample_window(
            source, profile, window, part["method"], pixels, registry
        )
        return pixels if overlaps_source else None

    return make_source_renderer(render_part, storage)
