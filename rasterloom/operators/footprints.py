"""Find overlapping rasters within a layer, and group rasters into mosaics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import parse_epsg
from rasterloom.functions.sql import aggregate, assign, double, struct
from rasterloom.operators.components import connected_components
from rasterloom.operators.skew import lookup_join
from rasterloom.operators.spatial import (
    SpatialJoinSide,
    overlap_bounds_sql,
    overlap_self_join,
)
from rasterloom.plans.grids import BOX_COLUMNS, with_footprint
from rasterloom.runtime import checkpoint, get_parallelism


def compute_layer_footprints(rasters: DataFrame, crs: str) -> DataFrame:
    """Return ``raster_id``, ``layer`` and ``footprint`` in ``crs`` for rasters with a footprint."""
    footprints = with_footprint(rasters, parse_epsg(crs)).select(
        "raster_id", "layer", "footprint"
    )
    return checkpoint(footprints).where("footprint IS NOT NULL")


def find_overlaps(footprints: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return the pairs within a layer that overlap by more than ``tolerance`` along both axes.

    ``overlap_share`` is the intersection area as a fraction of the smaller footprint.
    """
    x_overlap, y_overlap = _overlap_extents_sql()
    first_area, second_area = (
        f"({box}.x_max - {box}.x_min) * ({box}.y_max - {box}.y_min)"
        for box in ("first", "second")
    )
    pairs = _find_candidate_pairs(footprints, "raster_id", gap=0.0)
    return pairs.where(
        f"least({x_overlap}, {y_overlap}) > {double(tolerance)}"
    ).selectExpr(
        "first_id",
        "second_id",
        "layer",
        f"{x_overlap} * {y_overlap} AS overlap_m2",
        f"{x_overlap} * {y_overlap} / least({first_area}, {second_area}) AS overlap_share",
    )


def find_mosaic_groups(footprints: DataFrame, gap: float = 1.0) -> DataFrame:
    """Group each layer's rasters into connected components of footprints at most ``gap`` apart.

    A stack of rasters over one site would produce a quadratic number of pairs. To avoid this,
    footprints that share an anchor point are merged into one graph node, and only the outermost
    footprints of each stack take part in the spatial join.
    """
    anchored = _with_anchor(footprints)
    anchor_keys = ["layer", "anchor_x", "anchor_y"]
    stacks = aggregate(anchored, anchor_keys, node="min(raster_id)")
    members = checkpoint(lookup_join(anchored, stacks, anchor_keys, "raster_id"))

    x_overlap, y_overlap = _overlap_extents_sql()
    pairs = _find_candidate_pairs(_keep_outermost_footprints(members), "node", gap)
    labels = connected_components(
        pairs.where(f"least({x_overlap}, {y_overlap}) >= {double(-gap)}").selectExpr(
            "first_id AS src", "second_id AS dst"
        )
    )
    labelled = lookup_join(members, labels, ["node"], "raster_id", "left")
    labelled = checkpoint(assign(labelled, component="coalesce(component, node)"))
    extent_aggs = {bound: f"{bound[2:]}(footprint.{bound})" for bound in BOX_COLUMNS}
    groups = aggregate(
        labelled,
        ["component"],
        group_id="min(raster_id)",
        group_size="count(*)",
        **extent_aggs,
    )
    return lookup_join(labelled, groups, ["component"], "raster_id").select(
        "raster_id", "group_id", "group_size", *BOX_COLUMNS
    )


def _overlap_extents_sql() -> list[str]:
    bounds = (overlap_bounds_sql("first", "second", axis) for axis in "xy")
    return [f"({high} - {low})" for low, high in bounds]


def _find_candidate_pairs(
    footprints: DataFrame, id_column: str, gap: float
) -> DataFrame:
    """Return footprint pairs (``first``, ``second``) that may be at most ``gap`` apart."""
    margins = {"min": double(-gap), "max": double(gap)}
    buffered_box = struct(
        **{bound: f"footprint.{bound} + {margins[bound[2:]]}" for bound in BOX_COLUMNS}
    )
    boxes = footprints.selectExpr(
        "layer", f"{id_column} AS id", "footprint", f"{buffered_box} AS box"
    )
    return overlap_self_join(SpatialJoinSide(boxes, "box", "id"), ["layer"]).selectExpr(
        "layer",
        "first.id AS first_id",
        "second.id AS second_id",
        "first.footprint AS first",
        "second.footprint AS second",
    )


def _with_anchor(footprints: DataFrame) -> DataFrame:
    """Add an anchor point by snapping each footprint's centre to a power-of-two grid.

    The grid spacing is fine enough for the anchor to fall inside the footprint.
    """
    anchors = {}
    for axis in "xy":
        low = f"footprint.{axis}_min"
        high = f"footprint.{axis}_max"
        spacing = f"pow(2, floor(log2({high} - {low})))"
        nearest = f"rint(try_divide({low} + {high}, 2 * {spacing})) * {spacing}"
        anchors[f"anchor_{axis}"] = f"least(greatest({nearest}, {low}), {high})"
    return assign(footprints, **anchors)


def _keep_outermost_footprints(members: DataFrame) -> DataFrame:
    """Keep the footprints on the Pareto frontier toward any corner, which cover their whole stack.

    A salted first pass prunes each stack, so the final window function sees only the remainder.
    """
    salt = f"pmod(hash(raster_id), {get_parallelism(members.sparkSession)})"
    for partition_by in (f"node, {salt}", "node"):
        frontier_conditions = [
            f"coalesce({y} > max({y}) OVER (PARTITION BY {partition_by} ORDER BY {x} DESC, {y} DESC,"
            " raster_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"
            for x in ("footprint.x_max", "-footprint.x_min")
            for y in ("footprint.y_max", "-footprint.y_min")
        ]
        members = assign(members, outermost=" OR ".join(frontier_conditions)).where(
            "outermost"
        )
    return members
