"""Spatial joins on intersecting bounding boxes.

A *box* is a struct of ``x_min``, ``y_min``, ``x_max`` and ``y_max``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rasterloom.functions.sql import assign, struct
from rasterloom.operators.skew import skew_join
from rasterloom.runtime import checkpoint_with_metrics

_GRID_CELL_KEY = ["left_hosts", "level", "square_x", "square_y"]


class SpatialJoinSide(NamedTuple):
    """One side of a spatial join: a DataFrame, its box column, and a SQL row ID expression."""

    rows: DataFrame
    box: str
    row_id: str


def overlap_join(
    left: SpatialJoinSide, right: SpatialJoinSide, on: Sequence[str] = ()
) -> DataFrame:
    """Return each pair whose boxes overlap or touch and whose ``on`` columns match, exactly once.

    Uses a hierarchical grid in which each level is four times as coarse as the previous one.
    A pair is matched at the level of its larger box (the ``host``), where neither box covers more
    than nine grid cells. This supports any mix of box sizes, including points, and compares a box
    only with candidates within roughly its own size. A pair is emitted only from the grid cell
    containing the lower left corner of the intersection, so no ``distinct`` is needed.
    """
    left_df, left_levels = _with_grid_level(left)
    right_df, right_levels = _with_grid_level(right)
    candidates = skew_join(
        _assign_to_grid_cells(left_df, left.box, right_levels, is_left=True),
        _assign_to_grid_cells(right_df, right.box, left_levels, is_left=False),
        [*on, *_GRID_CELL_KEY],
        left.row_id,
        right.row_id,
    )
    return _deduplicate_by_reference_point(candidates, left.box, right.box)


def overlap_self_join(side: SpatialJoinSide, on: Sequence[str] = ()) -> DataFrame:
    """Self-join like :func:`overlap_join`, returning each pair of rows with different IDs once.

    Each pair is returned as the structs ``first`` and ``second``, ordered by ID. One join side
    holds only the ``host`` (larger box) role and the other only the ``guest`` (smaller box) role,
    so each box is indexed once per role and pairs are not also matched in the reverse direction.
    """
    df, levels = _with_grid_level(side)

    def index_for_role(role: str) -> DataFrame:
        aliased_df = df.selectExpr(
            *on,
            "own_level",
            f"{side.box} AS {role}_box",
            f"{struct(level='own_level', id=f'struct({side.row_id})')} AS {role}_rank",
            f"struct(* EXCEPT (own_level)) AS {role}",
        )
        return _assign_to_grid_cells(
            aliased_df, f"{role}_box", levels, role == "host"
        ).where("left_hosts")

    candidates = skew_join(
        index_for_role("host"),
        index_for_role("guest"),
        [*on, *_GRID_CELL_KEY],
        "host_rank",
        "guest_rank",
    ).where("host_rank > guest_rank AND host_rank.id != guest_rank.id")
    return _deduplicate_by_reference_point(
        candidates, "host_box", "guest_box"
    ).selectExpr(
        *on,
        "if(host_rank.id < guest_rank.id, host, guest) AS first",
        "if(host_rank.id < guest_rank.id, guest, host) AS second",
    )


def overlap_bounds_sql(left_box: str, right_box: str, axis: str) -> tuple[str, str]:
    """Return SQL for the lower and upper bounds of two boxes' intersection along ``axis``."""
    return (
        f"greatest({left_box}.{axis}_min, {right_box}.{axis}_min)",
        f"least({left_box}.{axis}_max, {right_box}.{axis}_max)",
    )


def wrap_longitudes(df: DataFrame, box: str) -> DataFrame:
    """Shift geographic boxes by multiples of 360 degrees so that equivalent longitudes match.

    A box that crosses the antimeridian is duplicated at both ends of the longitude range.
    """
    first_wrap, last_wrap = (
        f"floor(({box}.{bound} + 180) / 360)" for bound in ("x_min", "x_max")
    )
    spans_globe = f"{box}.x_max - {box}.x_min >= 360"
    exploded_df = df.selectExpr(
        "*",
        f"explode(if({spans_globe}, array(0L), sequence({first_wrap}, {last_wrap}))) AS turns",
    )
    shifted_box = struct(
        x_min=f"if({spans_globe}, -180, {box}.x_min - 360D * turns)",
        y_min=f"{box}.y_min",
        x_max=f"if({spans_globe}, 180, {box}.x_max - 360D * turns)",
        y_max=f"{box}.y_max",
    )
    return assign(exploded_df, **{box: shifted_box}).drop("turns")


def _deduplicate_by_reference_point(
    candidates: DataFrame, left_box: str, right_box: str
) -> DataFrame:
    """Keep each pair only in the grid cell containing the lower left corner of its intersection."""
    for axis in "xy":
        low, high = overlap_bounds_sql(left_box, right_box, axis)
        candidates = candidates.where(
            f"{low} <= {high} AND {_grid_index_sql(low)} = square_{axis}"
        )
    return candidates.drop(*_GRID_CELL_KEY)


def _with_grid_level(side: SpatialJoinSide) -> tuple[DataFrame, list[int]]:
    """Add the grid level whose cells are 0.5 to 2 times the box size, and list the levels used."""
    box = side.box
    min_size = f"1e-12D * (1 + abs({box}.x_min) + abs({box}.y_min))"
    size = f"greatest({box}.x_max - {box}.x_min, {box}.y_max - {box}.y_min, {min_size})"
    with_level = assign(
        side.rows, own_level=f"int(ceil(least(log(4, {size} / 2), 511)))"
    )
    df, metrics = checkpoint_with_metrics(
        with_level, levels="to_json(collect_set(own_level))"
    )
    return df, sorted(json.loads(metrics["levels"]))


def _assign_to_grid_cells(
    df: DataFrame, box: str, other_levels: list[int], is_left: bool
) -> DataFrame:
    """Explode each box into grid cells at its own level and at the other side's coarser levels.

    A box is the ``host`` at its own level and a ``guest`` at the others. When both boxes have the
    same level, the left one is the ``host``.
    """
    levels_sql = f"cast(array({', '.join(map(str, other_levels))}) AS array<int>)"
    guest_op, host_op = (">", ">=") if is_left else (">=", ">")
    indexed_df = (
        df.selectExpr(
            "*", f"posexplode(concat(array(own_level), {levels_sql})) AS (visit, level)"
        )
        .where(
            f"if(visit = 0, level {host_op} array_min({levels_sql}), level {guest_op} own_level)"
        )
        .selectExpr(
            "* EXCEPT (visit, own_level)", f"(visit = 0) = {is_left} AS left_hosts"
        )
    )
    for axis in "xy":
        first, last = (
            _grid_index_sql(f"{box}.{axis}_{bound}") for bound in ("min", "max")
        )
        indexed_df = indexed_df.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS square_{axis}"
        )
    return indexed_df


def _grid_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} * pow(4, -level))"
