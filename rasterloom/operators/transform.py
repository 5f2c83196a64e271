"""Transform coordinates in Spark SQL, between CRSs that may differ by row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import ALBERS_EPSG, WEB_MERCATOR_EPSG, Epsg
from rasterloom.functions.sql import (
    SQL_MATH,
    Sql,
    assign,
    compute,
    all_finite,
    let,
    struct,
)
from rasterloom.geodesy.projections import (
    Projection,
    Step,
    transverse_mercator,
    utm_parameters,
)
from rasterloom.geodesy.systems import STANDARD, limit_latitude

_Pair = tuple[str, str]

# A stage maps SQL expressions for its inputs to SQL expressions for its outputs.
Stage = Callable[[Sequence[str]], list[str]]


class Route(NamedTuple):
    """A CRS transformation pipeline, with stages grouped into separately compiled ``legs``.

    ``known`` is a SQL predicate for whether a row has a transform, and ``same`` for whether that
    transform is the identity. Both output coordinates are null if either input coordinate is
    missing or the point is outside the domain of either CRS.
    """

    legs: Sequence[Sequence[Stage]]
    known: str
    same: str

    def move_columns(
        self, df: DataFrame, xy_cols: _Pair, into: _Pair | None = None
    ) -> DataFrame:
        """Transform ``xy_cols`` in generated code, in place or ``into`` two other columns."""
        result_df, values = df, xy_cols
        for leg in self.legs:
            for position, stage in enumerate(leg, 1):
                columns = {f"_moving_{k}": sql for k, sql in enumerate(stage(values))}
                add_columns = compute if position == len(leg) else assign
                result_df, values = add_columns(result_df, **columns), list(columns)
        output_exprs = dict(zip(into or xy_cols, self._settle(xy_cols, values)))
        return assign(result_df, **output_exprs).drop(
            *set(result_df.columns).difference(df.columns)
        )

    def move_points(self, points: str) -> str:
        """Return SQL that transforms a small array of ``x``/``y`` structs without exploding it."""
        transformed, values = "given", ["p.x", "p.y"]
        for stage in (stage for leg in self.legs for stage in leg):
            fields = {f"v{k}": sql for k, sql in enumerate(stage(values))}
            transformed = f"transform({transformed}, p -> {struct(**fields)})"
            values = [f"p.{name}" for name in fields]
        x, y = self._settle(("origin.x", "origin.y"), values)
        return let(
            "given",
            points,
            f"zip_with(given, {transformed}, (origin, p) -> {struct(x=x, y=y)})",
        )

    def _settle(self, original: Sequence[str], transformed: Sequence[str]) -> list[str]:
        is_valid = f"{all_finite(*original, *transformed[:2])} AND {self.known}"
        return [
            f"if({is_valid}, if({self.same}, {old}, {new}), NULL)"
            for old, new in zip(original, transformed)
        ]


def standard_route(source: Epsg, target: Epsg, clamp: bool = False) -> Route:
    """Build the route between two EPSG codes in the standard registry.

    An ``int`` puts a single formula in the query plan; a SQL expression selects the formula per
    row. With ``clamp``, points at or beyond a pole are clamped near it instead of becoming null.
    """
    inverse = {
        condition: projection.inverse
        for condition, projection in _candidate_projections(source).items()
    }
    forward = {
        condition: projection.forward
        for condition, projection in _candidate_projections(target).items()
    }
    latitude_stages = merge_stage_chains(
        {"true": [partial(limit_latitude, clamp=clamp)]}
    )
    return Route(
        [merge_stage_chains(inverse), latitude_stages + merge_stage_chains(forward)],
        known=f"{source} IS NOT NULL AND {target} IS NOT NULL",
        same=f"{source} = {target}",
    )


def transform_columns(
    df: DataFrame, xy_cols: _Pair, source: Epsg, target: Epsg, into: _Pair | None = None
) -> DataFrame:
    """Transform the coordinate columns ``xy_cols`` using :func:`standard_route`."""
    return standard_route(source, target).move_columns(df, xy_cols, into)


def merge_stage_chains(chains: Mapping[str, Sequence[Step]]) -> list[Stage]:
    """Merge the n-th steps of all ``chains``, keyed by SQL predicate, into one CASE stage each.

    Rows with a shorter chain pass through the remaining stages.
    """

    def build_stage_sql(position: int, values: Sequence[str]) -> list[str]:
        results = {
            condition: steps[position](SQL_MATH, *map(Sql, values))
            for condition, steps in chains.items()
            if position < len(steps)
        }
        columns = []
        for k in range(max(map(len, results.values()))):
            cases = (
                f"WHEN {condition} THEN {exprs[k]}"
                for condition, exprs in results.items()
                if k < len(exprs)
            )
            columns.append(
                f"CASE {' '.join(cases)} ELSE {values[k] if k < 2 else 'NULL'} END"
            )
        return columns

    n_stages = max(map(len, chains.values()), default=0)
    return [partial(build_stage_sql, position) for position in range(n_stages)]


def _candidate_projections(epsg: Epsg) -> dict[str, Projection]:
    """Return the projections ``epsg`` may resolve to, keyed by the SQL predicate selecting each."""
    if isinstance(epsg, int):
        return {"true": STANDARD.find(STANDARD.require(f"EPSG:{epsg}")).projection}
    utm_params = utm_parameters(Sql(f"{epsg} % 100"), south=Sql(f"int({epsg} > 32700)"))
    return {
        f"{epsg} = {WEB_MERCATOR_EPSG}": _candidate_projections(WEB_MERCATOR_EPSG)[
            "true"
        ],
        f"{epsg} = {ALBERS_EPSG}": _candidate_projections(ALBERS_EPSG)["true"],
        f"{epsg} > 32600": transverse_mercator(utm_params),
    }
