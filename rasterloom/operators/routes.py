"""Spark SQL transforms between arbitrary CRSs, with their parameters stored in columns.

Each distinct CRS pair becomes a row holding its constants and the ID of a formula template that
references them. Pairs with the same projection methods share a template, so the query plan depends
on the few methods in use and not on the number of zones, national grids or datums.
"""

from __future__ import annotations

import json
import re
from functools import partial

from pyspark.sql import DataFrame

from rasterloom.functions.sql import SQL_MATH, Sql, assign
from rasterloom.geodesy.systems import Registry, transform_steps
from rasterloom.operators.skew import lookup_join
from rasterloom.operators.transform import Route, merge_stage_chains
from rasterloom.runtime import checkpoint, checkpoint_with_metrics, repartition_by_keys
from rasterloom.tasks import Record, extend_records

_CRS_PAIR_COLUMNS = ["_source", "_target"]
_TEMPLATE_SCHEMA = "formula string, constants array<double>, same boolean"
_DOUBLE_LITERAL_PATTERN = re.compile(r"\((-?[0-9][0-9.e+-]*)D\)")


def with_route(
    df: DataFrame, route_col: str, source_crs: str, target_crs: str, registry: Registry
) -> tuple[DataFrame, Route]:
    """Add ``route_col`` with each row's transform parameters, and return the route that reads it.

    ``source_crs`` and ``target_crs`` are SQL expressions for any CRS that ``registry`` can resolve.
    ``df`` must have a ``path`` column and is evaluated only once. The result is repartitioned,
    because the join clusters rows by CRS pair and evaluating a route is expensive.
    """
    keyed_df = checkpoint(assign(df, _source=source_crs, _target=target_crs))
    build_template = partial(_build_route_template, registry=registry)
    templates, metrics = checkpoint_with_metrics(
        extend_records(
            keyed_df.select(_CRS_PAIR_COLUMNS).distinct(),
            _CRS_PAIR_COLUMNS,
            build_template,
            _TEMPLATE_SCHEMA,
        ).dropna(),
        formulas="to_json(collect_set(struct(xxhash64(formula) AS id, formula)))",
    )
    lookup_df = templates.selectExpr(
        *_CRS_PAIR_COLUMNS,
        f"struct(xxhash64(formula) AS id, constants, same) AS {route_col}",
    )
    chains = {
        f"{route_col}.id = {template['id']}": [
            partial(_render_step_template, step, f"{route_col}.constants")
            for step in json.loads(template["formula"])
        ]
        for template in json.loads(metrics["formulas"])
    }
    route = Route(
        [[stage] for stage in merge_stage_chains(chains)],
        f"{route_col} IS NOT NULL",
        f"{route_col}.same",
    )
    return (
        repartition_by_keys(
            lookup_join(keyed_df, lookup_df, _CRS_PAIR_COLUMNS, "path", "left").drop(
                *_CRS_PAIR_COLUMNS
            ),
            "path",
        ),
        route,
    )


def _build_route_template(crs_pair: Record, registry: Registry) -> Record:
    """Build a SQL template for each step, with placeholders for arguments and numeric literals."""
    source, target = (registry.find(crs_pair[column]) for column in _CRS_PAIR_COLUMNS)
    if not (source and target):
        return {}
    constants, steps, results = [], [], range(2)

    def extract_constant(literal: re.Match) -> str:
        constants.append(float(literal[1]))
        return f"get({{constants}}, {len(constants) - 1})"

    for step in transform_steps(source, target):
        results = step(SQL_MATH, *(Sql(f"{{{k}}}") for k in range(len(results))))
        steps.append(
            [
                _DOUBLE_LITERAL_PATTERN.sub(extract_constant, str(result))
                for result in results
            ]
        )
    return {
        "formula": json.dumps(steps),
        "constants": constants,
        "same": source is target,
    }


def _render_step_template(
    templates: list[str], constants: str, m: object, *values: Sql
) -> list[str]:
    return [template.format(*values, constants=constants) for template in templates]
