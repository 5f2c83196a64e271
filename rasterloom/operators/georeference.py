"""Georeference rasters from ground control points.

A control point has ``gcp_id``, ``raster_id``, a pixel position ``u``, ``v``, and ``lon``, ``lat``.
A raster's *fit* is the least-squares affine transform for its points. It is computed from means
and covariances, so it scales to any number of points per raster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import WGS84_EPSG, parse_epsg, to_ground
from rasterloom.functions.sql import aggregate, assign, all_finite, quote
from rasterloom.operators.skew import lookup_join
from rasterloom.operators.transform import transform_columns
from rasterloom.plans.grids import normalise_headers
from rasterloom.runtime import checkpoint, checkpoint_with_metrics, repartition_by_keys
from rasterloom.tasks import Record, map_records

MIN_CONTROL_POINTS = 4
POINTS_PER_TASK = 50_000
CANDIDATES_PER_PASS = 16_000

# The number of outlier candidates grows by this factor each pass, up to what fits in one task.
_GROWTH_FACTOR = 4
_MAX_CANDIDATES = 2_000_000
_SHORTLIST_SIZE = 512

# Spark applies a top-N window limit before the shuffle only for N up to this value.
_MAX_LIST_LENGTH = 1000

# Positions whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = "1e-12D"
_TIE_TOLERANCE_METRES = 1e-7


def project_control_points(control_points: DataFrame, crs: str) -> DataFrame:
    """Deduplicate the control points and project them to ``x`` and ``y`` in ``crs``.

    ``u``, ``v``, ``x`` and ``y`` are all set to null if any of them is invalid.
    """
    points = control_points.select(
        "gcp_id", "raster_id", "u", "v", "lon", "lat"
    ).distinct()
    projected = transform_columns(
        points, ("lon", "lat"), WGS84_EPSG, parse_epsg(crs), into=("x", "y")
    )
    coord_exprs = (
        f"if({all_finite(*'uvx')}, {name}, NULL) AS {name}" for name in "uvxy"
    )
    return checkpoint(projected.selectExpr("gcp_id", "raster_id", *coord_exprs))


def fit_affines(points: DataFrame) -> DataFrame:
    """Compute ``n_points``, the moments, and the affine coefficients ``a`` to ``f`` per raster.

    The coefficients are null if there are fewer than three points or the points are collinear.
    """
    moments = aggregate(
        points,
        ["raster_id"],
        n_points="count(x)",
        **{f"{name}_mean": f"avg({name})" for name in "uvxy"},
        **{
            f"{name}_{agg}": f"{agg}({name})" for name in "uv" for agg in ("min", "max")
        },
        **{
            p + q: f"covar_pop({p}, {q})"
            for p, q in ("uu", "uv", "vv", "ux", "vx", "uy", "vy")
        },
    )
    is_solvable = (
        f"n_points >= 3 AND uu * vv - uv * uv > {_COLLINEARITY_TOLERANCE} * uu * vv"
    )
    fit_exprs = {"scale": f"if({is_solvable}, try_divide(1, uu * vv - uv * uv), NULL)"}
    for axis, (u_coeff, v_coeff, offset) in (("x", "abc"), ("y", "def")):
        fit_exprs[u_coeff] = f"(u{axis} * vv - v{axis} * uv) * scale"
        fit_exprs[v_coeff] = f"(v{axis} * uu - u{axis} * uv) * scale"
        fit_exprs[offset] = f"{axis}_mean - {u_coeff} * u_mean - {v_coeff} * v_mean"
    return assign(moments, **fit_exprs).drop("scale")


def evaluate_fits(points: DataFrame) -> DataFrame:
    """Return each raster's affine fit and the RMSE of its control points."""
    residuals = _with_residuals(points, fit_affines(points))
    return aggregate(
        residuals,
        ["raster_id", "n_points", *"abcdef"],
        rmse_m="sqrt(avg(residual_m * residual_m))",
    )


def georeference_rasters(rasters: DataFrame, points: DataFrame, crs: str) -> DataFrame:
    """Set each raster's affine fit and ``crs``, dropping rasters without an invertible fit."""
    fits = fit_affines(points).select("raster_id", *"abcdef")
    headers = rasters.drop(*"abcdef").join(fits.hint("merge"), "raster_id")
    return normalise_headers(assign(headers, crs=quote(crs))).where("placed")


def reject_outliers(
    points: DataFrame,
    tolerance: float = 30.0,
    points_per_task: int = POINTS_PER_TASK,
    suspects_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Drop each raster's highest-residual point and refit until all are within ``tolerance``.

    Rejection never leaves fewer than four points, and ties drop the smallest ``gcp_id`` first.
    Returns every valid point of the rasters with a fit: ``dropped_in`` is the iteration in which
    it was dropped (null if retained), and ``residual_m`` is its residual against the final fit.

    A raster with at most ``points_per_task`` points is processed in one task. Larger ones stay
    distributed and reach the same result through :func:`_reject_in_passes`.
    """
    fits, metrics = checkpoint_with_metrics(
        fit_affines(points).where("a IS NOT NULL"), most="coalesce(max(n_points), 0)"
    )
    scored = _with_residuals(points.where("x IS NOT NULL"), fits)

    def reject_partition(rasters: Iterator[Record]) -> Iterator[Record]:
        return (_drop_worst_points(raster, tolerance) for raster in rasters)

    results = _reject_per_raster(
        scored.where(f"n_points <= {points_per_task}"), reject_partition
    )
    if metrics["most"] > points_per_task:
        oversized = scored.where(f"n_points > {points_per_task}")
        oversized = oversized.selectExpr(*points.columns, "n_points AS n_at_first")
        results = results.unionByName(
            _reject_in_passes(oversized, reject_partition, suspects_per_pass)
        )
    return results.select("gcp_id", "raster_id", "dropped_in", "residual_m")


def _reject_in_passes(
    points: DataFrame, reject_fn: Callable, suspects_per_pass: int
) -> DataFrame:
    """Reject outliers in distributed passes, each checking only the highest-residual points.

    The candidates are the top N points of each salt bucket, so the Nth residual bounds the rest
    of its bucket. The bucket count grows geometrically, so millions of outliers take only a few
    passes.
    """
    points = checkpoint(assign(points, dropped_in="int(NULL)"))
    n_buckets = max(suspects_per_pass // _MAX_LIST_LENGTH, 2)
    top_n = max(suspects_per_pass // n_buckets, 1)
    while True:
        residual_rank = (
            f"row_number() OVER (PARTITION BY raster_id, pmod(hash(gcp_id), {n_buckets})"
            " ORDER BY residual_m DESC, gcp_id)"
        )
        scored = _with_residuals(
            points, fit_affines(points.where("dropped_in IS NULL"))
        )
        ranked = assign(scored.where("dropped_in IS NULL"), rank=residual_rank)
        worst_unseen = f"max(if(rank = {top_n}, residual_m, 0))"
        results = _reject_per_raster(
            ranked.where(f"rank <= {top_n}"), reject_fn, worst_unseen
        )
        dropped, metrics = checkpoint_with_metrics(
            results.where("dropped_in > 0").selectExpr(
                "gcp_id", "n_points - dropped_in AS n_left"
            ),
            size="count(*)",
        )
        if not metrics["size"]:
            return scored.select(results.columns)
        updated = assign(
            points.join(dropped.hint("merge"), "gcp_id", "left"),
            dropped_in="coalesce(dropped_in, int(n_at_first - n_left))",
        )
        points = checkpoint(updated.drop("n_left"))
        n_buckets = min(_GROWTH_FACTOR * n_buckets, _MAX_CANDIDATES // top_n)


def _with_residuals(points: DataFrame, fits: DataFrame) -> DataFrame:
    x, y = to_ground("u", "v")
    joined = lookup_join(points, fits, ["raster_id"], "gcp_id")
    return assign(
        joined, x_off=f"x - {x}", y_off=f"y - {y}", residual_m="hypot(x_off, y_off)"
    )


def _reject_per_raster(
    scored: DataFrame, reject_fn: Callable, worst_unseen: str = "0D"
) -> DataFrame:
    """Group points by raster and apply ``reject_fn``. The caller must bound the group size."""
    moment_cols = (
        "raster_id n_points u_mean v_mean uu uv vv u_min u_max v_min v_max".split()
    )
    point_cols = ("gcp_id", "u", "v", "x_off", "y_off")
    rasters = aggregate(
        repartition_by_keys(scored, "raster_id"),
        moment_cols,
        points=f"sort_array(collect_list(struct({', '.join(point_cols)})))",
        worst_unseen=worst_unseen,
    ).select(*moment_cols, "worst_unseen", *(f"points.{name}" for name in point_cols))
    schema = (
        "raster_id bigint, n_points bigint, "
        "gcp_id array<bigint>, dropped_in array<int>, residual_m array<double>"
    )
    results = map_records(rasters, reject_fn, schema).selectExpr(
        "raster_id", "n_points", "inline(arrays_zip(gcp_id, dropped_in, residual_m))"
    )
    return assign(results, dropped_in="nullif(dropped_in, 0)")


def _drop_worst_points(raster: Record, tolerance: float) -> Record:
    """Remove outliers from a fit one at a time by downdating its normal equations.

    If the record holds only the raster's highest-residual points, stop as soon as the fit has
    drifted enough that an omitted point could have the largest residual. Using the same bound,
    each iteration scans only a shortlist, which is rebuilt when it might no longer contain the
    worst point.
    """

    def build_design_matrix(u, v):
        return np.column_stack(
            [u - raster["u_mean"], v - raster["v_mean"], np.ones(len(u))]
        )

    design = build_design_matrix(raster["u"], raster["v"])
    offsets = np.column_stack([raster["x_off"], raster["y_off"]])
    n_points, uu, uv, vv = (raster[name] for name in ("n_points", "uu", "uv", "vv"))
    normal_matrix = n_points * np.array([[uu, uv, 0], [uv, vv, 0], [0, 0, 1]])
    rhs = np.zeros((3, 2))

    corners = build_design_matrix(
        np.repeat([raster["u_min"], raster["u_max"]], 2),
        np.tile([raster["v_min"], raster["v_max"]], 2),
    )
    worst_unseen = (
        raster["worst_unseen"] - _TIE_TOLERANCE_METRES
        if len(design) < n_points
        else -np.inf
    )

    def compute_residuals(points: np.ndarray | slice) -> np.ndarray:
        return np.hypot(*(offsets[points] - design[points] @ fit_delta).T)

    def max_drift(baseline: np.ndarray | float) -> float:
        return np.hypot(*(corners @ (fit_delta - baseline)).T).max()

    fit_delta = shortlist_delta = np.zeros((3, 2))
    shortlist = np.empty(0, int)
    worst_unlisted = np.inf
    dropped_in = np.zeros(len(design), np.int32)
    for iteration in range(1, min(n_points - MIN_CONTROL_POINTS, len(design)) + 1):
        residuals = compute_residuals(shortlist)
        if residuals.max(
            initial=-np.inf
        ) - _TIE_TOLERANCE_METRES <= worst_unlisted + max_drift(shortlist_delta):
            residuals, shortlist_delta = (
                compute_residuals(shortlist := np.flatnonzero(dropped_in == 0)),
                fit_delta,
            )
            cutoff = max(len(residuals) - _SHORTLIST_SIZE, 0)
            worst_unlisted = (
                np.partition(residuals, cutoff)[cutoff] - 2 * _TIE_TOLERANCE_METRES
            )
            in_shortlist = residuals >= worst_unlisted
            shortlist = shortlist[in_shortlist]
            residuals = residuals[in_shortlist]
        if residuals.max() <= tolerance or residuals.max() < worst_unseen + max_drift(
            0.0
        ):
            break
        worst = shortlist[
            np.argmax(residuals >= residuals.max() - _TIE_TOLERANCE_METRES)
        ]
        dropped_in[worst], shortlist = iteration, shortlist[shortlist != worst]
        normal_matrix -= np.outer(design[worst], design[worst])
        rhs -= np.outer(design[worst], offsets[worst])
        fit_delta = np.linalg.solve(normal_matrix, rhs)
    return {
        "raster_id": raster["raster_id"],
        "n_points": n_points,
        "gcp_id": raster["gcp_id"],
        "dropped_in": dropped_in,
        "residual_m": compute_residuals(slice(None)),
    }
