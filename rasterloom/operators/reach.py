"""Compute the bounds of each raster block in another CRS by projecting a lattice of probes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import WGS84_EPSG, to_ground, to_pixel
from rasterloom.functions.sql import INFINITY, assign, compute, double, struct
from rasterloom.operators.transform import Route, standard_route
from rasterloom.plans.grids import envelope_sql

_MAX_PIXEL_INDEX = 2**31 - 2

# The lattice extends one pixel beyond the block. Probes are offset from its centre by these
# fractions of its width and height.
_PROBE_OFFSETS = (-0.5, -0.25, 0.0, 0.25, 0.5)
_PROBE_LATTICE = "array({})".format(
    ", ".join(
        struct(u=double(u_offset), v=double(v_offset))
        for v_offset in _PROBE_OFFSETS
        for u_offset in _PROBE_OFFSETS
    )
)
_PADDED_SIZES = {"u": "(w + 2)", "v": "(h + 2)"}

# How many source columns and rows one target pixel spans.
_SPAN_U = "(abs(u_x) + abs(u_y))"
_SPAN_V = "(abs(v_x) + abs(v_y))"

# A projection round trip can be off by 2 mm, so allow a 1 cm margin, expressed in source cells.
_ROUNDTRIP_MARGIN = (
    "if(in_degrees, 1e-7D, 0.01D)"
    " * try_divide(greatest(abs(e) + abs(b), abs(a) + abs(d)), abs(a * e - b * d))"
)


def with_target_bounds(windows: DataFrame, route: Route) -> DataFrame:
    """Compute each window's bounds in its ``target`` grid, using ``route`` to transform to its CRS.

    Drops windows that fall outside the target, and adds these columns:

    * ``px_min`` to ``py_max``: a bounding box of every target pixel that the window can affect;
    * ``guess``: the best-fit affine approximation from target to source pixels over the lattice;
    * ``slack``: an upper bound, in source pixels, on the error of that affine within the window.
    """
    x, y = to_pixel("p.x", "p.y", "target")
    fitted = _fit_lattice(
        windows, f"transform({_project_lattice_sql(route)}, p -> {struct(x=x, y=y)})"
    )

    # Invert the Jacobian. For example, u_x is the change in source column u per target step in x.
    determinant = "x_u * y_v - x_v * y_u"
    inverted = assign(
        fitted,
        u_x=f"try_divide(y_v, {determinant})",
        u_y=f"try_divide(-x_v, {determinant})",
        v_x=f"try_divide(-y_u, {determinant})",
        v_y=f"try_divide(x_u, {determinant})",
    )
    approx_affine = struct(
        a="u_x",
        b="u_y",
        c="x0 + w / 2 - u_x * x_mean - u_y * y_mean",
        d="v_x",
        e="v_y",
        f="y0 + h / 2 - v_x * x_mean - v_y * y_mean",
    )
    error_bound = f"coalesce((bend + 1e-3D) * greatest({_SPAN_U}, {_SPAN_V}) + {_ROUNDTRIP_MARGIN}, {INFINITY})"
    bbox_exprs = _pixel_range_sql("x", "target.width") | _pixel_range_sql(
        "y", "target.height"
    )
    with_bounds = compute(
        inverted, **bbox_exprs, guess=approx_affine, slack=error_bound
    )
    return with_bounds.where("px_min <= px_max AND py_min <= py_max").select(
        *windows.columns, *bbox_exprs, "guess", "slack"
    )


def with_lonlat_bbox(windows: DataFrame) -> DataFrame:
    """Add ``box``, a longitude/latitude bounding box that contains the whole window."""
    fitted = _fit_lattice(
        windows, _project_lattice_sql(standard_route("epsg", WGS84_EPSG, clamp=True))
    )
    bbox = struct(
        x_min="x_min - bend",
        y_min="y_min - bend",
        x_max="x_max + bend",
        y_max="y_max + bend",
    )
    return fitted.selectExpr(*windows.columns, f"{bbox} AS box")


def _pixel_range_sql(axis: str, size: str) -> dict[str, str]:
    """Build SQL for the target pixel range along ``axis``. A null ``size`` means unbounded."""
    # Averaging reads a box of source cells, which extends beyond the target pixel when rotated.
    box_size = f"abs({axis}_u) * {_SPAN_U} + abs({axis}_v) * {_SPAN_V}"
    margin = f"(bend + coalesce({box_size} - 1, 0) / 2)"
    min_index = f"if({size} IS NULL, {-_MAX_PIXEL_INDEX}, 0)"
    return {
        f"p{axis}_min": f"floor(greatest({axis}_min - {margin}, {min_index}))",
        f"p{axis}_max": f"floor(least({axis}_max + {margin}, {size} - 1, {_MAX_PIXEL_INDEX}))",
    }


def _project_lattice_sql(route: Route) -> str:
    """Build SQL for the array of a window's probe points, transformed by ``route``."""
    x, y = to_ground(
        f"x0 + w / 2 + s.u * {_PADDED_SIZES['u']}",
        f"y0 + h / 2 + s.v * {_PADDED_SIZES['v']}",
    )
    return route.move_points(f"transform({_PROBE_LATTICE}, s -> {struct(x=x, y=y)})")


def _fit_lattice(windows: DataFrame, probes: str) -> DataFrame:
    """Add the envelope of the ``probes``, a least-squares plane per coordinate, and ``bend``.

    ``bend`` is the square root of the residual sum of squares. It bounds both the distance of any
    probe from the planes and the deviation of any edge between two probes. If a probe is missing,
    there is no fit and ``bend`` falls back to the envelope's diagonal. Everything is computed
    within the window's row, so the row can carry its pixels without them being shuffled.
    """

    def sum_over_probes(term: str) -> str:
        return f"aggregate(zip_with(probes, {_PROBE_LATTICE}, (p, s) -> {term}), 0D, (sum, t) -> sum + t)"

    sum_of_squares = double(
        len(_PROBE_OFFSETS) * sum(offset * offset for offset in _PROBE_OFFSETS)
    )
    plane_exprs, squared_residuals = {}, []
    for axis in "xy":
        plane_exprs[f"{axis}_mean"] = (
            f"{sum_over_probes(f'p.{axis}')} / {len(_PROBE_OFFSETS) ** 2}"
        )
        for src_axis, size in _PADDED_SIZES.items():
            plane_exprs[f"{axis}_{src_axis}"] = (
                f"{sum_over_probes(f'p.{axis} * s.{src_axis}')} / {sum_of_squares} / {size}"
            )
        linear_terms = " + ".join(
            f"{axis}_{src_axis} * s.{src_axis} * {size}"
            for src_axis, size in _PADDED_SIZES.items()
        )
        squared_residuals.append(f"pow(p.{axis} - {axis}_mean - ({linear_terms}), 2)")
    fitted = compute(
        compute(windows, probes=probes), **envelope_sql("probes"), **plane_exprs
    )
    residual_norm = f"coalesce(sqrt({sum_over_probes(' + '.join(squared_residuals))}), hypot(x_max - x_min, y_max - y_min))"
    return compute(fitted.where("x_min IS NOT NULL"), bend=residual_norm)
