"""Reproject files using routes whose projection and datum parameters are stored in columns.

Spark SQL transforms a lattice of control points for each output part, using that row's route. The
task that renders the part interpolates between them (:mod:`rasterloom.operators.positions`) and
reads the source directly from storage, so pixels are never exploded into rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rasterloom.functions import kernels
from rasterloom.functions.coordinates import to_ground
from rasterloom.functions.sql import compute, double, quote, struct
from rasterloom.geodesy.systems import Registry
from rasterloom.operators.file_warp import plan_warp_parts
from rasterloom.operators.positions import (
    COARSE_LATTICE_NODES,
    LATTICE_NODES,
    lattice_fractions,
)
from rasterloom.operators.resampling import resample_window
from rasterloom.operators.transform import Route
from rasterloom.sinks.files import WriteResult
from rasterloom.sinks.geotiff import (
    TILE_SIZE,
    make_source_renderer,
    repartition_parts,
    write_geotiffs,
)
from rasterloom.storage import Storage
from rasterloom.tasks import Record
from rasterloom.tiff.reader import GeoTiff


def warp_files_along_route(
    plans: DataFrame,
    inverse_route: Route,
    method: str,
    profile: str,
    destination: str,
    storage: Storage,
) -> WriteResult:
    """Reproject each file with a point-sampling method and write it under its ``path``.

    ``inverse_route`` maps target to source coordinates and reads the ``back`` column. ``profile``
    is a SQL expression. The ``systems`` column lists the ``srid`` and ``proj4text`` of both CRSs.
    """
    kernels.validate_method(method)
    if method in kernels.AREA_METHODS:
        raise ValueError(
            f"{method} is only available between the standard coordinate systems"
        )
    parts = plan_warp_parts(
        plans, storage, "path", profile, quote(method), keep=["back", "systems"]
    )
    projected = compute(
        repartition_parts(parts),
        lattice=inverse_route.move_points(_lattice_points_sql()),
    )
    parts_with_lattice = projected.selectExpr(
        "* EXCEPT (back, lattice)", "lattice.x AS lattice_x", "lattice.y AS lattice_y"
    )
    return write_geotiffs(
        parts_with_lattice,
        make_source_renderer(_render_part, storage),
        destination,
        storage,
    )


def _lattice_points_sql() -> str:
    """Return SQL for the target coordinates of a part's nodes and check points, each row-major."""

    def grid_sql(fractions: np.ndarray) -> str:
        axis = f"array({', '.join(map(double, fractions))})"
        point = struct(across="across", down="down")
        return (
            f"flatten(transform({axis}, down -> transform({axis}, across -> {point})))"
        )

    coarse, fine = (
        f"concat({', '.join(map(grid_sql, lattice_fractions(n)))})"
        for n in (COARSE_LATTICE_NODES, LATTICE_NODES)
    )
    fractions = (
        f"if(greatest(window.width, window.height) > {TILE_SIZE}, {fine}, {coarse})"
    )
    x, y = to_ground(
        "window.x + 0.5D + (window.width - 1) * s.across",
        "window.y + 0.5D + (window.height - 1) * s.down",
        "profile.grid",
    )
    return f"transform({fractions}, s -> {struct(x=x, y=y)})"


def _render_part(source: GeoTiff, part: Record) -> np.ndarray | None:
    profile, window = part["profile"], part["window"]
    registry = Registry(
        {crs["srid"]: crs["proj4text"] for crs in part["systems"]}, accepts_custom=True
    )
    lattice = part["lattice_x"], part["lattice_y"]
    out = profile.blank(window.height, window.width)
    overlaps_source = resample_window(
        source, profile, window, part["method"], out, registry, lattice
    )
    return out if overlaps_source else None
