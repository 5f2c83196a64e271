"""Coordinate reference systems (projection, unit and datum) and their lookup by EPSG code."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from rasterloom.geodesy import definitions, projections
from rasterloom.geodesy.projections import (
    WGS84,
    Ellipsoid,
    Parameters,
    Projection,
    Step,
)

_PROJECTION_METHODS = {
    "longlat": lambda parameters: Projection(),
    "merc": projections.mercator,
    "tmerc": projections.transverse_mercator,
    "aea": projections.albers,
    "lcc": projections.lambert_conformal,
    "stere": projections.polar_stereographic,
    "laea": projections.lambert_azimuthal,
    "cea": projections.cylindrical_equal_area,
    "sinu": projections.sinusoidal,
}
_EPSG_PATTERN = re.compile(r"EPSG:([1-9][0-9]*)", re.IGNORECASE)
_MAX_LATITUDE = 89.9999999999


class CoordinateSystem(NamedTuple):
    """A parsed coordinate reference system (CRS).

    ``unit`` is in metres. ``to_wgs84`` holds three or seven Helmert parameters, if any.
    """

    method: str
    parameters: Parameters
    projection: Projection
    unit: float
    to_wgs84: tuple[float, ...]

    @property
    def in_degrees(self) -> bool:
        return self.method == "longlat"


@dataclass(frozen=True)
class Registry:
    """The coordinate systems that a job accepts, as PROJ definitions keyed by EPSG code.

    With ``accepts_custom``, a PROJ definition is also accepted instead of a code.
    """

    definitions: Mapping[int, str]
    accepts_custom: bool = False

    def extended(self, extra_definitions: Mapping[int, str]) -> Registry:
        """Return a registry with additional codes that also accepts custom definitions.

        The definitions can come from the ``proj4text`` column of a ``spatial_ref_sys`` table.
        """
        return Registry({**self.definitions, **extra_definitions}, accepts_custom=True)

    def find(self, crs: str | None) -> CoordinateSystem | None:
        """Look up ``crs``, ignoring surrounding spaces and the case of the EPSG prefix."""
        definition = (crs or "").strip(" ")
        if epsg_match := _EPSG_PATTERN.fullmatch(definition):
            definition = self.definitions.get(int(epsg_match[1]), "")
        elif not self.accepts_custom:
            return None
        try:
            return from_definition(definition)
        except (ArithmeticError, KeyError, TypeError, ValueError):
            return None

    def require(self, crs: str) -> str:
        """Return the normalized form of ``crs``, or raise ``ValueError`` if it is unknown."""
        if self.find(crs) is None:
            raise ValueError(f"unknown coordinate system {crs!r}")
        stripped = crs.strip(" ")
        return stripped.upper() if _EPSG_PATTERN.fullmatch(stripped) else stripped


STANDARD = Registry(definitions.STANDARD)
EXTENDED = STANDARD.extended(definitions.NATIONAL)


@lru_cache(maxsize=1024)
def from_definition(definition: str) -> CoordinateSystem:
    """Parse a PROJ string of ``+name=value`` settings, raising if any is unsupported."""
    settings = dict(
        token.lstrip("+").partition("=")[::2] for token in definition.split()
    )
    settings = {**definitions.DATUMS[settings.pop("datum", "WGS84")], **settings}
    method = settings.pop("proj")
    ellipsoid = _pop_ellipsoid(settings)
    unit = float(
        settings.pop("to_meter", definitions.UNITS[settings.pop("units", "m")])
    )
    shift = tuple(map(float, settings.pop("towgs84", "0").split(",")))
    if method == "utm":
        method = "tmerc"
        zone = int(settings.pop("zone"))
        south = settings.pop("south", None)
        parameters = projections.utm_parameters(zone, south is not None, ellipsoid)
    else:
        parameters = Parameters(ellipsoid)
    overrides = {
        "k_0" if name == "k" else name: float(value)
        for name, value in settings.items()
        if name not in ("no_defs", "wktext", "type") and value != "@null"
    }
    parameters = parameters._replace(**overrides)
    projection = _PROJECTION_METHODS[method](parameters)
    return CoordinateSystem(
        method, parameters, projection, unit, shift if any(shift) else ()
    )


def transform_steps(source: CoordinateSystem, target: CoordinateSystem) -> list[Step]:
    """Return the transformation pipeline between two systems, for both NumPy and Spark SQL.

    Each step takes the previous step's outputs. Datum shift steps pass more than two values.
    """
    steps = [*source.projection.inverse, limit_latitude]
    if source.unit != 1:
        steps.insert(0, lambda m, x, y: (x * source.unit, y * source.unit))
    if abs(source.parameters.lat_0) == 90:
        steps.append(lambda m, lon, lat: ((lon + 180) % 360 - 180, lat))
    if source.to_wgs84 != target.to_wgs84:
        steps += _datum_shift(source, target)
    steps += target.projection.forward
    if target.unit != 1:
        steps.append(lambda m, x, y: (x / target.unit, y / target.unit))
    return steps


def limit_latitude(m, lon, lat, clamp: bool = False):
    """Replace latitudes outside [-90, 90] with NaN, or ``clamp`` them to just short of the pole."""
    if clamp:
        return lon, m.where(
            m.abs(lat) < _MAX_LATITUDE, lat, m.sign(lat) * _MAX_LATITUDE
        )
    return lon, m.where(m.abs(lat) <= 90, lat, m.nan)


def transform_arrays(
    source: CoordinateSystem, target: CoordinateSystem, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Transform coordinate arrays, returning NaN in both for points that cannot be transformed.

    ``x`` and ``y`` may be a row and a column vector. The steps only broadcast them against each
    other when a formula combines them, which cylindrical projections never do.
    """
    with np.errstate(all="ignore"):
        values = x, y
        for step in transform_steps(source, target):
            values = step(np, *values)
        target_x, target_y = values
        is_valid = (
            np.isfinite(target_x)
            & np.isfinite(target_y)
            & np.isfinite(x)
            & np.isfinite(y)
        )
        if source is not target:
            x, y = target_x, target_y
        return np.where(is_valid, x, np.nan), np.where(is_valid, y, np.nan)


def _pop_ellipsoid(settings: dict[str, str]) -> Ellipsoid:
    named_ellipsoid = definitions.ELLIPSOIDS[settings.pop("ellps")]
    radius = float(settings.pop("a", settings.pop("R", 0)))
    if not radius:
        return named_ellipsoid
    polar_radius = float(settings.pop("b", radius))
    inv_flattening = float(settings.pop("rf", 0))
    return Ellipsoid(
        radius, 1 / inv_flattening if inv_flattening else 1 - polar_radius / radius
    )


def _datum_shift(source: CoordinateSystem, target: CoordinateSystem) -> list[Step]:
    """Return the steps that convert between datums via geocentric (ECEF) WGS84 coordinates.

    Points are assumed to lie on the WGS84 ellipsoid, so the forward and inverse shifts agree.
    """
    src_ellps = source.parameters.ellipsoid
    dst_ellps = target.parameters.ellipsoid
    src_to_wgs84 = _helmert_matrix(source)[:3].tolist()
    wgs84_to_dst = np.linalg.inv(_helmert_matrix(target))[:3].tolist()

    def to_normal_vector(m, lon, lat):
        lam, phi = m.radians(lon), m.radians(lat)
        return lon, m.cos(phi) * m.cos(lam), m.cos(phi) * m.sin(lam), m.sin(phi)

    def to_wgs84(m, lon, *normal):
        prime_vertical_radius = src_ellps.radius / m.sqrt(
            1 - src_ellps.e2 * normal[2] * normal[2]
        )
        x = normal[0]
        y = normal[1]
        z = normal[2] * (1 - src_ellps.e2)
        return (
            lon,
            *normal,
            *(
                prime_vertical_radius * (a * x + b * y + c * z) + d
                for a, b, c, d in src_to_wgs84
            ),
        )

    def project_to_ellipsoid(m, lon, normal_x, normal_y, normal_z, x, y, z):
        height = m.sqrt(x * x + y * y + z * z / (1 - WGS84.e2)) - WGS84.radius
        return lon, x - height * normal_x, y - height * normal_y, z - height * normal_z

    def from_wgs84(m, lon, x, y, z):
        return lon, *(a * x + b * y + c * z + d for a, b, c, d in wgs84_to_dst)

    def to_meridian_plane(m, lon, x, y, z):
        delta_lon = (m.degrees(m.atan2(y, x)) - lon + 180) % 360 - 180
        axis_distance = m.hypot(x, y)
        return (
            lon + delta_lon,
            axis_distance,
            z,
            m.atan2(z, axis_distance * (1 - dst_ellps.flattening)),
        )

    def to_geodetic(m, lon, axis_distance, z, reduced_lat):
        # Bowring's closed-form solution is accurate to well below a millimetre near the surface.
        e2_radius = dst_ellps.e2 * dst_ellps.radius
        numerator = z + e2_radius / (1 - dst_ellps.flattening) * m.pow(
            m.sin(reduced_lat), 3
        )
        return lon, m.degrees(
            m.atan2(numerator, axis_distance - e2_radius * m.pow(m.cos(reduced_lat), 3))
        )

    return [
        to_normal_vector,
        to_wgs84,
        project_to_ellipsoid,
        from_wgs84,
        to_meridian_plane,
        to_geodetic,
    ]


def _helmert_matrix(system: CoordinateSystem) -> np.ndarray:
    dx, dy, dz, *arc_seconds, ppm = (*system.to_wgs84, *[0.0] * 7)[:7]
    rx, ry, rz = (math.radians(angle / 3600) for angle in arc_seconds)
    matrix = np.eye(4)
    matrix[:3, :3] = (1 + ppm * 1e-6) * np.array(
        [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
    )
    matrix[:3, 3] = dx, dy, dz
    return matrix
