"""Map projections with a single implementation for both Spark SQL and NumPy.

A projection is a short sequence of steps. Each step takes a math namespace ``m`` and two values
and returns two values, so Spark can evaluate each step without recomputing earlier ones.
The forward transform takes longitude and latitude in degrees; the inverse transform returns them.

Formulas follow Snyder, *Map Projections: A Working Manual* (1987), and Karney, *Transverse
Mercator with an accuracy of a few nanometers* (2011).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

Step = Callable[..., Sequence[Any]]


class Ellipsoid(NamedTuple):
    """A reference ellipsoid. ``e`` is the eccentricity and ``e2`` is its square."""

    radius: float
    flattening: float

    @property
    def e2(self) -> float:
        return self.flattening * (2 - self.flattening)

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)


WGS84 = Ellipsoid(6378137.0, 1 / 298.257223563)
GRS80 = Ellipsoid(6378137.0, 1 / 298.257222101)


class Parameters(NamedTuple):
    """Origin, standard parallels and scale of a projection, in degrees and metres."""

    ellipsoid: Ellipsoid = WGS84
    lon_0: float = 0.0
    lat_0: float = 0.0
    lat_1: float | None = None
    lat_2: float | None = None
    lat_ts: float | None = None
    k_0: float = 1.0
    x_0: float = 0.0
    y_0: float = 0.0


class Projection(NamedTuple):
    """Forward and inverse transform steps. Both are empty for a geographic CRS."""

    forward: Sequence[Step] = ()
    inverse: Sequence[Step] = ()


# Krueger series. Row j holds the coefficients of n^j, n^(j+1), ... n^6 in the j-th term, where
# n is the ellipsoid's third flattening.
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
_PLANE_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512, -96199 / 604800),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105, 1118711 / 3870720),
    (-17 / 480, 37 / 840, 209 / 4480, -5569 / 90720),
    (-4397 / 161280, 11 / 504, 830251 / 7257600),
    (-4583 / 161280, 108847 / 3991680),
    (-20648693 / 638668800,),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
    (601676 / 22275,),
)


def mercator(p: Parameters) -> Projection:
    """Build a Mercator (conformal cylindrical) projection. The spherical form is Web Mercator."""
    scale = p.ellipsoid.radius * p.k_0 * _parallel_radius(p.ellipsoid, p.lat_ts or 0.0)

    def to_plane(m, lon, lat):
        y = p.y_0 + scale * _isometric_latitude(m, p.ellipsoid, lat)
        return p.x_0 + scale * m.radians(lon - p.lon_0), m.where(
            m.abs(lat) < 90, y, m.nan
        )

    def to_sphere(m, x, y):
        conformal_lat = 2 * m.atan(m.exp((y - p.y_0) / scale)) - math.pi / 2
        return p.lon_0 + m.degrees((x - p.x_0) / scale), conformal_lat

    return Projection([to_plane], [to_sphere, _from_conformal(p.ellipsoid)])


def transverse_mercator(p: Parameters) -> Projection:
    """Build a transverse Mercator projection, as used by UTM.

    Accurate to a micrometre within 30 degrees of the central meridian.
    """
    n = _third_flattening(p.ellipsoid)
    scale = (
        p.k_0 * p.ellipsoid.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    )
    fwd_coeffs = _series_coefficients(_SPHERE_TO_PLANE, n)
    inv_coeffs = _series_coefficients(_PLANE_TO_SPHERE, n)
    conformal_lat_0 = math.atan(
        math.sinh(_isometric_latitude(math, p.ellipsoid, p.lat_0))
    )
    equator_y = p.y_0 - scale * _add_sine_series(math, conformal_lat_0, fwd_coeffs)

    def to_sphere(m, lon, lat):
        return m.radians(lon - p.lon_0), m.sinh(
            _isometric_latitude(m, p.ellipsoid, lat)
        )

    def to_transverse(m, lam, tau):
        cos_lam = m.cos(lam)
        return m.asinh(m.sin(lam) / m.sqrt(tau * tau + cos_lam * cos_lam)), m.atan2(
            tau, cos_lam
        )

    def to_plane(m, eta, xi):
        eta, xi = _add_complex_sine_series(m, eta, xi, fwd_coeffs)
        return p.x_0 + scale * eta, equator_y + scale * xi

    def from_plane(m, x, y):
        return (x - p.x_0) / scale, (y - equator_y) / scale

    def apply_inverse_series(m, eta, xi):
        return _add_complex_sine_series(m, eta, xi, inv_coeffs)

    def from_transverse(m, eta, xi):
        sinh_eta, cos_xi = m.sinh(eta), m.cos(xi)
        return p.lon_0 + m.degrees(m.atan2(sinh_eta, cos_xi)), m.atan2(
            m.sin(xi), m.hypot(sinh_eta, cos_xi)
        )

    inverse = [
        from_plane,
        apply_inverse_series,
        from_transverse,
        _from_conformal(p.ellipsoid),
    ]
    return Projection([to_sphere, to_transverse, to_plane], inverse)


def utm_parameters(zone: Any, south: Any, ellipsoid: Ellipsoid = WGS84) -> Parameters:
    """Return the projection parameters for a UTM zone.

    ``south`` is 1 or 0. Both ``zone`` and ``south`` may be SQL expressions for per-row zones.
    """
    return Parameters(
        ellipsoid, lon_0=6 * zone - 183, k_0=0.9996, x_0=500_000, y_0=1e7 * south
    )


def albers(p: Parameters) -> Projection:
    """Build an Albers equal-area conic projection with one or two standard parallels."""
    ellipsoid = p.ellipsoid
    lat_2 = p.lat_1 if p.lat_2 is None else p.lat_2
    r1, r2 = (_parallel_radius(ellipsoid, lat) for lat in (p.lat_1, lat_2))
    q1, q2, q_pole = (_authalic_q(math, ellipsoid, lat) for lat in (p.lat_1, lat_2, 90))
    n = (
        math.sin(math.radians(p.lat_1))
        if lat_2 == p.lat_1
        else (r1**2 - r2**2) / (q2 - q1)
    )
    c = r1**2 + n * q1

    def apex_distance(m, lat):
        return (
            ellipsoid.radius / abs(n) * m.sqrt(c - n * _authalic_q(m, ellipsoid, lat))
        )

    def authalic_latitude(m, squared_distance):
        return m.asin(
            (c - squared_distance * (n / ellipsoid.radius) ** 2) / (n * q_pole)
        )

    return _conic_projection(
        p, n, apex_distance, authalic_latitude, _from_authalic(ellipsoid)
    )


def lambert_conformal(p: Parameters) -> Projection:
    """Build a Lambert conformal conic projection with one or two standard parallels."""
    lat_2 = p.lat_1 if p.lat_2 is None else p.lat_2
    r1, r2 = (_parallel_radius(p.ellipsoid, lat) for lat in (p.lat_1, lat_2))
    psi1, psi2 = (
        _isometric_latitude(math, p.ellipsoid, lat) for lat in (p.lat_1, lat_2)
    )
    n = (
        math.sin(math.radians(p.lat_1))
        if lat_2 == p.lat_1
        else math.log(r1 / r2) / (psi2 - psi1)
    )
    return _conformal_conic_projection(p, n, p.k_0 * r1 * math.exp(n * psi1) / abs(n))


def polar_stereographic(p: Parameters) -> Projection:
    """Build a polar stereographic projection as the limiting case of the conformal conic."""
    if abs(p.lat_0) != 90:
        raise ValueError(
            "only the polar aspect of the stereographic projection is supported"
        )
    lat_ts = 90 if p.lat_ts is None else abs(p.lat_ts)
    exp_psi = math.exp(_isometric_latitude(math, p.ellipsoid, lat_ts))
    equator_rho_in_radii = p.k_0 * _parallel_radius(p.ellipsoid, lat_ts) * exp_psi
    return _conformal_conic_projection(
        p, math.copysign(1, p.lat_0), equator_rho_in_radii
    )


def lambert_azimuthal(p: Parameters) -> Projection:
    """Build a Lambert azimuthal equal-area projection tangent at the origin."""
    ellipsoid = p.ellipsoid
    q_pole = _authalic_q(math, ellipsoid, 90)
    radius = ellipsoid.radius * math.sqrt(q_pole / 2)
    sin_0 = _authalic_q(math, ellipsoid, p.lat_0) / q_pole
    cos_0 = math.sqrt(1 - sin_0**2)
    axis_scale = (
        ellipsoid.radius * _parallel_radius(ellipsoid, p.lat_0) / (radius * cos_0)
        if cos_0
        else 1
    )

    def to_sphere(m, lon, lat):
        return m.radians(lon - p.lon_0), m.asin(_authalic_q(m, ellipsoid, lat) / q_pole)

    def to_plane(m, lam, beta):
        unit_z = m.sin(beta)
        unit_x = m.cos(beta) * m.cos(lam)
        scale = radius * m.sqrt(2 / (1 + sin_0 * unit_z + cos_0 * unit_x))
        x = scale * axis_scale * m.cos(beta) * m.sin(lam)
        return p.x_0 + x, p.y_0 + scale / axis_scale * (cos_0 * unit_z - sin_0 * unit_x)

    def from_plane(m, x, y):
        east = (x - p.x_0) / (axis_scale * radius)
        north = (y - p.y_0) * axis_scale / radius
        squared_chord = east * east + north * north
        cos_c = 1 - squared_chord / 2
        cos_half_c = m.sqrt(1 - squared_chord / 4)
        lam = m.atan2(east * cos_half_c, cos_0 * cos_c - sin_0 * north * cos_half_c)
        return p.lon_0 + m.degrees(lam), m.asin(
            sin_0 * cos_c + cos_0 * north * cos_half_c
        )

    return Projection([to_sphere, to_plane], [from_plane, _from_authalic(ellipsoid)])


def cylindrical_equal_area(p: Parameters) -> Projection:
    """Build a cylindrical equal-area projection with true scale at ``lat_ts``."""
    ellipsoid = p.ellipsoid
    k = p.k_0 * _parallel_radius(ellipsoid, p.lat_ts or 0.0)
    x_scale = ellipsoid.radius * k
    y_scale = ellipsoid.radius / (2 * k)
    pole_y = y_scale * _authalic_q(math, ellipsoid, 90)

    def to_plane(m, lon, lat):
        x = x_scale * m.radians(lon - p.lon_0)
        return p.x_0 + x, p.y_0 + y_scale * _authalic_q(m, ellipsoid, lat)

    def to_sphere(m, x, y):
        return p.lon_0 + m.degrees((x - p.x_0) / x_scale), m.asin((y - p.y_0) / pole_y)

    return Projection([to_plane], [to_sphere, _from_authalic(ellipsoid)])


def sinusoidal(p: Parameters) -> Projection:
    """Build a sinusoidal equal-area projection, with true scale along every parallel."""
    if p.ellipsoid.flattening:
        raise ValueError("the sinusoidal projection is supported on a sphere only")
    radius = p.ellipsoid.radius

    def to_plane(m, lon, lat):
        phi = m.radians(lat)
        return (
            p.x_0 + radius * m.radians(lon - p.lon_0) * m.cos(phi),
            p.y_0 + radius * phi,
        )

    def from_plane(m, x, y):
        phi = (y - p.y_0) / radius
        return p.lon_0 + m.degrees((x - p.x_0) / (radius * m.cos(phi))), m.degrees(phi)

    return Projection([to_plane], [from_plane])


def _conic_projection(
    p: Parameters, n: float, rho_fn: Callable, lat_fn: Callable, to_geodetic: Step
):
    """Build a conic projection with cone constant ``n`` and apex distance ``rho_fn(m, lat)``."""
    sign = math.copysign(1, n)
    apex_y = p.y_0 + sign * rho_fn(math, p.lat_0)

    def to_polar(m, lon, lat):
        return n * m.radians(lon - p.lon_0), sign * rho_fn(m, lat)

    def to_plane(m, theta, rho):
        return p.x_0 + rho * m.sin(theta), apex_y - rho * m.cos(theta)

    def to_sphere(m, x, y):
        dx, dy = sign * (x - p.x_0), sign * (apex_y - y)
        lon = p.lon_0 + m.degrees(m.atan2(dx, dy) / n)
        return lon, lat_fn(m, dx * dx + dy * dy)

    return Projection([to_polar, to_plane], [to_sphere, to_geodetic])


def _conformal_conic_projection(
    p: Parameters, n: float, equator_rho_in_radii: float
) -> Projection:
    equator_rho = p.ellipsoid.radius * equator_rho_in_radii

    def apex_distance(m, lat):
        return equator_rho * m.exp(-n * _isometric_latitude(m, p.ellipsoid, lat))

    def conformal_latitude(m, squared_distance):
        return math.pi / 2 - 2 * m.atan(
            m.pow(squared_distance / equator_rho**2, 0.5 / n)
        )

    return _conic_projection(
        p, n, apex_distance, conformal_latitude, _from_conformal(p.ellipsoid)
    )


def _parallel_radius(ellipsoid: Ellipsoid, lat: float) -> float:
    phi = math.radians(lat)
    return math.cos(phi) / math.sqrt(1 - ellipsoid.e2 * math.sin(phi) ** 2)


def _isometric_latitude(m, ellipsoid: Ellipsoid, lat):
    phi = m.radians(lat)
    spherical = m.asinh(m.tan(phi))
    return (
        spherical - ellipsoid.e * m.atanh(ellipsoid.e * m.sin(phi))
        if ellipsoid.e
        else spherical
    )


def _authalic_q(m, ellipsoid: Ellipsoid, lat):
    """Compute Snyder's q, which is proportional to the area between the equator and ``lat``."""
    sin_phi = m.sin(m.radians(lat))
    if not ellipsoid.e:
        return 2 * sin_phi
    terms = (
        sin_phi / (1 - ellipsoid.e2 * sin_phi * sin_phi)
        + m.atanh(ellipsoid.e * sin_phi) / ellipsoid.e
    )
    return (1 - ellipsoid.e2) * terms


def _from_conformal(ellipsoid: Ellipsoid) -> Step:
    coeffs = _series_coefficients(_CONFORMAL_TO_GEODETIC, _third_flattening(ellipsoid))
    return lambda m, lon, chi: (lon, m.degrees(_add_sine_series(m, chi, coeffs)))


def _from_authalic(ellipsoid: Ellipsoid) -> Step:
    e2 = ellipsoid.e2
    e4 = ellipsoid.e2**2
    e6 = ellipsoid.e2**3
    coeffs = (
        e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040,
        23 * e4 / 360 + 251 * e6 / 3780,
        761 * e6 / 45360,
    )
    return lambda m, lon, beta: (lon, m.degrees(_add_sine_series(m, beta, coeffs)))


def _third_flattening(ellipsoid: Ellipsoid) -> float:
    return ellipsoid.flattening / (2 - ellipsoid.flattening)


def _series_coefficients(table: Sequence[Sequence[float]], n: float) -> list[float]:
    coeffs = (
        sum(c * n**k for k, c in enumerate(row, j)) for j, row in enumerate(table, 1)
    )
    return [coeff for coeff in coeffs if coeff]


def _add_sine_series(m, angle, coeffs: Sequence[float]):
    return angle + sum(
        coeff * m.sin(2 * j * angle) for j, coeff in enumerate(coeffs, 1)
    )


def _add_complex_sine_series(m, eta, xi, coeffs: Sequence[float]):
    """Return the imaginary and real parts of :func:`_add_sine_series` at ``xi + i*eta``."""
    harmonics = [(coeff, 2 * j * xi, 2 * j * eta) for j, coeff in enumerate(coeffs, 1)]
    return (
        eta
        + sum(coeff * m.cos(real) * m.sinh(imag) for coeff, real, imag in harmonics),
        xi + sum(coeff * m.sin(real) * m.cosh(imag) for coeff, real, imag in harmonics),
    )
