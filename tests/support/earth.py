"""Reference CRS transforms, using different formulas from the library's where possible.

Transverse Mercator is computed by analytic continuation of the meridian arc into the complex
plane, without a series expansion.
"""

import numpy as np

R = 6378137.0
GEOGRAPHIC_CODES = (4326, 4269)
SUPPORTED_CRS = {
    f"EPSG:{code}": code
    for code in (
        *GEOGRAPHIC_CODES,
        3857,
        5070,
        *range(32601, 32661),
        *range(32701, 32761),
    )
}

_E_WGS, _E_GRS = (np.sqrt((2 - 1 / rf) / rf) for rf in (298.257223563, 298.257222101))
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(12)


def get_epsg_code(crs):
    return SUPPORTED_CRS.get((crs or "").strip(" ").upper())


def transform(source, target, x, y):
    """Transform coordinates between EPSG codes, returning NaN where the result is undefined."""
    x, y = np.broadcast_arrays(np.array(x, float), np.array(y, float))
    with np.errstate(all="ignore"):
        lon, lat = _to_degrees(source, x, y)
        is_valid = np.isfinite(x) & np.isfinite(y) & (np.abs(lat) <= 90)
        if source != target:
            x, y = _from_degrees(target, lon, lat)
        is_valid &= np.isfinite(x) & np.isfinite(y)
    return np.where(is_valid, x, np.nan), np.where(is_valid, y, np.nan)


def _q(phi):
    e, s = _E_GRS, np.sin(phi)
    return (1 - e * e) * (
        s / (1 - (e * s) ** 2) - np.log((1 - e * s) / (1 + e * s)) / (2 * e)
    )


_PARALLELS = np.radians([29.5, 45.5])
_M2 = np.cos(_PARALLELS) ** 2 / (1 - (_E_GRS * np.sin(_PARALLELS)) ** 2)
_N = (_M2[0] - _M2[1]) / (_q(_PARALLELS[1]) - _q(_PARALLELS[0]))
_C = _M2[0] + _N * _q(_PARALLELS[0])
_RHO_0 = R * np.sqrt(_C - _N * _q(np.radians(23))) / _N


def _from_degrees(code, lon, lat):
    phi = np.radians(lat)
    if code in GEOGRAPHIC_CODES:
        return lon, lat
    if code == 3857:
        y = R * np.log(np.tan(np.pi / 4 + phi / 2))
        return R * np.radians(lon), np.where(np.abs(lat) < 90, y, np.nan)
    if code == 5070:
        rho = R * np.sqrt(_C - _N * _q(phi)) / _N
        theta = _N * np.radians(lon + 96)
        return rho * np.sin(theta), _RHO_0 - rho * np.cos(theta)
    lam = np.radians(lon - _central_meridian(code))
    complex_phi = _geodetic_latitude(_isometric_latitude(phi) + 1j * lam)
    projected = 0.9996 * _meridian_arc(
        np.where(np.cos(lam) < 0, np.copysign(np.pi, phi) - complex_phi, complex_phi)
    )
    return 500_000 + projected.imag, projected.real + (1e7 if code > 32700 else 0)


def _to_degrees(code, x, y):
    if code in GEOGRAPHIC_CODES:
        return x, y
    if code == 3857:
        return np.degrees(x / R), np.degrees(np.arctan(np.sinh(y / R)))
    if code == 5070:
        e2 = _E_GRS**2
        beta = np.arcsin(
            (_C - (np.hypot(x, _RHO_0 - y) * _N / R) ** 2) / (_N * _q(np.pi / 2))
        )
        phi = beta + (e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040) * np.sin(2 * beta)
        phi += (23 * e2**2 / 360 + 251 * e2**3 / 3780) * np.sin(4 * beta)
        phi += 761 * e2**3 / 45360 * np.sin(6 * beta)
        return np.degrees(np.arctan2(x, _RHO_0 - y) / _N) - 96, np.degrees(phi)
    arc = (y - (1e7 if code > 32700 else 0) + 1j * (x - 500_000)) / 0.9996
    phi = arc / R
    for _ in range(4):
        phi = phi - (_meridian_arc(phi) - arc) / _meridian_radius(phi)
    isometric = _isometric_latitude(phi)
    lam = isometric.imag + np.where(
        np.cos(phi.real) < 0, np.copysign(np.pi, phi.imag), 0
    )
    return _central_meridian(code) + np.degrees(lam), np.degrees(
        _geodetic_latitude(isometric.real)
    )


def _central_meridian(code):
    return code % 100 * 6 - 183


def _isometric_latitude(phi):
    return np.arctanh(np.sin(phi)) - _E_WGS * np.arctanh(_E_WGS * np.sin(phi))


def _geodetic_latitude(isometric):
    sin_phi = np.tanh(isometric)
    for _ in range(9):
        sin_phi = np.tanh(isometric + _E_WGS * np.arctanh(_E_WGS * sin_phi))
    return np.arcsin(sin_phi)


def _meridian_radius(phi):
    w_squared = 1 - (_E_WGS * np.sin(phi)) ** 2
    return R * (1 - _E_WGS**2) / (w_squared * np.sqrt(w_squared))


def _meridian_arc(phi):
    return (
        phi
        / 2
        * sum(w * _meridian_radius(phi * (t + 1) / 2) for t, w in zip(_NODES, _WEIGHTS))
    )
