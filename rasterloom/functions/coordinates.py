"""EPSG code parsing and affine transforms between pixel and CRS coordinates."""

from __future__ import annotations

from rasterloom.geodesy.systems import STANDARD

# A constant EPSG code, or a SQL expression that evaluates to a code for each row.
Epsg = int | str

WGS84_EPSG = 4326
WEB_MERCATOR_EPSG = 3857
ALBERS_EPSG = 5070


def parse_epsg(crs: str) -> int:
    """Parse the code from a CRS name such as ``"EPSG:5070"``. Raise if the CRS is unknown."""
    return int(STANDARD.require(crs).removeprefix("EPSG:"))


def try_parse_epsg(crs: str) -> str:
    """Parse an EPSG code, ignoring case and padding; null if not in the standard registry."""
    code_pattern = "4326|4269|3857|5070|32[67](?:0[1-9]|[1-5][0-9]|60)"
    return (
        rf"int(nullif(regexp_extract({crs}, r'(?i)^ *EPSG:({code_pattern}) *\z'), ''))"
    )


def in_degrees(epsg: str) -> str:
    return f"({epsg} IN (4326, 4269))"


def to_ground(u: str, v: str, grid: str = "") -> tuple[str, str]:
    """Convert a pixel position to CRS coordinates. ``grid`` names the affine transform struct."""
    a, b, c, d, e, f = _affine_terms(grid)
    return f"({a} * ({u}) + {b} * ({v}) + {c})", f"({d} * ({u}) + {e} * ({v}) + {f})"


def to_pixel(x: str, y: str, grid: str = "") -> tuple[str, str]:
    """Convert CRS coordinates to a pixel position; the inverse of :func:`to_ground`."""
    a, b, c, d, e, f = _affine_terms(grid)
    dx = f"({x} - {c})"
    dy = f"({y} - {f})"
    determinant = f"{a} * {e} - {b} * {d}"
    return (
        f"try_divide({e} * {dx} - {b} * {dy}, {determinant})",
        f"try_divide({a} * {dy} - {d} * {dx}, {determinant})",
    )


def _affine_terms(grid: str) -> list[str]:
    return [f"{grid}.{term}" if grid else term for term in "abcdef"]
