"""Convert a grid's affine transform and CRS to and from GeoTIFF tags."""

from __future__ import annotations

import numpy as np

from rasterloom.geodesy.systems import EXTENDED, CoordinateSystem
from rasterloom.model import GeoKeys, Grid
from rasterloom.tiff.directory import Directory, Tag

# GeoKey IDs and values from the GeoTIFF standard.
_MODEL = 1024
_RASTER_TYPE = 1025
_GEOGRAPHIC = 2048
_PROJECTED = 3072
_METHOD = 3075
_SEMI_MAJOR = 2057
_SEMI_MINOR = 2058
_INVERSE_FLATTENING = 2059
_TO_WGS84 = 2062
_CONVERSION, _UNIT, _UNIT_SIZE = 3074, 3076, 3077
_USER_DEFINED = 32767
_PIXEL_IS_AREA = 1
_PIXEL_IS_POINT = 2
_UNITS = {9001: "m", 9002: "ft", 9003: "us-ft", 9036: "km"}
_PROJECTION_METHODS = {
    1: "tmerc",
    7: "merc",
    9: "lcc",
    8: "lcc",
    10: "laea",
    11: "aea",
    15: "stere",
    24: "sinu",
    28: "cea",
}
_PROJECTION_PARAMETERS = {
    "lat_1": (3078,),
    "lat_2": (3079,),
    "lon_0": (3080, 3084, 3088, 3095),
    "lat_0": (3081, 3085, 3089),
    "x_0": (3082, 3086, 3090),
    "y_0": (3083, 3087, 3091),
    "k_0": (3092, 3093),
}


def read_grid(directory: Directory) -> Grid:
    """Read the image's grid, with an affine transform that refers to pixel corners.

    The CRS is ``EPSG:<code>``, or a PROJ string if the file has a user-defined CRS.
    """
    keys = _parse_geokeys(directory)
    size = directory.number(Tag.WIDTH), directory.number(Tag.HEIGHT)
    scale = directory.numbers(Tag.PIXEL_SCALE)
    tie_points = directory.numbers(Tag.TIE_POINTS)
    if len(scale) >= 2 and len(tie_points) >= 6:
        u, v, _, x, y = tie_points[:5]
        a = scale[0]
        b = 0.0
        c = x - u * scale[0]
        d = 0.0
        e = -scale[1]
        f = y + v * scale[1]
    elif len(matrix := directory.numbers(Tag.TRANSFORMATION)) == 16:
        a, b, _, c, d, e, _, f = matrix[:8]
    else:
        return Grid(_crs_name(keys), *size)
    if keys.get(_RASTER_TYPE) == _PIXEL_IS_POINT:
        c, f = c - (a + b) / 2, f - (d + e) / 2
    return Grid(_crs_name(keys), *size, *map(float, (a, b, c, d, e, f)))


def read_stored_geokeys(directory: Directory) -> GeoKeys | None:
    """Read the stored GeoKeys, changing only the raster type to match the grid's transform."""
    table = [int(value) & 0xFFFF for value in directory.numbers(Tag.GEO_KEYS)]
    for start in range(4, len(table) - 3, 4):
        if table[start] == _RASTER_TYPE:
            table[start + 3] = _PIXEL_IS_AREA
    doubles = list(map(float, directory.numbers(Tag.GEO_DOUBLES)))
    return GeoKeys(table, doubles, directory.raw(Tag.GEO_TEXT)) if table else None


def build_geokeys(crs: str, system: CoordinateSystem | None) -> GeoKeys:
    """Build GeoKeys for ``crs``. An EPSG code with no known ``system`` is treated as projected."""
    if not crs.startswith("EPSG:"):
        keys = (
            _build_custom_geokeys(system)
            if system
            else {_MODEL: 1, _PROJECTED: _USER_DEFINED}
        )
    elif system and system.in_degrees:
        keys = {_MODEL: 2, _GEOGRAPHIC: int(crs.removeprefix("EPSG:"))}
    else:
        keys = {_MODEL: 1, _PROJECTED: int(crs.removeprefix("EPSG:"))}
    table, doubles = [1, 1, 0, len(keys) + 1], []
    for key, value in sorted({_RASTER_TYPE: _PIXEL_IS_AREA, **keys}.items()):
        if isinstance(value, int):
            table += [key, 0, 1, value]
        else:
            table += [key, Tag.GEO_DOUBLES.value, len(value), len(doubles)]
            doubles += value
    return GeoKeys(table, doubles, b"")


def build_grid_tags(grid: Grid, keys: GeoKeys | None = None) -> dict[Tag, np.ndarray]:
    """Build the georeferencing tags for ``grid``, omitting a missing transform or CRS."""
    crs, _, _, a, b, c, d, e, f = grid
    tags = {}
    if a is not None and b == d == 0 and a > 0 > e:
        tags[Tag.PIXEL_SCALE] = np.float64([a, -e, 0])
        tags[Tag.TIE_POINTS] = np.float64([0, 0, 0, c, f, 0])
    elif a is not None:
        tags[Tag.TRANSFORMATION] = np.float64([a, b, 0, c, d, e, 0, f, *[0] * 7, 1])
    if keys := keys or (crs and build_geokeys(crs, EXTENDED.find(crs))):
        tags[Tag.GEO_KEYS], tags[Tag.GEO_DOUBLES] = np.uint16(keys.table), np.float64(
            keys.doubles
        )
        tags[Tag.GEO_TEXT] = np.frombuffer(keys.text, "S1")
    return tags


def _parse_geokeys(directory: Directory) -> dict[int, int | str]:
    """Map GeoKey IDs to values. Doubles are returned as comma-separated strings."""
    table = directory.numbers(Tag.GEO_KEYS)
    doubles = directory.numbers(Tag.GEO_DOUBLES)
    return {
        key: ",".join(map(repr, doubles[value : value + count])) if location else value
        for key, location, count, value in zip(
            *(table[start::4] for start in range(4, 8))
        )
        if location in (0, Tag.GEO_DOUBLES)
    }


def _crs_name(keys: dict[int, int | str]) -> str | None:
    code = keys.get(_PROJECTED, keys.get(_GEOGRAPHIC))
    if code == _USER_DEFINED and (params := _parse_custom_proj_params(keys)):
        return " ".join(f"+{name}={value}" for name, value in params.items())
    return None if code is None else f"EPSG:{code}"


def _parse_custom_proj_params(keys: dict[int, int | str]) -> dict[str, object] | None:
    if base_crs := EXTENDED.find(f"EPSG:{keys.get(_GEOGRAPHIC)}"):
        radius, flattening = base_crs.parameters.ellipsoid
        datum_shift = ",".join(map(repr, base_crs.to_wgs84))
        params = {
            "a": radius,
            "b": radius * (1 - flattening),
            "towgs84": datum_shift or 0,
        }
    elif _SEMI_MAJOR in keys:
        param_keys = {
            "a": _SEMI_MAJOR,
            "b": _SEMI_MINOR,
            "rf": _INVERSE_FLATTENING,
            "towgs84": _TO_WGS84,
        }
        params = {name: keys[key] for name, key in param_keys.items() if key in keys}
    else:
        return None
    if _PROJECTED not in keys:
        return {"proj": "longlat", **params}

    if _UNIT_SIZE in keys:
        params["to_meter"] = keys[_UNIT_SIZE]
    else:
        params["units"] = _UNITS.get(keys.get(_UNIT, 9001))
    series, zone = divmod(keys.get(_CONVERSION, 0), 100)
    if series in (160, 161):
        return {"proj": "utm", "zone": zone, "y_0": 1e7 * (series - 160), **params}
    if not (method := _PROJECTION_METHODS.get(keys.get(_METHOD))):
        return None
    for name, candidate_keys in _PROJECTION_PARAMETERS.items():
        params.update(
            {name: keys[key] for key in reversed(candidate_keys) if key in keys}
        )
    if method in ("merc", "cea") and "lat_1" in params:
        params["lat_ts"] = params.pop("lat_1")
    elif method == "stere":
        true_scale_lat = float(params.get("lat_0", 90))
        params.update(lat_ts=true_scale_lat, lat_0=90 if true_scale_lat > 0 else -90)
    return {"proj": method, **params}


def _build_custom_geokeys(system: CoordinateSystem) -> dict[int, int | list[float]]:
    parameters = system.parameters
    radius, flattening = parameters.ellipsoid
    keys = {
        _MODEL: 2,
        _GEOGRAPHIC: _USER_DEFINED,
        _SEMI_MAJOR: [radius],
        _SEMI_MINOR: [radius * (1 - flattening)],
        _TO_WGS84: list(system.to_wgs84) or [0.0] * 3,
    }
    if system.in_degrees:
        return keys
    if parameters.lat_ts is not None:
        lat_ts_field = "lat_0" if system.method == "stere" else "lat_1"
        parameters = parameters._replace(**{lat_ts_field: parameters.lat_ts})
    for name, (key, *_) in _PROJECTION_PARAMETERS.items():
        if (value := getattr(parameters, name)) is not None:
            keys[key] = [value]
    method_code = {name: code for code, name in _PROJECTION_METHODS.items()}[
        system.method
    ]
    custom_keys = dict.fromkeys((_PROJECTED, _CONVERSION, _UNIT), _USER_DEFINED)
    return {
        **keys,
        **custom_keys,
        _MODEL: 1,
        _METHOD: method_code,
        _UNIT_SIZE: [system.unit],
    }
