"""SQL expressions for dtype ranges, casting and nodata values."""

from __future__ import annotations

import sys

from rasterloom.functions.sql import double, all_finite, struct
from rasterloom.model import EDGE_EPSILON

# Value range of each integer dtype. Any other dtype except float32 is treated as float64.
INTEGER_RANGES = {
    "uint8": (0, 2**8 - 1),
    "uint16": (0, 2**16 - 1),
    "int16": (-(2**15), 2**15 - 1),
    "uint32": (0, 2**32 - 1),
    "int32": (-(2**31), 2**31 - 1),
}
_FLOAT32_MAX = 3.4028234663852886e38
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def storable_dtype(dtype: str) -> str:
    """Map a header dtype to the output file's dtype, falling back to float64 if unsupported."""
    supported_dtypes = ", ".join(f"'{name}'" for name in (*INTEGER_RANGES, "float32"))
    return f"if({dtype} IN ({supported_dtypes}), {dtype}, 'float64')"


def dtype_limits(dtype: str) -> str:
    """Build a struct of ``low``/``high`` bounds and ``whole`` (int)/``single`` (float32) flags."""

    def build_limits(
        low: float, high: float, is_int: bool = False, is_float32: bool = False
    ) -> str:
        return struct(
            low=double(low), high=double(high), whole=is_int, single=is_float32
        )

    cases = {
        name: build_limits(*bounds, is_int=True)
        for name, bounds in INTEGER_RANGES.items()
    }
    cases["float32"] = build_limits(-_FLOAT32_MAX, _FLOAT32_MAX, is_float32=True)
    when_clauses = " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in cases.items())
    return f"CASE {dtype} {when_clauses} ELSE {build_limits(-sys.float_info.max, sys.float_info.max)} END"


def sentinel(nodata: str, dtype: str) -> str:
    """Cast ``nodata`` to the dtype by truncating or rounding; null if it is out of range."""
    integer_cases = " ".join(
        f"WHEN {dtype} = '{name}' THEN"
        f" if({nodata} > {low - 1} AND {nodata} < {high + 1}, try_cast({nodata} AS bigint), NULL)"
        for name, (low, high) in INTEGER_RANGES.items()
    )
    rounded = f"if({dtype} = 'float32', double(float({nodata})), {nodata})"
    return f"CASE {integer_cases} WHEN isnan({nodata}) OR {all_finite(rounded)} THEN {rounded} END"


def parse_override(text: str) -> str:
    """Parse a user-supplied nodata override as a decimal number or ``nan``; null otherwise."""
    return (
        f"CASE WHEN trim({text}) RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS double)"
        rf" WHEN trim({text}) RLIKE r'(?i)^nan\z' THEN double('NaN') END"
    )


def is_malformed_override(text: str) -> str:
    """Check whether an override is non-blank but cannot be parsed by :func:`parse_override`."""
    return f"(coalesce(trim({text}), '') != '' AND {parse_override(text)} IS NULL)"


def cast_to_dtype(value: str, limits: str, nodata: str) -> str:
    """Clamp and round a computed value to the dtype described by its :func:`dtype_limits`.

    An integer that collides with the nodata value is shifted by one toward the middle of the range.
    """
    clamped = f"least(greatest({value}, {limits}.low), {limits}.high)"
    rounded = f"floor({clamped} + 0.5D + {double(EDGE_EPSILON)})"
    step = f"if({nodata} <= greatest(({limits}.low + {limits}.high) * 0.5D, 0), 1, -1)"
    return (
        f"CASE WHEN {limits}.whole THEN if({rounded} = {nodata}, {nodata} + {step}, {rounded})"
        f" WHEN {limits}.single THEN double(float({clamped})) ELSE {clamped} END"
    )
