"""Resampling methods and their interpolation kernels.

Each weight function takes a math namespace (as the projections do) and a distance ``t`` in cells.
Kernels are piecewise, with one function per unit interval, so each tap's formula can be selected
before any data is read.
"""

from __future__ import annotations

import math
from typing import Any

# Minimum total weight required for normalisation; below this, the pixel remains nodata.
MIN_WEIGHT = 1e-6


def _lanczos(m, t):
    angle = math.pi * t
    return m.where(t < 1e-9, 1.0, 3 * m.sin(angle) * m.sin(angle / 3) / (angle * angle))


KERNELS = {
    "bilinear": (lambda m, t: 1 - t,),
    "cubic": (
        lambda m, t: (1.5 * t - 2.5) * t * t + 1,
        lambda m, t: ((2.5 - 0.5 * t) * t - 4) * t + 2,
    ),
    "cubic_spline": (
        lambda m, t: ((3 * t - 6) * t * t + 4) / 6,
        lambda m, t: (2 - t) * (2 - t) * (2 - t) / 6,
    ),
    "lanczos": (_lanczos,) * 3,
}
POINT_METHODS = ("nearest", *KERNELS)
AREA_METHODS = ("average", "mode")
METHODS = POINT_METHODS + AREA_METHODS


def validate_method(method: str) -> None:
    """Raise ``ValueError`` unless ``method`` exactly matches one of :data:`METHODS`."""
    if method not in METHODS:
        raise ValueError(
            f"unknown resampling method {method!r}; choose from {', '.join(METHODS)}"
        )


def radius(method: str) -> int:
    """Return the kernel radius: the number of cells read on each side of a sample position."""
    return len(KERNELS.get(method, ()))


def tap_weights(m, method: str, fraction: Any) -> list[Any]:
    """Return the ordered weights of the ``2 * radius`` cells around a position along one axis.

    ``fraction`` is the offset from the nearest cell centre at or before the position.
    """
    segments = list(enumerate(KERNELS[method]))
    left_weights = [
        weight_fn(m, fraction + offset) for offset, weight_fn in reversed(segments)
    ]
    return left_weights + [
        weight_fn(m, offset + 1 - fraction) for offset, weight_fn in segments
    ]
