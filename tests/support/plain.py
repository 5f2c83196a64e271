"""Single-process reference implementations of the library's distributed algorithms."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.support.raster import grid


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mode_with_count(values):
    """Return the most frequent value and its count, breaking ties by the lowest value."""
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))


def connected_sets(nodes, get_neighbours):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component.extend(neighbours)
        yield component


def four_neighbours(pixel):
    x, y = pixel
    return [(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]


def overlap_dimensions(box_a, box_b):
    return min(box_a[2], box_b[2]) - max(box_a[0], box_b[0]), min(
        box_a[3], box_b[3]
    ) - max(box_a[1], box_b[1])


def group_observations(rasters, epsg, step_x, step_y, x0=0.0, y0=0.0):
    """Group (raster, value) pairs by layer, band and common-grid pixel, preserving input order."""
    observations = defaultdict(list)
    for raster in rasters:
        left, bottom, right, top = raster.footprint(epsg)
        first_x, last_x = (math.floor((x - x0) / step_x) for x in (left, right))
        first_y, last_y = sorted(math.floor((y - y0) / step_y) for y in (bottom, top))
        affine = (
            step_x,
            0,
            x0 + step_x * (first_x - 1),
            0,
            step_y,
            y0 + step_y * (first_y - 1),
        )
        window = grid(epsg, affine, last_x - first_x + 3, last_y - first_y + 3)
        for band, px, py, value in raster.warp(window).cells():
            observations[
                raster["layer"], band, first_x - 1 + px, first_y - 1 + py
            ].append((raster, value))
    return observations


def fit_affine(points, eval_points=None):
    """Return the least-squares affine for (u, v, x, y) rows and residuals at ``eval_points``."""
    points = np.reshape(points, (-1, 4))
    if (
        len(points) < 3
        or np.linalg.matrix_rank(points[:, :2] - points[0, :2], tol=1e-9) < 2
    ):
        return None, None
    eval_points = points if eval_points is None else np.array(eval_points)
    coeffs, *_ = np.linalg.lstsq(
        np.c_[points[:, :2], np.ones(len(points))], points[:, 2:]
    )
    errors = (
        np.c_[eval_points[:, :2], np.ones(len(eval_points))] @ coeffs
        - eval_points[:, 2:]
    )
    return tuple(coeffs.T.ravel()), np.hypot(*errors.T)


def drop_outliers(points):
    """Drop outliers from points keyed by id and return (id, drop order, final residual) rows."""
    inliers = dict(sorted(points.items()))
    drop_order = {}
    if fit_affine(list(inliers.values()))[0] is None:
        return []
    while (
        len(inliers) > 4
        and (residuals := fit_affine(list(inliers.values()))[1]).max() > 30
    ):
        worst_id = list(inliers)[residuals.round(6).argmax()]
        drop_order[worst_id] = len(drop_order) + 1
        del inliers[worst_id]
    _, residuals = fit_affine(list(inliers.values()), list(points.values()))
    return [
        (key, drop_order.get(key), residual) for key, residual in zip(points, residuals)
    ]


def warp_file(raster, epsg, method="nearest", world=False):
    """Return the expected job status for a parsed file and its output raster, if any."""
    if not raster or not raster.placed:
        return "unplaced" if raster else "unreadable", None
    if world and not raster.in_degrees:
        return "not_degrees", None
    warped = raster.reproject(epsg, method, world)
    return ("written", warped.as_file()) if warped else ("no_grid", None)
