"""Test point, header and control point queries against loop-based reference implementations."""

from collections import defaultdict
from dataclasses import replace

import numpy as np

from rasterloom.queries import warps
from tests.support import earth
from tests.support.compare import assert_rows
from tests.support.plain import fit_affine


def nan_to_none(values):
    return [None if np.isnan(value) else float(value) for value in values]


def usable_control_points(tables):
    gcps_by_raster = defaultdict(dict)
    for gcp in tables.rows("control_points"):
        row = np.array(
            [gcp["u"], gcp["v"], *earth.transform(4326, 5070, gcp["lon"], gcp["lat"])],
            float,
        )
        gcps_by_raster[gcp["raster_id"]] |= (
            {gcp["gcp_id"]: row} if np.isfinite(row).all() else {}
        )
    return gcps_by_raster


def albers_footprints(tables):
    footprints = {
        r["raster_id"]: (r["layer"], r.footprint(5070)) for r in tables.regional()
    }
    return {key: value for key, value in sorted(footprints.items()) if value[1]}


def test_rectify_unplaced_rasters(spark, tables):
    gcps_by_raster = usable_control_points(tables)
    expected = []
    for raster in (raster for raster in tables.rasters if not raster.placed):
        affine, _ = fit_affine(list(gcps_by_raster[raster["raster_id"]].values()))
        if affine and (
            warped := replace(raster, crs="EPSG:5070", affine=affine).reproject(5070)
        ):
            for band, px, py, value in warped.cells():
                expected.append(
                    (
                        raster["raster_id"],
                        band,
                        px,
                        py,
                        *warped.ground(px + 0.5, py + 0.5),
                        value,
                    )
                )
    schema = (
        "raster_id bigint, band int, px int, py int, x double, y double, value double"
    )
    assert_rows(
        warps.rectify_unplaced_rasters(spark, tables.folder), expected, schema, key=4
    )
