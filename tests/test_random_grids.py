"""Test rasters of random scale, shear and location against a brute-force reference warp."""

import numpy as np
import pandas as pd
import pytest

from rasterloom.operators.warp import reproject_cells
from rasterloom.plans.grids import normalise_headers
from rasterloom.sources.tables import SCHEMAS
from tests.support import earth
from tests.support.compare import assert_rows
from tests.support.raster import Raster


def random_raster(rng):
    """Generate a raster with 1 cm to 10 km pixels, located between latitudes 60S and 78N."""
    lon = rng.uniform(-170, -30)
    lat = rng.uniform(-60, 78)
    utm_code = (32700 if lat < 0 else 32600) + int((lon + 186) // 6)
    code = int(rng.choice([4326, 3857, 5070, utm_code]))
    pixel_size = 10 ** rng.uniform(-2, 4) / (111_000 if code == 4326 else 1)
    rotation = rng.uniform(0, 2 * np.pi)
    skew = rng.uniform(-0.6, 0.6)
    a = pixel_size * np.cos(rotation)
    d = pixel_size * np.sin(rotation)
    b, e = (
        pixel_size
        * rng.uniform(0.4, 2)
        * np.array([np.sin(rotation + skew), -np.cos(rotation + skew)])
    )
    c, f = earth.transform(4326, code, lon, lat)
    values = rng.integers(0, 9, (1, *rng.integers(1, 140, 2)))
    return Raster(
        f"EPSG:{code}", tuple(map(float, (a, b, c, d, e, f))), values, "uint8", 0.0
    )


@pytest.mark.parametrize(
    ("code", "method", "count"),
    [(5070, "nearest", 40), (3857, "mode", 12), (4326, "cubic", 12)],
)
def test_no_missing_or_duplicate_pixels(spark, code, method, count):
    rng = np.random.default_rng(code + count)
    rasters = [random_raster(rng) for _ in range(count)]
    headers = [
        (
            k,
            "layer",
            None,
            r.crs,
            r.width,
            r.height,
            *r.affine,
            r.dtype,
            r.bands,
            r.nodata,
        )
        for k, r in enumerate(rasters)
    ]
    cells_pdf = pd.DataFrame(
        [(k, *cell) for k, raster in enumerate(rasters) for cell in raster.cells()]
    )
    warped_df = reproject_cells(
        spark.createDataFrame(cells_pdf, SCHEMAS["raster_cells"]),
        normalise_headers(spark.createDataFrame(headers, SCHEMAS["raster_headers"])),
        f"EPSG:{code}",
        method,
    )
    reference = enumerate(raster.reproject(code, method) for raster in rasters)
    assert_rows(
        warped_df,
        [(k, *cell) for k, out in reference if out for cell in out.cells()],
        key=4,
    )
