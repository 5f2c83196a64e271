"""Load a folder of Parquet tables without Spark."""

import re
from datetime import date, datetime
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.support import earth, tiffs
from tests.support.raster import Raster


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)
        self.rows = cache(self._rows)
        self.files = cache(self._files)

    def _rows(self, table_name):
        """Return a table's rows, deduplicated on the first column."""
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        return list({next(iter(row.values())): row for row in rows}.values())

    def _files(self, table_name):
        """Return rows with parsed ``raster``, ``folder``, ``name``, ``token`` and ``date``."""
        files = []
        for row in self.rows(table_name):
            folder, _, file_name = row["path"].rpartition("/")
            token = extract_date_token(file_name)
            metadata = {
                "folder": folder,
                "name": file_name,
                "token": token,
                "date": parse_date_token(token),
            }
            files.append(row | metadata | {"raster": tiffs.parse(row["content"])})
        return files

    @cached_property
    def rasters(self):
        cells = pq.read_table(f"{self.folder}/raster_cells.parquet").to_pandas()
        cells_by_raster = dict(list(cells.groupby("raster_id")))
        rasters = []
        for header in self.rows("raster_headers"):
            shape = [max(header[dim], 0) for dim in ("band_count", "height", "width")]
            raster_cells = cells_by_raster.get(header["raster_id"], cells[:0])
            indices = np.array(
                [raster_cells.band - 1, raster_cells.py, raster_cells.px]
            )
            in_bounds = ((indices.T >= 0) & (indices.T < shape)).all(axis=1)
            stored = np.full(shape, np.nan)
            stored[*indices[:, in_bounds]] = raster_cells.value[in_bounds]
            affine = tuple(header[coeff] for coeff in "abcdef")
            rasters.append(
                Raster(
                    header["crs"],
                    affine,
                    stored,
                    header["dtype"],
                    header["nodata"],
                    header,
                )
            )
        return rasters

    def regional(self, layer=None):
        """Return regional rasters, oldest first, optionally filtered by layer."""
        selected = [
            r for r in self.rasters if r.regional and layer in (None, r["layer"])
        ]
        return sorted(
            selected, key=lambda r: (r["acquired_at"] or datetime.min, r["raster_id"])
        )

    @cached_property
    def points_on_rasters(self):
        """Spatial join of ground points to regional rasters, as (point, raster, u, v, cell)."""
        points = [
            p for p in self.rows("ground_points") if earth.get_epsg_code(p["crs"])
        ]
        codes = np.array([earth.get_epsg_code(point["crs"]) for point in points])
        coords = np.array([(point["x"], point["y"]) for point in points], float).T
        lon_lat = np.empty_like(coords)
        for epsg in set(codes):
            lon_lat[:, codes == epsg] = earth.transform(
                epsg, 4326, *coords[:, codes == epsg]
            )
        matches = []
        for raster in self.regional():
            _, south, _, north = raster.footprint(4326)
            candidates = np.flatnonzero(
                (lon_lat[1] > south - 0.01) & (lon_lat[1] < north + 0.01)
            )
            for epsg in set(codes[candidates]):
                indices = candidates[codes[candidates] == epsg]
                for k, u, v in zip(
                    indices, *raster.position(epsg, *coords[:, indices])
                ):
                    if 0 <= u + 1e-9 < raster.width and 0 <= v + 1e-9 < raster.height:
                        matches.append(
                            (points[k], raster, u, v, (int(u + 1e-9), int(v + 1e-9)))
                        )
        return matches


def extract_date_token(file_name):
    match = re.search(r"(?<=3IMERG\.)\d{8}", file_name, re.A) or re.search(
        r"\d{4}\.\d\d\.\d\d", file_name, re.A
    )
    return match and match[0].replace(".", "")


def parse_date_token(token):
    try:
        return token and date(int(token[:4]), int(token[4:6]), int(token[6:]))
    except ValueError:
        return None
