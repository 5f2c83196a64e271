"""GeoTIFF archive maintenance: validation before a long run, and recompression."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.paths import extract_date_token
from rasterloom.functions.sql import assign
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.operators.staging import rewrite_files
from rasterloom.plans.grids import SOURCE_GRID_SQL, with_file_grid
from rasterloom.sinks.files import WriteResult
from rasterloom.sinks.geotiff import output_profile_sql, source_layout_sql
from rasterloom.sources.geotiff import georeference_status_sql
from rasterloom.storage import DEFAULT_STORAGE, Storage


def validate(catalog: DataFrame, registry: Registry = STANDARD) -> DataFrame:
    """Add each file's ``status`` and the flags that determine whether a job can use it.

    ``has_date`` depends only on the file name. ``has_sentinel``, ``fits_mercator`` and
    ``all_nodata`` are null unless the status is ``ok``.
    """
    return assign(
        with_file_grid(catalog, "'EPSG:3857'", registry=registry),
        status=georeference_status_sql(),
        has_date=f"{extract_date_token('path')} IS NOT NULL",
        has_sentinel="if(placed, nodata IS NOT NULL, NULL)",
        fits_mercator="if(placed, target IS NOT NULL, NULL)",
        all_nodata="if(placed, n_valid = 0, NULL)",
    )


def recompress(
    catalog: DataFrame, destination: str, storage: Storage = DEFAULT_STORAGE
) -> WriteResult:
    """Rewrite each readable file with DEFLATE, preserving its relative path, pixels and tags.

    The result includes each file's ``bytes_before`` and its new ``length``. A header-only catalog
    is sufficient: files found to be corrupt during the rewrite are rejected.
    """
    profile = output_profile_sql(
        "grid", layout=source_layout_sql("grid"), origin="origin", geokeys="geokeys"
    )
    outputs = assign(catalog.where("readable"), grid=SOURCE_GRID_SQL).selectExpr(
        "source",
        "path AS output",
        f"{profile} AS profile",
        "struct(source.length AS bytes_before) AS label",
    )
    return rewrite_files(outputs, destination, storage)
