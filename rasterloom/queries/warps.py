"""Reprojection of the decoded rasters in ``raster_headers`` and ``raster_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.coordinates import to_ground
from rasterloom.functions.sql import assign
from rasterloom.operators import conservative, georeference, quality
from rasterloom.operators.warp import reproject_cells, warp_approximately, warp_cells
from rasterloom.plans.grids import WORLD_WINDOW, plan_local_utm, plan_warp
from rasterloom.sources.tables import (
    read_cells_and_rasters,
    read_selected_rasters,
    read_table,
)

ALBERS = "EPSG:5070"
WEB_MERCATOR = "EPSG:3857"


def warp_world_mercator(spark: SparkSession, tables: str) -> DataFrame:
    """Warp global rasters to the Web Mercator extent, which excludes the polar regions."""
    return reproject_cells(
        *read_selected_rasters(spark, tables, "is_global"),
        WEB_MERCATOR,
        window=WORLD_WINDOW,
    )


def warp_albers(spark: SparkSession, tables: str, method: str = "nearest") -> DataFrame:
    """Warp each regional raster to its own Albers equal-area grid."""
    return reproject_cells(
        *read_cells_and_rasters(spark, tables, "regional"), ALBERS, method
    )


def resample_bilinear(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using bilinear interpolation over 2x2 cells."""
    return warp_albers(spark, tables, "bilinear")


def resample_cubic(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using cubic convolution over 4x4 cells, which keeps edges sharp."""
    return warp_albers(spark, tables, "cubic")


def resample_cubic_spline(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using a cubic B-spline over 4x4 cells, which smooths the output."""
    return warp_albers(spark, tables, "cubic_spline")


def resample_lanczos(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using a windowed sinc over 6x6 cells, which preserves the most detail."""
    return warp_albers(spark, tables, "lanczos")


def resample_average(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using the mean of the source cells that each output pixel covers."""
    return warp_albers(spark, tables, "average")


def resample_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using the mode of the covered cells, so no new classes are introduced."""
    return warp_albers(spark, tables, "mode")


def regrid_conservative(spark: SparkSession, tables: str) -> DataFrame:
    """Regrid count and continuous layers to a 100 m equal-area grid, conserving sums and means."""
    cells, rasters = read_cells_and_rasters(
        spark, tables, "regional AND layer != 'landcover'"
    )
    return conservative.regrid_by_area(
        cells, rasters, ALBERS, 100.0, "layer = 'population'"
    )


def warp_approximate(spark: SparkSession, tables: str) -> DataFrame:
    """Warp to Albers using approximate source coordinates, with a tolerance of 1/8 pixel."""
    return warp_approximately(
        *read_cells_and_rasters(spark, tables, "regional"), ALBERS
    )


def warp_local_utm(spark: SparkSession, tables: str) -> DataFrame:
    """Warp each regional raster to its local UTM zone."""
    cells, rasters = read_cells_and_rasters(spark, tables, "regional")
    plans = assign(plan_local_utm(rasters), dst_crs="target.crs")
    return warp_cells(cells, plans, keep=("raster_id", "dst_crs"))


def rectify_unplaced_rasters(spark: SparkSession, tables: str) -> DataFrame:
    """Rectify rasters that lack a usable georeference to Albers, using ground control points."""
    cells, rasters = read_selected_rasters(spark, tables, "NOT placed")
    control_points = georeference.project_control_points(
        read_table(spark, tables, "control_points"), ALBERS
    )
    plans = plan_warp(
        georeference.georeference_rasters(rasters, control_points, ALBERS), ALBERS
    )
    x, y = to_ground("px + 0.5D", "py + 0.5D", "target")
    return warp_cells(cells, plans, ALBERS, keep=("raster_id", "target")).selectExpr(
        "raster_id", "band", "px", "py", f"{x} AS x", f"{y} AS y", "value"
    )


def roundtrip_error(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the error from warping each regional raster to Web Mercator and back."""
    return quality.measure_roundtrip(
        *read_cells_and_rasters(spark, tables, "regional"), WEB_MERCATOR
    )


def resampling_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the seven resampling methods on each layer."""
    return quality.compare_methods(
        *read_cells_and_rasters(spark, tables, "regional"), ALBERS
    )
