"""Statistics, connected region and classification queries on the decoded rasters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rasterloom.operators import mosaic, regions, spectral, statistics
from rasterloom.queries.products import MOSAIC_METRES
from rasterloom.queries.warps import ALBERS
from rasterloom.runtime import new_scratch_dir
from rasterloom.sinks.tables import write_table
from rasterloom.sources.tables import (
    read_cells_and_rasters,
    read_selected_rasters,
    read_table,
)

logger = logging.getLogger(__name__)

STRETCH_PERCENTS = (2, 25, 50, 75, 98)
SPECTRAL_CLASSES = 8

_LAND_COVER_FILTER = "regional AND layer = 'landcover'"


def band_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics and the fraction of valid pixels for each band."""
    return statistics.summarise_bands(*read_cells_and_rasters(spark, tables))


def undeclared_nodata(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest an override for each raster that appears to use an undeclared nodata value."""
    return statistics.suggest_nodata(
        *read_selected_rasters(spark, tables, "nodata IS NULL")
    )


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate value percentiles per layer, for choosing colour stretches and a safe nodata value."""
    return statistics.estimate_percentiles(
        *read_cells_and_rasters(spark, tables), STRETCH_PERCENTS
    )


def approx_distinct_values(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate value cardinality per raster type, to distinguish categorical and continuous data."""
    return statistics.estimate_distinct_values(*read_cells_and_rasters(spark, tables))


def approx_covered_area(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the area covered by valid data in each layer, in hectares."""
    cells, rasters = read_cells_and_rasters(spark, tables, "regional", band=1)
    return mosaic.estimate_covered_area(cells, rasters, ALBERS, MOSAIC_METRES)


def class_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the area of each land cover class in each raster."""
    return statistics.measure_classes(
        *read_selected_rasters(spark, tables, _LAND_COVER_FILTER), ALBERS
    )


def land_cover_change(spark: SparkSession, tables: str) -> DataFrame:
    """Tabulate land cover transitions where rasters from different dates overlap."""
    observations = _get_first_band_observations(
        spark, tables, f"{_LAND_COVER_FILTER} AND acquired_at IS NOT NULL"
    )
    return mosaic.tabulate_change(observations, MOSAIC_METRES)


def class_patches(spark: SparkSession, tables: str) -> DataFrame:
    """Find contiguous single-class patches in the land cover mosaic."""
    observations = _get_first_band_observations(spark, tables, _LAND_COVER_FILTER)
    return regions.find_patches(mosaic.build_latest_mosaic(observations))


def valid_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected regions of valid pixels in each raster."""
    return regions.find_valid_regions(*read_cells_and_rasters(spark, tables))


def cluster_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Write the spectral cluster of every image pixel and return a summary of the clusters."""
    output_dir = new_scratch_dir(spark, "clusters")
    imagery = read_selected_rasters(spark, tables, "layer = 'imagery'")
    spectra = write_table(
        spectral.extract_pixel_spectra(*imagery), f"{output_dir}/spectra"
    )
    centres = spectral.fit_cluster_centres(spectra, SPECTRAL_CLASSES)
    assignments = spectral.assign_clusters(spectra, centres).select(
        "raster_id", "px", "py", "cluster_id"
    )
    return spectral.describe_clusters(
        write_table(assignments, f"{output_dir}/cells"), centres
    )


def classify_land_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the land cover of every image pixel, training on 80% of the labelled points."""
    cells, images = read_selected_rasters(
        spark, tables, "regional AND layer = 'imagery'"
    )
    points = read_table(spark, tables, "ground_points")
    result = spectral.classify_pixels(
        cells, images, points, held_out="point_id % 5 = 0"
    )
    score = write_table(result.score, new_scratch_dir(spark, "accuracy")).first()
    logger.info("accuracy on %d held-out pairs: %s", score.n_held_out, score.accuracy)
    return result.pixels


def _get_first_band_observations(
    spark: SparkSession, tables: str, condition: str
) -> DataFrame:
    return mosaic.observe(
        *read_selected_rasters(spark, tables, condition, band=1), ALBERS, MOSAIC_METRES
    )
