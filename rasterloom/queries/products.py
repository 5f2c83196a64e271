"""Mosaics, tiles, overviews and other products derived from the decoded rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import aggregate
from rasterloom.operators import clip, focal, mosaic, sampling, tiling
from rasterloom.operators.statistics import CHECKSUM_AGGREGATES
from rasterloom.operators.warp import warp_cells
from rasterloom.plans.grids import plan_warp, describe_warped_rasters
from rasterloom.queries.warps import ALBERS, WEB_MERCATOR
from rasterloom.runtime import checkpoint, new_scratch_dir, unmerged_partitions
from rasterloom.sinks.cells import export_rasters, export_tiles
from rasterloom.sinks.tables import write_table
from rasterloom.sources.geotiff import inspect_files
from rasterloom.sources.tables import (
    read_cells_and_rasters,
    read_selected_rasters,
    read_table,
)

MOSAIC_METRES = 30.0
WEB_ZOOMS = (10, 11, 12)
NORTH_UP_GRID_COLUMNS = ("width", "height", "a AS res", "c AS x_min", "f AS y_max")


def mosaic_albers(spark: SparkSession, tables: str) -> DataFrame:
    """Write seamless 30-metre equal-area mosaics of the latest values, partitioned by layer."""
    observations = mosaic.observe(
        *read_cells_and_rasters(spark, tables, "regional"), ALBERS, MOSAIC_METRES
    )
    return write_table(
        mosaic.build_latest_mosaic(observations),
        new_scratch_dir(spark, "mosaic"),
        ["layer"],
    )


def web_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Write each layer's web map tiles at three zoom levels and return per-tile checksums."""
    pixels = mosaic.render_web_tiles(
        *read_cells_and_rasters(spark, tables, "regional"), WEB_ZOOMS
    )
    tile_key = ["layer", "zoom", "tile_x", "tile_y"]
    with unmerged_partitions(spark):
        written_df = write_table(
            pixels.sortWithinPartitions(tile_key),
            new_scratch_dir(spark, "web-tiles"),
            tile_key[:2],
        )
    return aggregate(written_df, tile_key, **CHECKSUM_AGGREGATES)


def retile_cells(spark: SparkSession, tables: str, tile_size: int = 32) -> DataFrame:
    """Write the valid cells by tile and return every tile with its origin and checksums."""
    cells, rasters = read_cells_and_rasters(spark, tables)
    written_df = write_table(
        tiling.assign_cells_to_tiles(cells, rasters, tile_size),
        new_scratch_dir(spark, "tiles"),
    )
    checksums_df = aggregate(written_df, tiling.TILE_KEY, **CHECKSUM_AGGREGATES).hint(
        "merge"
    )
    tiles = tiling.build_tile_index(rasters, tile_size).join(
        checksums_df, tiling.TILE_KEY, "left"
    )
    return tiles.fillna(0, list(CHECKSUM_AGGREGATES))


def write_geotiffs(spark: SparkSession, tables: str) -> DataFrame:
    """Export each georeferenced raster as a GeoTIFF, then read back its header and checksums."""
    write_result = export_rasters(
        *read_cells_and_rasters(spark, tables, "placed"),
        new_scratch_dir(spark, "rasters"),
    )
    columns = "crs width height band_count dtype nodata a b c d e f".split()
    return inspect_files(write_result.files).selectExpr(
        "raster_id", "path AS name", *columns, *CHECKSUM_AGGREGATES
    )


def warp_to_seamless_tiles(
    spark: SparkSession, tables: str, tile_size: int = 64
) -> DataFrame:
    """Warp each regional raster to Web Mercator as a whole, then export it as GeoTIFF tiles."""
    cells, rasters = read_cells_and_rasters(spark, tables, "regional")
    plans = checkpoint(plan_warp(rasters, WEB_MERCATOR))
    warped = warp_cells(cells, plans, WEB_MERCATOR), describe_warped_rasters(plans)
    write_result = export_tiles(*warped, new_scratch_dir(spark, "tiles"), tile_size)
    return inspect_files(write_result.files).selectExpr(
        *tiling.TILE_KEY, *NORTH_UP_GRID_COLUMNS, *CHECKSUM_AGGREGATES
    )


def overview_pyramid(spark: SparkSession, tables: str) -> DataFrame:
    """Write raster overviews partitioned by level, using mode for land cover and mean otherwise."""
    overviews = tiling.build_overviews(
        *read_cells_and_rasters(spark, tables), "layer = 'landcover'"
    )
    return write_table(overviews, new_scratch_dir(spark, "overviews"), ["level"])


def terrain_slope(spark: SparkSession, tables: str) -> DataFrame:
    """Compute terrain slope from elevation rasters warped to a grid in metres."""
    cells, rasters = read_selected_rasters(
        spark, tables, "regional AND layer = 'elevation'", band=1
    )
    plans = checkpoint(plan_warp(rasters, ALBERS))
    return focal.derive_slope(
        warp_cells(cells, plans, ALBERS), describe_warped_rasters(plans)
    )


def fill_nodata_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the nodata pixels in continuous layers that are filled by five dilation steps."""
    return focal.fill_gaps(
        *read_cells_and_rasters(spark, tables, "layer != 'landcover'"), distance=5
    )


def align_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Resample elevation, land cover and canopy onto the grid of each imagery raster."""
    cells, rasters = read_cells_and_rasters(spark, tables, "regional")
    return sampling.align_onto(
        cells, rasters, "imagery", ["elevation", "landcover", "canopy"]
    )


def sample_points(spark: SparkSession, tables: str) -> DataFrame:
    """Sample the regional rasters at each ground point, by nearest and bilinear interpolation."""
    points = read_table(spark, tables, "ground_points")
    return sampling.sample_at_points(
        points, *read_cells_and_rasters(spark, tables, "regional")
    )


def clip_to_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells inside each area of interest."""
    return _clip_regional_cells(spark, tables).drop("layer")


def zonal_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics for each layer within each area of interest."""
    return clip.summarise_zones(_clip_regional_cells(spark, tables))


def _clip_regional_cells(spark: SparkSession, tables: str) -> DataFrame:
    areas = read_table(spark, tables, "clip_areas")
    return clip.clip_cells(*read_cells_and_rasters(spark, tables, "regional"), areas)
