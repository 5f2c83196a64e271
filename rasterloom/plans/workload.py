"""Estimate the size of a reprojection job before running it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.paths import file_name, parent_folder
from rasterloom.functions.sql import aggregate, assign, double, quote
from rasterloom.geodesy.systems import STANDARD, Registry
from rasterloom.plans.grids import Box, with_file_grid


def count_by_folder(files: DataFrame) -> DataFrame:
    """Aggregate file counts, empty file counts and sizes by folder and file extension."""
    extension = rf"regexp_extract({file_name('path')}, r'\.([^.]*)\z')"
    return aggregate(
        assign(files, folder=parent_folder("path"), extension=extension),
        ["folder", "extension"],
        n_files="count(*)",
        n_empty="count_if(length = 0)",
        n_bytes="sum(length)",
        largest_bytes="max(length)",
    )


def estimate_window_sizes(catalog: DataFrame, dst_crs: str, window: Box) -> DataFrame:
    """Estimate the source and output pixel size of ``window`` for each file in a geographic CRS.

    ``growth`` is the ratio of output pixels to source pixels. It is high for small tiles, because
    the dated job warps each one onto a grid covering the whole window.
    """
    west, south, east, north = window
    plans = with_file_grid(
        catalog.where("placed AND in_degrees"), quote(dst_crs), window
    )
    return plans.selectExpr(
        "path",
        "(bounds.x_max - bounds.x_min) / width AS cell_width",
        "(bounds.y_max - bounds.y_min) / height AS cell_height",
        f"{double(east - west)} / cell_width AS window_columns",
        f"{double(north - south)} / cell_height AS window_rows",
        "target.width AS output_width",
        "target.height AS output_height",
        "target.a AS res",
        "1D * target.width * target.height / width / height AS growth",
    )


def estimate_folder_sizes(
    catalog: DataFrame, dst_crs: str, registry: Registry = STANDARD
) -> DataFrame:
    """Summarise each folder's input and estimate its output pixels and uncompressed bytes."""
    plans = assign(
        with_file_grid(catalog, quote(registry.require(dst_crs)), registry=registry),
        folder=parent_folder("path"),
        n_values="bigint(target.width) * target.height * band_count",
        value_bytes="int(regexp_extract(dtype, '([0-9]+)')) div 8",
    )
    return aggregate(
        plans,
        ["folder"],
        n_files="count(*)",
        n_bytes="sum(source.length)",
        newest="max(modification_time)",
        n_warpable="count(target)",
        source_pixels="sum(if(target IS NULL, 0, bigint(width) * height * band_count))",
        target_pixels="coalesce(sum(n_values), 0)",
        target_bytes="coalesce(sum(n_values * value_bytes), 0)",
        n_crs="int(count(DISTINCT if(target IS NULL, NULL, crs)))",
    )
