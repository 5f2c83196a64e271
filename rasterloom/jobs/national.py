"""Reproject in Spark SQL between systems defined in a lookup table, such as national grids.

The table follows the OGC ``spatial_ref_sys`` schema: an ``srid`` code and its PROJ definition in
``proj4text``. Files are joined to it by CRS. Their footprints and pixel control grids are
transformed by SQL expressions that read the projection and datum parameters from each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import assign, quote, struct
from rasterloom.geodesy.systems import Registry
from rasterloom.jobs.outcome import Outcome, filter_writable, null_unless_written
from rasterloom.operators.file_warp import warp_status_sql
from rasterloom.operators.routed_warp import warp_files_along_route
from rasterloom.operators.routes import with_route
from rasterloom.operators.skew import lookup_join
from rasterloom.plans.grids import with_target_grid, with_placement
from rasterloom.runtime import checkpoint
from rasterloom.sinks.geotiff import output_profile_sql, geokeys_sql
from rasterloom.sources.geotiff import inspect_files
from rasterloom.storage import DEFAULT_STORAGE, Storage, to_absolute_uri

_CUSTOM_ONLY_REGISTRY = Registry({}, accepts_custom=True)


def registry_table(spark: SparkSession, registry: Registry) -> DataFrame:
    """Return a registry's definitions as a DataFrame of ``srid`` and ``proj4text``."""
    return spark.createDataFrame(
        list(registry.definitions.items()), "srid int, proj4text string"
    )


def reproject_by_table(
    files: DataFrame,
    crs_table: DataFrame,
    srid: int,
    destination: str,
    method: str = "nearest",
    storage: Storage = DEFAULT_STORAGE,
) -> Outcome:
    """Warp each stored file onto its default grid in the CRS ``srid``, keeping its relative path.

    A file whose code is not in ``crs_table``, or whose projection method is not supported, is
    reported as ``unplaced``. Outputs keep their source's bands, dtype, nodata value and tags.
    """
    target_row = crs_table.where(crs_table.srid == srid).first()
    if not (
        target_system := _CUSTOM_ONLY_REGISTRY.find(target_row and target_row.proj4text)
    ):
        raise ValueError(f"the table has no supported definition for EPSG:{srid}")
    dst_crs = f"EPSG:{srid}"
    target_proj = quote(target_row.proj4text)

    crs_lookup = crs_table.selectExpr(
        "concat('EPSG:', srid) AS crs", "srid AS source_srid", "proj4text"
    )
    catalog = lookup_join(
        checkpoint(inspect_files(files, storage)), crs_lookup, ["crs"], "path", "left"
    )
    source_proj = "coalesce(proj4text, crs)"
    with_routes, forward_route = with_route(
        catalog, "outward", source_proj, target_proj, _CUSTOM_ONLY_REGISTRY
    )
    with_routes, inverse_route = with_route(
        with_routes, "back", target_proj, source_proj, _CUSTOM_ONLY_REGISTRY
    )
    with_crs_flags = assign(
        with_routes,
        crs_known=forward_route.known,
        in_degrees=f"contains({source_proj}, '=longlat')",
    )
    with_grids = with_target_grid(
        with_placement(with_crs_flags), forward_route, quote(dst_crs)
    )
    plans = checkpoint(assign(with_grids, status=warp_status_sql(), raster_id="path"))

    source_system_sql = struct(srid="bigint(source_srid)", proj4text="proj4text")
    sources = assign(
        filter_writable(plans),
        systems=f"array({source_system_sql}, {struct(srid=srid, proj4text=target_proj)})",
    )
    profile = output_profile_sql("target", geokeys=geokeys_sql(dst_crs, target_system))
    write_result = warp_files_along_route(
        sources, inverse_route, method, profile, destination, storage
    )
    uri = f"concat({quote(to_absolute_uri(destination))}, '/', path)"
    return Outcome(
        plans.selectExpr("path", "status", *null_unless_written(uri=uri)),
        write_result.count,
    )
