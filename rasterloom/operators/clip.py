"""Clip rasters in any CRS to polygon areas defined in longitude and latitude."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions.coordinates import WGS84_EPSG, to_ground
from rasterloom.functions.sql import aggregate, assign, compute, all_finite, struct
from rasterloom.operators.blocks import (
    BLOCK_KEY,
    attach_pixels,
    explode_block_pixels,
    build_block_windows,
    explode_bands,
    pixel_index_sql,
    pixel_value_sql,
)
from rasterloom.operators.reach import with_lonlat_bbox
from rasterloom.operators.spatial import (
    SpatialJoinSide,
    overlap_bounds_sql,
    overlap_join,
)
from rasterloom.operators.transform import transform_columns

# Complex polygons are split into latitude stripes with about this many edges each. Stripes are kept
# several blocks tall, because a block is processed once for every stripe that it intersects.
_EDGES_PER_STRIPE = 64
_MIN_STRIPE_HEIGHT = 0.05


def clip_cells(cells: DataFrame, rasters: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per area and valid cell whose centre is inside it by the even-odd rule.

    ``areas`` has ``area_id`` and ``ring``, an array of ``lon`` and ``lat``. A ring needs at least
    three vertices, all finite. Its edges are straight in lon/lat, and it is closed implicitly.
    """
    area_windows = overlap_join(
        SpatialJoinSide(
            _split_into_stripes(_build_area_edges(areas)), "area_box", "area_id"
        ),
        SpatialJoinSide(
            with_lonlat_bbox(build_block_windows(rasters)), "box", ", ".join(BLOCK_KEY)
        ),
    )
    blocks = attach_pixels(_bucket_edges_by_slab(area_windows), "area_id", cells)

    x, y = to_ground("px + 0.5D", "py + 0.5D")
    centres = assign(explode_block_pixels(blocks), lon=x, lat=y)
    in_bbox = transform_columns(centres, ("lon", "lat"), "epsg", WGS84_EPSG).where(
        "lon BETWEEN area_box.x_min AND area_box.x_max AND lat >= south AND lat < north"
    )
    slab_index = (
        "least(int((lat - south) / (north - south) * size(slabs)), size(slabs) - 1)"
    )
    candidates = compute(
        explode_bands(in_bbox),
        value=pixel_value_sql(pixel_index_sql("band")),
        edges=f"slabs[{slab_index}]",
    )
    ray_crosses_edge = (
        "lat >= s.low AND lat < s.high AND lon < s.lon + (lat - s.low) * s.slope"
    )
    is_inside = f"size(filter(edges, s -> {ray_crosses_edge})) % 2 = 1"
    return candidates.where(f"value IS NOT NULL AND {is_inside}").select(
        "area_id", "layer", "raster_id", "band", "px", "py", "value"
    )


def summarise_zones(clipped: DataFrame) -> DataFrame:
    """Compute zonal statistics of :func:`clip_cells` output by area, layer and band.

    Where rasters overlap, the cells of each are counted.
    """
    zone_keys = ["area_id", "layer", "band"]
    raster_stats = aggregate(
        clipped,
        [*zone_keys, "raster_id"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
        total="sum(value)",
    )
    return aggregate(
        raster_stats,
        zone_keys,
        n_rasters="count(*)",
        n_cells="sum(n)",
        value_min="min(low)",
        value_max="max(high)",
        value_mean="sum(total) / sum(n)",
    )


def _build_area_edges(areas: DataFrame) -> DataFrame:
    """Return the bounding box and edges of each valid area.

    An edge starts at longitude ``lon`` and latitude ``low``, and ends at latitude ``high``.
    """
    valid_areas = areas.where(
        f"size(ring) >= 3 AND forall(ring, p -> {all_finite('p.lon', 'p.lat')})"
    )
    edge = struct(
        low="least(p.lat, q.lat)",
        high="greatest(p.lat, q.lat)",
        lon="if(p.lat < q.lat, p.lon, q.lon)",
        slope="try_divide(q.lon - p.lon, q.lat - p.lat)",
    )
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    bbox = struct(
        x_min="array_min(ring.lon)",
        y_min="array_min(ring.lat)",
        x_max="array_max(ring.lon)",
        y_max="array_max(ring.lat)",
    )
    return valid_areas.selectExpr(
        "area_id",
        f"{bbox} AS area_box",
        f"zip_with(ring, {next_vertices}, (p, q) -> {edge}) AS edges",
    )


def _split_into_stripes(area_edges: DataFrame) -> DataFrame:
    """Split each area into latitude stripes, so a block receives only edges near its latitude."""
    lat_extent = "(area_box.y_max - area_box.y_min)"
    max_stripes = f"least(size(edges) / {_EDGES_PER_STRIPE}, {lat_extent} / {_MIN_STRIPE_HEIGHT}D)"
    num_stripes = f"greatest(floor({max_stripes}), 1)"
    stripes = assign(area_edges, n_belts=num_stripes).selectExpr(
        "*", "explode(sequence(1, n_belts)) AS belt"
    )
    south, north = (
        f"area_box.y_min + {lat_extent} * ({k} / n_belts)"
        for k in ("(belt - 1)", "belt")
    )
    stripe_bbox = struct(
        x_min="area_box.x_min",
        y_min=south,
        x_max="area_box.x_max",
        y_max=f"if(belt = n_belts, area_box.y_max, {north})",
    )
    stripe_edges = (
        "filter(edges, s -> s.high >= area_box.y_min AND s.low <= area_box.y_max)"
    )
    return compute(stripes, area_box=stripe_bbox).selectExpr(
        "area_id", "area_box", f"{stripe_edges} AS edges"
    )


def _bucket_edges_by_slab(area_windows: DataFrame) -> DataFrame:
    """Split the latitude overlap of each area and block into slabs, and bucket the edges by slab.

    Each cell is then tested against only the few edges in its slab, regardless of ring size.
    """
    south, north = overlap_bounds_sql("area_box", "box", "y")
    area_windows = compute(
        assign(area_windows, south=south, north=north),
        edges="filter(edges, s -> s.high >= south AND s.low <= north)",
    )
    num_slabs = "greatest(int(2 * sqrt(size(edges))), 1)"
    first_slab, last_slab = (
        f"(s.{bound} - south) / (north - south) * {num_slabs}"
        for bound in ("low", "high")
    )
    slab_edges = f"filter(edges, s -> {first_slab} < k + 1 AND {last_slab} >= k)"
    slabs = f"transform(sequence(0, {num_slabs} - 1), k -> {slab_edges})"
    return assign(area_windows.where("south < north"), slabs=slabs).drop("edges", "box")
