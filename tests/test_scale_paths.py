"""Test code paths for large or skewed data using small inputs, and check query plans."""

import re
from itertools import combinations, product

import numpy as np
import pytest

from rasterloom.operators import clip, footprints, georeference, rain, regions, spectral
from rasterloom.operators.blocks import prefilter_cells, select_valid_cells
from rasterloom.operators.components import connected_components
from rasterloom.operators.side_tables import SideTable
from rasterloom.operators.skew import skew_join, lookup_join
from rasterloom.operators.spatial import (
    SpatialJoinSide,
    overlap_join,
    overlap_self_join,
)
from rasterloom.operators.warp import reproject_cells
from rasterloom.plans.grids import normalise_headers
from rasterloom.queries import warps
from rasterloom.sources.tables import SCHEMAS, read_cells_and_rasters, read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain import (
    connected_sets,
    drop_outliers,
    group_by,
    overlap_dimensions,
)

BOX_TYPE = "struct<x_min: double, y_min: double, x_max: double, y_max: double>"


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def random_boxes(seed, count, sizes):
    rng = np.random.default_rng(seed)
    corners = rng.integers(-60, 60, (count, 2)).astype(float)
    return list(
        map(
            tuple,
            np.hstack([corners, corners + rng.choice(sizes, (count, 2))]).tolist(),
        )
    )


def measure_partition_skew(df):
    partition_sizes = [
        size
        for _, size in collect_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return sum(partition_sizes), max(partition_sizes) / sum(partition_sizes)


def test_hot_key_is_spread_across_partitions(spark, fixed_plans):
    skewed_df = spark.range(100_000).selectExpr("id", "if(id < 90000, 0, id) AS key")
    lookup_df = spark.range(95_000).selectExpr("id AS key", "id AS other")
    row_count, max_fraction = measure_partition_skew(
        lookup_join(skewed_df, lookup_df, ["key"], "id", "left")
    )
    assert row_count == 100_000 and max_fraction < 0.3
    for joined_df in (
        skew_join(skewed_df, lookup_df, ["key"], "id", "other"),
        skew_join(lookup_df, skewed_df, ["key"], "other", "id"),
    ):
        row_count, max_fraction = measure_partition_skew(joined_df)
        assert row_count == 95_000 and max_fraction < 0.3


def test_overlap_join_returns_each_pair_once_for_mixed_box_sizes(spark):
    left = random_boxes(1, 300, [0, 0.5, 4, 16, 300])
    right = random_boxes(2, 300, [0, 1, 8, 64])
    join_sides = (
        SpatialJoinSide(
            spark.createDataFrame(
                list(enumerate(boxes)), f"{name}_id int, {name} {BOX_TYPE}"
            ),
            name,
            f"{name}_id",
        )
        for name, boxes in (("p", left), ("q", right))
    )
    expected = [
        (i, j)
        for i, j in product(range(300), repeat=2)
        if min(overlap_dimensions(left[i], right[j])) >= 0
    ]
    assert_rows(overlap_join(*join_sides).select("p_id", "q_id"), expected, key=2)


def test_overlap_self_join_returns_each_unordered_pair_once(spark):
    boxes = random_boxes(3, 300, [0, 0.5, 4, 16, 300])
    boxes_df = spark.createDataFrame(list(enumerate(boxes)), f"id int, box {BOX_TYPE}")
    expected = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if min(overlap_dimensions(boxes[i], boxes[j])) >= 0
    ]
    pairs_df = overlap_self_join(SpatialJoinSide(boxes_df, "box", "id"))
    assert_rows(pairs_df.selectExpr("first.id AS i", "second.id AS j"), expected, key=2)


def test_mosaic_groups_are_exact_with_many_overlapping_footprints(spark):
    overlapping_boxes = [
        (x / 99, y / 99, 20 + u / 99, 20 + v / 99)
        for x, y, u, v in random_boxes(3, 200, [1, 50])
    ]
    boxes = overlapping_boxes + random_boxes(4, 200, [1, 2, 3, 9])
    footprints_df = spark.createDataFrame(
        [(k, "a", box) for k, box in enumerate(boxes)],
        f"raster_id long, layer string, footprint {BOX_TYPE}",
    )
    groups = connected_sets(
        range(400),
        lambda k: [
            j for j in range(400) if min(overlap_dimensions(boxes[k], boxes[j])) >= -1
        ],
    )
    expected = [
        (member, min(group), len(group)) for group in groups for member in group
    ]
    assert_rows(
        footprints.find_mosaic_groups(footprints_df).select(
            "raster_id", "group_id", "group_size"
        ),
        expected,
    )


def test_connected_components_with_graph_contraction(spark, scattered):
    nodes = np.random.default_rng(5).permutation(300).tolist()
    chain = nodes[:150]
    star = nodes[150:298]
    pair = nodes[298:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), tuple(pair)]
    rows = collect_rows(
        connected_components(spark.createDataFrame(edges, "src long, dst long"), 100)
    )
    labels = dict(rows)
    assert len(rows) == len(labels)
    components = group_by(nodes, lambda node: labels.get(node, node))
    assert components == {min(group): group for group in (chain, star, pair)}


def test_selects_and_reprojects_sparse_cells_on_huge_grid(spark):
    grid_size = 2_000_000_000
    affine = 1e-3, 0.0, 0.0, 0.0, -1e-3, 2e6
    header = 1, "a", None, "EPSG:5070", grid_size, grid_size, *affine, "uint8", 1, None
    rasters_df = normalise_headers(
        spark.createDataFrame([header], SCHEMAS["raster_headers"])
    )
    cells = [(1, 1, k * 10**7, grid_size - 1 - k, float(k)) for k in range(100)]
    cells_df = spark.createDataFrame(cells, SCHEMAS["raster_cells"])
    assert_rows(
        select_valid_cells(cells_df, rasters_df).select(cells_df.columns), cells, key=3
    )
    assert_rows(reproject_cells(cells_df, rasters_df, "EPSG:5070"), cells, key=3)


def test_clips_to_polygon_with_many_vertices(spark):
    affine = 0.025, 0.0, -1.125, 0.0, -0.025, 1.125
    header = 1, "a", None, "EPSG:4326", 90, 90, *affine, "uint8", 1, None
    rasters_df = normalise_headers(
        spark.createDataFrame([header], SCHEMAS["raster_headers"])
    )
    cells = [(1, 1, px, py, 1.0) for px, py in product(range(90), repeat=2)]
    circle = np.exp(2j * np.pi * np.arange(4000) / 4000).tolist()
    areas_df = spark.createDataFrame(
        [(1, "", [(z.real, z.imag) for z in circle])], SCHEMAS["clip_areas"]
    )
    clipped_df = clip.clip_cells(
        spark.createDataFrame(cells, SCHEMAS["raster_cells"]), rasters_df, areas_df
    )
    expected = [
        (px, py) for _, _, px, py, _ in cells if np.hypot(px - 44.5, py - 44.5) < 40
    ]
    assert_rows(clipped_df.select("px", "py"), expected, key=2)


def test_nearest_class_supports_thousands_of_classes(spark):
    band_exprs = "double(id % 2000) AS band_1", "0D AS band_2", "1D AS band_3"
    signatures = SideTable.of(
        spark.range(3000).selectExpr("int(id)", *band_exprs), "signatures"
    )
    spectra_df = spark.range(2000).selectExpr("id", *band_exprs)
    classified_df = spectral.with_nearest_class(spectra_df, signatures)
    assert classified_df.where("predicted_class = id").count() == 2000


def test_regions_do_not_depend_on_block_size(spark, tables):
    cells_df, rasters_df = read_cells_and_rasters(spark, tables.folder)
    expected = collect_rows(regions.find_valid_regions(cells_df, rasters_df))
    assert_rows(
        regions.find_valid_regions(cells_df, rasters_df, block_size=7), expected, key=3
    )


@pytest.mark.parametrize("points_per_task", [20, 50_000])
def test_outlier_rejection_order_matches_reference_with_many_gcps(
    spark, monkeypatch, points_per_task
):
    fit_calls = []
    original_fit_affines = georeference.fit_affines
    monkeypatch.setattr(
        georeference,
        "fit_affines",
        lambda df: fit_calls.append(1) or original_fit_affines(df),
    )
    rng = np.random.default_rng(6)
    rows, expected = [], []
    for raster_id, count in ((1, 6000), (2, 9)):
        pixels = rng.uniform(0, 500, (count, 2))
        errors = (
            rng.normal(0, 3, (count, 2))
            * np.where(np.arange(count) % 9, 1, 90)[:, None]
        )
        points = dict(
            enumerate(
                np.hstack([pixels, pixels @ [[30, 2], [1, -30]] + 1e6 + errors]),
                len(rows),
            )
        )
        rows += [
            (gcp_id, raster_id, *point.tolist()) for gcp_id, point in points.items()
        ]
        expected += [
            (gcp_id, raster_id, *result) for gcp_id, *result in drop_outliers(points)
        ]
    gcps_df = spark.createDataFrame(
        rows, "gcp_id long, raster_id long, u double, v double, x double, y double"
    )
    actual_df = georeference.reject_outliers(
        gcps_df, 30.0, points_per_task, suspects_per_pass=40
    )
    assert_rows(actual_df, expected, tolerance=1e-6)
    assert len(fit_calls) <= 7 and max(row[2] or 0 for row in expected) > 600


def test_station_series_does_not_depend_on_batch_size(spark, tables):
    catalog = rain.build_dated_catalog(read_table(spark, tables.folder, "rain_files"))
    stations_df = read_table(spark, tables.folder, "rain_stations")
    batched_df = rain.build_station_series(catalog, stations_df, stations_at_once=7)
    assert_rows(
        batched_df, collect_rows(rain.build_station_series(catalog, stations_df)), key=2
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 8])
def test_cluster_count_is_limited_by_distinct_spectra(spark, distinct):
    spectra = [(float(k), 0.0, 5.0) for k in range(distinct)]
    spectra_df = spark.createDataFrame(
        spectra + spectra[:1] * 500, "band_1 double, band_2 double, band_3 double"
    )
    assert spectral.fit_cluster_centres(spectra_df, 8) == spectra


@pytest.mark.parametrize("method", ["nearest", "lanczos"])
def test_cell_warp_plan_is_jvm_only_and_jit_compilable(
    spark, tables, fixed_plans, capsys, method
):
    warped_df = warps.warp_albers(spark, tables.folder, method)
    warped_df.explain()
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian|SinglePartition", capsys.readouterr().out
    )
    warped_df.explain("codegen")
    jit_huge_method_limit = 8000
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < jit_huge_method_limit


def test_prefilter_is_skipped_when_ids_exceed_broadcast_limit(spark, tables):
    cells_df, rasters_df = read_cells_and_rasters(spark, tables.folder, "is_global")
    assert prefilter_cells(cells_df, rasters_df, most_ids=0) is cells_df
    assert (
        prefilter_cells(cells_df, rasters_df).count()
        == cells_df.join(rasters_df, "raster_id").count()
    )


def test_band_filter_is_pushed_down_to_scan(spark, tables, capsys):
    read_cells_and_rasters(spark, tables.folder, band=1)[0].explain("formatted")
    assert "EqualTo(band,1)" in capsys.readouterr().out
