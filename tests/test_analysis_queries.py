"""Test statistics, region and classification queries against exact results or error bounds."""

from collections import Counter, defaultdict

import numpy as np

from rasterloom.queries import analysis
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain import (
    connected_sets,
    four_neighbours,
    group_by,
    mode_with_count,
    group_observations,
)


def valid(values):
    return values[~np.isnan(values)]


def group_band_values(tables, *fields):
    """Group each raster's valid values by the header ``fields`` and band."""
    groups = defaultdict(list)
    for raster in tables.rasters:
        for band, values in enumerate(map(valid, raster.values), 1):
            if len(values):
                groups[*(raster[field] for field in fields), band].append(values)
    return groups


def land_cover_history(tables):
    observations = group_observations(tables.regional("landcover"), 5070, 30, 30)
    return {
        (gx, gy): history
        for (_, band, gx, gy), history in observations.items()
        if band == 1
    }


def pixel_spectra(images):
    return {
        (image["raster_id"], px, py): tuple(image.values[:3, py, px])
        for image in images
        if image.bands >= 3
        for py, px in np.argwhere(~np.isnan(image.values[:3].sum(axis=0)))
    }


def test_band_statistics(spark, tables):
    expected = []
    for raster in tables.rasters:
        for band, values in enumerate(map(valid, raster.values), 1):
            stats = 0.0, None, None, None, None
            if len(values):
                valid_share = len(values) / (raster.width * raster.height)
                stats = (
                    valid_share,
                    values.min(),
                    values.max(),
                    values.mean(),
                    values.std(),
                )
            expected.append((raster["raster_id"], band, len(values), *stats))
    schema = (
        "raster_id bigint, band int, n_valid bigint, valid_share double, value_min double, "
        "value_max double, value_mean double, value_stddev double"
    )
    assert_rows(analysis.band_statistics(spark, tables.folder), expected, schema, key=2)


def test_undeclared_nodata(spark, tables):
    expected = []
    for raster in (raster for raster in tables.rasters if raster.sentinel is None):
        values = valid(raster.values[0])
        masked_band = raster.values[0].copy()
        masked_band[1:-1, 1:-1] = np.nan
        result = 0, None, 0, False
        if len(border := valid(masked_band)):
            candidate, count = mode_with_count(border)
            is_extreme = len(set(values)) > 1 and candidate in (
                values.min(),
                values.max(),
            )
            result = (
                len(border),
                candidate,
                count,
                is_extreme and count >= len(border) / 5,
            )
        expected.append((raster["raster_id"], *result))
    schema = "raster_id bigint, n_border bigint, candidate double, n_candidate bigint, suggested boolean"
    assert_rows(analysis.undeclared_nodata(spark, tables.folder), expected, schema)


def test_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    groups = {
        key: np.concatenate(arrays)
        for key, arrays in group_band_values(tables, "layer").items()
    }
    rows = sorted(collect_rows(analysis.approx_value_quantiles(spark, tables.folder)))
    assert [row[:3] for row in rows] == [
        (*key, pct) for key in sorted(groups) for pct in (2, 25, 50, 75, 98)
    ]
    for layer, band, pct, n, value in rows:
        values = groups[layer, band]
        assert n == len(values) and value in values
        assert (values < value).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (pct / 100 - 0.001) * n - 1


def test_distinct_counts_are_within_five_percent(spark, tables):
    expected = [
        (*key, len(arrays), len(np.unique(np.concatenate(arrays))))
        for key, arrays in sorted(group_band_values(tables, "layer", "dtype").items())
    ]
    actual = sorted(collect_rows(analysis.approx_distinct_values(spark, tables.folder)))
    for (*group, estimate), (*expected_group, exact) in zip(
        actual, expected, strict=True
    ):
        assert group == expected_group and abs(estimate - exact) <= max(0.05 * exact, 1)


def test_covered_area_is_within_five_percent(spark, tables):
    pixel_counts = Counter(
        key[0]
        for key in group_observations(tables.regional(), 5070, 30, 30)
        if key[1] == 1
    )
    rows = collect_rows(analysis.approx_covered_area(spark, tables.folder))
    assert {layer: n for layer, n, _ in rows} == Counter(
        r["layer"] for r in tables.regional()
    )
    for layer, _, hectares in rows:
        assert (
            abs(hectares - 0.09 * pixel_counts[layer])
            <= 0.05 * 0.09 * pixel_counts[layer]
        )


def test_class_areas(spark, tables):
    expected = []
    for warped in filter(
        None, (raster.reproject(5070) for raster in tables.regional("landcover"))
    ):
        class_counts = Counter(valid(warped.values[0]))
        for value, n in class_counts.items():
            expected.append(
                (
                    warped["raster_id"],
                    value,
                    n,
                    n * warped.affine[0] ** 2 / 1e4,
                    n / class_counts.total(),
                )
            )
    schema = "raster_id bigint, land_class double, n_pixels bigint, hectares double, share double"
    assert_rows(analysis.class_areas(spark, tables.folder), expected, schema, key=2)


def test_land_cover_change(spark, tables):
    time_series = (
        [value for raster, value in history if raster["acquired_at"]]
        for history in land_cover_history(tables).values()
    )
    changes = Counter(
        (values[0], values[-1]) for values in time_series if len(values) > 1
    )
    expected = [(*change, n, 0.09 * n) for change, n in changes.items()]
    schema = "from_class double, to_class double, n_pixels bigint, hectares double"
    assert_rows(
        analysis.land_cover_change(spark, tables.folder), expected, schema, key=2
    )


def test_class_patches(spark, tables):
    latest = {
        pixel: history[-1] for pixel, history in land_cover_history(tables).items()
    }
    expected = []
    for value, pixels in group_by(latest, lambda pixel: latest[pixel][1]).items():
        for patch in connected_sets(pixels, four_neighbours):
            raster_ids = {latest[pixel][0]["raster_id"] for pixel in patch}
            expected.append(
                (
                    *min(patch, key=lambda pixel: pixel[::-1]),
                    value,
                    len(patch),
                    len(raster_ids),
                )
            )
    schema = (
        "first_gx int, first_gy int, land_class double, n_pixels bigint, n_rasters int"
    )
    assert_rows(analysis.class_patches(spark, tables.folder), expected, schema, key=2)


def test_valid_regions(spark, tables):
    expected = []
    for raster in tables.rasters:
        pixels = [(px, py) for band, px, py, _ in raster.cells() if band == 1]
        for region in connected_sets(pixels, four_neighbours):
            first, (xs, ys) = min(region, key=lambda pixel: pixel[::-1]), zip(*region)
            expected.append(
                (raster["raster_id"], *first, len(region), min(xs), max(xs), max(ys))
            )
    schema = (
        "raster_id bigint, first_px int, first_py int, n_cells bigint, px_min int, "
        "px_max int, py_max int"
    )
    assert_rows(analysis.valid_regions(spark, tables.folder), expected, schema, key=3)


def test_clusters_explain_most_of_the_variance(spark, tables):
    samples = np.array(
        list(
            pixel_spectra(r for r in tables.rasters if r["layer"] == "imagery").values()
        )
    )
    rows = sorted(collect_rows(analysis.cluster_pixels(spark, tables.folder)))
    centroids = [row[1:4] for row in rows]
    assert [row[0] for row in rows] == list(range(8)) and centroids == sorted(centroids)
    distances = ((samples[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[4] for row in rows] == np.bincount(distances.argmin(axis=1)).tolist()
    assert (
        distances.min(axis=1).sum()
        <= 0.15 * ((samples - samples.mean(axis=0)) ** 2).sum()
    )


def test_classifier_accuracy_on_held_out_points(spark, tables):
    samples = pixel_spectra(tables.regional("imagery"))
    rows = collect_rows(analysis.classify_land_cover(spark, tables.folder))
    predictions = {row[:3]: row[3] for row in rows}
    assert len(rows) == len(samples) and predictions.keys() == samples.keys()
    assert len(
        {(samples[pixel], label) for pixel, label in predictions.items()}
    ) == len(set(samples.values()))

    labelled = [
        (
            point["point_id"] % 5 == 0,
            point["land_class"],
            predictions[raster["raster_id"], *cell],
        )
        for point, raster, _, _, cell in tables.points_on_rasters
        if point["land_class"] is not None and (raster["raster_id"], *cell) in samples
    ]
    assert set(predictions.values()) <= {
        label for held_out, label, _ in labelled if not held_out
    }
    assert (
        np.mean(
            [label == predicted for held_out, label, predicted in labelled if held_out]
        )
        >= 0.75
    )
