"""Supervised and unsupervised pixel classification for three-band images."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate, assign, compute, double
from rasterloom.operators.blocks import (
    explode_block_pixels,
    pack_nonempty_blocks,
    pixel_index_sql,
    pixel_value_sql,
)
from rasterloom.operators.sampling import sample_at_points
from rasterloom.operators.side_tables import SideTable
from rasterloom.runtime import checkpoint
from rasterloom.tasks import ship_package

Centre = tuple[float, ...]

BANDS = {"band_1": 1, "band_2": 2, "band_3": 3}
_SEED = 1
_CLASS_BATCH_SIZE = 256


class ClassificationResult(NamedTuple):
    """The per-pixel ``predicted_class`` and a single row with ``n_held_out`` and ``accuracy``."""

    pixels: DataFrame
    score: DataFrame


def extract_pixel_spectra(cells: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per pixel that is valid in bands 1 to 3, with one column per band."""
    pixels = explode_block_pixels(
        pack_nonempty_blocks(cells.where(f"band <= {len(BANDS)}"), images)
    )
    spectra = compute(
        pixels,
        **{
            name: pixel_value_sql(pixel_index_sql(band)) for name, band in BANDS.items()
        },
    )
    return spectra.select("raster_id", "px", "py", *BANDS).dropna()


def fit_cluster_centres(spectra: DataFrame, n_clusters: int) -> list[Centre]:
    """Fit k-means and return the centres of ``n_clusters`` non-empty clusters in ascending order.

    Fewer centres are returned only if there are fewer distinct spectra.
    """
    (variance,) = spectra.selectExpr(
        " + ".join(f"var_pop({name})" for name in BANDS)
    ).first()
    if variance is None:
        return []
    features = spectra.select(array_to_vector(F.array(*BANDS)).alias("features"))
    model = KMeans(k=n_clusters, seed=_SEED, tol=variance**0.5 / 100).fit(features)
    centres = sorted({tuple(map(float, centre)) for centre in model.clusterCenters()})

    # Reseed each empty or missing cluster with the pixel farthest from its nearest centre.
    while True:
        clusters = aggregate(
            assign_clusters(spectra, centres), ["cluster_id"], farthest="max(distance)"
        ).collect()
        centres = sorted(centres[cluster.cluster_id] for cluster in clusters)
        if len(centres) == n_clusters or not any(
            cluster.farthest for cluster in clusters
        ):
            return centres
        outlier = (
            assign_clusters(spectra, centres)
            .orderBy(F.desc("distance"), *BANDS)
            .first()
        )
        centres = sorted([*centres, tuple(outlier[name] for name in BANDS)])


def assign_clusters(spectra: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest ``cluster_id`` and its squared ``distance``. Ties go to the lowest ID."""
    distances = ", ".join(
        " + ".join(
            f"({name} - {double(coord)}) * ({name} - {double(coord)})"
            for name, coord in zip(BANDS, centre)
        )
        for centre in centres
    )
    with_distances = compute(
        spectra, distances=f"cast(array({distances}) AS array<double>)"
    )
    return assign(
        with_distances,
        distance="array_min(distances)",
        cluster_id="int(array_position(distances, distance)) - 1",
    ).drop("distances")


def describe_clusters(assignments: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return one row per cluster with its centre and pixel count."""
    centre_exprs = (
        f"double(get(array({', '.join(double(centre[axis]) for centre in centres)}), cluster_id))"
        f" AS {name}"
        for axis, name in enumerate(BANDS)
    )
    sizes = aggregate(assignments, ["cluster_id"], n_pixels="count(*)")
    return sizes.selectExpr("cluster_id", *centre_exprs, "n_pixels")


def classify_pixels(
    cells: DataFrame, images: DataFrame, points: DataFrame, held_out: str
) -> ClassificationResult:
    """Train a ``land_class`` classifier on the spectra at labelled points and classify every pixel.

    Points matching the SQL predicate ``held_out`` are excluded from training and used to measure
    accuracy. Each pixel gets the class with the nearest median spectrum, as medians are robust to
    label noise. The medians are stored in a side table, so the number of classes is unbounded.
    """
    labelled = points.where("land_class IS NOT NULL")
    samples = sample_at_points(labelled, cells, images, keep=("point_id", "land_class"))
    point_spectra = aggregate(
        samples,
        ["point_id", "land_class", "raster_id"],
        **{
            name: f"max(if(band = {band}, nearest_value, NULL))"
            for name, band in BANDS.items()
        },
    )
    point_spectra = checkpoint(assign(point_spectra.dropna(), held_out=held_out))
    median_exprs = {name: f"approx_percentile({name}, 0.5)" for name in BANDS}
    class_medians = aggregate(
        point_spectra.where("NOT held_out"), ["land_class"], **median_exprs
    )
    predict = partial(
        with_nearest_class, signatures=SideTable.of(class_medians, "signatures")
    )

    pixels = predict(extract_pixel_spectra(cells, images)).where(
        "predicted_class IS NOT NULL"
    )
    score = predict(point_spectra.where("held_out")).selectExpr(
        "count(*) AS n_held_out", "avg(int(predicted_class = land_class)) AS accuracy"
    )
    return ClassificationResult(
        pixels.select("raster_id", "px", "py", "predicted_class"), score
    )


def with_nearest_class(spectra: DataFrame, signatures: SideTable) -> DataFrame:
    """Add the nearest signature's label, if any, as ``predicted_class``. Ties go to the lowest."""

    def predict_batch(bands: pa.Array) -> pa.Array:
        values = [band.to_numpy()[:, None] for band in bands.flatten()]
        min_dist, labels = np.full((2, len(bands)), np.inf)
        for class_labels, *centres in signatures.batches(_CLASS_BATCH_SIZE):
            distances = sum(
                (value - centre) ** 2 for value, centre in zip(values, centres)
            )
            new_min_dist = np.minimum(min_dist, distances.min(axis=1))
            batch_labels = np.where(
                distances == new_min_dist[:, None], class_labels, np.inf
            ).min(axis=1)
            min_dist, labels = new_min_dist, np.minimum(
                np.where(min_dist == new_min_dist, labels, np.inf), batch_labels
            )
        return pa.array(labels, mask=np.isinf(labels)).cast(pa.int32())

    ship_package(spectra.sparkSession)
    label = F.arrow_udf(predict_batch, "int")(F.struct(*BANDS))
    return compute(spectra.withColumn("label", label), predicted_class="label").drop(
        "label"
    )
