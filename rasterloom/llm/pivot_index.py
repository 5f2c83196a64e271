"""A pivot-distance index of integer vectors (iDistance: Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to that pivot. Each pivot's vectors are
hash-partitioned into *lanes* of bounded size, each sorted by distance. This handles skew: a pivot
that is nearest to a third of all rows, or a vector repeated that often, still spans many tasks.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate, assign
from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.batches import Columns, replace_column, resolve_schema
from rasterloom.llm.staging import StagedTable

LANE_SIZE = 8192
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 32
CHUNK_COMPONENTS = 1 << 18

_LANES_SCHEMA = (
    "pivot int, lane int, ids array<bigint>, distances array<double>, vectors binary"
)
_KMEANS_ITERATIONS = 5


@dataclass(frozen=True)
class Pivots:
    """Up to ``MAX_PIVOTS`` centres, with each one's lane count and distance and norm bounds."""

    centres: np.ndarray
    n_lanes: np.ndarray
    inner_radius: np.ndarray
    outer_radius: np.ndarray
    max_square: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """The pivots and a materialised table with one row per lane."""

    pivots: Pivots
    lanes: DataFrame


def quantise(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Return ``id`` and ``vector`` columns, quantising each component x to floor(scale * x).

    Drops rows with a null id, and rows whose vector is null, contains a null or non-finite
    component, or is large enough that an inner product could overflow a bigint.
    """
    scaled = f"transform(`{vector_col}`, x -> {scale}D * double(x))"
    squared_norm_bound = (
        f"aggregate({scaled}, 0D, (total, x) -> total + (abs(x) + 1) * (abs(x) + 1))"
    )
    valid_df = df.where(f"`{id_col}` IS NOT NULL AND {squared_norm_bound} < 9e18")
    return valid_df.selectExpr(
        f"bigint(`{id_col}`) AS id", f"transform({scaled}, x -> floor(x)) AS vector"
    )


def build_index(vectors_df: DataFrame, lane_size: int = LANE_SIZE) -> PivotIndex:
    """Deduplicate and index the rows of ``vectors_df`` (``id``, ``vector``).

    The pivots are k-means centres fitted on a sample of ``SAMPLE_PER_PIVOT`` rows per pivot. They
    affect only how much a search can prune, never its result. Shorter vectors are zero-padded.
    """
    deduplicated = StagedTable(vectors_df.select("id", "vector").distinct(), "vectors")
    n_rows, n_dims = deduplicated.rows.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    centres = _fit_centres(deduplicated.rows, n_rows, n_dims or 1)
    centres_bc = vectors_df.sparkSession.sparkContext.broadcast(centres)

    def assign_nearest_pivot(column: pa.Array) -> Columns:
        matrix = as_matrix(column, centres_bc.value.shape[1]).astype(float)
        nearest = pairwise_distances(matrix, centres_bc.value).argmin(axis=1)
        distance = np.linalg.norm(matrix - centres_bc.value[nearest], axis=1)
        return column, nearest, distance, squared_norms(matrix)

    schema = "vector array<bigint>, pivot int, distance double, square double"
    assignments = StagedTable(
        replace_column(
            deduplicated.rows, "vector", assign_nearest_pivot, schema, CHUNK_COMPONENTS
        ),
        "pivot-keys",
    )
    pivots = _compute_pivot_stats(assignments.rows, centres, lane_size)
    lanes = StagedTable(_sort_lanes(assignments.rows, pivots), "pivot-index")
    deduplicated.drop()
    assignments.drop()
    return PivotIndex(pivots, lanes.rows)


def as_matrix(column: pa.Array, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix with ``n_dims`` columns, zero-padding or truncating each one.

    Truncation is safe because extra components would only be multiplied by zeros in the index.
    """
    vectors = RaggedArray.from_lists(column)
    matrix = np.zeros(
        (len(column), max(n_dims, vectors.lengths.max(initial=0))), np.int64
    )
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix[:, :n_dims]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_distances = (
        squared_norms(vectors)[:, None]
        + squared_norms(centres)
        - 2 * vectors @ centres.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialise an integer matrix using the narrowest signed dtype that holds its values."""
    buffer = io.BytesIO()
    np.save(
        buffer, matrix.astype(np.min_scalar_type(-1 - np.abs(matrix).max(initial=0)))
    )
    return buffer.getvalue()


def unpack_matrix(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed)).astype(np.int64)


def _fit_centres(vectors_df: DataFrame, n_rows: int, n_dims: int) -> np.ndarray:
    if not n_rows:
        return np.zeros((1, n_dims))
    n_pivots = min(math.ceil(math.sqrt(n_rows) / 8), MAX_PIVOTS)
    sample_size = SAMPLE_PER_PIVOT * n_pivots
    sample_key = F.pmod(F.xxhash64("id", "vector"), F.lit(n_rows))
    sample_df = (
        vectors_df.where(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    sample = as_matrix(sample_df.toArrow()["vector"].combine_chunks(), n_dims).astype(
        float
    )
    centres = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(list(_nearest_centres_batched(sample, centres)))
        centres = np.stack(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centres


def _nearest_centres_batched(
    sample: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(sample), MAX_PIVOTS):
        yield pairwise_distances(sample[start : start + MAX_PIVOTS], centres).argmin(
            axis=1
        )


def _compute_pivot_stats(
    assignments_df: DataFrame, centres: np.ndarray, lane_size: int
) -> Pivots:
    stats = np.zeros((4, len(centres)))
    for pivot, *values in aggregate(
        assignments_df,
        ["pivot"],
        n_lanes=f"ceil(count(*) / {lane_size})",
        inner_radius="min(distance)",
        outer_radius="max(distance)",
        max_square="max(square)",
    ).collect():
        stats[:, pivot] = values
    return Pivots(centres, stats[0].astype(np.int64), *stats[1:])


def _sort_lanes(assignments_df: DataFrame, pivots: Pivots) -> DataFrame:
    spark_type, arrow_schema = resolve_schema(_LANES_SCHEMA)
    n_dims = pivots.centres.shape[1]

    def sort_lane(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("distance", "ascending"), ("id", "ascending")])
        matrix = as_matrix(rows["vector"].combine_chunks(), n_dims)
        ids = rows["id"].to_numpy()
        distances = rows["distance"].to_numpy()
        fields = *(part.as_py() for part in key), ids, distances, pack_matrix(matrix)
        return pa.table([[field] for field in fields], schema=arrow_schema)

    n_lanes = f"array({', '.join(map(str, pivots.n_lanes))})[pivot]"
    salted_df = assign(
        assignments_df, lane=f"int(pmod(xxhash64(id, vector), {n_lanes}))"
    )
    return salted_df.groupBy("pivot", "lane").applyInArrow(sort_lane, spark_type)
