"""Exact top-k search by inner product over a pivot-distance index.

For a vector x in an annulus around pivot p, the triangle inequality bounds |q - x| from below by
the distance of |q - p| from the annulus's radii, and dot(q, x) = (|q|^2 + |x|^2 - |q - x|^2) / 2.
This gives an upper bound on the score of every vector in the annulus, and likewise of every vector
assigned to the pivot.

Each query first searches one shard (``lane``) of its nearest pivot and uses the k-th best score as
a pruning threshold (``floor``). It then probes only the pivots whose upper bound meets that
threshold. Queries are shuffled to the shards in blocks; neither the queries nor the indexed vectors
are collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate
from rasterloom.llm.arrays import RaggedArray, expand_ranges, splitmix64
from rasterloom.llm.batches import Columns, chunks, map_batches
from rasterloom.llm.exchange import group_indexes
from rasterloom.llm.pivot_index import (
    CHUNK_COMPONENTS,
    PivotIndex,
    Pivots,
    as_matrix,
    pairwise_distances,
    pack_matrix,
    squared_norms,
    unpack_matrix,
)
from rasterloom.llm.staging import StagedTable
from rasterloom.runtime import repartition_by_keys

ANNULUS_SIZE = 256

_NO_THRESHOLD = np.iinfo(np.int64).min
_PROBE_SCHEMA = (
    "pivot int, lane int, ids array<bigint>, floors array<bigint>, vectors binary"
)
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Bounds are widened by this fraction of the squared norms to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-6

QueryRouter = Callable[
    [Pivots, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, int, np.ndarray]]
]


class IndexShard(NamedTuple):
    """A shard of one pivot's vectors, sorted by their ``distances`` from its ``centre``."""

    centre: np.ndarray
    ids: np.ndarray
    distances: np.ndarray
    vectors: np.ndarray


def search(
    index: PivotIndex, queries: DataFrame, k: int, skip_own_id: bool = False
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each of ``queries`` (``id``, ``vector``).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.
    If the index has fewer than ``k`` rows, all are returned. With ``skip_own_id``, a query never
    matches the row with its own id. Queries are deduplicated by id, keeping the minimum vector.
    Missing components are treated as zeros, other columns are ignored, and an empty index or query
    set gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = StagedTable(
        aggregate(queries, ["id"], vector="min(vector)"), "queries"
    ).rows
    unbounded_queries = unique_queries.withColumn("floor", F.lit(None).cast("bigint"))
    initial_hits = _search_shards(
        index, unbounded_queries, _route_to_nearest_shard, k, skip_own_id
    )
    floors = aggregate(
        initial_hits, ["query_id"], floor=f"if(count(*) = {k}, min(score), NULL)"
    )
    bounded_queries = unique_queries.join(
        floors.withColumnRenamed("query_id", "id"), "id", "left"
    )
    hits = _search_shards(
        index, bounded_queries, _route_to_candidate_shards, k, skip_own_id
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def compute_score_bounds(
    queries: np.ndarray,
    centre_distances: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_sq_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score for each query (row) and annulus (column)."""
    query_sq_norms = squared_norms(queries)[:, None]
    min_distance = np.maximum(
        np.maximum(centre_distances - outer_radius, inner_radius - centre_distances), 0
    )
    bound = np.minimum(
        (query_sq_norms + max_sq_norm - min_distance**2) / 2,
        np.sqrt(query_sq_norms * max_sq_norm),
    )
    return bound + _ROUNDING_TOLERANCE * (
        query_sq_norms + max_sq_norm + outer_radius**2
    )


def search_annuli(
    shard: IndexShard,
    ids: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> Iterator[np.ndarray]:
    """Scan annuli by descending total score bound, pruning those below every query's threshold.

    Yields the candidates from each scanned annulus as query row, vector id and score.
    """
    starts = np.arange(0, len(shard.ids), ANNULUS_SIZE)
    bounds = compute_score_bounds(
        queries,
        pairwise_distances(queries, shard.centre[None]),
        shard.distances[starts],
        np.maximum.reduceat(shard.distances, starts),
        np.maximum.reduceat(squared_norms(shard.vectors), starts),
    )
    top_scores = np.repeat(floors[:, None], k, axis=1)
    for annulus in np.argsort(-bounds.sum(axis=0), kind="stable"):
        rows = np.flatnonzero(bounds[:, annulus] >= top_scores[:, 0])
        if not len(rows):
            continue
        members = starts[annulus] + np.argsort(
            shard.ids[starts[annulus] :][:ANNULUS_SIZE]
        )
        scores = _inner_products(queries[rows], shard.vectors[members])
        if skip_own_id:
            scores[ids[rows, None] == shard.ids[members]] = _NO_THRESHOLD
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], scores]), -k, axis=1
        )[:, -k:]
        is_tied = (scores == top_scores[rows, :1]) & (scores > _NO_THRESHOLD)
        row, column = np.nonzero(
            (scores > top_scores[rows, :1]) | (is_tied & (is_tied.cumsum(axis=1) <= k))
        )
        yield np.stack([rows[row], shard.ids[members[column]], scores[row, column]])


def _search_shards(
    index: PivotIndex,
    queries: DataFrame,
    router: QueryRouter,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Route queries to shards with ``router`` and return each query's top ``k`` hits per shard."""
    pivots_bc = queries.sparkSession.sparkContext.broadcast(index.pivots)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "vector", CHUNK_COMPONENTS):
            ids = chunk["id"].to_numpy()
            floors = chunk["floor"].fill_null(_NO_THRESHOLD).to_numpy()
            matrix = as_matrix(chunk["vector"], pivots_bc.value.centres.shape[1])
            for pivot, shard_id, rows in router(pivots_bc.value, ids, matrix, floors):
                yield [pivot], [shard_id], [ids[rows]], [floors[rows]], [
                    pack_matrix(matrix[rows])
                ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = None
        for pivot, ids, distances, floors, vectors in _unpack_batches(batches):
            if len(distances):
                shard = IndexShard(
                    pivots_bc.value.centres[pivot], ids, distances, vectors
                )
            elif candidates := list(
                search_annuli(shard, ids, vectors, floors, k, skip_own_id)
            ):
                rows, vec_ids, scores = _top_k_per_query(np.hstack(candidates), k)
                yield ids[rows], vec_ids, scores

    # Each shard's index row sorts first and stays in memory while its query blocks are streamed.
    combined = index.lanes.unionByName(
        map_batches(queries, route_queries, _PROBE_SCHEMA), allowMissingColumns=True
    )
    colocated = repartition_by_keys(combined, "pivot", "lane").sortWithinPartitions(
        "pivot", "lane", F.isnull("distances")
    )
    return map_batches(colocated, search_partition, _HIT_SCHEMA)


def _route_to_nearest_shard(
    pivots: Pivots, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    non_empty_pivots = np.flatnonzero(pivots.n_lanes)
    if len(non_empty_pivots):
        nearest = non_empty_pivots[
            pairwise_distances(queries, pivots.centres[non_empty_pivots]).argmin(axis=1)
        ]
        for pivot, rows in group_indexes(nearest):
            id_hash = int(splitmix64(ids[rows[:1]].view(np.uint64))[0])
            yield pivot, id_hash % int(pivots.n_lanes[pivot]), rows


def _route_to_candidate_shards(
    pivots: Pivots, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    centre_distances = pairwise_distances(queries, pivots.centres)
    extents = pivots.inner_radius, pivots.outer_radius, pivots.max_square
    is_candidate = (
        compute_score_bounds(queries, centre_distances, *extents) >= floors[:, None]
    )
    for pivot in np.flatnonzero(is_candidate.any(axis=0)):
        rows = np.flatnonzero(is_candidate[:, pivot])
        yield from (
            (pivot, shard_id, rows) for shard_id in range(pivots.n_lanes[pivot])
        )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        list_columns = (
            RaggedArray.from_lists(batch[name])
            for name in ("ids", "distances", "floors")
        )
        arrays = (np.split(values, offsets[1:-1]) for values, offsets in list_columns)
        vectors = (unpack_matrix(packed.as_py()) for packed in batch["vectors"])
        yield from zip(batch["pivot"].to_pylist(), *arrays, vectors)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products, using much faster floats when exact (no sum can exceed 2^53)."""
    if squared_norms(queries).max() * squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    rows, vec_ids, scores = candidates
    order = np.lexsort([vec_ids, -scores, rows])
    return candidates[:, order[expand_ranges(0, np.bincount(rows)) < k]]
