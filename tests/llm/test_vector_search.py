import math
from collections import Counter

import numpy as np

from rasterloom.llm.pivot_index import build_index, quantise
from rasterloom.llm.vector_search import ANNULUS_SIZE, IndexShard, search_annuli, search
from tests.llm.support import count_rows, get_executed_plan, with_conflicting_columns

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    results = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            results[query_id, rank, vec_id, -score] += 1
    return results


def test_handles_unequal_cluster_norms_and_duplicate_skew(spark, scattered):
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (12, 6))
    matrix = centres[rng.integers(12, size=3000)] + rng.integers(-9, 9, (3000, 6))
    matrix[::3], matrix[5] = matrix[0], 0
    rows = list(enumerate(matrix.tolist(), -50))
    index = build_index(spark.createDataFrame(rows, VECTOR_SCHEMA), lane_size=400)
    assert index.lanes.selectExpr("sum(size(ids))", "max(size(ids)) < 500").first() == (
        3000,
        True,
    )

    queries = rows[::31] + [rows[5]]
    result = search(
        index, spark.createDataFrame(queries, VECTOR_SCHEMA), 7, skip_own_id=True
    )
    assert count_rows(result) == brute_force_top_k(rows, queries, 7)
    assert not any(
        join in get_executed_plan(result) for join in ("Cartesian", "NestedLoop")
    )


def test_score_bounds_prune_annuli():
    angles = np.linspace(0, math.pi, 20 * ANNULUS_SIZE)
    vectors = (1e6 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    order = np.argsort(distances)
    shard = IndexShard(
        vectors[0].astype(float), order, distances[order], vectors[order]
    )
    annulus_results = list(
        search_annuli(
            shard, np.array([-1]), vectors[900:901], np.array([-(2**63)]), 3, False
        )
    )
    assert len(annulus_results) <= 2
    assert np.hstack(annulus_results)[2].max() == (vectors @ vectors[900]).max()


def test_handles_edge_case_vectors(spark):
    valid = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [0.25, 2.0, 3.0]),
        (4, [3e7, -1.5e7]),
    ]
    valid += [(5, [3e7 + 2, 1 / 64])]
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf], [1e30]]
    rows = [*valid, valid[0], (None, [1.0]), *enumerate(invalid, 10)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, x array<float>")
    )
    vectors = quantise(df.selectExpr("*", "1 AS id", "1 AS vector"), "vec_id", "x", 64)
    quantised = [
        (n, [math.floor(64 * float(np.float32(x))) for x in vector])
        for n, vector in valid
    ]
    result = search(build_index(vectors), vectors, 20, skip_own_id=True)
    assert count_rows(result) == brute_force_top_k(quantised, quantised, 20)


def test_empty_index_and_no_queries(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([], [(1, [2])])
    )
    assert search(build_index(empty_df), single_row_df, 3).count() == 0
    index = build_index(single_row_df)
    assert search(index, empty_df, 3).count() == 0
    assert count_rows(search(index, single_row_df, 3)) == {(1, 1, 1, 4): 1}
