"""Find the connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rasterloom.functions.sql import aggregate
from rasterloom.operators.skew import lookup_join
from rasterloom.runtime import checkpoint
from rasterloom.tasks import ship_package

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node`` and ``component`` for the nodes of ``edges`` (``src``, ``dst``: bigint).

    A component's id is its smallest node. That node has no output row; every other node has one.

    Uses alternating star contraction (Kiveris et al., 2014). Each task contracts its edges, about
    ``edges_in_memory`` at a time, into stars rooted at their smallest nodes. Path compression then
    repoints each edge from its root to that root's parent. Both steps preserve the components, and
    together they shorten even long chains geometrically, until the stars are disjoint.
    """
    ship_package(edges.sparkSession)
    stars = _contract_edges(
        edges.selectExpr("src AS node", "dst AS component"), edges_in_memory
    )
    while True:
        stars = checkpoint(_contract_edges(stars.repartition("node"), edges_in_memory))
        if _stars_are_disjoint(stars):
            # Deduplicate, since two tasks may have emitted the same edge.
            return aggregate(stars, ["node"], component="min(component)")
        stars = _compress_paths(stars)


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 ... num_nodes - 1`` with their smallest connected node. Runs in a task."""
    labels = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        src, dst = labels[src], labels[dst]
    return labels


def _contract_edges(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Contract each partition's edges into stars, one chunk at a time.

    This leaves a node at most one edge per chunk, which also makes ``node`` a safe shuffle key.
    Sorting makes the chunks, and therefore the stars, deterministic across task retries.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_edges(batches, edges_in_memory):
            nodes, (src, dst) = np.unique(chunk, return_inverse=True)
            roots = nodes[label_local_components(len(nodes), src, dst)]
            is_leaf = nodes != roots
            yield pa.record_batch({"node": nodes[is_leaf], "component": roots[is_leaf]})

    sorted_edges = edges.sortWithinPartitions("node", "component")
    return sorted_edges.mapInArrow(contract_partition, "node bigint, component bigint")


def _chunk_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield chunks of about ``chunk_size`` edges, split at node boundaries where possible."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["component"].to_numpy()]]
        )
        if buffer.shape[1] >= chunk_size:
            split_index = buffer.shape[1] - np.argmax(buffer[0, ::-1] != buffer[0, -1])
            yield buffer[:, :split_index]
            buffer = buffer[:, split_index:]
    if buffer.size:
        yield buffer


def _stars_are_disjoint(stars: DataFrame) -> bool:
    endpoints = stars.selectExpr(
        "stack(2, node, component, component, component) AS (node, centre)"
    )
    return (
        aggregate(endpoints, ["node"], torn="min(centre) != max(centre)")
        .where("torn")
        .count()
        == 0
    )


def _compress_paths(stars: DataFrame) -> DataFrame:
    parents = aggregate(stars, ["node"], above="min(component)").toDF(
        "component", "above"
    )
    joined = lookup_join(stars, parents, ["component"], "node", "left")
    return joined.selectExpr("node", "coalesce(above, component) AS component")
