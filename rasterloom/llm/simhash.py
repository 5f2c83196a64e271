"""Near-duplicate detection using SimHash (Charikar, 2002), with meet-in-the-middle ball hashing.

Two fingerprints within the Hamming radius share a variant halfway between them. Each distinct
fingerprint therefore emits all its variants within half the radius, and the variant is the shuffle
key. Fingerprints are deduplicated first, so each key has at most as many rows as the Hamming ball
has points (65 at radius 2), however skewed the corpus is.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate, let
from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.batches import Columns, replace_column
from rasterloom.llm.staging import StagedTable
from rasterloom.llm.text_sql import words
from rasterloom.operators.components import connected_components
from rasterloom.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_CHUNK_HASHES = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each row of ``docs``.

    Texts are lower-cased (A-Z only) and split into shingles of ``shingle_words`` words, including
    repeats; a text with fewer words is a single shingle. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes. Fingerprints are linked if their Hamming distance
    is at most ``max_distance``, and ``component_id`` is the minimum ``doc_id`` in the connected
    component.

    A null text or one with no words has fingerprint 0 and is linked like any other. Duplicate rows
    are preserved. A row with a null ``doc_id`` is linked but never supplies the component id. Other
    columns are ignored, texts are never truncated, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = aggregate(members, ["component"], component_id="min(doc_id)")
    labelled = lookup_join(members, component_ids, ["component"], "doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the minimum ``doc_id``.

    Components are defined by :func:`find_near_duplicates`, so null texts and texts with no words
    share one. A row with a null ``doc_id`` is kept only if every id in its component is null. Ties
    on id are broken by text hash, and remaining ties arbitrarily. All columns pass through,
    whatever their names, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    first_doc_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
    canonical = aggregate(members, ["component"], first=first_doc_sql)
    canonical_keys = StagedTable(
        canonical.selectExpr("struct(first.doc_id, first.text_hash) AS key"), "kept"
    )
    keyed = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS key", "struct(*) AS doc"
    )
    return (
        keyed.join(canonical_keys.rows, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("doc.*")
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, hashing in Spark and taking bit majorities in NumPy."""
    shingle_sql = ", ".join(f"get(w, i + {k})" for k in range(shingle_words))
    hashes_sql = f"""if(size(w) = 0, array(), transform(
        sequence(0, greatest(size(w) - {shingle_words}, 0)),
        i -> xxhash64(concat_ws(' ', {shingle_sql}))))"""
    lowercase_sql = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    hashed = docs.withColumn("text", F.expr(let("w", words(lowercase_sql), hashes_sql)))
    return replace_column(
        hashed, "text", _majority_bits, "fingerprint bigint", _CHUNK_HASHES
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``src``, ``dst``) connecting fingerprints within ``max_distance``.

    Fingerprints that share a variant are paired with the one nearest to it instead of pairwise. If
    the variant is the midpoint of any valid pair, the nearest fingerprint is within half the radius
    (rounded down) of it. All the others are then within the radius of that fingerprint, so
    connectivity is preserved.
    """
    masks = F.from_json(
        F.lit(str(_hamming_ball_masks((max_distance + 1) // 2))), "array<bigint>"
    )
    exploded = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(masks))
    )
    variants = exploded.selectExpr("fingerprint ^ mask AS variant", "mask")
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    nearest_mask = F.first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    collisions = variants.withColumn("nearest", nearest_mask).where("mask != nearest")
    endpoints_sql = "variant ^ mask, variant ^ nearest"
    pairs = collisions.selectExpr(
        f"least({endpoints_sql}) AS src", f"greatest({endpoints_sql}) AS dst"
    ).distinct()
    return pairs.where(f"bit_count(src ^ dst) <= {max_distance}")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component`` (also a fingerprint)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    fingerprints = StagedTable(with_fingerprints(texts, shingle_words), "fingerprints")
    edges = StagedTable(link_fingerprints(fingerprints.rows, max_distance), "links")
    labels = connected_components(edges.rows).withColumnRenamed("node", "fingerprint")
    labelled = lookup_join(fingerprints.rows, labels, ["fingerprint"], "doc_id", "left")
    members = StagedTable(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    fingerprints.drop()
    edges.drop()
    return members.rows


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [*(1 << bit for bit in range(63)), -(1 << 63)]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _majority_bits(column: pa.Array) -> Columns:
    hashes = RaggedArray.from_lists(column)
    bits = np.unpackbits(hashes.values.view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    non_empty_rows = np.flatnonzero(hashes.lengths)
    bit_counts = np.zeros((len(column), 64), np.int64)
    bit_counts[non_empty_rows] = np.add.reduceat(
        bits, hashes.offsets[non_empty_rows], dtype=np.int32
    )
    majority = 2 * bit_counts > hashes.lengths[:, None]
    return [np.packbits(majority, bitorder="little").view(np.int64)]
