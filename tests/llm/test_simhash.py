import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from rasterloom.llm import queries
from rasterloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from rasterloom.operators.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    ascii_lower,
    random_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = np.uint64(
        [
            xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
            for i in starts
        ]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, radius=2):
    """Map each fingerprint to its connected component, linking pairs within Hamming ``radius``."""
    groups = {value: {value} for value in fingerprints}
    for a in groups:
        for b in groups:
            if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in fingerprints)
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (n for n, other in rows_with_id if other in groups[value]), default=None
        )


def test_query_matches_brute_force(spark, corpus, texts):
    assert count_rows(queries.near_duplicate_components(spark, corpus)) == Counter(
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in reference_components(texts)
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_components_match_reference_for_hamming_radius(spark, radius, scattered):
    rng, values = random.Random(radius), []
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(44, 64), rng.randint(0, radius + 1))
            )
            values.append(value - 2**63)
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    labels = dict(connected_components(link_fingerprints(df, radius)).collect())
    groups = reference_groups(values, radius)
    assert {value: labels.get(value, value) for value in values} == {
        value: min(group) for value, group in groups.items()
    }


def test_handles_edge_cases_and_large_duplicate_group(spark, scattered):
    long_text = random_text(1, 100_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, "ONE\ntwo", long_text, long_text + " more"])]
    rows += [(n, random_text(2, 30)) for n in range(100, 2600)]
    rows += [
        (100, random_text(2, 30)),
        (None, random_text(2, 30)),
        (None, random_text(3, 30)),
        (None, random_text(3, 30)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = list(reference_components(rows))
    actual = find_near_duplicates(docs).collect()
    assert Counter((a, value % 2**64, b) for a, value, b in actual) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        {
            row
            for row, (doc_id, _, min_doc_id) in zip(rows, expected)
            if doc_id == min_doc_id
        }
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
