import hashlib
import random
import re
from collections import Counter

import pytest

from rasterloom.llm import prefix_doubling, queries
from rasterloom.llm.prefix_doubling import doubling_offsets, repeated_spans
from rasterloom.llm.staging import StagedTable
from rasterloom.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    random_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length=50):
    """Yield (doc_id, removed spans, remaining byte runs) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + length]] < doc_id
            ):
                mask[offset : offset + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        yield doc_id, spans, [
            data[slice(*run.span())] for run in re.finditer(b"\0+", mask)
        ]


def assert_matches_brute_force(result, rows, length):
    actual = Counter(
        (
            row.doc_id,
            tuple(map(tuple, row.spans)),
            row.n_removed,
            bytes(row.kept_bytes),
            row.text or "",
        )
        for row in result.collect()
    )
    assert actual == Counter(
        (
            doc_id,
            tuple(spans),
            sum(end - start for start, end in spans),
            b"".join(runs),
            "".join(run.decode(errors="ignore") for run in runs),
        )
        for doc_id, spans, runs in brute_force_dedup(rows, length)
    )


def test_query_matches_brute_force(spark, corpus, texts):
    expected = Counter()
    for doc_id, spans, runs in brute_force_dedup(texts):
        kept_bytes = b"".join(runs)
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected[
            doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest
        ] += 1
    assert count_rows(queries.repeated_substrings(spark, corpus)) == expected
    assert sum(row[2] > 0 for row in expected) > 100


def test_handles_edge_cases_across_many_shards(spark, scattered):
    passage = random_text(1, 40)
    long_text = random_text(2, 9000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS, 100),
        (-7, passage),
        (1, f"[{passage[:49]}] one byte short"),
        (2, f"({passage[:50]}) just enough"),
        (3, f"{passage[:60]}{passage[100:160]} two spans that touch"),
        (4, random_text(3, 20) * 3),
        (5, "ends with " + random_text(4, 10)[:30]),
        (6, random_text(4, 10)[30:]),
        (7, random_text(4, 10)),
        (8, "é" + "x" * 60 + "🙂"),
        (9, "before ©" + "x" * 60 + "🙃 after"),
        *[(10, passage)] * 2,
        (11, f"same id {passage}"),
        (11, "but another, short text"),
        (None, passage),
        (12, long_text),
        (13, long_text[:30000] + "!" + long_text[30001:]),
        *((doc_id, "ab" * 700) for doc_id in range(20, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_repeated_substrings(docs, positions_per_task=8192)
    assert_matches_brute_force(result, rows, 50)
    assert (
        result.where(
            "text IS NULL AND bytes = 'theirs' AND `odd.name` = 'theirs'"
        ).count()
        == 2
    )


@pytest.mark.parametrize("length", [5, 17])
def test_custom_match_lengths_on_small_alphabet(spark, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 8 else "abcdef"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(300)))) for n in range(60)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), length, positions_per_task=1024
    )
    assert_matches_brute_force(result, rows, length)


def test_prefix_doubling_finds_spans_without_prefilter(spark):
    regions = spark.createDataFrame(
        [
            (1, 0, 0, b"the quick brown fox"),
            (2, 0, 100, b"a quick brown dog"),
            (3, 0, 0, b"x" * 12),
        ],
        "doc_id bigint, text_hash bigint, start bigint, bytes binary",
    )
    assert count_rows(repeated_spans(regions, 48, 12).rows) == {(2, 0, 101, 114): 1}


def test_avoids_staging_a_row_per_shard_and_range(spark, monkeypatch):
    counts = {}

    class CountingStagedTable(StagedTable):
        def __init__(self, df, purpose):
            super().__init__(df, purpose)
            counts.setdefault(purpose, self.rows.count())

    monkeypatch.setattr(prefix_doubling, "StagedTable", CountingStagedTable)
    n_shards = 8 * spark.sparkContext.defaultParallelism - 1
    regions = spark.createDataFrame(
        [(n, 0, 0, random.Random(n // 2).randbytes(1023)) for n in range(n_shards)],
        "doc_id bigint, text_hash bigint, start bigint, bytes binary",
    )
    spans = repeated_spans(regions, 1024 * n_shards, 12, positions_per_task=1024)
    assert count_rows(spans.rows) == {(n, 0, 0, 1023): 1 for n in range(1, n_shards, 2)}
    assert counts["suffix-ranks"] == n_shards
    assert counts["suffix-order"] <= (n_shards + 1) ** 2 / 64


def test_multi_hop_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("rasterloom.llm.parcels.MAX_FAN_OUT", 2)
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(-30, 30)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), 17, positions_per_task=512
    )
    assert_matches_brute_force(result, rows, 17)


def test_offsets_double_until_the_length_is_reached():
    assert doubling_offsets(50) == [8, 16, 18]
    assert doubling_offsets(128) == [8, 16, 32, 64]


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
