from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks, sequence_lengths

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def table(spark, rows):
    full_rows = [
        (doc_id, text, "en", "site", text and len(text) or 0) for doc_id, text in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: random_text(n, 60) for n in range(400)}
    passage = random_text("passage", 55)
    long_text = random_text("long", 5000)
    raw = clean | {n: f"{clean[n]}\nvery common footer" for n in range(100)}
    raw |= {n: f"rare menu\n{clean[n]}" for n in range(100, 106)}
    raw |= {500: "too short", 501: None, 502: "spam and eggs " * 40}
    raw |= {510: clean[200], 511: long_text, 512: f"{long_text} more"}
    raw |= {
        520: f"{random_text(520, 60)}<{passage}>",
        521: f"{random_text(521, 60)}[{passage}]",
        522: passage,
    }
    table(spark, raw.items()).write.parquet(f"{tmp_path}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = clean | {511: long_text, 520: raw[520], 521: f"{random_text(521, 60)}[]"}
    actual = count_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert actual == Counter(reference_chunks(expected.items()))
    sequence_lengths(packed_df.collect())


def test_stages_handle_edge_cases_and_preserve_schema(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, random_text(1, 60))] * 2,
        (None, random_text(2, 30_000)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows).union(spark.createDataFrame([[None] * 5], DOCUMENT_SCHEMA))
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    counts = []
    for _, stage in filters:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        counts.append(result.where("kept = 'theirs' AND spans = 'theirs'").count())
    assert counts == [3, 15, 10, 15]
    assert pack(spark, docs, "").where("piece = 0").count() == 15


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
