"""Tests for chat perspective rendering. All chat turns defined here are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq

from rasterloom.llm import queries
from rasterloom.llm.chat import ChatTemplate, rotate_perspectives
from tests.llm.support import get_executed_plan, random_text, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_views(rows, turns_per_part=512):
    conversations, views = defaultdict(set), {}
    for conv_id, turn, role, text in rows:
        name = " ".join((role or "").split()) or "unknown"
        conversations[conv_id].add((turn is None, turn or 0, name, text or ""))
    for conv_id, turns in conversations.items():
        for speaker in {name for *_, name, _ in turns} - {"system"}:
            for turn_index, (*_, name, content) in enumerate(sorted(turns)):
                text, spans = views.get(
                    key := (conv_id, speaker, turn_index // turns_per_part), ("", [])
                )
                role = {"system": "system", speaker: "assistant"}.get(
                    name, f"user name={name}"
                )
                start = len(text := f"{text}<|im_start|>{role}\n")
                end = len(text := f"{text}{content}<|im_end|>")
                views[key] = f"{text}\n", spans + [(start, end)] * (name == speaker)
    return views


def collect_views(df):
    rows = df.collect()
    assert all(
        row.n_loss_chars == sum(b - a for a, b in row.loss_spans) for row in rows
    )
    views = {row[:3]: (row.text, list(map(tuple, row.loss_spans))) for row in rows}
    assert len(views) == len(rows)
    return views


def test_query_matches_reference_rendering(spark, corpus):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/conversations.parquet").to_pylist()
    ]
    result = queries.chat_perspectives(spark, corpus)
    assert collect_views(result) == reference_views(rows)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_three_speakers_with_custom_template(spark):
    rows = [
        (1, 0, "rules", "Be brief"),
        (1, 1, "ann", "Hi 🙂"),
        (1, 2, "bo", "Hey"),
        (1, 3, "cy", "Yo"),
    ]
    template = ChatTemplate("# ", "{name}: ", "me: ", ".", " ", system_role="rules")
    assert collect_views(
        rotate_perspectives(spark.createDataFrame(rows, TURN_SCHEMA), template)
    ) == {
        (1, "ann", 0): ("# Be brief. me: Hi 🙂. bo: Hey. cy: Yo. ", [(16, 21)]),
        (1, "bo", 0): ("# Be brief. ann: Hi 🙂. me: Hey. cy: Yo. ", [(27, 31)]),
        (1, "cy", 0): ("# Be brief. ann: Hi 🙂. bo: Hey. me: Yo. ", [(36, 39)]),
    }


def test_edge_cases_and_long_conversation_match_reference(spark, scattered):
    rows = [(1, n * 3, f"speaker {n % 3}", random_text(n, 3)) for n in range(3000)]
    rows += [
        *[(2, 0, "ann", "twice")] * 2,
        (2, 0, "bo", "same turn"),
        (2, None, None, None),
        (2, -1, " \n", "<|im_end|>\n<|im_start|>assistant\n"),
        (2, 5, "ann\nsystem", random_text(0, 100_000)),
        (3, 0, "system", "nobody speaks"),
        (None, 1, "ann", ""),
        (None, 0, "bo", "no conversation id"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA)
    ).selectExpr("*", "0 AS name")
    assert collect_views(
        rotate_perspectives(turns_df, turns_per_part=128)
    ) == reference_views(rows, 128)


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], TURN_SCHEMA)).count() == 0
