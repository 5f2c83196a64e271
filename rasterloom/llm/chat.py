"""Chat formatting by perspective rotation: each participant in turn is the assistant.

Implemented entirely in Spark SQL, so no Python runs on the executors. Splitting conversations and
finding their speakers uses only key columns. Texts are collected once, before being replicated
for each perspective.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate, compute, quote
from rasterloom.llm.staging import StagedTable, with_ordinal
from rasterloom.operators.skew import skew_join, lookup_join
from rasterloom.runtime import checkpoint

TURNS_PER_PART = 512
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around each turn. ``{name}`` in ``user`` is replaced with the speaker's name.

    Turns with the ``system_role`` are instructions: they appear in every perspective, and that role
    is never rendered as the assistant.
    """

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name={name}\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    system_role: str = "system"


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once per
    participant, with that ``speaker`` as the assistant and the others as named users.

    Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text``, ``loss_spans`` and
    ``n_loss_chars``. The spans (``start``, ``end``, in code points, end exclusive) define the loss
    mask: they cover the speaker's messages and their end markers. They are computed from lengths,
    so text that resembles a marker cannot shift them. A conversation with more than
    ``turns_per_part`` turns is split into parts whose texts concatenate to the full conversation;
    no task holds more than one part of it.

    Turns are ordered by ``turn`` (nulls last), then by speaker and text hash. Duplicate rows are
    dropped. A null or blank role becomes the speaker ``unknown``, null text is treated as empty,
    and rows with a null ``conv_id`` form one conversation. Empty input and conversations with only
    system turns produce no rows. Text is never truncated, and other columns are ignored.
    """
    name_sql = rf"coalesce(nullif(trim(regexp_replace(role, r'\s+', ' ')), ''), '{UNKNOWN_SPEAKER}')"
    cleaned = turns.selectExpr(
        "conv_id", "turn", f"{name_sql} AS name", "coalesce(text, '') AS text"
    )

    # Wrap the join keys in structs so that joins are null-safe for ids and turns.
    keyed = cleaned.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL AS unnumbered, turn, name, xxhash64(text) AS text_hash) AS place",
        "text",
    )
    keys = checkpoint(keyed.drop("text").distinct())
    overflow_turns = _assign_overflow_parts(keys, turns_per_part)
    speakers = keys.selectExpr("conversation", "place.name AS speaker").distinct()
    parts = (
        overflow_turns.drop("place")
        .union(keys.selectExpr("conversation", "0L"))
        .distinct()
    )
    participants = speakers.where(F.col("speaker") != template.system_role)
    perspectives = skew_join(parts, participants, ["conversation"], "part", "speaker")

    grouped = aggregate(
        keyed.join(overflow_turns, ["conversation", "place"], "left").fillna(
            0, ["part"]
        ),
        ["conversation", "part"],
        turns="sort_array(collect_set(struct(place, text)))",
    )
    return _render_turns(
        grouped.join(perspectives.hint("merge"), ["conversation", "part"]), template
    )


def _assign_overflow_parts(keys: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign a ``part`` to turns beyond the first part; no task holds a whole conversation."""
    ordered = with_ordinal(keys, "conversation", "place")
    first_ordinals = aggregate(ordered, ["conversation"], opening="min(ordinal)")
    with_parts = lookup_join(
        ordered, first_ordinals, ["conversation"], "ordinal"
    ).selectExpr(
        "conversation", "place", f"(ordinal - opening) div {turns_per_part} AS part"
    )
    return StagedTable(with_parts.where("part > 0"), "later-turns").rows


def _render_turns(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each row's ``turns`` and loss spans with its ``speaker`` as the assistant."""
    user_header = ", t.place.name, ".join(map(quote, template.user.split("{name}")))
    header = f"""CASE t.place.name WHEN {quote(template.system_role)} THEN {quote(template.system)}
        WHEN speaker THEN {quote(template.assistant)} ELSE concat({user_header}) END"""
    turn_text = f"concat({header}, t.text, {quote(template.end + template.separator)})"
    rendered = f"transform(turns, t -> struct(t.place.name = speaker AS own, {turn_text} AS text))"

    next_offset = "so_far.size + length(t.text)"
    start = f"so_far.size + {len(template.assistant)}"
    end = f"{next_offset} - {len(template.separator)}"
    spans = f"""aggregate(
        shown,
        struct(0L AS size, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans),
        (so_far, t) -> struct({next_offset} AS size, if(
            t.own, array_append(so_far.spans, struct({start} AS start, {end} AS end)), so_far.spans
        ) AS spans)).spans"""
    return compute(compute(perspectives, shown=rendered), loss_spans=spans).selectExpr(
        *("conversation.conv_id", "speaker", "part"),
        "bigint(size(shown)) AS n_turns",
        "concat_ws('', shown.text) AS text",
        "loss_spans",
        "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start) AS n_loss_chars",
    )
