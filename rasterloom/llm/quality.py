"""Quality rules based on per-document metrics and cross-document line frequency within a host.

Implemented entirely in Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rasterloom.functions.sql import let
from rasterloom.llm.host_lines import remove_frequent_lines, find_frequent_lines
from rasterloom.llm.text_sql import BLANK, has_word, split_lines, words

# Normalise case, whitespace and numbers before comparing lines.
_SINGLE_SPACED = rf"regexp_replace(line, r'{BLANK}{{2,}}|[\x09-\x0D]', ' ')"
_NORMALISED_LINE = f"lower(regexp_replace(trim({_SINGLE_SPACED}), '[0-9]+', '0'))"
_LINE_WORD_COUNT = (
    "1 + octet_length(normalised) - octet_length(replace(normalised, ' '))"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated trigrams. A line is removed if the
    distinct documents of its host that contain it exceed both ``max_line_documents`` in number and
    ``max_line_share`` as a fraction. A document is flagged as ``depleted`` if line removal drops
    more than ``max_removed_share`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.02
    max_removed_share: float = 0.5


def apply_quality_rules(
    docs_df: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flags for each row, and remove frequent lines from ``text``.

    ``docs_df`` must contain ``text`` and ``host_col``. Adds the following columns, replacing any
    input columns of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words``, all computed on the original text;
    - ``n_removed_lines`` and ``n_removed_words``;
    - ``base_failed``, ``depleted``, and ``kept``, which is true if both are false.

    Null text has no words, fails the base rules and stays null. Null hosts are grouped as one host.
    Exact duplicates within a host count as one document, and duplicate rows get the same result.
    Texts of any length are processed in full, in O(n log n). Empty input gives an empty result.
    """
    frequent_lines = find_frequent_lines(
        docs_df,
        host_col,
        normalised=_NORMALISED_LINE,
        weight=_LINE_WORD_COUNT,
        max_pages=rules.max_line_documents,
        max_share=rules.max_line_share,
    )
    metrics = {
        "counts": _word_counts("text"),
        "n_symbols": "bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]'))",
        "n_dup_lines": _count_duplicate_lines("text"),
    }
    base_failed = (
        f"counts.n_words < {rules.min_words}"
        f" OR 100 * counts.n_repeat_words > {rules.max_repeat_percent} * counts.n_words"
    )
    depleted = f"found.weight > {rules.max_removed_share} * counts.n_words"
    return remove_frequent_lines(
        docs_df,
        host_col,
        frequent_lines,
        metrics,
        n_words="counts.n_words",
        word_chars="counts.word_chars",
        n_symbols="n_symbols",
        n_dup_lines="n_dup_lines",
        n_repeat_words="counts.n_repeat_words",
        n_removed_lines="bigint(size(found.numbers))",
        n_removed_words="found.weight",
        base_failed=base_failed,
        depleted=depleted,
        kept=f"NOT ({base_failed} OR {depleted})",
    )


def _word_counts(text: str) -> str:
    counts = f"""struct(
        bigint(size(w)) AS n_words,
        bigint(length(concat_ws('', w))) AS word_chars,
        bigint(if(size(w) < 4, 0, {_count_repeat_words('w')})) AS n_repeat_words)"""
    return let("w", words(text), counts)


def _count_repeat_words(tokens: str) -> str:
    """Build SQL that counts the words covered by repeated trigrams.

    Hashes are compared first, which is cheap; only trigrams with equal hashes are compared as text.
    """
    trigram = f"{tokens}[i], {tokens}[i + 1], {tokens}[i + 2]"
    candidate_starts = _duplicate_key_positions(
        f"transform(sequence(0, size({tokens}) - 3), i -> shiftleft(bigint(hash({trigram})), 32) + i)",
        key="shiftright({}, 32)",
        position="int({} & 2147483647)",
    )
    duplicate_starts = _duplicate_key_positions(
        f"transform({candidate_starts}, i -> struct(concat_ws(' ', {trigram}) AS three, i AS start))",
        key="{}.three",
        position="{}.start",
    )
    return f"size(array_distinct(flatten(transform({duplicate_starts}, i -> array(i, i + 1, i + 2)))))"


def _duplicate_key_positions(entries: str, key: str, position: str) -> str:
    """Build SQL that returns the ``position`` of each entry with a duplicate ``key``.

    Sorting makes equal keys adjacent, so each entry is compared only with its neighbours.
    """
    current_key, prev_key, next_key = (
        key.format(f"get(ordered, k + {offset})") for offset in (0, -1, 1)
    )
    duplicates = (
        f"filter(ordered, (entry, k) -> {current_key} IN ({prev_key}, {next_key}))"
    )
    positions = f"transform({duplicates}, entry -> {position.format('entry')})"
    return let("ordered", f"sort_array({entries})", positions)


def _count_duplicate_lines(text: str) -> str:
    non_blank_lines = f"filter({split_lines(text)}, line -> {has_word('line')})"
    return let(
        "worded", non_blank_lines, "bigint(size(worded) - size(array_distinct(worded)))"
    )
