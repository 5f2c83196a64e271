"""Line deduplication by site-relative frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.llm.host_lines import remove_frequent_lines, find_frequent_lines

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 5

_TRIMMED_LINE = r"btrim(line, ' \t\r\u000B\u000C')"


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, since any line exceeds the ratio on a
    small host. Lines are compared exactly after trimming whitespace, and blank lines are kept. Adds
    ``n_removed_lines`` and ``n_removed_chars``, replacing input columns with those names.

    Every row is returned, with empty text if all its lines were removed. Null and empty texts are
    unchanged and are not counted as pages. Null hosts are grouped as one host. Exact copies and
    duplicate rows count as one page and get the same result. Texts are never truncated, and empty
    input gives an empty result.
    """
    frequent_lines = find_frequent_lines(
        docs,
        host_col,
        normalised=_TRIMMED_LINE,
        weight="length(line)",
        max_pages=min_pages - 1,
        max_share=ratio,
    )
    return remove_frequent_lines(
        docs,
        host_col,
        frequent_lines,
        measures={},
        n_removed_lines="bigint(size(found.numbers))",
        n_removed_chars="found.weight",
    )
