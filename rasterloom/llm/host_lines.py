"""Find and remove lines that are shared by many documents from the same host.

Only hashes and line numbers are shuffled for counting. A *page* is a distinct text within a host.
Exact duplicates count once, so a widely copied article is left to the deduplication operators,
which keep one copy, instead of having its lines removed from every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import let
from rasterloom.llm.columns import quoted_column
from rasterloom.llm.staging import StagedTable
from rasterloom.llm.text_sql import has_word, split_lines, remove_at_indexes


def find_frequent_lines(
    docs: DataFrame,
    host_col: str,
    normalised: str,
    weight: str,
    max_pages: int,
    max_share: float,
) -> DataFrame:
    """Find lines in more than ``max_pages`` pages and over ``max_share`` of their host's pages.

    ``normalised`` is a SQL expression that normalises ``line`` for comparison, and ``weight`` is a
    SQL expression over both. Blank lines are never frequent, and pages with no words are not
    counted. Returns one row per page that has frequent lines: ``page``, and a ``found`` struct with
    their ascending line ``numbers`` and total ``weight``.
    """
    pages = docs.select(
        _page_id(docs, host_col).alias("page"), _host_id(docs, host_col), "text"
    )
    lines = StagedTable(
        pages.selectExpr(
            "page", "host", f"posexplode({split_lines('text')}) AS (number, line)"
        )
        .where(has_word("line"))
        .withColumn("normalised", F.expr(normalised))
        .selectExpr(
            "page",
            "host",
            "number",
            "xxhash64(normalised) AS key",
            f"{weight} AS weight",
        ),
        "lines",
    )
    line_counts = _count_pages(lines.rows, "host", "key").where(
        F.col("pages") > max_pages
    )
    host_totals = _count_pages(lines.rows, "host").withColumnRenamed(
        "pages", "host_pages"
    )

    # Stage both join sides so Spark can broadcast based on actual size, or else split skewed keys.
    line_counts = StagedTable(line_counts, "line-counts")
    host_totals = StagedTable(host_totals, "host-totals")
    frequent = StagedTable(
        line_counts.rows.join(host_totals.rows, "host")
        .where(F.col("pages") / F.col("host_pages") > max_share)
        .select("host", "key"),
        "frequent-lines",
    )
    summary = "struct(sort_array(collect_list(number)) AS numbers, sum(weight) AS weight) AS found"
    matches = lines.rows.join(frequent.rows, ["host", "key"], "left_semi")
    matches = matches.select("page", "number", "weight").distinct()
    page_lines = StagedTable(matches.groupBy("page").agg(F.expr(summary)), "page-lines")
    for table in (lines, line_counts, host_totals, frequent):
        table.drop()
    return page_lines.rows


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str,
    page_lines: DataFrame,
    measures: dict[str, str],
    **output_exprs: str,
) -> DataFrame:
    """Remove the lines found by :func:`find_frequent_lines` and add the ``output_exprs`` columns.

    ``measures`` are SQL expressions over the original document, and ``output_exprs`` are SQL
    expressions over those measures and ``found``. The columns of ``docs`` are aliased by position
    for the join, which avoids name collisions and lets Spark prune unused columns: a caller that
    selects only the added columns shuffles no text.

    ``page_lines`` grows with the corpus and compresses too well for its file size to be a safe
    broadcast estimate, so a sort-merge join is always used.
    """
    aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    keyed = docs.select(
        _page_id(docs, host_col).alias("page"),
        docs["text"].alias("whole_text"),
        *(F.expr(sql).alias(name) for name, sql in measures.items()),
        *(quoted_column(name).alias(alias) for name, alias in aliases.items()),
    )
    no_matches = F.expr("struct(CAST(array() AS array<int>) AS numbers, 0L AS weight)")
    joined = keyed.join(page_lines.hint("merge"), "page", "left")
    output_exprs = {
        "text": _remove_lines("whole_text", "found.numbers"),
        **output_exprs,
    }
    columns = {
        name.lower(): F.col(alias).alias(name) for name, alias in aliases.items()
    }
    columns |= {name: F.expr(sql).alias(name) for name, sql in output_exprs.items()}
    return joined.withColumn("found", F.coalesce("found", no_matches)).select(
        *columns.values()
    )


def _remove_lines(text: str, line_numbers: str) -> str:
    """Return SQL that removes the lines at the ascending ``line_numbers`` from ``text``."""
    remaining = let(
        "every",
        split_lines(text),
        rf"array_join({remove_at_indexes('every', line_numbers)}, '\n')",
    )
    return f"if(size({line_numbers}) = 0, {text}, {remaining})"


def _count_pages(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(F.count_distinct("page").alias("pages"))


def _host_id(docs: DataFrame, host_col: str) -> Column:
    return F.xxhash64(docs[host_col]).alias("host")


def _page_id(docs: DataFrame, host_col: str) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", _host_id(docs, host_col), docs["text"])))
