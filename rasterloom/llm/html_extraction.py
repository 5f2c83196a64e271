"""Main-text extraction by nearest-URL page differencing.

Pages with neighbouring URLs on the same host usually share a template. Each page's text lines are
aligned with those of its neighbours by longest common subsequence, and shared lines are removed.
Differencing cannot detect menus, adverts and comments that vary between pages, and does not work
for a host with a single page, so lines that the markup identifies as boilerplate are also removed.

Only line hashes are sorted and aligned. The HTML is parsed a second time to get the text, which is
cheaper than storing and shuffling it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterloom.llm.alignment import longest_common_subsequence
from rasterloom.llm.batches import Columns, chunks, map_batches, replace_column
from rasterloom.llm.html_lines import LineLabel, page_lines
from rasterloom.llm.staging import StagedTable, with_ordinal
from rasterloom.llm.text_sql import remove_at_indexes

NEIGHBOURS_PER_SIDE = 2

_PAGES_PER_BLOCK = 256
_CHUNK_BYTES = 2 << 20
_OUTLINE_SCHEMA = (
    "outline struct<hashes: array<bigint>, standings: binary, sizes: array<int>>"
)
_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)

# A neighbour containing more than this fraction of a page's candidate text is a near-duplicate.
_DUPLICATE_THRESHOLD = 0.9

Outline = dict[str, Any]


def extract_main_text(
    pages: DataFrame, neighbours_per_side: int = NEIGHBOURS_PER_SIDE
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (the blocks, joined by blank lines), ``n_chars``, and
    ``n_shared_lines`` (the number of lines removed by differencing alone). Each page is compared
    with the preceding and following pages on its host, ordered by URL path and then ``page_id``.
    See :func:`find_template_lines` for which lines are removed.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A
    page whose URL has no host has no neighbours. Duplicate rows count once and get the same text.
    Pages are never truncated, other columns are ignored, and empty input gives an empty result.
    """

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in chunks(batches, "neighbours", _PAGES_PER_BLOCK):
            pairs = zip(batch["outline"].to_pylist(), batch["neighbours"].to_pylist())
            yield batch["page"], [
                find_template_lines(*pair, 2 * neighbours_per_side) for pair in pairs
            ]

    keyed_df = pages.selectExpr(
        "struct(page_id, url, xxhash64(html) AS html_hash) AS page", "html"
    )
    staged_outlines = StagedTable(
        replace_column(
            keyed_df, "html", _build_outlines, _OUTLINE_SCHEMA, _CHUNK_BYTES
        ),
        "outlines",
    )
    neighbours_df = _with_neighbours(staged_outlines.rows, neighbours_per_side)
    schema = (
        f"page {keyed_df.schema['page'].dataType.simpleString()}, shared array<int>"
    )
    template_lines_df = map_batches(neighbours_df, diff_pages, schema).where(
        "size(shared) > 0"
    )
    staged_template_lines = StagedTable(template_lines_df, "shared-lines")
    staged_outlines.drop()

    candidates_df = replace_column(
        keyed_df, "html", _extract_candidate_lines, "lines array<string>", _CHUNK_BYTES
    )
    joined_df = candidates_df.join(staged_template_lines.rows, "page", "left")
    texts_df = joined_df.withColumn(
        "shared", F.coalesce("shared", F.array())
    ).selectExpr(
        "page.page_id",
        "page.url",
        rf"array_join({remove_at_indexes('lines', 'shared')}, '\n\n') AS text",
        "bigint(size(shared)) AS n_shared_lines",
    )
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def find_template_lines(
    page: Outline, neighbours: list[Outline], max_neighbours: int
) -> list[int]:
    """Return the indexes of template lines among a page's candidates (not excluded by markup).

    A line is a template line if it aligns with at least half of the neighbours. Near-duplicates of
    the page are ignored, since they say nothing about the template. A line marked up as article
    content must align with all ``max_neighbours`` neighbours.
    """
    non_duplicates = [
        other for other in neighbours if not _is_near_duplicate(page, other)
    ]
    votes = Counter(
        line
        for other in non_duplicates
        for line in longest_common_subsequence(page["hashes"], other["hashes"])
    )
    thresholds = {
        LineLabel.OPEN: max(len(non_duplicates) / 2, 1),
        LineLabel.DECLARED: max_neighbours,
    }
    candidates = (
        (line, thresholds[label])
        for line, label in enumerate(page["standings"])
        if label in thresholds
    )
    return [
        index
        for index, (line, min_votes) in enumerate(candidates)
        if votes[line] >= min_votes
    ]


def _is_near_duplicate(page: Outline, other: Outline) -> bool:
    other_hashes = set(other["hashes"])
    shared_chars = sum(
        size
        for line_hash, size in zip(page["hashes"], page["sizes"])
        if line_hash in other_hashes
    )
    return shared_chars > _DUPLICATE_THRESHOLD * sum(page["sizes"])


def _with_neighbours(outlines_df: DataFrame, neighbours_per_side: int) -> DataFrame:
    """Add a ``neighbours`` column with the outlines of each page's nearest pages by URL.

    The globally sorted pages are split into overlapping blocks. This avoids skew when one host has
    most of the pages, and the overlap keeps neighbours correct at block boundaries.
    """
    parsed_df = outlines_df.dropDuplicates(["page"]).withColumns(
        {
            "host": F.lower(F.regexp_extract("page.url", _URL_PATTERN, 1)),
            "path": F.regexp_extract("page.url", _URL_PATTERN, 2),
        }
    )
    ordered_df = with_ordinal(parsed_df.where("host != ''"), "host", "path", "page")
    first_block, last_block = (
        f"(ordinal {sign} {neighbours_per_side}) div {_PAGES_PER_BLOCK}"
        for sign in "-+"
    )
    blocks_df = ordered_df.withColumn(
        "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
    )
    host_window = Window.partitionBy("block", "host").orderBy("ordinal")
    offsets = [
        offset
        for offset in range(-neighbours_per_side, neighbours_per_side + 1)
        if offset
    ]
    neighbours_col = F.array(
        *(F.lag("outline", offset).over(host_window) for offset in offsets)
    )
    neighbours_df = blocks_df.withColumn("neighbours", neighbours_col).where(
        f"block = ordinal div {_PAGES_PER_BLOCK}"
    )
    return neighbours_df.select(
        "page", "outline", F.array_compact("neighbours").alias("neighbours")
    )


def _build_outlines(html_column: pa.Array) -> Columns:
    outlines = []
    for lines in map(page_lines, html_column.to_pylist()):
        hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        sizes = [len(line.text) if line.standing else 0 for line in lines]
        labels = bytes(line.standing for line in lines)
        outlines.append({"hashes": hashes, "standings": labels, "sizes": sizes})
    return [outlines]


def _extract_candidate_lines(html_column: pa.Array) -> Columns:
    pages = map(page_lines, html_column.to_pylist())
    return [[[line.text for line in lines if line.standing] for lines in pages]]
