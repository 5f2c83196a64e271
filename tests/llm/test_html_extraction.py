"""All HTML pages in this module are synthetic test data."""

import html
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rasterloom.llm import queries
from rasterloom.llm.alignment import longest_common_subsequence
from rasterloom.llm.html_extraction import extract_main_text
from rasterloom.llm.html_lines import page_lines
from tests.llm.support import count_rows, random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_nonsemantic_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    blocks = [f"Welcome to {section}", *paragraphs, f"Imprint of {section}"]
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
@settings(max_examples=500, deadline=None)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (a == b), lengths[i][j + 1], lengths[i + 1][j]
            )
    matched = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert matched == sorted(set(matched)) and len(matched) == lengths[-1][-1]
    assert all(left[index] in right_iter for index in matched)


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp; b&#33;\n <b>c</b>d<br>e<p>f &lt;p&gt;", ["a & b! cd e", "f <p>"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            ["x"],
        ),
        (
            '<p class="cookie-notice">c<p>x<div id="userComments"><article>c</article></div>',
            ["x"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1></header><p>x<footer>f</footer></article>",
            ["T", "x"],
        ),
        (
            '<form class="page"><div>out</div><main><p>the body</p></main></form>',
            ["the body"],
        ),
        (
            '<div class="has-sidebar"><p hidden>h</p><p>x <span class="ad">ad</span>y</p></div>',
            ["x y"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>See <a href="/">it</a>',
            ["See it"],
        ),
        (
            "<p>a long body text, not marked up</p><article>more</article>",
            ["a long body text, not marked up", "more"],
        ),
        (
            "</div></p><![odd[ x ]]><table><tr><td>a<td>b<tr><td>c</table>",
            ["a", "b", "c"],
        ),
    ],
)
def test_filters_boilerplate_by_markup(page, expected):
    assert [line.text for line in page_lines(page) if line.standing] == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        ("""<P title="a > b" lang='c>d'>x < y<DIV CLASS=ad>z</DIV>""", ["x < y"]),
        ("a<!-->b<!-- <p> --!>c<?xml?>d<SCRIPT>1<2</scripts></Script >e", ["abcde"]),
        ('<script src="s.js"/><svg/><p>x</p><p><a href=/b/>Blog</a>', ["x"]),
        ("<p>x<!-- never closed <p>y", ["x"]),
        ('<p>x<a href="cut off', ["x"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="huge reference"),
    ],
)
def test_parses_unusual_and_malformed_markup(page, expected):
    assert [line.text for line in page_lines(page) if line.standing] == expected


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "</", "<script ", "<style></style "]
)
def test_parses_unterminated_markup_in_linear_time(opening):
    start = time.process_time()
    assert page_lines("<p>x</p>" + opening * 200_000)[0].text == "x"
    assert time.process_time() - start < 10


def test_query_returns_each_article(spark, corpus):
    expected = {}
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = "".join(
            re.findall(r"(?s)<article>(.*)</article>", page["html"] or "")
        )
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page["page_id"], page["url"], text, len(text)] = 1
    assert (
        count_rows(
            queries.page_texts(spark, corpus), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_page_diffing_removes_section_templates_on_large_host(spark, scattered):
    sections = "news", "shop", "wiki"
    rows = [
        (
            n,
            f"http{'s' * (n % 2)}://Big.example/{sections[n % 3]}/{n}",
            make_nonsemantic_page(sections[n % 3], random_text(n, 9)),
        )
        for n in range(900)
    ]
    result = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert count_rows(result, "page_id", "text", "n_shared_lines") == {
        (n, random_text(n, 9), 2): 1 for n in range(900)
    }


def test_handles_duplicates_single_page_hosts_and_edge_cases(spark):
    story = [random_text(n, 20) for n in range(3)]
    long_story = [random_text(n, 8) for n in range(10, 20_000)]
    make_article = (
        "<article><h1>{0}</h1><p>{0} {0} {0}</p><p>Tell a friend</p></article>".format
    )
    rows = [
        *[(1, "http://a.example/1", make_nonsemantic_page("a", *story))] * 2,
        (2, "http://a.example/1?print", make_nonsemantic_page("a", *story, "printed")),
        (3, "http://a.example/2", make_nonsemantic_page("a", *long_story)),
        (4, "http://alone.example/", make_nonsemantic_page("a", "own")),
        (5, None, make_nonsemantic_page("a", "no url")),
        (None, "http://a.example/3", None),
        (7, "", ""),
        *(
            (n, f"http://b.example/{n}", make_article(random_text(n, 5)))
            for n in range(10, 15)
        ),
    ]
    result = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    actual = Counter(
        (row.page_id, tuple(row.text.split("\n\n"))) for row in result.collect()
    )
    assert sum(actual.values()) == len(rows)
    assert actual[1, tuple(story)] == 2
    assert actual.keys() >= {
        (2, (*story, "printed")),
        (3, tuple(long_story)),
        (4, ("Welcome to a", "own", "Imprint of a")),
        (5, ("Welcome to a", "no url", "Imprint of a")),
        (None, ("",)),
        (7, ("",)),
        (12, (random_text(12, 5), " ".join([random_text(12, 5)] * 3))),
    }


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0
