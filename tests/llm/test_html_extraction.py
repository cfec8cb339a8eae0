"""Tests for diff-based text extraction on synthetic sites, with and without semantic markup."""

import html
import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sokolens.llm import queries
from sokolens.llm.alignment import longest_common_subsequence
from sokolens.llm.documents import PAGE_SCHEMA
from sokolens.llm.expressions import create_local_table
from sokolens.llm.html_extraction import extract_main_text
from sokolens.llm.html_lines import parse_page
from sokolens.llm.page_difference import extract_article_text
from sokolens.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, prose

# No tags or class names identify the page regions, and boilerplate also appears inside the article.
NON_SEMANTIC_TEMPLATE = """<title>{title}</title>
    <div class=a><div>The Daily Example</div><a href=/>Home</a> <a href=/x>News</a></div>
    <div class=b><div class=c><h1>{title}</h1><div class=d>{first}<div class=e>Scroll on for more</div>{rest}
    <p>Thank you for reading The Daily Example, your source of made-up news.</p></div>
    <div class=f><h3>What others think</h3><div class=g><b>Reader</b><p>{comment}</p></div></div></div>
    <div class=h><h3>Most read</h3><p>{advert}</p></div></div><div class=i>Imprint and terms of use</div>"""
FLAT_TEMPLATE = (
    "<p>Welcome to our pages</p><p>{title}</p>{first}{rest}<p>Write to the editors</p>"
)
SEMANTIC_TEMPLATE = """<body class=has-sidebar><form><header><h1>Site</h1></header><div id=cookieNotice>{advert}</div><main>
    <article class="post tag-cookies"><header><h1>{title}</h1></header>{first}<aside>{advert}</aside>
    <section>{rest}</section><form><label>{advert}</label></form>
    <section><h2>2 comments</h2><article>{comment}</article></section></article></main>
    <footer>{advert}</footer></form>"""


def story(number: int, paragraphs: int = 3) -> list[str]:
    return [
        prose(number, 5),
        *(prose(1000 * i + number, 40) for i in range(1, paragraphs + 1)),
    ]


def render_page(template: str, lines: list[str], seed: int = 0) -> str:
    title, first, *rest = lines
    noise = {
        "comment": prose(-2 * seed - 90_000, 60),
        "advert": prose(-2 * seed - 90_001, 12),
    }
    return template.format(
        title=title,
        first=f"<p>{first}</p>",
        rest="".join(f"<p>{line}" for line in rest),
        **noise,
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_char in enumerate(right):
            lengths.append(
                max(
                    prev_lengths[i] + (left_char == right_char),
                    prev_lengths[i + 1],
                    lengths[-1],
                )
            )

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[i] in remaining for i in indices)


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &eacute;&#x1F525;&lt;p&gt;<P>d<br>e",
            ["a bc &amp; é\N{FIRE}<p>", "d", "e"],
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            '<p>a<span hidden>x</span>b<div style="display: none"><p>y</div><button>z</button></i></div>',
            ["ab"],
        ),
        ("<![odd[ x ]]><p>1 < 2 <", ["1 < 2 <"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["text", "code", "implied ends", "hidden", "broken", "deep"],
)
def test_parses_markup_into_lines(markup, lines):
    assert extract_article_text(parse_page(markup), []) == "\n".join(lines)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|[^<]+", NON_SEMANTIC_TEMPLATE + SEMANTIC_TEMPLATE)
            + ["<", "<!", "<li>", "<td>"]
        )
    )
)
def test_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    neighbour = parse_page("".join(fragments[::2]))
    assert set(extract_article_text(page, [neighbour]).splitlines()) <= {
        line.text for line in page.lines
    }


@pytest.mark.parametrize(
    "site",
    [NON_SEMANTIC_TEMPLATE, FLAT_TEMPLATE, SEMANTIC_TEMPLATE],
    ids=["opaque", "flat", "marked"],
)
def test_removes_boilerplate(site):
    page, *neighbours = (
        parse_page(render_page(site, story(number), number)) for number in range(5)
    )
    assert extract_article_text(page, neighbours).split("\n") == story(0)
    assert (extract_article_text(page, []).split("\n") == story(0)) == (
        site is SEMANTIC_TEMPLATE
    )


def test_keeps_form_that_wraps_whole_page():
    assert (
        extract_article_text(
            parse_page("<form><nav>Menu</nav><h2>Story</h2><p>Told here</form>"), []
        )
        == "Story\nTold here"
    )
    assert (
        extract_article_text(
            parse_page("<nav>Menu</nav><form><h2>Sign in</h2><p>Your name</form>"), []
        )
        == ""
    )


def test_keeps_text_duplicated_or_quoted_by_neighbours():
    stories = [story(0), story(0), [*story(1), story(0)[2]], story(2), story(3)]
    page, *neighbours = (
        parse_page(render_page(NON_SEMANTIC_TEMPLATE, lines, seed))
        for seed, lines in enumerate(stories)
    )
    assert extract_article_text(page, neighbours).split("\n") == story(0)


def test_query_extracts_article_from_every_sample_page(spark, tables):
    expected = []
    for page in pq.read_table(tables / "sf0.01" / "pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, str(tables / "sf0.01")).drop("neighbour_ids"),
        expected,
    )


def test_neighbours_share_host_and_section_regardless_of_partitioning(spark):
    sections = [
        ("https://a.example/blog/", FLAT_TEMPLATE),
        ("http://A.example:80/news/", NON_SEMANTIC_TEMPLATE),
    ]
    sections.append(("https://b.example/blog/", FLAT_TEMPLATE.replace("our", "other")))
    rows = [
        (i, f"{url}{i}#top", render_page(template, story(i), i))
        for i, (url, template) in enumerate(sections * 12)
    ]
    Random(8).shuffle(rows)
    results = []
    for partitions in ("1", "17"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                sorted(
                    extract_main_text(
                        spark.createDataFrame(rows, PAGE_SCHEMA)
                    ).collect()
                )
            )

    assert results[0] == results[1]
    assert [row.text.split("\n") for row in results[0]] == list(map(story, range(36)))
    assert all(
        [neighbour_id % 3 for neighbour_id in row.neighbour_ids]
        == [row.page_id % 3] * 4
        for row in results[0]
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_page = "".join(f"<p>{line}</p>" for line in LONG_TEXT.split("\n"))
    rows = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://a.example/3", long_page, LONG_TEXT),
        (4, None, "<nav>Menu</nav><p>No address", "No address"),
        (None, "no url", "Just \N{FIRE} text", "Just \N{FIRE} text"),
        *[(5, "http://a.example/5", "<p>Stored five times", "Stored five times")] * 5,
    ]
    pages = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, text string").selectExpr(
        "*", "1 AS key", "2 AS part"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_same_rows(extract_main_text(pages).drop("neighbour_ids"), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def make_site_rows(template: str, page_ids: Iterable[int]) -> list[tuple]:
    return [
        (i, f"http://a.example/{i:02}", render_page(template, story(i), i))
        for i in page_ids
    ]


def extract_across_partitionings(spark, rows: list[tuple]) -> dict:
    results = []
    for partitions in ("1", "17"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                sorted(
                    extract_main_text(
                        create_local_table(spark, rows, PAGE_SCHEMA)
                    ).collect()
                )
            )
    assert results[0] == results[1] and len(results[0]) == len(rows)
    return {row.page_id: row for row in results[0]}


@pytest.mark.parametrize("times", [3, 1000])
@pytest.mark.parametrize(
    "site",
    [FLAT_TEMPLATE, NON_SEMANTIC_TEMPLATE],
    ids=["equal copies", "changing adverts"],
)
def test_selects_distinct_neighbours_despite_duplicate_pages(spark, site, times):
    url_suffixes = ("", "#top", "?utm_source=feed")
    duplicate_ids = range(100, 99 + times)
    rows = [
        (i, f"http://a.example/02{url_suffixes[i % 3]}", render_page(site, story(2), i))
        for i in duplicate_ids
    ]
    story_numbers = {i: i for i in range(5)} | dict.fromkeys(duplicate_ids, 2)
    for page_id, row in extract_across_partitionings(
        spark, rows + make_site_rows(site, range(5))
    ).items():
        assert row.text.split("\n") == story(story_numbers[page_id])
        assert sorted(story_numbers[i] for i in [page_id, *row.neighbour_ids]) == list(
            range(5)
        )


def test_excludes_empty_pages_from_neighbours(spark):
    empty_pages = [
        (i, "http://a.example/02", (None, "", "<script>x</script>")[i % 3])
        for i in range(100, 160)
    ]
    results = extract_across_partitionings(
        spark, make_site_rows(FLAT_TEMPLATE, range(4)) + empty_pages
    )
    assert [results[page_id].text.split("\n") for page_id in range(4)] == list(
        map(story, range(4))
    )
    assert all(
        (results[page_id].text, results[page_id].neighbour_ids) == ("", [])
        for page_id, _, _ in empty_pages
    )


def test_neighbour_search_skips_all_pages_that_reprint_the_article(spark):
    reprints = [
        (i, f"http://a.example/{i:02}", render_page(FLAT_TEMPLATE, story(i) + story(0)))
        for i in range(1, 60)
    ]
    row = extract_across_partitionings(
        spark, reprints + make_site_rows(FLAT_TEMPLATE, [0, *range(60, 66)])
    )[0]
    assert (row.text.split("\n"), row.neighbour_ids) == (story(0), [60, 61, 62, 63])
