"""Test main-text extraction on sample and synthetic HTML pages."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from rowtide.llm.queries import page_main_text, read_table
from tests.llm.support import generate_text, read_table_rows, collect_sorted_tuples
from tests.support import frame

PAGE_SCHEMA = "page_id long, url string, html string"
ONE = generate_text(1, 40)
TWO = generate_text(2, 60)
NOISE = generate_text(3, 300)
MENU = "<ul>" + "<li><a href='/x?a>b'>link</a>" * 8 + "</ul>"


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_weights(read_table(spark, sample_dir, "pages").filter("page_id % 2 = 0"))


def expected_article_text(page):
    inner_html = re.sub(
        "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_max_subarray_matches_brute_force(scores):
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    rows = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, expected_article_text(page), len(expected_article_text(page)))
        for page_id, url, page in rows
    ]
    assert collect_sorted_tuples(page_main_text(spark, sample_dir)) == sorted(expected)


def test_fitted_weights_extract_held_out_articles_without_semantic_tags(
    weights, sample_dir
):
    pages = [
        page
        for page_id, page in read_table_rows(sample_dir, "pages", "page_id", "html")
        if page_id % 2
    ]
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]

    def exact_match_rate(model):
        return sum(
            model.main_text(stripped) == expected_article_text(page)
            for stripped, page in zip(stripped_pages, pages)
        ) / len(pages)

    assert exact_match_rate(weights) > 0.9 > exact_match_rate(TokenWeights())


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU}</header>"
        f"<main><article><p>{ONE}<p>{TWO}</article></main><p>{NOISE}",
        f"<article><p>{ONE}</p><div class='ad-slot'>{NOISE}</div>"
        f"<form>Mail<input></form><p>{TWO}</article>",
        f"<div>{MENU}</div><div><p>{ONE}</p><p>{TWO}</p></div>"
        f"<div id=comments><article>{NOISE}</article></div>",
        f"<body class='has-sidebar'><form><main><p>{ONE}<p>{TWO}</main>"
        f"<aside>{NOISE}</aside></form>",
        f"<div class='cookie-notice'>{NOISE}</div><div>{ONE}</div><div>{TWO}</div>"
        f"{MENU}<div>legal</div>",
        f"<div><p>{ONE}</p><aside>{MENU * 9}</aside><p>{TWO}</p></div><footer>{NOISE}",
        f"<P>{ONE}<SCRIPT>if (a<b) x='</p>'</SCRIPT><!-- <p>{NOISE} -->"
        f"<p hidden>{NOISE}<p>{TWO}<style>{NOISE}",
        f"<table><tr><td>{MENU}<td><p>{ONE}<p>{TWO}<tr><td>legal</table>",
    ],
    ids=[
        "outside",
        "inside",
        "comments",
        "wrapped",
        "divs",
        "interrupted",
        "hidden",
        "table",
    ],
)
def test_removes_boilerplate_across_layouts(weights, page):
    assert weights.main_text(page) == f"{ONE}\n{TWO}"


def test_preserves_short_blocks_and_lists_without_article_tag(weights):
    blocks = ["Title", "a short line", "first item", "second item", "the end"]
    article = "<h2>{}</h2><div>{}</div><ol><li>{}<li>{}</ol><div>{}</div>".format(
        *blocks
    )
    assert weights.main_text(f"<nav>{MENU}</nav>{article}{MENU}").split("\n") == blocks


def test_decodes_entities_normalizes_whitespace_and_separates_blocks(weights):
    page = "<article><header><h1> A&amp;B </h1></header>"
    page += "x &lt;p&gt; 1 < 2\n un<b>broken</b><br>line<li>&#x1F642;"
    assert weights.main_text(page) == "A&B\nx <p> 1 < 2 unbroken line\n🙂"


@pytest.mark.parametrize(
    "unit", ["<div>", "<b><p>", "<a x='", "<", "<!--", "</i>", "&#", "&#9", "<x a=b "]
)
def test_parses_pathological_markup_in_linear_time(weights, unit):
    start_time = time.process_time()
    weights.main_text(unit * 50_000 + "9" * 5000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(4, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "plain"),
        (3, "u", "<nav>only</nav>"),
    ]
    pages_df = frame(
        spark, [*rows, *[(4, "u", f"<p>{long_text}")] * 2], PAGE_SCHEMA
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (4, long_text),
    ]
    assert (
        collect_sorted_tuples(extract_main_text(pages_df), "page_id", "text")
        == expected
    )
    assert extract_main_text(frame(spark, [], PAGE_SCHEMA)).count() == 0
