"""Tests for removing templates by frequency and boilerplate by markup. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluidledger.llm import queries
from fluidledger.llm.html_page import Page
from fluidledger.llm.site_templates import extract_main_text
from fluidledger.llm.tables import read_corpus_table
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_same_rows, collect_sorted_rows

BLURB = generate_text(30, -1)
TEXT = generate_text(30, 1000)
MORE = generate_text(20, 1001)
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <a/href> </a> <h1> <article> </div> <div> < > = ' x".split()
)


def make_page_with_unmarked_boilerplate(text: str, page_id: int = 0) -> str:
    """Build a page whose boilerplate is detectable only by its repetition across pages."""
    return f'<div><p>{text}</p><div data-n="{page_id}"><p>{BLURB}</p></div></div>'


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_removes_subtree_only_on_host_where_it_repeats(request, session):
    urls = [
        "https://A.example/x",
        "http://user@a.example:80",
        "//a.example?q",
        "a.example/y",
    ]
    rows = [
        (i, url, make_page_with_unmarked_boilerplate(generate_text(20, 10 + i), i))
        for i, url in enumerate(urls)
    ]
    rows += [
        (8, "https://b.example/", make_page_with_unmarked_boilerplate(TEXT)),
        (9, None, make_page_with_unmarked_boilerplate(TEXT)),
    ]
    result_df = extract_main_text(
        table(request.getfixturevalue(session), "pages", rows)
    )
    assert collect_sorted_rows(result_df, "page_id", "text", "n_template_parts") == [
        *((i, generate_text(20, 10 + i), 1) for i in range(4)),
        *((i, f"{TEXT}\n\n{BLURB}", 0) for i in (8, 9)),
    ]


def test_removes_rotating_banner_but_keeps_equally_frequent_paragraph(spark):
    texts = [(generate_text(30, 10 + i), generate_text(10, i % 8)) for i in range(24)]
    page = "<div><p>{}</p><div>Offer number {}</div><p>{}</p></div>"
    rows = [
        (i, "//a", page.format(unique, i % 8, repeated))
        for i, (unique, repeated) in enumerate(texts)
    ]
    result_df = extract_main_text(table(spark, "pages", rows))
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(map("\n\n".join, texts))
    )


def test_keeps_duplicate_articles_but_removes_line_shared_by_all(spark):
    texts = [TEXT] * 30 + [generate_text(20, 10 + i) for i in range(5)]
    page = "<nav>{}</nav><article><p>{}</p><p>Follow us.</p></article>"
    rows = [
        (i, "https://a.example/", page.format(i, text)) for i, text in enumerate(texts)
    ]
    result_df = extract_main_text(table(spark, "pages", rows))
    assert collect_sorted_rows(result_df, "page_id", "text") == list(enumerate(texts))


@pytest.mark.parametrize(
    "page",
    [
        "<title>x</title><script>'</p><p>x'</script><style>p{{}}</style><p>{0}<!-- <p>x --><p>{1}",
        "<header><h1>Site</h1></header><main><p>{0}</p><aside>x</aside><p>{1}</p></main><p>x</p>",
        '<div class="has-sidebar"><p>{0}</p><div class="adSlot">x</div><p>{1}<b hidden>x</b></div>',
        '<article><p>{0}<p>{1}</article><div id="comments"><article><p>{2}{2}{2}</article></div>',
        "<article><p>{0}<p>{1}<div><article>{2}</article></div></article>",
        '<main><div class="k"><p>{0}<p>{1}</div><div class="m"><div><p>{2}</div></div></main>',
        '<div><section id="a"><p>{0}</section><section id="b"><p>{1}</section></div><div>x</div>',
        "<form><article><p>{0}</p><form>Name <input></form><p>{1}</p></article></form>",
        '<div><ul><li><a href="/">Home<li><a href="/b">News</a></ul><p>{0}</p><p>{1}</p></div>',
        "<div><p>{0}</p><p>{1}</p><h3>2 Comments</h3><p>{2}</p></div>",
        '<table><tr><td><a href="/">Home</a><td title="a>b">{0}<br> <BR/>{1}</table>',
        '<div class="cookie-notice">{2}</div><div><div>{0}</div><div>{1}</div></div><div>x</div>',
    ],
)
def test_removes_boilerplate_from_single_page(page):
    assert Page(page.format(TEXT, MORE, BLURB)).main_text(())[0] == f"{TEXT}\n\n{MORE}"


def test_decodes_html_entities_and_collapses_whitespace():
    page = '<article><h1> A&amp;B </h1><p>c<b>d</b>\n\t<a href="/">e</a><br>&lt;p&gt; &#x1F600;<p>.'
    assert Page(f"&#{'9' * 5000};").main_text(())[0] == "\N{REPLACEMENT CHARACTER}"
    assert Page(page).main_text(())[0] == "A&B\n\ncd e <p> 😀\n\n."


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    page = Page("".join(fragments))
    assert page.main_text(page.subtrees())[0].count("x") <= fragments.count("x")


def test_extracts_text_from_edge_case_rows(spark):
    long_text = "word " * 100_000 + "😀"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "<div>" * 5000 + long_text),
        (4, "x", "<p"),
    ]
    result_df = extract_main_text(table(spark, "pages", rows + rows))
    expected = [(1, "", 0), (2, "", 0), (None, long_text, len(long_text)), (4, "", 0)]
    assert_same_rows(
        collect_sorted_rows(result_df, "page_id", "text", "n_chars"),
        expected + expected,
    )
    assert extract_main_text(table(spark, "pages", [])).isEmpty()


def test_query_extracts_sample_articles(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, paragraphs))

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    actual = collect_sorted_rows(
        queries.page_main_text(spark, sample_dir), "page_id", "url", "text"
    )
    assert_same_rows(
        actual,
        [(page.page_id, page.url, extract_article_text(page.html)) for page in pages],
    )
