"""Tests for main text extraction from synthetic pages with different layouts."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lookthrough.llm.main_text import (
    extract_main_text,
    extract_article_text,
    find_dense_regions,
)
from lookthrough.llm.queries import page_texts
from lookthrough.sources.register import read_table
from tests.llm.corpora import collect_by_id, add_conflicting_columns

FIRST = " ".join(["The story goes on."] * 12)
LAST = " ".join(["And so it ends."] * 8)
ARTICLE_HTML = f"<h1>Head</h1><p>{FIRST}</p><p>Oh.</p><p>{LAST}</p>"
EXPECTED_TEXT = f"Head\n{FIRST}\nOh.\n{LAST}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href=x>A rather long title of some other page</a></li>" * 9
    + "</ul>"
)
COMMENT_HTML = "<p>" + "What a reader had to say about it. " * 5 + "</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>Filed</footer></article><section><h2>Talk</h2>{COMMENT_HTML * 9}</section></main>
        <aside>{COMMENT_HTML * 9}</aside><form><label>Name</label></form><footer>Imprint</footer>""",
    "named": f"""<body class="sidebar"><div class="has-sidebar"><div id="cookieNotice">Accept</div>
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy</div></div>
        <div id="comments"><article>{COMMENT_HTML * 9}</article></div></div>""",
    "unnamed": f"""<div class="a">{LINKS_HTML}</div><div class="b">Buy this thing today.</div>
        <div class="c">{ARTICLE_HTML}</div><div class="d"><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div>
        <div class="e">Imprint and other small print.</div>""",
    "table": f"<table><tr><td>Welcome{LINKS_HTML}<td>{ARTICLE_HTML}<td>{COMMENT_HTML}</table>",
    "flat": f"Welcome{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}Imprint",
    "paragraph divs": f"""<div class=x>Buy</div><div><div>Head</div> <div>{FIRST}</div>
        <div>Oh.</div><div>{LAST}</div></div><div>Imprint</div>""",
    "interrupted": f"""<div><h1>Head</h1><p>{FIRST}<div><div><img src=x></div></div>
        <p>Oh.<p>{LAST}</div><div>Imprint</div>""",
    "inside a form": f"<form><div>Search</div><article>{ARTICLE_HTML}</article></form>",
    "article header": f"<article><header>{ARTICLE_HTML[:13]}</header>{ARTICLE_HTML[13:]}</article><p>Imprint",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize("frame", ["<main>{}</main>", "<div>{}</div>", "{}"])
def test_ignores_teasers_in_article_elements(frame):
    teaser = "<article><p>Next week: what became of the people in another story.</p></article>"
    content = frame.format(ARTICLE_HTML)
    with_nested_teaser = frame.format(ARTICLE_HTML.replace("<p>Oh.", f"{teaser}<p>Oh."))
    for page in (teaser + content, content + teaser * 9, with_nested_teaser):
        assert extract_article_text(page) == EXPECTED_TEXT


def test_includes_content_continuing_outside_article_element():
    page = (
        f"<article><h1>Head</h1><p>{LAST}</p></article><div>{f'<p>{FIRST}' * 3}</div>"
    )
    assert extract_article_text(page) == "\n".join(["Head", LAST, *[FIRST] * 3])


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_semantic_element_despite_longer_sibling_text(tag):
    assert (
        extract_article_text(
            f"<{tag}>{ARTICLE_HTML}</{tag}><div>{COMMENT_HTML * 9}</div>"
        )
        == EXPECTED_TEXT
    )
    assert extract_article_text(
        f"<{tag}>{ARTICLE_HTML}</{tag}><div>{COMMENT_HTML * 900}</div>"
    ).startswith(EXPECTED_TEXT)


def test_finds_dense_region_boundaries():
    lengths = [0, 5, 0, 0, 7, 0, 0, 0, 1]
    assert find_dense_regions(lengths, 3) == [slice(1, 5), slice(8, 9)]
    assert find_dense_regions(lengths, 1) == [slice(1, 2), slice(4, 5), slice(8, 9)]
    assert find_dense_regions([], 3) == find_dense_regions([0, 0], 3) == []


def test_handles_markup_entities_and_whitespace():
    page = """<title>T</title><style>p{}</style><script>var t = "</p><p>no";</script><!-- <p>no -->
        <P title="a > b">One <b>bo</b>ld\n\t &amp;amp; &lt;p&gt; &#233;&#xE9; 1 < 2<BR>two
        <span hidden>no</span><a href=x>link</a><p style="display: none">no<p> three </p>"""
    assert extract_article_text(page) == "One bold &amp; <p> éé 1 < 2\ntwo link\nthree"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <![ <!-- &# 9 x p div td article <div> </div> "'.split()
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert "\n\n" not in extract_article_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 20_000 + "<p>word" * 100_000
    pages = [
        None,
        "",
        LINKS_HTML,
        f"<p>&#{'9' * 5_000};",
        long_page,
        ARTICLE_HTML,
        ARTICLE_HTML,
        "<div>ab</div><td>cd",
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    expected = [
        "",
        "",
        "",
        "\ufffd",
        "\n".join(["word"] * 100_000),
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "ab",
    ]
    actual = collect_by_id(
        extract_main_text(add_conflicting_columns(df)), "text", "n_chars"
    )
    assert actual == [(text, len(text)) for text in expected]


def test_sample_page_texts_match_article_elements(spark, corpus_dir):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_by_id(read_table(spark, corpus_dir, "pages"), "html")
    assert collect_by_id(page_texts(spark, corpus_dir), "text") == [
        get_expected_text(page) for page in pages
    ]
