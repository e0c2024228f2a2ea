"""Tests for main-text extraction on synthetic HTML pages with different layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.html_extraction import extract_main_text, main_text

FIRST_PARAGRAPH = "The council met on Monday, and after a long debate, it voted to rebuild the old bridge. Work starts in May."
SECOND_PARAGRAPH = "Residents, who have waited for years, welcomed the news. Some, however, doubt that the money will last."
BODY_HTML = f"<h1>Bridge vote</h1><p>{FIRST_PARAGRAPH}</p><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Cost<li>Time</ul><p>End</p>"
ARTICLE_TEXT = "\n\n".join(
    [
        "Bridge vote",
        FIRST_PARAGRAPH,
        "Reactions",
        SECOND_PARAGRAPH,
        "Cost",
        "Time",
        "End",
    ]
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">All the news, every day.</a></li></ul>'
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "</div>",
    "<div>",
    "<b>",
    "</b>",
    "<svg>",
    "x.",
    " ",
    "\n",
]
READER_COMMENT = "I read this, and I agree with it. Thanks for writing."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><header><p>{READER_COMMENT}</p></header>"
        f"<nav>{NAV_LINKS_HTML}</nav><!-- <p>old</p> --><div class=ad>{FIRST_PARAGRAPH}</div><article>{BODY_HTML}</article>"
        f"<footer>{SECOND_PARAGRAPH}</footer>",
        f'<div id="top">{NAV_LINKS_HTML}</div><div class="x1"><div class="x-text">{BODY_HTML}</div>'
        '<div class="x-side">Buy now</div></div>'
        f'<div class="x-talk">{f"""<div class="x-one"><p>{READER_COMMENT}</p></div>""" * 6}</div><div>© 2020 A Paper</div>',
        f'<form action="/"><main class="has-sidebar"><article>{BODY_HTML}'
        '<div class="share">Share this, please.</div></article>'
        f'<section id="comments"><article><p>{FIRST_PARAGRAPH * 5}</p></article></section></main><aside>{SECOND_PARAGRAPH}</aside></form>',
        f'<table><tr><td>{NAV_LINKS_HTML}<td class="text">{BODY_HTML}<form><p>Sign up, today.</p></form></table>'
        f"<p hidden>{FIRST_PARAGRAPH * 5}",
        f"<article><header><h1>Bridge vote</h1></header><div><p>{FIRST_PARAGRAPH}</div><section><h2>Reactions</h2><p>{SECOND_PARAGRAPH}"
        "</section><div><ul><li>Cost<li>Time</ul></div><p>End<button>Like</button></article>",
        f'<div class="x-post"><h1>Bridge vote</h1><div class="x-text">{BODY_HTML.partition("</h1>")[2]}</div></div>'
        f"<div>{NAV_LINKS_HTML}</div><div>© 2020 A Paper</div>",
        f"<div>Welcome, reader.</div><div><div>{BODY_HTML}</div></div><p>All rights reserved.</p>",
        f'<div><h1>A Paper</h1></div><section class="x1">{BODY_HTML}</section><section><p>{READER_COMMENT}</p></section>',
        f'<div class="widget"><article>{BODY_HTML.replace("Reactions", "<a href=#r>Reactions</a>")}</article></div>',
        BODY_HTML,
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_extracts_bare_div_text_without_sibling_divs():
    assert (
        main_text(
            f'<div class="x1">Hello</div><div class="xy">{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</div>'
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p title="a>b"> Caf&eacute; &amp;amp; <b>t<i>ea</b>,\n\t1 < 2<br>&#x1F600;'
    page += ' <a href="/x">link</a>. <p>&lt;p&gt;'
    assert main_text(page) == "Café &amp; tea, 1 < 2 😀 link.\n\n<p>"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"{NAV_LINKS_HTML}<footer>{FIRST_PARAGRAPH}</footer><script>never closed"
        )
        == ""
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<a href='", "</p>", "<!--", "<", "&#1", "<p><i>"]
)
def test_parses_pathological_html_in_linear_time(piece):
    assert main_text(
        f"<article>{FIRST_PARAGRAPH}</article>" + piece * 50_000
    ).startswith(FIRST_PARAGRAPH)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_duplicate_null_and_empty_rows(spark):
    rows = [(1, "u", "<p>😀 é</p>", "clash")] * 2 + [
        (None, None, None, None),
        (3, "v", "", ""),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    actual = list(map(tuple, extract_main_text(pages_df).collect()))
    assert actual == [(1, "u", "😀 é", 3)] * 2 + [(None, None, "", 0), (3, "v", "", 0)]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
