"""Tests for article text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.execution import create_local_dataframe
from creditloom.llm import jobs
from creditloom.llm.html_text import extract_main_text, extract_article_text
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.support import records

TITLE = "A title"
LONG = " ".join(random_words(0, 70))
SHORT = "Short one."
LAST = " ".join(random_words(1, 30))
ARTICLE = f"{TITLE} {LONG} {SHORT} {LAST}"
PARAGRAPHS = f"<p>{LONG}</p><p>{SHORT}</p><p>{LAST}</p>"
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
MENU = "<ul>" + '<li><a href="/">Some section</a></li>' * 6 + "</ul>"
NOTICE = " ".join(random_words(2, 25))
COMMENT = " ".join(random_words(3, 45))
COMMENTS = f"<div class=c><div><a href=/u>ann</a> <span>today</span></div><p>{COMMENT}</p></div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article>"
    f"<aside><p>{NOTICE}</p></aside></main><footer>{NOTICE}</footer>",
    "named": f'<div id="cookieBanner">{NOTICE}</div><div class="page has-sidebar"><div>{BODY}</div>'
    f'<div class="side-bar"><p>{NOTICE}</p></div><div id="comments">{COMMENTS * 9}</div></div>',
    "nameless": f"<div>{MENU}</div><div>{NOTICE}</div><div><div>{BODY}</div><div><h3>More</h3>"
    f"{MENU}</div></div><div>{COMMENTS * 4}</div><div>{NOTICE}</div>",
    "nameless siblings": f"<div><p>{NOTICE}</p></div><div>{MENU}</div><div>{BODY}</div>"
    f"<div>{MENU}</div><div><p>{NOTICE}</p></div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{MENU}<td>{BODY}<tr><td>{NOTICE}</table>",
    "interrupted": f'<article><h1>{TITLE}</h1><p>{LONG}<div class="ad">{NOTICE}</div><p>{SHORT}'
    f'<script>a = "<p>x</p>"</script><form><p>{NOTICE}<input></form>{MENU}<p>{LAST}'
    f'<section class="comments"><article>{COMMENT * 5}</article></section></article>',
    "own header": f"<article><header><h1>{TITLE}</h1><p>By someone</p></header>{PARAGRAPHS}"
    f"<footer>Tags</footer></article>",
    "headline apart": f'{MENU}<div><h1>{TITLE}</h1><div class="text">{PARAGRAPHS}</div></div>',
    "headline above": f"<div><h1>{TITLE}</h1><article>{PARAGRAPHS}</article><p>{NOTICE}</p></div>",
    "containers as paragraphs": f"{MENU}<div><h1>{TITLE}</h1><div>{LONG}</div><div>{SHORT}</div>"
    f"<div>{LAST}</div></div><div>Imprint</div>",
    "sections": f"{MENU}<div><section><h2>{TITLE}</h2><p>{LONG}</p></section><section>"
    f"<p>{SHORT}</p></section><section><p>{LAST}</p></section></div>",
    "parts of one class": f"<div>{NOTICE}</div><div><div class=t>{TITLE}</div>{MENU}"
    f"<div class=t>{LONG}</div><h2>{SHORT}</h2>{MENU}<div class=t>{LAST}</div></div>",
    "long quotation": f"<div>{NOTICE}</div><div><p>{TITLE}<div>{LONG}</div><h2>{SHORT}</h2>"
    f"<p>{LAST}<h3>See also</h3>{MENU}</div>",
    "line breaks": f"{MENU}<div><b>{TITLE}</b><br>{LONG}<br><br>{SHORT}<br/>{LAST}</div>",
    "nested": f"{MENU}<div><h1>{TITLE}</h1><div><blockquote>{LONG}</blockquote></div><p>{SHORT}</p>"
    f"<table><tr><td>{LAST}</table></div>",
    "main": f"<p>{NOTICE}</p><main><div><h1>{TITLE}</h1></div><div class=a><p>{LONG}</div>"
    f"<div class=b><p>{SHORT}<p>{LAST}</div></main>",
    "wrapped in a form": f"<form>{MENU}<div>{BODY}</div><footer>{NOTICE}</footer></form>",
    "hidden": f'<div>{BODY}<p hidden>{NOTICE}</p><div style="display: none">{NOTICE}</div>'
    f"<noscript><p>{NOTICE}</p></noscript><!-- <p>{NOTICE}</p> --></div>",
}
TAGS = sorted(set(re.findall("<[^>]*>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>"
    )
    assert extract_article_text(head + LAYOUTS[layout]) == ARTICLE


def test_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = "<p> Fish &amp;amp;\n\t ch<b>ip</b>s &#233;&#x1F600; &lt;p&gt; <a>here</a>.<p>Next"
    assert extract_article_text(page) == "Fish &amp; chips é\U0001f600 <p> here. Next"


@pytest.mark.parametrize(
    "ending", ['<a href="x', "<!-- <p>gone</p>", "</di", "<a " * 50_000], ids=len
)
def test_strips_incomplete_markup_from_truncated_page(ending):
    assert (
        extract_article_text(f"<p>1 < 2 &#{'9' * 5000};{ending}")
        == "1 < 2 \N{REPLACEMENT CHARACTER}"
    )


@given(st.lists(st.sampled_from(TAGS) | st.sampled_from(["x y", "<![", "<", "&#"])))
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    large_page = "<p>some words" * 20_000
    nested_page = "<div>" * 5000 + "deep"
    rows = [
        (0, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav>"),
        *[(None, "bare")] * 2,
        (3, large_page),
        (4, nested_page),
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, html string")
    )
    result_df = extract_main_text(pages.withColumn("text", pages["page_id"]))
    assert records(result_df.select("page_id", "text", "n_chars")) == [
        *[(None, "bare", 4)] * 2,
        *((page_id, "", 0) for page_id in range(3)),
        (3, " ".join(["some words"] * 20_000), 219_999),
        (4, "deep", 4),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_job_extracts_article_element_from_every_page(spark, medium_data):
    def get_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = records(jobs.read_corpus_table(spark, medium_data, "pages"))
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert records(jobs.extract_page_texts(spark, medium_data)) == expected
