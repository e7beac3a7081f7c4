"""Main texts of hand-made and stored pages, and cuts against all labellings."""

import html
import itertools
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidewire.llm import html_text as h

LONG = "This paragraph has plenty of words, so that it reads like the running text of an article and nothing else."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies. {LONG}</div>
<div class='post'><h1>Tom &amp; Jerry</h1><p>A<b>b</b>c&nbsp; d<br>e<p>{LONG}</p><!-- <p>no</p> --><div class="ad">{LONG}</div><p>Short.</p>
<form><label>Name</label><button>Send</button></form></div>
<aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section><footer>{LONG}</footer></body></html>"""


@pytest.mark.parametrize("page,want", [
    (None, ""), ("", ""), ("plain < text", "plain < text"), ("<p>", ""), ("<!-- open", ""), ("<script>x", ""), ("<p title='a>b'>" + LONG, LONG),
    (f"<article>{LONG}<p>x<li>y", f"{LONG}\n\nx\n\ny"), ("<article>" + "<div>" * 3000 + "deep", "deep"),
    (PAGE, f"Tom & Jerry\n\nAbc d e\n\n{LONG}\n\nShort."),
])
def test_pages(page, want):
    if page == "plain < text":
        assert [b.text for b in h.read_blocks(page)] == [want]
    else:
        assert h.main_text(page) == want


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'><p>{}</p></div>", "<div class='site has-sidebar'><article><p>{}</p></article></div>",
    "<article class='post category-legal'><p>{}</p></article>", "<div class='content sidebar-right'><p>{}</p></div>",
    "<div class='sidebar-layout'><div class='menu-wrap'><main><p>{}</p></main></div></div>", "<div><p>{}</p></div>",
])
@pytest.mark.parametrize("text", [LONG, "Only a few words."])
def test_layout_classes_and_short_blocks_keep_the_article(page, text):
    rest = f"<nav><a href='/'>Home</a></nav><p><a href='/more'>More</a></p><div class='site-footer'>{LONG}</div>"
    comments = f"<section id='comments'><article class='comment'>{LONG}</article></section>"
    assert h.main_text(f"<body>{page.format(text)}{rest}{comments * ('<article' in page)}") == text


@pytest.mark.parametrize("head", ["<head>", "<head><meta charset=utf-8>", "<head><title>T</title><style>p{}</style><script>'<p>'</script>",
                                  "<head><title>T</head>", "<head><title>T<body>"])
def test_head_without_an_end(head):
    assert h.main_text(f"<html>{head}<p>{LONG}</p><p>{LONG}") == f"{LONG}\n\n{LONG}"


def test_stored_pages_give_their_article(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    got = {r.page_id: r for r in h.page_texts(pages).collect()}
    for page in pages.collect():
        article = re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split("</?(?:p|h1|li|ul|div)\\b[^>]*>", article.replace("<br>", " "))]
        assert got[page.page_id].text == "\n\n".join(p for p in parts if p)
        assert got[page.page_id].n_chars == len(got[page.page_id].text)


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=7), st.data())
def test_cut_is_the_cheapest_labelling(costs, data):
    node = st.integers(0, len(costs) - 1)
    edges = [e for e in data.draw(st.lists(st.tuples(node, node, st.integers(1, 6)), max_size=9)) if e[0] != e[1]]

    def price(labels):
        own = sum(c if not x else 0 for c, x in zip(costs, labels) if c > 0) + sum(-c if x else 0 for c, x in zip(costs, labels) if c < 0)
        return own + sum(p for a, b, p in edges if labels[a] != labels[b])

    assert price(h.minimum_cut(costs, edges)) == min(map(price, itertools.product([False, True], repeat=len(costs))))


def test_empty_table_and_many_blocks(spark):
    assert h.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert h.main_text("<div>" + f"<p>{LONG}</p><p>x</p>" * 5000 + "</div>").count("x") >= 5000


def test_ids_made_from_headings_and_formulas_stay():
    article = (f"<h1>Title</h1><p><a href='/x'>By someone</a></p><h2 id='related-work'>Related work</h2><section id='social-impact'><p>{LONG}</p>"
               f"</section><p>{LONG} Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be.</p>")
    text = h.main_text(f"<article>{article}</article><section id='comments'>{LONG}</section>")
    assert text == f"Title\n\nBy someone\n\nRelated work\n\n{LONG}\n\n{LONG} Let x=2 be."
    assert h.main_text(f"<div class='post'><h1>Short</h1><p><a href='/x'>A link of several words</a></p><p>{LONG}</p></div>") == f"Short\n\nA link of several words\n\n{LONG}"


def test_stray_end_tags_take_linear_time():
    start = time.process_time()
    assert h.main_text("<article>" + "<b>x " * 100_000 + "</i>" * 100_000 + "</article>").count("x") == 100_000
    assert time.process_time() - start < 20


def test_repeated_rows_and_other_columns(spark):
    page = (1, None, f"<p>{LONG}</p>", "clash", 5)
    rows = spark.createDataFrame([page, page], "page_id long, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in h.page_texts(rows).collect()] == [(1, None, LONG, len(LONG))] * 2
