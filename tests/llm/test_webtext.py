"""Reading pages whose markup hides what belongs to the text."""

import time

import pytest

from mentiongraph.llm import webtext


def text_of(source: str) -> str:
    return webtext.main_text(webtext.parse_page(source), frozenset())


# Made-up pages: the article's own text is "a b" in one block, or "a" and "b" in two.
PAGES = {
    '<article>a<p class="advert">buy</p>b</article>': "a\nb",
    '<article>a <a class="ad" href="x">buy <b>now</b></a> b</article>': "a b",
    '<article>a <span id=promo>buy<p>more</p>still</span> b</article>': "a\nb",
    '<article><div class="share-price">a</div><div class="share">x</div>b</article>': "a\nb",
    '<article><p class="lead">a<p class="comment-count">9 replies<p>b</article>': "a\nb",
    '<article>a<div class="box ad-slot">x<div>y</div></div>b</article>': "a\nb",
    '<article>a <b class="bold">b</b></article>': "a b",
    "<article>a < b</article>": "a < b",
    "<article><p title='1 > 0' data-x=\"<b>\">a</p></b></i>b</article>": "a\nb",
}


@pytest.mark.parametrize("source", PAGES)
def test_marked_elements(source):
    assert text_of(source) == PAGES[source]


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div></p>", "<!", "<a '", "</b><b class=ad>", "<li>", "<a <"])
def test_a_malformed_page_is_read_once(part):
    began = time.process_time()
    text_of(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30  # a second or two; hours when each tag reads the rest


def test_recurring_boxes_are_template_where_no_article_says_so(spark):
    # Made-up site: each page has its own text between boxes that recur, one of them nested.
    pages = [(k, "https://a.example/x", f"<div><div>Top</div>Text {k}<div><div>Also read</div><p>this</p></div></div>") for k in range(6)]
    pages += [(9, "https://b.example/x", "<div><div>Top</div>Other site</div>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in webtext.extract_text(frame).collect()} == {
        **{k: f"Text {k}" for k in range(6)}, 9: "Top\nOther site"}
