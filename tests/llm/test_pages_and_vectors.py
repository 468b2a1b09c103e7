"""Page wrappers and nearest neighbours on small inputs made up for these tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import neighbours, page_wrappers

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
<header class="site-header">Site</header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
{notice}<main><article><h1>Title {k}</h1><p>First   &amp; <b>bold</b> text {k}<p>Second&nbsp;one<br>goes on
<div class="ad">Buy now</div><ul><li>item one</li><li>item two</li></ul></article></main>
<aside>Related things</aside><div class="comments"><p>Reader says no</p></div>
<form><label>Mail</label><input name="m"></form><footer>&copy; us</footer></body></html>"""
PLAIN = "<html><body><div class='menu'>Home</div><div class='content'><p>Text {k} of some length</p>{more}</div></body></html>"


def test_articles_without_what_surrounds_them(spark):
    rows = [(k, "http://one.example.com/" + str(k), PAGE.format(k=k, notice="<div id='cookie-notice'>OK?</div>" * (k % 2)))
            for k in range(6)]
    rows += [(10 + k, "https://two.example.com", PLAIN.format(k=k, more="<p>More text of the same page</p>" * k)) for k in range(3)]
    rows += [(20, None, None), (21, "x", ""), (22, "", "just text"), (23, None, "<p>open <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in page_wrappers.extract_articles(pages).collect()}
    for k in range(6):
        assert got[k].text.split("\n") == [
            f"Title {k}", f"First & bold text {k}", "Second one goes on", "item one", "item two"]
    for k in range(3):
        assert got[10 + k].text.split("\n") == [f"Text {k} of some length", *["More text of the same page"] * k]
    assert [got[20].text, got[21].text, got[22].text] == ["", "", "just text"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert page_wrappers.extract_articles(pages.limit(0)).count() == 0


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){f()}</script>", "<script>a = '<!--'</script>", "<svg/>", "<svg class='x' />",
    "<script src=/a/>f()</script>", "<head><title>t</title><meta name=a>", "<head><title>t</title></head>", "<canvas>"])
def test_text_after_elements_that_are_not_read(before):
    page = f"<html>{before}<body><article><p>The text</article><script>g()</script></body></html>"
    assert page_wrappers.article_text(page) == "The text"


def test_articles_spread_over_several_elements():
    page = ("<body><div class='menu'>Home</div><div class='page'><h1>Title</h1><div class='intro'><p>Four words of introduction"
            "<p>and more</div><div class='story'><p>The story itself, which is longer<p>and goes on here</div></div></body>")
    assert page_wrappers.article_text(page).split("\n") == [
        "Title", "Four words of introduction", "and more", "The story itself, which is longer", "and goes on here"]


def test_alignment_finds_repeats_and_options():
    pages = ["<ul><li>a</li></ul><p>x</p>", "<p>x</p>", "<ul><li>a</li><li>b</li></ul><h2>s</h2><p>x</p><h2>s</h2><p>y</p>"]
    wrapper = page_wrappers.Page(pages[0]).structure()
    for html in pages[1:]:
        page_wrappers.align(wrapper, page_wrappers.Page(html).structure())
    assert page_wrappers.written(wrapper) == "(ul(li(#)+)? h2(#)* p(#)+)"


ARTICLE = "<article><h1>Title</h1><p>The text</article>"


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'>{ARTICLE}<aside>More</aside></div>",
    f"<div class='page has-sidebar'><div class='menu'>Home</div>{ARTICLE}</div>",
    f"<form id=f method=post><div class='menu'>Home</div>{ARTICLE}<input type=submit></form>",
    f"<a title=it's href=/x></a>{ARTICLE}<nav>it's</nav>",
    "<div class='page has-sidebar'><h1>Title</h1><p>The text</p></div><nav>Home</nav>",
    "<div>" * 3000 + ARTICLE + "</div>" * 3000,
    "<article><h1>Title</h1><p>The <span class='ad'>Buy <span>this</span> now</span> text</p></article>",
    "<article><h1>Title</h1><a class='sponsored ad'><div>Buy</div></a><p>The text</p></article>"])
def test_articles_in_unusual_markup(page):
    assert page_wrappers.article_text(f"<html><body>{page}</body></html>") == "Title\nThe text"


def test_long_irregular_pages_take_time_in_proportion():
    rng = np.random.default_rng(5)
    kinds = [f"<{x} class=k{chr(97 + k)}>" for x in ("div", "h2", "section") for k in range(26)]
    words = [f"word{k}" for k in range(60_000)]
    page = "".join(f"{kinds[k]}{word}{kinds[k][:kinds[k].index(' ')].replace('<', '</')}>"
                   for k, word in zip(rng.integers(0, len(kinds), len(words)), words))
    began = time.process_time()
    assert page_wrappers.article_text(page).split("\n") == words
    assert page_wrappers.article_text("<a " * 200_000) == ""
    assert time.process_time() - began < 30


def test_text_that_all_pages_of_a_host_share_is_the_sites(spark):
    """Made-up pages whose markup does not tell the site's own line from the article."""
    page = "<body><div class=x><p>{}</p><p>{}</p><div class=y>All rights with the paper</div></div></body>"
    rows = [(k, "http://many.example.com/", page.format(f"The story of day {k} begins here", f"and ends {k}")) for k in range(6)]
    rows += [(10, "http://single.example.com/", page.format("The story of day 0 begins here", "and ends 0"))]
    rows += [(20 + k, "http://copies.example.com/", page.format("One long story that is the same", "for all") + f"<!-- {k} -->") for k in range(8)]
    rows += rows[:1]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1)).withColumn(
        "host", F.lit("x"))
    got = sorted((r.page_id, r.text) for r in page_wrappers.extract_articles(pages).collect())
    site = "\nAll rights with the paper"
    assert got == sorted([(k, f"The story of day {k} begins here\nand ends {k}") for k in [0, *range(6)]]
                         + [(10, "The story of day 0 begins here\nand ends 0" + site)]
                         + [(20 + k, "One long story that is the same\nfor all" + site) for k in range(8)])


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)]
    odd = [(400, None), (450, [0.0] * 16), (500, [float("nan")] * 16), (501, [None] * 16), (502, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.find_nearest(table).orderBy("query_id", "rank").collect()]
    exact = vectors.astype(np.float64)
    lengths = np.linalg.norm(exact, axis=1)
    want = []
    for k in range(0, 400, 50):
        scores = (exact[k] * exact).sum(axis=1) / (lengths[k] * lengths)
        order = [j for j in np.lexsort((np.arange(400), -scores)).tolist() if j != k][:5]
        want += [(k, i + 1, j, scores[j]) for i, j in enumerate(order)]
    assert got == want
    assert neighbours.find_nearest(table.limit(0)).count() == 0
