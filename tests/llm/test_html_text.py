"""Main texts of made-up pages, and the wrappers behind them."""

from __future__ import annotations

import time

import pytest

from ledgerworks.llm.html_text import Part, aligned, main_texts
from ledgerworks.llm.markup import read_page

SCHEMA = "page_id bigint, url string, html string, text string, host string"


def texts(spark, pages: list[tuple]) -> dict:
    rows = [(i, u, h, "x", "y") for i, u, h in pages]
    found = main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(pages)
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def described(parts: list[Part]) -> str:
    return " ".join(p.label + "?" * p.optional + "+" * p.repeated for p in parts)


def test_alignment_finds_optional_and_repeated_parts():
    def parts(labels: str) -> list[Part]:
        return [Part(x) for x in labels.split()]

    assert described(aligned(parts("a b c"), parts("a c"))) == "a b? c"
    assert described(aligned(parts("a c"), parts("a b c d"))) == "a b? c d?"
    assert described(aligned(parts("q r z"), parts("q r q r q r z"))) == "q+ r+ z"
    assert described(aligned(parts("a"), parts("b"))) == "a? b?"
    assert aligned([], []) == []


def test_articles_without_their_frame(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header><p>Site</p></header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-note ad">Buy</div>
      <article><h1>Head &amp; line</h1><p>One  <b>two</b><br>three<script>var a = "</p>";</script><p title="a > b">Four&nbsp;five
      <div class="share">Share</div><form><p>Vote</form><!-- <p>hidden --><p></p>5 < 6</article>
      <section id="comments"><article class="comment"><p>First!</p></article></section><aside>More</aside><footer>(c)</footer></body></html>"""
    got = texts(spark, [(1, "http://a.example/1", page), (1 << 40, "http://a.example/2", "<article>cut <p>off"), (3, None, page), (4, "http://a.example/4", None),
                        (5, "x", ""), (6, "http://a.example/6", "<nav>only</nav>"), (7, "http://b.example/", "plain &lt;text&gt;")])
    whole = "Head & line\nOne two three\nFour five\n5 < 6"
    assert got == {1: whole, 1 << 40: "cut\noff", 3: whole, 4: "", 5: "", 6: "", 7: "plain <text>"}


def test_unmarked_pages_lose_what_the_whole_host_repeats(spark):
    pages = [(k, "http://c.example/%d" % k, f"<div class=top><p>Welcome to our site</div>{'<div class=note>New</div>' * (k % 3)}"
              f"<div class=body><p>Story {k}<p>It ends {k}</div><div class=end>All rights</div>") for k in range(40)]
    assert texts(spark, pages) == {k: f"Story {k}\nIt ends {k}" for k in range(40)}


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("piece", ["<", "<a ", '<a "', "<div>", "</nav>", "<div></nav>", "<!--", "<button>", "<select><option>", "<script>", "&", "&amp", "<p>x", "<div class='"])
def test_long_broken_markup_takes_time_in_proportion(piece):
    def seconds(pieces: int) -> float:
        began = time.process_time()
        read_page(piece * pieces)
        return time.process_time() - began

    assert seconds(200_000) < 8
