"""Main text of web pages, on pages made up for the test."""

from __future__ import annotations

import random
import time
from html import escape

import pytest

from lakeprobe.llm import jobs
from lakeprobe.llm.pages import main_text

LONG = "The harvest was late this year, and most of the farmers in the valley had to wait for the rain to end before they could start."
OTHER = "Nach dem Regen kamen die Bauern aus dem Tal mit ihren Wagen und brachten die Ernte in die Scheunen am Fluss."
AROUND = [
    '<nav><a href="/">Home</a> and the menu of this site for all of you</nav>',
    '<ul class="main-menu"><li><a href="/a">News of the day</a><li><a href="/b">All the sports</a></ul>',
    f"<header><h2>The Valley Times</h2><p>{OTHER}</p></header>",
    f'<div class="cookie-notice"><p>{OTHER} We use cookies.</p></div>',
    f'<aside><h3>Most read</h3><p>{OTHER}</p></aside>',
    f'<div id="adSlot3">{OTHER}</div>',
    f"<form action='/s'><label>Search</label><p>{OTHER}</p><textarea><p>x</textarea></form>",
    '<script>var a = "<p>The script of the page is not a text for you to read</p>";</script>',
    f"<style>p > a {{ color: red }}</style><!-- <p>{LONG}</p> -->",
    f'<section class="comments"><article><p>{OTHER} I agree with the author.</p></article></section>',
    f"<footer><p>{OTHER}</p><p>&copy; 2020</p></footer>",
]


@pytest.mark.parametrize("shell", ["<article>{}</article>", "<main id=content>{}</main>", "<div class='post'>{}</div>", "<body class='with-sidebar'><div>{}", "{}"])
def test_article_among_other_parts(shell):
    rng = random.Random(shell)
    for _ in range(40):
        body = ["<h1>Late harvest &amp; rain</h1>", f"<p>{LONG}", "<p>Too short.</p>", f"<p><b>{OTHER}<br>Mehr</p>", "<blockquote>1 &lt; 2</blockquote>"]
        page = shell.format("\n".join(body))
        before, after = rng.sample(AROUND, 4), rng.sample(AROUND, 4)
        html = f"<!DOCTYPE html><html><head><title>No title</title></head><body>{''.join(before)}{page}{''.join(after)}"
        assert main_text(html) == f"Late harvest & rain {LONG} Too short. {OTHER} Mehr 1 < 2"


def test_white_space_and_references():
    assert main_text("<p> a\n\t b&nbsp;c <i>d</i>e &#233;&eacute;&#x1F600; a &lt;p&gt; 3 < 4 </p><div>f</div>g") == "a b c de éé😀 a <p> 3 < 4 f g"
    assert main_text("<p>one<p>two<td>three") == "one two three"


def test_links_decide():
    menu = "".join(f'<div><a href="/{i}">The page of the day for you and all of us here {i}</a></div>' for i in range(4))
    assert main_text(f"{menu}<p>{LONG}</p>{menu}") == LONG
    linked = f'<h1><a href="#">Harvest</a></h1><p><a href="/x">Read the first part</a></p><p>{LONG}</p>'
    assert main_text(f"<article>{linked}</article>") == f"Harvest Read the first part {LONG}"


def test_odd_pages():
    for html in (None, "", " ", "<", "<p", "<!--", "<script>", "<article></article>", "<br/><p class=>", "</p></div>"):
        assert main_text(html) in ("", "<")
    assert main_text("<p>cut off <a href='x") == "cut off"
    assert main_text("no markup at all") == "no markup at all"
    assert main_text('<p title="a > b">c</p><p title="open>d</p><p>e</p>') == "c d e"
    words = " ".join(f"wort{i}" for i in range(500))
    assert main_text(f"<article><p>{words}</p></article>") == words


@pytest.mark.parametrize("piece", ["<div>", "<p>a", "</x>", "<div></x>", "<li><p>a", '<a "x>y" ', "<a ", "<b", "<!--", "&amp", "<p title='", "<div class='a", "<"])
def test_time_grows_with_the_length(piece):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text(piece * n)
        return time.process_time() - start

    assert seconds(100_000) < 5


def test_pages_of_a_folder(spark, tmp_path):
    rows = [(1, "http://a", f"<nav>x</nav><p>{escape(LONG)} 😀", "clash", 1), (2, None, None, "clash", 2), (None, "u", "<p>b", None, 3), (1, "http://a", "<p>b", None, 3)]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int").write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.page_texts(spark, str(tmp_path))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    want = [(1, "http://a", f"{LONG} 😀", len(LONG) + 2), (2, None, "", 0), (None, "u", "b", 1), (1, "http://a", "b", 1)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert jobs.page_texts(spark, str(tmp_path)).where("false").count() == 0
