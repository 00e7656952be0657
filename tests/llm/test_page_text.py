import time

import pytest

from crashscope.llm.page_text import main_text, text_blocks

PAGE = """<!doctype html><html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>old</p> -->
<article><h1>A &amp; B</h1><p><b>First  one<br>line.<p>Second &eacute; <i>par</i>t.</p><aside>More</aside><form>Name <input></form>
<table><tr><td>1<td>2</table><div id="comments"><p>Nice!</p></div></article><p>Outside</p><footer>&copy; Site</footer></body></html>"""


def test_only_the_article_stays():
    assert text_blocks(PAGE)[0] == ["A & B", "First one line.", "Second é part.", "1", "2"]


def test_broken_and_empty_pages():
    assert text_blocks("") == ([], [])
    assert text_blocks("plain < text")[0] == ["plain < text"]
    assert text_blocks("<p>one<p>two</i></article> <b>three")[0] == ["one", "two", "three"]


@pytest.mark.parametrize("html, texts", [
    ("<p>Read this <svg><title>icon</title></svg> more text</p>", ["Read this more text"]),
    ("<p>Press <button><div>Go</div></button> now<p>next", ["Press now", "next"]),
    ("<p>one <noscript><p>Turn scripts on</p></noscript>two</p>", ["one two"]),
    ("<div>one <select><option>x<option>y</select> two<div class=ad>Buy</div>three</div>", ["one two", "three"]),
    ("<p class=ad>Buy<p>text", ["text"]),
    ('<div class="content has-sidebar"><p>text</p><div class="left-sidebar">more</div></div>', ["text"]),
    ('<div id="search-results"><p>found</p></div><form id="search">find</form>', ["found"]),
])
def test_furniture_within_text(html, texts):
    assert text_blocks(html)[0] == texts


def test_recurring_elements_go_and_copied_articles_stay(spark):
    body = lambda i: f"<article><p>Join our club today</p><p>This is the long text of article number {i}.</p></article>"
    rows = [(i, f"http://Host.example/{i}", body(i)) for i in range(30)]
    rows += [(100 + i, f"http://copies.example:80/{i}", body(7)) for i in range(40)]
    rows += [(200, None, body(8)), (201, "http://host.example/x", None), (202, "http://host.example/y", "")]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in main_text(pages).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "This is the long text of article number 3." and found[3].n_chars == 42
    assert found[101].text == "Join our club today\nThis is the long text of article number 7."
    assert found[200].text.startswith("Join") and found[201].text == found[202].text == ""
    assert main_text(pages.limit(0)).collect() == []


def test_a_notice_longer_than_the_posts_goes(spark):
    notice = "<div>" + "All rights in these pages stay with their authors. " * 20 + "</div>"
    rows = [(i, f"http://host.example/{i}", f"<div><p>Post {i}</p></div>{notice}") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == {i: f"Post {i}" for i in range(30)}


def test_thousands_of_unclosed_tags_take_little_time(spark):
    pages = ["<div>word" * 20_000, "<b>" * 20_000 + "<p>word</p></i>" * 20_000, "<li><span>word" * 20_000]
    begun = time.monotonic()
    assert [len(text_blocks(html)[0]) for html in pages] == [20_000] * 3
    assert time.monotonic() - begun < 20
    # The same page on many urls is one article, so nothing of it recurs.
    rows = [(i, f"http://host.example/{i}", pages[0]) for i in range(25)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.n_chars for r in found} == {20_000 * 5 - 1}
