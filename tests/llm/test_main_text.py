"""Main text of made-up web pages."""

from __future__ import annotations

import time

import pytest

from starmart.llm import main_text
from starmart.llm.main_text import Page, Slot, Wrapper, extract_text, matched


def blocks(html):
    return [text for _, text in Page(html).content()]


@pytest.mark.parametrize("html,expected", [
    ("", []),
    ("no markup &amp; one\n block", ["no markup & one block"]),
    ("<p>a<p>b</p>c", ["a", "b", "c"]),
    ("<p><b>open<br><p>next &lt;p&gt; &#233;&eacute;</p>", ["open", "next <p> éé"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", ["a", "b", "c", "d", "e"]),
    ("<table><tr><td>a<td>b<tr><td><div>c</table>d", ["a", "b", "c", "d"]),
    ("<nav><ul><li>menu</nav><div>text</div>", ["text"]),
    ("<header>site</header><article><header><h1>t</h1></header>x<aside>y</aside></article><div>z</div>", ["t", "x"]),
    ("<div class='ad-box'>buy<div>more</div></div><div class=\"has-sidebar\">text <span class=ad>ad <span>x</span> y</span>goes on</div>", ["text goes on"]),
    ("<div id=comments><p>first!</div><form>name<input></form><p>a</p><script>var t='</p><p>no';</script><!-- <p>no --><style>p{}</style>", ["a"]),
    ("<main><article>one</article><article>two</article><section class='comment-list'>hm</section></main>", ["one", "two"]),
    ("</div></p></table>text</td><p>cut off <b", ["text", "cut off"]),
    ("a<!-- never <p>closed", ["a"]),
    ("a<script>never</p> closed", ["a"]),
    ("1 < 2 & 3 > 2 <p>x</p >y&am", ["1 < 2 & 3 > 2", "x", "y&am"]),
])
def test_blocks(html, expected):
    assert blocks(html) == expected


def test_matching_keeps_order_and_counts_slots():
    a = Page("<div><h2>a</h2><p>b</p><ul><li>c</ul></div>").root
    b = Page("<div><ul><li>c</ul><h2>a</h2><p>b</p></div>").root
    score, pairs = matched(a, b)
    assert score == 4  # the root, the div, h2 and p: the list would cross them
    assert [x.kind for x, _, _ in pairs[0][2]] == ["h2", "p"]
    assert matched(a, a)[0] == 6


def test_merged_slots_keep_page_order():
    wrapper = Wrapper.of(Page("<h1>a</h1><p>b</p>"))
    wrapper.add(Wrapper.of(Page("<h1>a</h1><ul>x</ul><p>c</p><pre>d</pre>")))
    slots = wrapper.root.slots
    assert [(s.kind, s.pages, s.text is None) for s in slots] == [("h1", 2, False), ("ul", 1, False), ("p", 2, True), ("pre", 1, False)]
    assert [s.kind for s in Wrapper.unpacked(wrapper.packed()).root.slots] == ["h1", "ul", "p", "pre"]


def test_wrappers_stay_small(monkeypatch):
    monkeypatch.setattr(main_text, "SLOTS", 20)
    wrapper = Wrapper.of(Page("<div>a</div>"))
    for i in range(200):
        wrapper.add(Wrapper.of(Page(f"<div>a</div><p class='{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 20]}'>b</p>")))
    assert len(list(main_text._every(wrapper.root))) <= 20
    assert wrapper.root.slots[0].pages == 201


def test_long_and_deep_pages_take_linear_time():
    start = time.time()
    assert blocks("<div>" * 100_000 + "deep") == ["deep"]
    assert len(blocks("<div><ul><li>x" * 30_000)) == 30_000
    assert len(blocks("<p class=a>x<h2>y</h2>" * 50_000)) == 100_000
    assert sum(map(len, blocks("word " * 1_000_000))) == 4_999_999
    assert len(matched(*[Page("".join(f"<p class={chr(97 + i % 26)}{chr(97 + i // 26)}>x" for i in range(600))).root] * 2)[1]) == 101
    assert time.time() - start < 60


def page(n, text, host="News.example"):
    """An unmarked page with constant template text around varying content."""
    return (n, f"https://{host}/{n}?x#y", f"<div>Daily news</div><h1>Title {n}</h1><p>{text}</p><p>{text} again</p><div class=foot>All rights</div>", "clash", "clash")


def test_constant_slots_are_template(spark):
    texts = [f"story {i} of {i * 7} and {i * 13} more" for i in range(40)]
    rows = [page(i, t) for i, t in enumerate(texts)]
    # A host whose pages are all the same says nothing about its template, nor do too few pages.
    rows += [page(100 + i, "copy", "copies.example")[:2] + ("<h1>Copy</h1><p>copy</p>", "", "") for i in range(9)]
    rows += [page(200, "alone", "alone.example"), (300, None, "<p>no url</p>", "", ""), (301, "https://news.example/null", None, "", ""), (302, "mailto:x", "", "", ""), page(0, texts[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string").repartition(5)
    got = {}
    for r in extract_text(pages).collect():
        got.setdefault(r.page_id, []).append(r.text)
    for i, t in enumerate(texts):
        assert got[i] == [f"Title {i}\n\n{t}\n\n{t} again"] * (2 if i == 0 else 1)
    assert all(got[100 + i] == ["Copy\n\ncopy"] for i in range(9))
    assert got[200] == ["Daily news\n\nTitle 200\n\nalone\n\nalone again\n\nAll rights"]
    assert (got[300], got[301], got[302]) == (["no url"], [""], [""])
    assert extract_text(pages.limit(0)).collect() == []
