"""Main text of made-up pages, part by part."""

from __future__ import annotations

import pytest

from oeekit.llm.main_text import extract_main_text, main_text

LONG = "The harbour was rebuilt after the flood, and ships came back within a year. Trade grew, slowly at first."
MORE = "Two bridges followed, one of stone and one of iron. Both still stand, though few people cross them now."


def page(inside: str, before: str = "", after: str = "") -> str:
    return f"<html><body>{before}<article><p>{LONG}</p>{inside}<p>{MORE}</p></article>{after}</body></html>"


@pytest.mark.parametrize(
    "inside, kept",
    [
        ("<p>Press <button>Like<p>It rained, and nobody minded.</p>", ["Press", "It rained, and nobody minded."]),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (f'<section id="search"><p>{MORE}</p></section>', [MORE]),
        (f'<div class="market-share"><p>{LONG}</p></div>', [LONG]),
        ('<div class="related-links"><a href="/x">Another story</a> <a href="/y">One more</a></div>', []),
        ('<div class="share">Share this</div>', []),
        (f'<div class="discussion"><p>{LONG}</p><p>I agree, well said!</p></div>', []),
        (f'<div class="comments"><p>{MORE}</p></div>', []),
        ('<p>One <svg><path d="M0"/><text>x</text></svg>line &amp; a <select><option>a</select>half.</p>', ["One line & a half."]),
        ("<p>A&nbsp;b<br>c\n\t d</p>", ["A b c d"]),
        ("<form><p>Your name, please.</p></form><aside>Not this.</aside><script>let a = '<p>';</script>", []),
    ],
)
def test_article_keeps_its_text_only(inside, kept):
    assert main_text(page(inside)).split("\n") == [LONG, *kept, MORE]


def test_teaser_of_another_story_goes():
    teaser = '<article><h3>Next</h3><p>A short teaser, no more.</p></article>'
    menu = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, as all do.</div>'
    assert main_text(page("", before=menu, after=teaser)) == f"{LONG}\n{MORE}"


def test_every_page_has_a_row(spark):
    long = page("".join(f"<p>Paragraph {i}, which is not long.</p>" for i in range(20_000)))
    pages = [(1, "a", None), (2, None, ""), (3, "c", "plain words"), (4, "d", "<nav>only a menu</nav>"), (None, "e", page("")), (5, "f", long), (5, "f", long)]
    found = extract_main_text(spark.createDataFrame([(*p, 1) for p in pages], "page_id bigint, url string, html string, text int")).collect()
    assert sorted((r.url or "", len(r.text.split("\n"))) for r in found) == [("", 1), ("a", 1), ("c", 1), ("d", 1), ("e", 2), ("f", 20_002), ("f", 20_002)]
    assert all(r.n_chars == len(r.text) for r in found) and {r.url: r.text for r in found}["c"] == "plain words"
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).isEmpty()
