"""Main text of invented pages."""

from __future__ import annotations

import pytest

from faretrail.llm.html_text import main_text, with_main_text

ARTICLE = "<article><h1>A &amp; B</h1><p>One,\n two&nbsp;<b>th</b>ree<br>four<p>Five</article>"


@pytest.mark.parametrize("html, text", [
    (f"<nav><a href=x>Menu</a></nav><div class='ad big'>Buy, buy, buy</div>{ARTICLE}<footer>&copy; me</footer>", "A & B\nOne, two three four\nFive"),
    (f"<script>var a='</p><article>';</script>{ARTICLE}<section id=comments><article><p>{'I disagree, ' * 50}</article></section>",
     "A & B\nOne, two three four\nFive"),
    ("<div><ul><li><a href=a>Home page</a><li><a href=b>Other page</a></ul></div><div><p>The text, with commas, is here.<p>More.</div>",
     "The text, with commas, is here.\nMore."),
    ("<div id=a><p>Long, long, long text here.</div><div class='cookie-notice'><p>We use cookies, lots, of them</div>", "Long, long, long text here."),
    ("<article><p>Kept<form><p>Name</form><aside>Side</aside><p>too</article>", "Kept\ntoo"),
    ("<article>" + "<b>" * 3000 + "deep", "deep"),
    ("plain &lt;text&gt; &am", "plain <text> &am"),
    ("<p>a<!-- never ends", "a"), ("<html><body></body></html>", ""), ("", ""), (" \n ", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<article><p class=notice>A<p>Text</article>", "Text"),
    ("<article><ul><li class=related>A<li>B</ul><p>C</article>", "B\nC"),
    ("<article><table><tr class=ad><td>A<tr><td class=ad>B<td>C</table><p>D</article>", "C\nD"),
    ("<article><div><span class=ad>A</div><p>B</article>", "B"),
    ("<article><div><textarea>A</div>B</textarea>C</div></article>", "C"),
    ("<article><form><div>A</form><p>B</article>", "B"),
])
def test_skipped_elements_without_end_tags(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html", [
    f"<div class='content-sidebar-wrap'>{ARTICLE}<div class='sidebar-primary'><p>Other</div></div>",
    f"<div class='no-sidebar'>{ARTICLE}</div><div class='related-posts'><article>Other</article></div>",
    ARTICLE.replace("<article>", "<article class='post comments-open'>"),
    ARTICLE.replace("article>", "div>").replace("<div>", "<div id=has-banner>", 1) + "<p class='share-bar'>Share</p>",
    f"<main><div class='menu-open'>{ARTICLE}</div></main><div class='cookie-notice'><p>Cookies</div>",
])
def test_wrappers_named_after_what_is_beside_the_article(html):
    assert main_text(html) == "A & B\nOne, two three four\nFive"


def test_headings_and_paragraphs_beside_the_best_element():
    long = "Long text, with commas, that goes on. " * 5
    page = f"<div><h1>Title</h1><p>Lead</p><p><a href=x>Other page</a></p><div><p>{long}</p><p>{long}</p></div></div>"
    assert main_text(page) == "\n".join(["Title", "Lead", long.strip(), long.strip()])


def test_long_page_stays_whole():
    lines = [f"Paragraph {k}, of many." for k in range(20_000)]
    assert main_text("<main>" + "".join(f"<p>{line}</p>" for line in lines) + "</main>") == "\n".join(lines)


def test_rows_with_nulls_and_clashing_names(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, ARTICLE, None), (2, ARTICLE, None)], "page_id long, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in with_main_text(pages).collect())
    assert got == [(1, "", 0)] + 2 * [(2, "A & B\nOne, two three four\nFive", 30)]
    assert with_main_text(pages.limit(0)).count() == 0
