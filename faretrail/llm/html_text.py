"""The main text of web pages, found by scoring the page's tree.

What can't be article text (menus, headers, footers, forms, adverts, notices, reader comments) is skipped
while parsing; where only part of a name says so, it is cut unless it holds the article or most text. Each paragraph then passes points for its length and its commas to the elements around it,
fewer the further out; links count against an element. The best one, with the article that it is part of,
with siblings that score nearly as well and with headings and paragraphs beside it, is the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faretrail.llm.frames import Columns, strings, with_measures

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    """script style noscript template title nav header footer aside form button select option textarea dialog menu
    iframe object canvas svg math audio video map""".split()
)
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt td th pre blockquote figcaption caption".split())
BLOCKS = PARAGRAPHS | frozenset(
    """html body main article section div ul ol dl table thead tbody tfoot tr figure address center details summary
    fieldset hr hgroup""".split()
)
WHOLE = frozenset(("article", "main"))
#: Elements that end an open paragraph although they are skipped, and those whose content has no tags of the page.
ENDS_P = BLOCKS | frozenset("aside dialog footer form header menu nav".split())
CLOSED_OFF = frozenset("title textarea iframe noscript template".split())
#: An element that opens ends these where they are still open, up to the nearest element that may hold both.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
LIMITS = frozenset("ul ol dl table tr article main section div body".split())

#: Words in a class or id that name something other than the article.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent
    gdpr notice notices alert menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead comment comments
    disqus reply replies respond share sharing social related recommended newsletter subscribe signup login popup modal
    overlay pagination pager toolbar widget widgets""".split()
)
ASIDE_NAMES = frozenset("header site-header page-header top-bar skip-link".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
WHOLE_BONUS = 25.0
SIBLING_SHARE = 0.3
#: Siblings that hold text themselves: kept if few of their characters are links, and none where they are short.
OWN_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
LONG_TEXT, LINKED_SHARE = 80, 0.25
#: An element with a listed word in part of a name stays if it has this share of the page's text, at a lower score.
LARGE_SHARE, DOUBTFUL = 0.6, 0.75


def _is_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in SKIPPED:
        return True
    for name, value in attributes:
        value = (value or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ASIDE_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body", "main"):
            names = value.split()
            if (ASIDE_NAMES | ASIDE_WORDS) & set(names):
                return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _is_doubtful(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether part of a class or id is a listed word, as in ``cookie-notice`` but also in ``no-sidebar``."""
    return tag not in ("html", "body", "main") and any(
        ASIDE_WORDS & set(re.split(r"[^a-z0-9]+", (value or "").lower())) for name, value in attributes if name in ("class", "id"))


class PageTree(HTMLParser):
    """The kept elements of a page, and its text in page order with the element that each piece is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.begins, self.ends = ["html"], [-1], [0], [None]
        self.pieces: list[str | None] = []  # None parts blocks
        self.owners: list[int] = []
        self.open = [0]
        self.skipped = 0  # the depth of the open element that is skipped, if any
        self.in_link: list[bool] = []
        self.doubtful: list[int] = []

    def _piece(self, piece: str | None) -> None:
        if self.skipped:
            return
        self.pieces.append(piece)
        self.owners.append(self.open[-1])
        self.in_link.append(any(self.tags[k] == "a" for k in self.open[-6:]))

    def _close(self, depth: int) -> None:
        """Ends all elements from this depth on."""
        if depth <= self.skipped:
            self.skipped = 0
        if any(self.tags[k] in BLOCKS for k in self.open[depth:]):
            self._piece(None)
        for k in self.open[depth:]:
            self.ends[k] = len(self.pieces)
        del self.open[depth:]

    def _close_last(self, among: tuple[str, ...], limits: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in among:
                return self._close(depth)
            if tag in limits:
                return None

    def _closed_off(self, tag: str) -> bool:
        """Whether a tag means nothing, as it is in a skipped element that only its own end tag ends."""
        around = self.tags[self.open[self.skipped]] if self.skipped else ""
        return around in CLOSED_OFF and tag != around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._closed_off(tag):
            return
        if tag in VOID:
            self._piece(None if tag == "hr" else " ")
            return
        if tag in ENDS_P:
            self._close_last(("p",), LIMITS)
        for ended in ENDS.get(tag, ()):
            self._close_last((ended,), LIMITS - set(ENDS[tag]))
        if not self.skipped and _is_aside(tag, attrs):
            self._piece(None if tag in BLOCKS or tag in SKIPPED else " ")
            self.skipped = len(self.open)
        if tag in BLOCKS:
            self._piece(None)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.begins.append(len(self.pieces))
        self.ends.append(None)
        self.open.append(len(self.tags) - 1)
        if not self.skipped and _is_doubtful(tag, attrs):
            self.doubtful.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in SKIPPED:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._closed_off(tag):
            return
        inside = self.skipped and any(self.tags[k] == tag for k in self.open[self.skipped :])
        self._close_last((tag,), frozenset() if inside or tag in BLOCKS or tag in SKIPPED else LIMITS)

    def handle_data(self, data: str) -> None:
        self._piece(data)

    def finish(self) -> None:
        """Ends the page. A comment that never ends hides the rest, as in a browser."""
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""
        self.close()
        self._close(0)
        if self.doubtful:
            self._cut_doubtful()

    def _cut_doubtful(self) -> None:
        """Cuts doubtful elements, but not those with the page's only article or a large share of its text."""
        sizes = [len(piece.strip()) * (not linked) if piece else 0 for piece, linked in zip(self.pieces, self.in_link)]
        upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        size = lambda k: upto[self.ends[k]] - upto[self.begins[k]]
        whole = [k for k, tag in enumerate(self.tags) if tag in WHOLE and size(k)]
        # An article that is around the element says nothing about it.
        begins, ends = sorted(self.begins[k] for k in whole), sorted(self.ends[k] for k in whole)
        kept = []
        for k in self.doubtful:
            low, high = self.begins[k], self.ends[k]
            before, after = bisect_right(ends, low), len(begins) - bisect_left(begins, high)
            holds = bisect_left(begins, high) - bisect_left(begins, low) > 0
            if size(k) >= LARGE_SHARE * upto[-1] or holds and not before and not after:
                kept.append(k)
            else:
                self.pieces[low:high] = [None if self.tags[k] in BLOCKS else " "] * (high - low)
        self.doubtful = kept


def _blocks(tree: PageTree, begin: int, end: int) -> list[tuple[str, int, int]]:
    """The blocks of text in a part of the page: text, element, and characters in links."""
    out, held, owner, linked = [], [], 0, 0
    for k in range(begin, end + 1):
        piece = tree.pieces[k] if k < end else None
        if piece is None:
            text = " ".join("".join(held).split())
            if text:
                out.append((text, owner, linked))
            held, linked = [], 0
            continue
        if not held or not held[-1].strip():
            owner = tree.owners[k]
        held.append(piece)
        linked += len(piece.strip()) * tree.in_link[k]
    return out


def main_text(html: str) -> str:
    """The article's blocks in page order, one to a line."""
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    count = len(tree.tags)
    score, chars, links = np.zeros(count), np.zeros(count), np.zeros(count)
    for text, owner, linked in _blocks(tree, 0, len(tree.pieces)):
        chars[owner] += len(text)
        links[owner] += linked
        while owner > 0 and tree.tags[owner] not in BLOCKS:
            owner = tree.parents[owner]
        if tree.tags[owner] in PARAGRAPHS:
            owner = tree.parents[owner]
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        for share in (1, 2, 4):
            if owner >= 0:
                score[owner] += points / share
                owner = tree.parents[owner]
    for k in range(count - 1, 0, -1):
        chars[tree.parents[k]] += chars[k]
        links[tree.parents[k]] += links[k]
    score += [WHOLE_BONUS * (tag in WHOLE) for tag in tree.tags]
    score *= 1 - links / np.maximum(chars, 1)
    score[tree.doubtful] *= DOUBTFUL
    score[chars == 0] = 0
    best = int(score.argmax())
    top = best
    while top > 0:
        if tree.tags[top] in WHOLE:
            best = top
        top = tree.parents[top]

    def belongs(k: int) -> bool:
        if k in tree.doubtful:
            return k == best
        if tree.tags[k] in OWN_TEXT and tree.tags[best] not in WHOLE:
            return chars[k] > 0 and links[k] <= LINKED_SHARE * chars[k] * (chars[k] >= LONG_TEXT)
        return score[k] >= SIBLING_SHARE * score[best]

    kept = [k for k in range(1, count) if tree.parents[k] == tree.parents[best] and belongs(k)] if best else []
    return "\n".join(text for k in sorted({best, *kept}) for text, _, _ in _blocks(tree, tree.begins[k], tree.ends[k]))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its code points.

    Character references are decoded, white space within a block is one space, and blocks are lines. A null
    or empty page, or one without any article text, has an empty text. Columns of these names are replaced.
    """
    def measure(column: pa.Array) -> Columns:
        texts = [main_text(page) if page else "" for page in strings(column)]
        return {"text": pa.array(texts, pa.string()), "n_chars": np.fromiter(map(len, texts), np.int64, len(texts))}

    return with_measures(pages, html, "text string, n_chars long", measure)
