"""Web pages as flat trees: every element and every run of text is a node with its parent before it.

Nodes of many pages lie in the same lists, so that numpy can describe them together.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

#: Words in tag names and in class, id and role attributes, by what they say about an element.
HINTS = {
    "main": "article main content post entry story prose maincontent",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs",
    "edge": "header footer masthead topbar copyright branding logo contentinfo",
    "side": "aside sidebar widget related recommended rail trending popular share social complementary",
    "advert": "ad ads advert adverts advertisement adsense banner promo sponsor sponsored",
    "notice": "cookie cookies consent notice alert gdpr newsletter subscribe popup modal overlay disclaimer",
    "reply": "comment comments reply replies discussion disqus respond",
    "form": "form search login signup button select option",
    "hidden": "hidden",
}
FEATURES = (
    "run", "paragraph", "heading", "list", "depth", "length", "link_share", "punctuation", "density", "page_share", "position",
    "siblings", "share_of_parent", "sibling_length", "parent_link_share", *HINTS, *(f"in_{name}" for name in HINTS),
)
_BITS = {word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_EMPTY = frozenset("area base col embed img input link meta param source track wbr".split())
_UNSEEN = frozenset("script style title textarea template iframe noscript".split())
_KINDS = {"p": 1, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "h5": 2, "h6": 2, "ul": 3, "ol": 3, "li": 3, "dl": 3, "dd": 3, "dt": 3}
#: A start tag ends these open elements, unless one of the others lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")


@lru_cache(4096)
def _hints(names: str) -> int:
    bits = 0
    for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()):
        bits |= _BITS.get(word, 0)
    return bits


class PageTrees(HTMLParser):
    """Collects the nodes of all pages given to ``add``.

    Open elements end as they do in a browser: a paragraph at the next block, a
    list item at the next one. ``runs`` holds the node, block and raw text of
    every run; runs of one block are parts of the same line of text.
    """

    def __init__(self):
        super().__init__()
        self.parent, self.kind, self.own, self.around, self.depth = [], [], [], [], []
        self.chars, self.linked, self.marks = [], [], []
        self.runs: list[tuple[int, int, str]] = []
        self.pages: list[int] = []
        self.block = 0

    def add(self, html: str) -> None:
        """Reads a page. A comment or tag that the page's end cuts off is no text."""
        unclosed = html.find("<!--", html.rfind("-->") + 1)
        html = html[:unclosed] if unclosed >= 0 else html
        last = html.rfind("<")
        if last >= 0 and ">" not in html[last:] and re.match("[a-zA-Z/!?]", html[last + 1 : last + 2]):
            html = html[:last]
        self.pages.append(len(self.parent))
        self.open, self.pieces, self.in_link, self.unseen = [], [], 0, None
        self._node("", -1, 0)
        self.reset()
        self.feed(html)
        self.close()
        self._end_run(True)

    def _node(self, tag: str, parent: int, hints: int, kind: int = 4) -> int:
        at = len(self.parent)
        self.parent.append(parent)
        self.kind.append(kind)
        self.own.append(hints)
        self.around.append(hints | (self.around[parent] if parent >= 0 else 0))
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.chars.append(0)
        self.linked.append(0)
        self.marks.append(0)
        if kind:
            self.open.append((tag, at))
        return at

    def _end_run(self, block: bool) -> None:
        if self.pieces:
            text = "".join(t for t, _ in self.pieces)
            if text and not text.isspace():
                at = self._node("", self.open[-1][1], 0, 0)
                self.chars[at] = len(text)
                self.linked[at] = sum(len(t) for t, link in self.pieces if link)
                self.marks[at] = len(_PUNCTUATION.findall(text))
                self.runs.append((at, self.block, text))
            elif self.runs:  # white space between two parts of a line
                at, run_block, before = self.runs[-1]
                if run_block == self.block:
                    self.runs[-1] = at, run_block, before + " "
            self.pieces = []
        self.block += block

    def _close(self, tags: set[str], stops: set[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen or tag in _EMPTY:
            return
        if tag in _UNSEEN:
            self.unseen = tag
            return
        if tag == "br":
            self.pieces.append((" ", False))
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        inline = tag in _INLINE
        if any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs):
            names += " hidden"
        if tag == "a":
            self.in_link = 1
        if inline and not names:
            return
        self._end_run(not inline)
        if not inline:
            self._close({"p"})
            if tag in _ENDS:
                self._close(*_ENDS[tag])
            if tag == "hr":
                return
        self._node(tag, self.open[-1][1], _hints(f"{tag} {names}"), _KINDS.get(tag, 4))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in a web page

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
            return
        if tag == "a":
            self.in_link = 0
        if tag == "br":
            self.pieces.append((" ", False))
        elif any(name == tag for name, _ in self.open):
            self._end_run(tag not in _INLINE)
            self._close({tag})
        elif tag not in _INLINE:
            self._end_run(True)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append((data, self.in_link))


def describe(trees: PageTrees) -> np.ndarray:
    """The features of all nodes, one row each."""
    parent, kind, depth = (np.array(x, np.int64) for x in (trees.parent, trees.kind, trees.depth))
    n = len(parent)
    roots = np.array(trees.pages, np.int64)
    page = np.repeat(np.arange(len(roots)), np.diff(np.append(roots, n)))
    # A node's subtree ends at the next node that isn't deeper.
    end, waiting = np.empty(n, np.int64), []
    for i, d in enumerate(trees.depth):
        while waiting and trees.depth[waiting[-1]] >= d:
            end[waiting.pop()] = i
        waiting.append(i)
    end[waiting] = n

    def inside(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[:-1]

    chars, before = np.array(trees.chars, np.int64), np.concatenate([[0], np.cumsum(trees.chars)])
    text, linked, marks = inside(chars), inside(np.array(trees.linked, np.int64)), inside(np.array(trees.marks, np.int64))
    up = np.maximum(parent, roots[page])
    siblings = np.bincount(up, minlength=n)[up]
    some, total = np.maximum(text, 1), np.maximum(text[roots[page]], 1)
    bits = np.arange(len(HINTS))
    columns = [
        *(kind == k for k in range(4)), depth, np.log1p(text), linked / some, marks / some, (end - np.arange(n)) / some, text / total,
        (before[:-1] - before[roots[page]]) / total, np.log1p(siblings), text / np.maximum(text[up], 1), np.log1p(text[up] / siblings), linked[up] / np.maximum(text[up], 1),
    ]
    hints = [np.array(x, np.int64)[:, None] >> bits & 1 for x in (trees.own, trees.around)]
    return np.concatenate([np.stack(columns, 1), *hints], 1).astype(np.float32)
