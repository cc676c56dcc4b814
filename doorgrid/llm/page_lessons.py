"""Made-up web pages with their main text marked, to learn from.

Real pages don't say which of their parts are the article, so the model learns
from pages built of parts that are known: each layout draws its parts, tags, class
names, lengths and nesting at random. Some layouts name their parts well, others
not at all, so neither names nor text alone decide.
"""

from __future__ import annotations

from random import Random

from doorgrid.llm.page_tree import HINTS

#: Stands before each piece of main text.
MARK = "\ue000"
_SYLLABLES = "ba ce di fo gu la me ni ro tu sha ver ing ton est ar en ou li qu é ñ ß 日 本".split()
_PLAIN = "wrap box inner col row c1 x7 block section group left-part grid".split()


class PageWriter:
    """Writes one page after another from a seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        words = ["".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high))]
        return " ".join(w + r.choice([",", ".", ""]) if r.random() < 0.2 else w for w in words) + r.choice([".", ""])

    def element(self, part: str, tags: tuple[str, ...], inner: str) -> str:
        """``inner`` in an element that names its part by its tag, by its class, or not at all."""
        r = self.random
        how = r.random()
        if how < 0.4 and tags:
            return f"<{(tag := r.choice(tags))}>{inner}</{tag}>"
        name = r.choice(HINTS[part].split() if how < 0.85 else _PLAIN)
        return f'<div {r.choice(["class", "class", "id"])}="{name}">{inner}</div>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.random.randint(low, high))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if self.random.random() < 0.7 else " | ".join(items)

    def main_text(self) -> str:
        r, parts = self.random, []
        if r.random() < 0.8:
            head = f"<h1>{MARK}{self.words(1, 10)}</h1>"
            parts.append(f"<header>{head}</header>" if r.random() < 0.1 else head)
        longest = r.choice([3, 30, 120])
        for _ in range(r.choice([1, 1, 2, 4, 8, 15])):
            kind, text = r.random(), MARK + self.words(1, longest)
            if kind < 0.75:
                link = f' <a href="/y">{self.words(1, 3)}</a>' if r.random() < 0.2 else ""
                parts.append(f"<p>{text}{link}</p>")
            elif kind < 0.82:
                parts.append(f"<h2>{MARK}{self.words(1, 6)}</h2><p>{text}</p>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.words(1, 12)}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote>{text}</blockquote>")
            else:
                parts.append("<table>" + "".join(f"<tr><td>{MARK}{self.words(1, 3)}</td><td>{MARK}{self.words(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
        if r.random() < 0.25:
            within = self.element(*r.choice([("advert", ()), ("side", ("aside",)), ("notice", ())]), f"<p>{self.words(2, 20)}</p>")
            parts.insert(r.randint(0, len(parts)), within)
        return "".join(parts)

    def page(self) -> str:
        r = self.random
        article = self.main_text()
        if r.random() < 0.05:
            return article
        article = self.element("main", ("article", "main"), article)
        for _ in range(r.choice([0, 0, 1, 2])):
            article = f'<div class="{r.choice(_PLAIN)}">{article}</div>'
        before = [
            lambda: self.element("edge", ("header",), f"<p>{self.words(1, 8)}</p>"),
            lambda: self.element("menu", ("nav",), self.links(2, 12)),
            lambda: self.element("advert", (), self.words(2, 30)),
            lambda: self.element("notice", (), f"<p>{self.words(4, 40)}</p>"),
        ]
        after = [
            lambda: self.element("side", ("aside",), f"<h3>{self.words(1, 4)}</h3>" + self.links(2, 8)),
            lambda: self.element("advert", (), f"<p>{self.words(2, 30)}</p>"),
            lambda: self.element("reply", (), "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.words(2, 60)}</p></div>" for _ in range(r.randint(1, 6)))),
            lambda: self.element("form", ("form",), f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"),
            lambda: self.element("edge", ("footer",), f"&copy; {self.words(1, 20)}"),
        ]
        parts = [part() for part in before if r.random() < 0.5] + [article] + [part() for part in after if r.random() < 0.5]
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{''.join(parts)}</body></html>"
