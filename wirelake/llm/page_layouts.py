"""Labelled pages in many layouts, made up to train the text extractor.

Real pages differ in how they mark their parts; these vary elements, class
names, order and missing tags, and know which blocks belong to the article.
"""

from __future__ import annotations

import random

ARTICLE = ("article", "main", "div content", "div article", "div post", "div entry", "div story", "div body", "section text", "div main", "div", "section")
ASIDES = {
    "menu": ("nav", "ul menu", "div navigation", "div navbar", "div breadcrumbs", "div tabs"),
    "header": ("header", "div header", "div masthead", "div topbar", "div logo"),
    "footer": ("footer", "div footer", "div copyright", "div legal"),
    "sidebar": ("aside", "div sidebar", "div widget", "div related", "div trending", "section recommended", "div tags"),
    "advert": ("div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored", "div promo", "aside ad"),
    "notice": ("div cookie", "div consent", "div notice", "div alert", "div popup", "div modal", "div gdpr", "div paywall"),
    "form": ("form", "form search", "div newsletter", "div subscribe", "div login", "form comment"),
    "comments": ("section comments", "div comments", "div comment", "ol commentlist", "div replies", "div discussion", "div disqus"),
    "share": ("div share", "div social", "ul social", "div pagination", "div author"),
}
INSIDE = ("advert", "sidebar", "share", "notice", "form")
SYLLABLES = "an ber con de el fi gra ho in ka lo mi ne or pa qui ra sto tu ver wa xe yo zi é ü".split()


class Page:
    """Writes a page and notes for every text block if it is article text."""

    def __init__(self, rng: random.Random) -> None:
        self.rng, self.html, self.labels = rng, [], []

    def words(self, low: int, high: int) -> str:
        rng, out = self.rng, []
        for _ in range(rng.randint(low, high)):
            out.append("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", "", "", ",", "."]))
        return " ".join(out).strip(" ,").capitalize() or "A"

    def block(self, tag: str, text: str, article: bool) -> None:
        end = f"</{tag}>" if tag not in ("p", "li") or self.rng.random() < 0.9 else ""
        self.html.append(f"<{tag}>{text}{end}")
        self.labels.append(article)

    def open(self, kind: str) -> str:
        tag, _, name = kind.partition(" ")
        attribute = self.rng.choice(["class", "class", "id"])
        extra = self.rng.choice(["", "", " box", "-wrap", "_1"])
        self.html.append(f'<{tag} {attribute}="{name}{extra}">' if name else f"<{tag}>")
        return tag

    def aside(self, kind: str) -> None:
        rng = self.rng
        tag = self.open(rng.choice(ASIDES[kind]))
        if kind in ("menu", "share") or kind == "sidebar" and rng.random() < 0.5:
            for _ in range(rng.randint(2, 8)):
                self.block("li", f'<a href="/x">{self.words(1, 4)}</a>', False)
        elif kind == "comments":
            for _ in range(rng.randint(1, 6)):
                self.block(rng.choice(["p", "div"]), self.words(1, 60), False)
        else:
            mark = "&copy; 2020 " if kind == "footer" and rng.random() < 0.7 else ""
            for _ in range(rng.randint(1, 3)):
                self.block(rng.choice(["p", "p", "div", "h3", "h1" if kind == "header" else "p"]), mark + self.words(1, 30), False)
        self.html.append(f"</{tag}>")

    def article(self) -> None:
        rng = self.rng
        tag = self.open(rng.choice(ARTICLE))
        self.block("h1", self.words(2, 14), True)
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.75:
                self.block("p", self.words(1, rng.choice([3, 20, 120])), True)
            elif kind < 0.83:
                self.block(rng.choice(["h2", "h3", "blockquote", "pre", "td", "figcaption"]), self.words(1, 12), True)
            elif kind < 0.9:
                self.html.append("<ul>")
                for _ in range(rng.randint(2, 5)):
                    self.block("li", self.words(1, 15), True)
                self.html.append("</ul>")
            else:
                self.aside(rng.choice(INSIDE))
        if rng.random() < 0.15:
            self.aside("comments")
        self.html.append(f"</{tag}>")


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, list[bool]]]:
    """``count`` made-up pages, each with a label per text block."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        page = Page(rng)
        page.html.append(f"<html><head><title>{page.words(2, 8)}</title></head><body>")
        before = [k for k in ("notice", "header", "menu", "form", "advert", "sidebar") if rng.random() < 0.45]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "footer", "notice") if rng.random() < 0.45]
        for kind in before:
            page.aside(kind)
        page.article()
        for kind in after:
            page.aside(kind)
        page.html.append("</body></html>" if rng.random() < 0.8 else "")
        pages.append(("".join(page.html), page.labels))
    return pages
