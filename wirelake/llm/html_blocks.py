"""Cut HTML into the text blocks at the leaves of its element tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Elements whose content is never page text.
SILENT = "script|style|head|template|noscript|iframe|svg|select|textarea|button|object"
#: Elements that run inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same group ends when its end tag is missing.
SIBLINGS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
#: The rest of a tag after its name.  A quote opens a value only right after an
#: equals sign.  Nothing is tried twice, and the end of the page ends any tag, so
#: broken markup of any length takes one pass.
REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"""
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*+(?<=/)>|<({SILENT})(?=[\s/>]){REST}.*?(?:</\1\s*+>|(?=<body[\s/>])|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({REST})|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One block: its text, the path of elements above it and how many of its
    characters are links.  A path step is a tag and its class and id words."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int


def _step(tag: str, attributes: str) -> tuple[str, ...]:
    if not attributes or "=" not in attributes:
        return (tag,)
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return (tag, *dict.fromkeys(WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())))


def blocks(html: str) -> list[Block]:
    """The page's non-empty text blocks in order.

    Character references are decoded, white space becomes single blanks.
    Comments, scripts and the like are left out; missing end tags are borne.
    Custom elements such as ``<svg-icon>`` are blocks of their own.
    """
    found: list[Block] = []
    path: list[tuple[str, ...]] = []
    parts: list[str] = []
    links = linked = at = 0

    def close() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            found.append(Block(text, tuple(path), linked))
        parts.clear()
        linked = 0

    for tag in TAG.finditer(html):
        if tag.start() > at:
            piece = html[at : tag.start()]
            parts.append(piece)
            linked += len(piece) if links else 0
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = 0 if tag[2] else 1
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        links = 0
        if tag[2]:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == name:
                    del path[k:]
                    break
        elif name not in VOID:
            group = SIBLINGS.get(name)
            if path and (SIBLINGS.get(path[-1][0]) == group if group else path[-1][0] == "p"):
                path.pop()
            path.append(_step(name, tag[4]))
    parts.append(html[at:])
    close()
    return found
