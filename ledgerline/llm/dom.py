"""Block elements of HTML pages as flat arrays, for pages that are often not well formed."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

#: Elements whose content is not text of the page.
UNSHOWN = ("script", "style", "template", "noscript", "iframe", "textarea", "title", "svg", "select")
#: Elements inside a line. They do not break the text and get no node of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open one of the given kinds.
CELLS = ("td", "th")
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", *CELLS), "td": CELLS, "th": CELLS}
#: Elements whose open paragraphs are their own affair.
HOLDERS = frozenset("ul ol dl table div section article main aside nav header footer form body".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>" + "|".join(UNSHOWN) + r")(?=[\s/>])[^<>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^<>]*>",
    re.S | re.I,
)
MARK = re.compile(r'\bdata-main="([01])"')
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Nodes:
    """Block elements of many pages in document order.

    ``last[i]`` is the last node inside node ``i``. ``chars``, ``linked`` and ``stops`` count the
    text right inside a node: all characters, those of links, and punctuation marks. ``mark``
    tells whether it is labelled as the main part or another one, if at all. ``pieces`` are the
    texts of the pages, each with its node, and begin with a space after a break.
    """

    page: list[int] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    last: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    mark: list[int | None] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    stops: list[int] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    piece_node: list[int] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.tag)

    def array(self, name: str) -> np.ndarray:
        return np.array(getattr(self, name), np.int64)


def name_parts(attributes: str) -> tuple[str, ...]:
    """Lower-case words of the class, id and role."""
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return tuple(part.lower() for part in NAME_PARTS.findall(found))


def add_page(nodes: Nodes, number: int, page: str) -> None:
    """Read one page. Elements left open end with the one around them; stray ends count for nothing."""
    open_: list[int] = []
    links, gap, at = 0, " ", 0

    def begin(tag: str, attributes: str) -> None:
        nodes.page.append(number)
        nodes.parent.append(open_[-1] if open_ else -1)
        nodes.depth.append(len(open_))
        nodes.tag.append(tag)
        nodes.names.append(name_parts(attributes) if "=" in attributes else ())
        mark = MARK.search(attributes) if "data-main" in attributes else None
        nodes.mark.append(int(mark[1]) if mark else None)
        for counts in (nodes.last, nodes.chars, nodes.linked, nodes.stops):
            counts.append(0)
        open_.append(len(nodes) - 1)

    def end_down_to(depth: int) -> None:
        while len(open_) > depth:
            nodes.last[open_.pop()] = len(nodes) - 1

    def end(tags: tuple[str, ...], within: frozenset[str]) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            tag = nodes.tag[open_[depth]]
            if tag in tags:
                end_down_to(depth)
                return
            if tag in within:
                return

    def text(piece: str) -> None:
        nonlocal gap
        if not piece or piece.isspace():
            gap = gap or (" " if piece else "")
            return
        node = open_[-1]
        nodes.chars[node] += len(piece)
        nodes.linked[node] += len(piece) if links else 0
        nodes.stops[node] += piece.count(".") + piece.count(",")
        nodes.pieces.append(gap + (html.unescape(piece) if "&" in piece else piece))
        nodes.piece_node.append(node)
        gap = ""

    begin("page", "")
    for token in TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = int(not token["end"])
            continue
        gap = " "
        if tag in EMPTY:
            continue
        links = 0
        if token["end"]:
            end((tag,), frozenset() if tag in HOLDERS else frozenset(CELLS))
            continue
        end(("p",), HOLDERS)
        if tag in ENDS_ITSELF:
            end(ENDS_ITSELF[tag], frozenset(["ul", "ol", "dl", "table"]))
        begin(tag, token["attributes"])
    text(page[at:])
    end_down_to(0)
