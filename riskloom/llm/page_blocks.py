"""Leaf text blocks of an HTML page with their places among its elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from riskloom.llm.landmarks import Place

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("script style template noscript title head svg math iframe object canvas audio video textarea select option".split())
#: An open element of these ends where another of its group begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements an implied end does not reach beyond.
SCOPE = frozenset("ul ol dl table tr body article section main aside nav header footer div form blockquote td th".split())
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A text without block elements in it."""

    place: Place
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Reader(HTMLParser):
    def __init__(self, names: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.names = names
        self.open: list[tuple[str, Place]] = []
        #: Where in ``open`` the elements of each tag are.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.silent = False

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=-1)

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        """End the innermost element of ``tags`` with all inside it, unless an element of ``within`` lies between."""
        depth = self._innermost(tags)
        if depth >= 0 and (depth == len(self.open) - 1 or depth >= self._innermost(within)):
            for tag, _ in self.open[depth:]:
                self.depths[tag].pop()
            del self.open[depth:]
            self.silent = self.silent and any(self.depths[t] for t in SILENT)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block = None
            self._close({"p"}, SCOPE)
            if tag in ENDS_AT:
                self._close(ENDS_AT[tag], SCOPE - ENDS_AT[tag])
            if tag == "body":
                self._close({"head"}, frozenset())
        elif tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")) if attrs and self.names else ""
            words = frozenset(t.lower() for t in TOKEN.findall(names)) if names else frozenset()
            place = self.open[-1][1] if self.open else Place()
            self.depths[tag].append(len(self.open))
            self.open.append((tag, place if tag in INLINE and not words else place.inside(tag, words)))
            self.silent = self.silent or tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block = None
        self._close({tag}, frozenset() if tag not in INLINE else SCOPE)

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.block is None:
            if data.isspace():
                return
            self.block = Block(self.open[-1][1] if self.open else Place())
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.depths["a"]:
            self.block.linked += len(data)


def page_blocks(html: str, names: bool = True) -> list[Block]:
    """Blocks in page order, character references decoded and white space single; none of them is empty.

    Without ``names``, only tags tell the blocks' places, not what elements are called.
    """
    reader = _Reader(names)
    reader.feed(html)
    reader.close()
    for block in reader.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in reader.blocks if b.text]
