"""Parse HTML into a tree of block elements with visible text nodes as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"
# In training pages, this attribute labels the text inside an element as main text.
LABEL_ATTRIBUTE = "data-main"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_INVISIBLE_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_AUTO_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element or text node, indexed in document order. ``end`` is the exclusive end index of its subtree."""

    tag: str
    parent: int
    depth: int
    end: int = 0
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    is_labelled: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self, treat_as_block: Callable[[str], bool] | None):
        super().__init__()
        self._stands_apart = treat_as_block
        self.nodes = [Node("body", parent=0, depth=0)]
        self._open: list[tuple[str, bool]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        # Stack of open blocks, as (position in the open element stack, node index).
        self._blocks = [(-1, 0)]
        self._hidden = self._link_chars = 0
        self._parts: list[str] = []

    def _add(self, tag: str) -> Node:
        parent = self.nodes[self._blocks[-1][1]]
        node = Node(
            tag,
            self._blocks[-1][1],
            parent.depth + 1,
            len(self.nodes) + 1,
            is_labelled=parent.is_labelled,
        )
        self.nodes.append(node)
        return node

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                node = self._add(TEXT)
                node.text, node.link_chars = text, min(self._link_chars, len(text))
            self._parts, self._link_chars = [], 0

    def _close_from(self, position: int) -> None:
        while len(self._open) > position:
            tag, is_hidden = self._open.pop()
            self._places[tag].pop()
            self._hidden -= is_hidden
            if self._blocks[-1][0] == len(self._open):
                self._end_text()
                self.nodes[self._blocks.pop()[1]].end = len(self.nodes)

    def _begins_own_block(self, names: str) -> bool:
        return (
            bool(self._stands_apart)
            and self._stands_apart(names)
            and not any(map(str.strip, self._parts))
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.nodes[self._blocks[-1][1]].controls += tag in _FORM_CONTROL_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_text()
        elif tag == "body":
            self.nodes[0].is_labelled = LABEL_ATTRIBUTE in dict(attrs)
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = (
                _HEADING_TAGS
                if tag == "p" or tag in _HEADING_TAGS
                else _AUTO_CLOSE_TAGS.get(tag, ())
            )
            while (
                innermost := self.nodes[self._blocks[-1][1]].tag
            ) == "p" or innermost in tags_to_close:
                self._close_from(self._blocks[-1][0])
        attrib = {name: value or "" for name, value in attrs}
        names = (
            " ".join(
                attrib[name]
                for name in ("id", "class", "role", "itemprop")
                if name in attrib
            )
            if attrib
            else ""
        )
        if tag in _BLOCK_TAGS or names and self._begins_own_block(names):
            self._end_text()
            node = self._add(tag)
            node.names = names
            node.is_labelled |= LABEL_ATTRIBUTE in attrib
            self._blocks.append((len(self._open), len(self.nodes) - 1))
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attrib
            or bool(_HIDDEN_STYLE.search(attrib.get("style", "")))
        )
        self._places[tag].append(len(self._open))
        self._open.append((tag, is_hidden))
        self._hidden += is_hidden

    def handle_endtag(self, tag: str) -> None:
        positions = self._places.get(tag)
        # A misnested inline end tag does not close blocks opened after its start tag.
        if positions and (
            tag in _BLOCK_TAGS
            or self._open[positions[-1]][1]
            or positions[-1] >= self._blocks[-1][0]
        ):
            self._close_from(positions[-1])

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            if self._places.get("a"):
                self._link_chars += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> list[Node]:
        """Close all open elements and return the nodes. A truncated tag or comment is discarded."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_from(0)
        self._end_text()
        self.nodes[0].end = len(self.nodes)
        return self.nodes


def parse_page(
    html: str, treat_as_block: Callable[[str], bool] | None = None
) -> list[Node]:
    """Parse a page into nodes, root first. Malformed markup is repaired much as in a browser.

    Character references are decoded, and whitespace within each text node is collapsed.
    Scripts, styles, form controls and hidden elements produce no text. An inline element becomes a block
    if it interrupts no text and ``treat_as_block`` accepts its names (id, class, role and itemprop).
    """
    builder = _TreeBuilder(treat_as_block)
    # Truncate numeric references to avoid Python's int conversion limit. Eight digits exceed any code point.
    html = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.removeprefix("\ufeff"))
    builder.feed(html)
    return builder.finish()
