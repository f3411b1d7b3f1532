"""Parse a web page into a stream of block elements and text nodes.

Inline markup is flattened to text, invisible content is dropped, and missing end tags are
inferred. The stream is therefore always well nested and can be represented as a tree.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for prose and for page layout.
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
_LAYOUT_TAGS = frozenset(
    """article aside caption center details dialog div fieldset footer form header hgroup main menu
    nav section summary table tbody td tfoot th thead tr""".split()
)
# Elements whose content is not page text, and void elements, which have no content.
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADINGS, HEADINGS),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
}
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKED_SECTION = re.compile(r"<!\[(?:CDATA\[|[^<>]*>|[^<>\]]*\Z)")
_LONG_NUMERIC_CHARREF = re.compile("&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Node:
    """A block element or text block. ``names`` holds an element's classes, ``#id`` and roles.

    ``label`` is the comparison key for alignment and is set during wrapper inference.
    """

    tag: str
    parent: Node | None = None
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)
    label: str = ""

    def lineage(self) -> list[Node]:
        """Return this node and its ancestors, innermost first."""
        nodes = [self]
        while nodes[-1].parent is not None:
            nodes.append(nodes[-1].parent)
        return nodes

    def descendants(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes


@dataclass(frozen=True)
class Page:
    """A parsed page: its title and all nodes in document order, starting with the root."""

    title: str
    nodes: list[Node]

    def is_titled_by(self, block: Node) -> bool:
        """Return whether the text block is a heading and a prefix of the page title."""
        return block.parent.tag in HEADINGS and self.title.startswith(block.text)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, with no limit on nesting depth."""
    parser = _PageParser()
    # Eight digits already exceed the Unicode range, and int() rejects thousands, so truncate.
    parser.feed(
        _LONG_NUMERIC_CHARREF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    # Unparsed input may be an incomplete tag or comment from a truncated download.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return Page(" ".join("".join(parser.title).split()), parser.nodes)


def _is_implicitly_closed(start_tag: str, open_tag: str) -> bool:
    return open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title: list[str] = []
        self.nodes = [Node("body")]
        self._open = self.nodes[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._after_break = False
        self._unseen: list[str] = []
        self._unseen_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_block = tag in PROSE_TAGS or tag in _LAYOUT_TAGS
        if (
            is_block
            and self._unseen
            and all(_is_implicitly_closed(tag, open_tag) for open_tag in self._unseen)
        ):
            self._end_unseen()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = not self._unseen
        elif self._unseen or tag in _NON_CONTENT_TAGS or is_hidden:
            self._unseen.append(tag)
            self._unseen_tags[tag] += 1
        elif tag == "a":
            # A heading's permalink points to the heading itself, so don't count it as link text.
            is_permalink = self._open[-1].tag in HEADINGS and "#" in attributes.get(
                "href", ""
            )
            self._in_link = "href" in attributes and not is_permalink
        elif is_block:
            self.end_block()
            while _is_implicitly_closed(tag, self._open[-1].tag):
                self._close_last()
            classes, ids, roles = (
                attributes.get(name, "").split() for name in ("class", "id", "role")
            )
            names = *classes, *(f"#{name}" for name in ids), *roles
            self._open.append(self._add(Node(tag, names=names)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tags[tag]:
            while (closed_tag := self._unseen.pop()) != tag:
                self._unseen_tags[closed_tag] -= 1
            self._unseen_tags[tag] -= 1
        elif self._open_tags[tag]:
            self._end_unseen()
            self.end_block()
            while self._close_last() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) * self._in_link
        elif self._unseen == ["title"]:
            self.title.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Parse marked sections as comments and a stray ``<![`` as text."""
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        if _MARKED_SECTION.match(self.rawdata, i):
            return self.parse_bogus_comment(i)
        self.handle_data("<")
        return i + 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add(Node(TEXT, text=text, link_chars=self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _end_unseen(self) -> None:
        self._unseen.clear()
        self._unseen_tags.clear()

    def _add(self, node: Node) -> Node:
        node.parent = self._open[-1]
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _close_last(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag
