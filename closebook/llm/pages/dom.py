"""Parse a page into a tree of block elements, with the counts needed to compute text density.

Inline elements count towards their enclosing block. Elements that the markup explicitly declares as non-content, such
as menus and footers, are *boilerplate* (``is_furniture``). Their text is never returned and counts as link text in the
density. Forms and elements that only have a boilerplate-like class or id get a ``weight`` below 1, which a high enough
density can offset.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from closebook.llm.pages import names

# HTML elements grouped by parsing behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NEVER_SKIPPED = _VOID_TAGS | {"html", "body"}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINERS = frozenset(
    "article blockquote center details div dl fieldset figure form header hgroup main ol section "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCKS = PARAGRAPHS | _BOILERPLATE_TAGS | _CONTAINERS

# Open elements that a start tag implicitly closes, in addition to any open paragraph.
_CELLS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELLS,
    "th": _CELLS,
    "tr": ("tr", *_CELLS),
}

# ARIA roles that mark boilerplate, and attribute values that identify a page header.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_PAGE_HEADERS = frozenset("header page-header site-header top-bar topbar".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

Attributes = list[tuple[str, str | None]]


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a line of text if ``tag`` is empty. Counts include the node's descendants.

    The node's subtree occupies the slice ``index:stop`` of the page's node list.
    """

    tag: str
    parent: Node | None
    index: int
    stop: int = 0
    text: str = ""
    children: list[Node] = field(default_factory=list)
    is_furniture: bool = False
    weight: float = 1.0
    suspect_name: str = ""
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Any string is accepted."""
    builder = _TreeBuilder(html)
    # HTMLParser raises on unknown marked sections and on numeric character references that are too long to convert.
    builder.feed(
        _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! ["))
    )
    builder.close()
    for node in reversed(builder.nodes):
        _aggregate_counts(node)
    for node in builder.nodes[1:]:
        node.is_furniture |= node.parent.is_furniture
    return builder.nodes


def _aggregate_counts(node: Node) -> None:
    node.stop = node.children[-1].stop if node.children else node.index + 1
    for child in node.children:
        node.holds_article |= child.holds_article and not child.is_furniture
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.tags += child.tags + bool(child.tag)
        node.link_tags += child.link_tags
    # A form or "with-sidebar" wrapper around the article is only a layout container, so it is not penalised.
    if node.holds_article:
        node.weight = 1.0
    if node.is_furniture:
        node.link_chars, node.link_tags = node.chars, node.tags


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self._is_left_open = cache(
            lambda tag: html.lower().count(f"<{tag}") > html.lower().count(f"</{tag}")
        )
        self.nodes = [Node("body", None, 0)]
        self._block = self.nodes[0]
        self._open: Counter[str] = Counter()
        self._line: list[str] = []
        self._linked: list[str] = []
        self._in_link = False
        self._skipped_tag = ""
        self._skipped_depth = 0

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if self._skips(tag):
            self._skipped_depth += tag == self._skipped_tag
            return
        has_boilerplate_attr = any(map(_is_boilerplate_attribute, attrs))
        if tag in _BLOCKS:
            is_header = tag == "header" or any(
                value in _PAGE_HEADERS for _, value in attrs
            )
            is_page_header = is_header and not (
                self._open["article"] or self._open["main"]
            )
            self._start_block(tag, has_boilerplate_attr or is_page_header, attrs)
        elif tag in ("br", "hr"):
            self._end_line()
        elif (
            tag in _NON_TEXT_TAGS
            or (has_boilerplate_attr or self._is_inline_furniture(attrs))
            and tag not in _NEVER_SKIPPED
        ):
            self._skipped_tag, self._skipped_depth = tag, 1
        else:
            is_link = tag == "a" and any(name == "href" for name, _ in attrs)
            self._in_link |= is_link
            self._block.tags += 1
            self._block.link_tags += is_link

    def handle_endtag(self, tag: str) -> None:
        if self._skips(tag):
            self._skipped_depth -= tag == self._skipped_tag
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCKS:
            self._end_line()
            target_depth = max(self._open[tag] - 1, 0)
            while self._open[tag] > target_depth:
                self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._line.append(data)
            if self._in_link:
                self._linked.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _skips(self, tag: str) -> bool:
        """Return whether a tag is inside a skipped element. A block tag ends an inline or unclosed skipped element."""
        if self._skipped_depth and tag in _BLOCKS:
            if self._skipped_tag not in _NON_TEXT_TAGS or self._is_left_open(
                self._skipped_tag
            ):
                self._skipped_depth = 0
        return self._skipped_depth > 0

    def _is_inline_furniture(self, attrs: Attributes) -> bool:
        """Return whether an inline element has an unambiguous boilerplate class. Code in ``pre`` is exempt."""
        classes = (value for name, value in attrs if name == "class" and value)
        return (
            any(names.penalty(value)[0] == names.SURE for value in classes)
            and not self._open["pre"]
        )

    def _start_block(self, tag: str, is_boilerplate: bool, attrs: Attributes) -> None:
        self._end_line()
        while (
            self._block.tag == "p"
            or self._block.tag in HEADINGS
            or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end_block()
        node = self._block = self._add(tag)
        node.is_furniture = is_boilerplate or tag in _BOILERPLATE_TAGS
        node.weight, node.suspect_name = _block_penalty(tag, attrs)
        node.holds_article = tag in ("main", "h1")
        self._open[tag] += 1

    def _end_block(self) -> None:
        self._open[self._block.tag] -= 1
        self._block = self._block.parent
        self._in_link = False

    def _end_line(self) -> None:
        if text := " ".join("".join(self._line).split()):
            line = self._add("")
            line.text, line.chars = text, len(text)
            line.link_chars = min(
                len(" ".join(" ".join(self._linked).split())), len(text)
            )
        self._line.clear()
        self._linked.clear()

    def _add(self, tag: str) -> Node:
        node = Node(tag, self._block, len(self.nodes))
        self._block.children.append(node)
        self.nodes.append(node)
        return node


def _is_boilerplate_attribute(attribute: tuple[str, str | None]) -> bool:
    match attribute:
        case "role", value:
            return value in _BOILERPLATE_ROLES
        case "style", value:
            return bool(_HIDDEN_STYLE.search(value or ""))
        case "hidden" | "aria-hidden", value:
            return value != "false"
    return False


def _block_penalty(tag: str, attrs: Attributes) -> tuple[float, str]:
    """Return a block's weight and the name that determined it.

    Heading ids are ignored because they are only anchors generated from the heading text.
    """
    if tag == "form":
        return names.SURE, "<form>"
    scored_attrs = ("class",) if tag in HEADINGS else ("class", "id")
    return names.penalty(
        " ".join(value for name, value in attrs if name in scored_attrs and value)
    )
