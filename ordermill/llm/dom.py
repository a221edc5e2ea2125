"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their role in the text flow, based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog iframe noembed noframes noscript object script select"
    " style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-comments" or "tag-social" do not identify an element's role.
_MODIFIER = re.compile(
    r"(?<![a-z])(category|has|no|tag|with|without)[-_]\S+", re.IGNORECASE
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]{2,}")
_DIGITS = re.compile(r"[0-9]+")
# As in browsers, nesting is capped. Deeper elements only separate blocks; their text is preserved.
_MAX_DEPTH = 120


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a block of ``text`` with ``link_chars`` characters inside links.

    ``names`` holds the word tokens of an element's class, id and role, without digits. ``marks``
    identifies the element by its full class names, roles and ``#``-prefixed id, without serial
    numbers. ``is_entry`` is set on elements structured like a comment or teaser.
    """

    tag: str
    names: tuple[str, ...] = ()
    marks: tuple[str, ...] = ()
    hidden: bool = False
    is_entry: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def chars(self) -> int:
        """Return the total text length of this subtree."""
        return sum(len(node.text) for node in self.walk())

    def holds(self, tag: str) -> bool:
        """Return whether this node or any descendant has the given tag."""
        return any(node.tag == tag for node in self.walk())


def parse_html(html: str, block_names: frozenset[str] = frozenset()) -> Node:
    """Parse a page's visible content. Inline elements matching ``block_names`` count as blocks."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    builder = _TreeBuilder(block_names)
    # Unlike browsers, HTMLParser may reject marked sections and overlong numeric references.
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.open_nodes[0]


class _TreeBuilder(HTMLParser):
    def __init__(self, block_names: frozenset[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.open_nodes = [Node("body")]
        self._block_names = block_names
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_depth: int | None = None
        self._open_inline: list[dict[str, int]] = [{}]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        node = _make_element(tag, dict(attrs))
        if (
            tag in _INLINE_TAGS
            and not node.hidden
            and self._block_names.isdisjoint(node.names)
        ):
            self._open_inline[-1][tag] = self._open_inline[-1].get(tag, 0) + 1
            if tag == "a" and any(
                name == "href" and self._leads_away(value) for name, value in attrs
            ):
                self._link_depth = len(self.open_nodes)
            return
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._close_implied(tag)
        parent = self.open_nodes[-1]
        node.hidden |= parent.hidden
        if not node.hidden:
            self.end_block()
        if len(self.open_nodes) < _MAX_DEPTH or (node.hidden and not parent.hidden):
            if not node.hidden:
                parent.children.append(node)
            self.open_nodes.append(node)
            self._open_inline.append({})

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if tag not in _INLINE_TAGS:
            if tag not in _VOID_TAGS and not self._close({tag}, set()):
                self.handle_data(" ")
        elif self._open_inline[-1].get(tag):
            self._open_inline[-1][tag] -= 1
        else:
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open_nodes[-1].hidden:
            self._parts.append(data)
            if self._link_depth is not None:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._parts).split()):
            parent = next(node for node in reversed(self.open_nodes) if not node.hidden)
            link_chars = min(self._link_chars, len(text))
            parent.children.append(Node(TEXT_TAG, text=text, link_chars=link_chars))
        self._parts, self._link_chars = [], 0

    def _leads_away(self, href: str | None) -> bool:
        """Return True unless the link is a fragment anchor in a heading (a permalink)."""
        return not (
            self.open_nodes[-1].tag in HEADING_TAGS and re.match("#.", href or "")
        )

    def _close_implied(self, tag: str) -> None:
        open_tag = self.open_nodes[-1].tag
        if open_tag == "p" or (
            open_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close({open_tag}, set())
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants; return True if found."""
        for depth in range(len(self.open_nodes) - 1, 0, -1):
            node = self.open_nodes[depth]
            if node.tag in boundary_tags:
                break
            if node.tag in tags:
                if not node.hidden:
                    self.end_block()
                del self.open_nodes[depth:], self._open_inline[depth:]
                if self._link_depth is not None and self._link_depth > depth:
                    self._link_depth = None
                return True
        return False


def _make_element(tag: str, attributes: dict[str, str | None]) -> Node:
    if not attributes:
        return Node(tag, hidden=tag in _NON_TEXT_TAGS)
    classes = _SERIAL_NUMBER.sub(
        "", _MODIFIER.sub("", attributes.get("class") or "")
    ).split()
    # Ignore heading ids: they are slugs of the heading text and do not indicate its role.
    element_id = (
        "" if tag in HEADING_TAGS else _DIGITS.sub("", attributes.get("id") or "")
    )
    marks = (
        *classes,
        *(attributes.get("role") or "").split(),
        *([f"#{element_id}"] if element_id else ()),
    )
    words = _NAME_PART.findall(" ".join(marks))
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    )
    return Node(tag, tuple(map(str.lower, words)), marks, hidden)
