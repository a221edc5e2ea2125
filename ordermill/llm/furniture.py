"""Single-page heuristics for detecting and removing boilerplate.

Menus, adverts and comments vary between pages as much as articles do, so page alignment cannot
distinguish them from content. They are detected by their tags, names, labels and structure instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from ordermill.llm.dom import HEADING_TAGS, TEXT_TAG, Node

# Tags, and words in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer form menu nav".split())
_COMMENT_WORDS = (
    "comment comments discussion disqus replies reply respond responses".split()
)
_OTHER_BOILERPLATE_WORDS = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer"
    " masthead menu modal nav navigation newsletter notice pager pagination popup promo"
    " recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget"
).split()
# Prefixes and suffixes that form compounds with the words above, e.g. "topnav" and "commentlist".
_POSITION_WORDS = "bottom global left main page right side site sub top".split()
_CONTAINER_WORDS = "area bar block box container list slot unit wrap wrapper".split()
# Boilerplate names that layouts also use for article containers, and names that indicate articles.
_LAYOUT_NAMES = frozenset({"sidebar", "widget"})
_ARTICLE_NAMES = frozenset("article entry post story".split())
_TITLE_NAMES = frozenset(
    "heading headline question subhead subheading subtitle title".split()
)

_THREAD_LABEL = re.compile(
    r"[\W\d]*((reader |user |no )?(comments?|replies)|leave a (comment|reply)"
    r"|(related|more|popular|recent) (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"\W*(advertisements?|sponsored( content| links?)?)\W*", re.IGNORECASE
)
_CONTAINER_TAGS = frozenset("article div li section".split())
_BYLINE_TAGS = frozenset("article div footer header section".split())
_MAX_LABEL_CHARS = 60
_MAX_ADVERT_CHARS = 300


def _expand_compounds(words: list[str]) -> frozenset[str]:
    prefixed = (prefix + word for prefix in _POSITION_WORDS for word in words)
    suffixed = (word + suffix for word in words for suffix in _CONTAINER_WORDS)
    return frozenset({*words, *prefixed, *suffixed})


_COMMENT_NAMES = _expand_compounds(_COMMENT_WORDS)
BOILERPLATE_NAMES = _COMMENT_NAMES | _expand_compounds(_OTHER_BOILERPLATE_WORDS)


def remove_boilerplate(tree: Node) -> Node:
    """Remove elements with boilerplate markup or labels in place, and return the tree.

    Headlines in nested headers are kept, as are elements with such markup that wrap the article.
    """
    page_chars = tree.chars()
    content_nodes = list(_iter_content_nodes(tree))
    has_article = any(node.tag in ("article", "h1") for node in content_nodes)
    threshold_chars = (
        page_chars if has_article else sum(len(node.text) for node in content_nodes)
    )

    def prune(node: Node) -> Node:
        retained = []
        for child in node.children:
            if child.tag == TEXT_TAG:
                retained.append(child)
            elif not _has_boilerplate_markup(child) or _wraps_article(
                child, page_chars, threshold_chars
            ):
                child.is_entry = _is_comment_or_teaser(child)
                if prune(child).children and not _has_boilerplate_label(child):
                    retained.append(child)
            elif _is_header(child) and node is not tree:
                retained.extend(
                    headline
                    for headline in _headlines(child)
                    if prune(headline).children
                )
        node.children = _drop_trailing_thread(retained)
        return node

    return prune(tree)


def _headlines(node: Node) -> Iterator[Node]:
    """Yield a node's ``h1`` descendants, skipping any nested in another ``h1``."""
    for child in node.children:
        yield from [child] if child.tag == "h1" else _headlines(child)


def _is_header(node: Node) -> bool:
    return node.tag == "header" or (
        "header" in node.names and node.tag not in HEADING_TAGS
    )


def _has_boilerplate_markup(node: Node) -> bool:
    return (
        node.tag in _BOILERPLATE_TAGS
        or _is_header(node)
        or not BOILERPLATE_NAMES.isdisjoint(node.names)
    )


def _iter_content_nodes(node: Node) -> Iterator[Node]:
    """Yield the node and its descendants, skipping subtrees with boilerplate markup."""
    stack = [node]
    while stack:
        yield (current := stack.pop())
        stack.extend(
            child for child in current.children if not _has_boilerplate_markup(child)
        )


def _wraps_article(node: Node, page_chars: int, threshold_chars: int) -> bool:
    """Return whether suspected boilerplate holds most of the page or an article over ``threshold_chars``."""
    subtree_tags = {descendant.tag for descendant in node.walk()}
    text_ratio = node.chars() / max(page_chars, 1)
    if "main" in subtree_tags or ("h1" in subtree_tags and text_ratio > 0.5):
        return True
    if node.tag not in ("article", "div", "form") or not _COMMENT_NAMES.isdisjoint(
        node.names
    ):
        return False
    if text_ratio == 1 or ("article" in subtree_tags and text_ratio > 0.5):
        return True
    if node.tag != "form" and _LAYOUT_NAMES.isdisjoint(node.names):
        return False
    content_nodes = list(_iter_content_nodes(node))
    has_article = any(
        n.tag in ("article", "h1") or _ARTICLE_NAMES & set(n.names)
        for n in content_nodes
    )
    return (
        has_article
        and sum(len(n.text) - n.link_chars for n in content_nodes) > threshold_chars
    )


def _blocks(node: Node, step: int = 1) -> Iterator[tuple[Node, Node]]:
    """Yield (parent, text block) pairs in document order, or in reverse if ``step`` is -1."""
    for child in node.children[::step]:
        if child.tag == TEXT_TAG:
            yield node, child
        else:
            yield from _blocks(child, step)


def _has_boilerplate_label(node: Node) -> bool:
    """Return whether a container starts with an advert, comment thread or teaser label."""
    if node.tag not in _CONTAINER_TAGS:
        return False
    parent, label = next(_blocks(node))
    if len(label.text) > _MAX_LABEL_CHARS:
        return False
    if _ADVERT_LABEL.fullmatch(label.text):
        return node.chars() <= _MAX_ADVERT_CHARS and not node.holds("h1")
    return _is_thread_heading(parent) and not node.holds("h1")


def _is_thread_heading(node: Node) -> bool:
    if node.tag not in HEADING_TAGS or node.tag == "h1":
        return False
    label = node.children[0]
    return not label.link_chars and _THREAD_LABEL.fullmatch(label.text) is not None


def _drop_trailing_thread(siblings: list[Node]) -> list[Node]:
    """The siblings without a closing thread: a heading that says so, and containers of one kind."""
    for index, node in reversed(list(enumerate(siblings))):
        if _is_thread_heading(node) and not any(
            sibling.holds("h1") for sibling in siblings[index:]
        ):
            return siblings[:index]
        if node.tag not in _CONTAINER_TAGS or node.marks != siblings[-1].marks:
            break
    return siblings


def _is_comment_or_teaser(node: Node) -> bool:
    """Return whether an element looks like a comment or teaser: text with a byline or link."""
    if (
        node.tag not in _CONTAINER_TAGS
        or (first_pair := next(_blocks(node), None)) is None
    ):
        return False
    (first_parent, first_block), (last_parent, last_block) = first_pair, next(
        _blocks(node, -1)
    )
    has_byline_or_link = first_block is not last_block and (
        2 * first_block.link_chars > len(first_block.text)
        or _is_byline(first_block, first_parent, last_parent)
        or _is_byline(last_block, last_parent, first_parent)
    )
    return (has_byline_or_link or node.tag == "article") and not node.holds("h1")


def _is_byline(block: Node, parent: Node, other_parent: Node) -> bool:
    """Return whether a block is short, not a title, and distinct in markup from the entry's other end."""
    if len(block.text) > _MAX_LABEL_CHARS or other_parent.tag in ("h2", "h3"):
        return False
    has_byline_markup = parent.tag in _BYLINE_TAGS or (
        parent.tag == "p" and bool(parent.marks)
    )
    has_same_marks = (
        parent is not other_parent
        and bool(parent.marks)
        and parent.marks == other_parent.marks
    )
    return (
        has_byline_markup
        and not has_same_marks
        and _TITLE_NAMES.isdisjoint(parent.names + other_parent.names)
    )
