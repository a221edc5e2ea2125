"""Induce a site's wrapper by aligning its pages' DOM trees, and use it to extract their content.

Pages are aligned with the wrapper one at a time by simple tree matching (Yang, 1991), and
unmatched nodes are added to it. Text that appears in a slot on nearly all pages is template text.
Slots whose text varies hold content, unless they contain repeated attributed entries, such as
comment threads and teaser lists. The article is the region with most of the remaining prose.

Wrappers from several cohorts of pages are merged with the same algorithm, so that each slot's texts
can be counted across a whole host.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from ordermill.llm.dom import HEADING_TAGS, TEXT_TAG, Node, parse_html
from ordermill.llm.furniture import BOILERPLATE_NAMES, remove_boilerplate
from ordermill.llm.matching import match_trees

_PROSE_TAGS = frozenset("blockquote dd dt li p pre".split()) | HEADING_TAGS - {"h1"}
_PROSE = "#prose"
_ARTICLE_PARTS = _PROSE_TAGS | {_PROSE, "h1", "dl", "figure", "ol", "ul"}
_MAIN_CONTENT_TAGS = ("article", "main")

# Text counts as template if it appears on at least this share and number of the distinct pages that
# fill its slot. Articles quote each other, so plain paragraphs need more support than other blocks.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 2
_TEMPLATE_PAGES_FOR_PROSE = 6
# Constant text below the support threshold is kept, but down-weighted when locating the article.
_SUSPECT_WEIGHT = 0.1
_MENU_LINK_SHARE = 0.6
# Share of the varying prose a child needs to be selected as the article; lower with the headline.
_DOMINANT_SHARE = 0.6
_HEADLINE_SHARE = 0.25
# Comments may be longer than the article, but span many slots while it fills one. A child also
# qualifies if its largest slot exceeds all others by this factor, or if it has the headline and
# falls short by no more than this factor.
_PEAK_LEAD = 2
# Entries are treated as the main content if they make up this share of a site's varying text.
_LISTING_SHARE = 0.95
# Text up to this length next to a list's entries is treated as a caption.
_CAPTION_CHARS = 200

# An element's tag and marks.
NodeSignature = tuple[str, tuple[str, ...]]
# A serialised slot: its tag, marks, key and child outlines.
Outline = tuple[str, tuple[str, ...], int, list["Outline"]]
# Page count for each constant text, keyed by (slot key, text digest).
Constants = Mapping[tuple[int, int], int]


@dataclass(eq=False, slots=True)
class Slot:
    """A wrapper node, with statistics for the page elements aligned to it.

    Varying prose is counted in ``own_chars`` for the slot itself, ``varying_chars`` for its whole
    subtree, and ``peak_chars`` for the largest single slot in that subtree. ``entries`` is positive
    for each child signature that mostly occurs as a list of entries. ``key`` is unique per slot.
    """

    tag: str
    marks: tuple[str, ...]
    key: int
    children: list[Slot] = field(default_factory=list)
    entries: Counter[NodeSignature] = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    own_chars: int = 0
    varying_chars: int = 0
    peak_chars: int = 0


def extract_main_texts(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page, for a host whose pages fit in memory."""
    wrapper = Wrapper("host", map(page_tree, pages))
    blocks = wrapper.blocks()
    pages_per_slot = Counter(
        slot for slot, _ in {(slot, article) for article, slot, _ in blocks}
    )
    constants = {
        (slot, text): count
        for (slot, text), count in Counter(
            (slot, text) for _, slot, text in blocks
        ).items()
        if count >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages_per_slot[slot])
    }
    return wrapper.read(constants)


def page_tree(html: str) -> Node:
    """Parse a page for alignment, removing boilerplate and collapsing consecutive paragraphs."""
    return _collapse_paragraphs(remove_boilerplate(parse_html(html, BOILERPLATE_NAMES)))


def merge_outlines(
    name: str, outlines: Iterable[Outline]
) -> tuple[Outline, list[tuple[int, int]]]:
    """Merge wrapper outlines, returning the result and an (old key, new key) pair for each slot."""
    merged = Wrapper(name, ())
    alignments = (merged.align(_outline_to_slot(outline)) for outline in outlines)
    key_mapping = [
        (old.key, new.key) for slots in alignments for old, new in slots.items()
    ]
    return merged.outline(), key_mapping


class Wrapper:
    """A template induced from pages. Slots and keys are deterministic given ``name`` and trees."""

    def __init__(self, name: str, trees: Iterable[Node]) -> None:
        self._keys = (_digest(f"{name}#{number}") for number in itertools.count())
        self._root = Slot("body", (), next(self._keys))
        self._trees = list(trees)
        self._slots: dict[Node, Slot] = {}
        self._varying: dict[Node, int] = {}
        self._constants: Constants = {}
        for tree in self._trees:
            self._slots.update(self.align(tree))

    def align(self, tree: Node | Slot) -> dict[Node | Slot, Slot]:
        """Map each element of a page or another wrapper to a slot, adding any missing slots."""
        slots = {node: slot for slot, node in match_trees(self._root, tree)}
        self._adopt_children(tree, slots)
        return slots

    def _adopt_children(
        self, node: Node | Slot, slots: dict[Node | Slot, Slot]
    ) -> None:
        """Insert a slot for each unmatched descendant of ``node``, after its previous sibling's."""
        parent = slots[node]
        previous = None
        new_slots = {}
        for child in (n for n in node.children if n.tag != TEXT_TAG):
            if child in slots:
                previous = slots[child]
            else:
                slots[child] = Slot(child.tag, child.marks, next(self._keys))
                new_slots.setdefault(previous, []).append(slots[child])
            self._adopt_children(child, slots)
        if new_slots:
            runs = ([slot, *new_slots.get(slot, ())] for slot in parent.children)
            parent.children = [
                *new_slots.get(None, ()),
                *(slot for run in runs for slot in run),
            ]

    def outline(self) -> Outline:
        """Serialise the slot tree to plain values, without page statistics."""
        return _slot_to_outline(self._root)

    def blocks(self) -> list[tuple[int, int, int]]:
        """Return the distinct (article, slot, text) digests. Duplicate articles share a digest."""
        distinct_blocks = set()
        for tree in self._trees:
            nodes = list(tree.walk())
            article = max(
                (n for n in nodes if n.tag == "article"), key=Node.chars, default=tree
            )
            prose = {n.text for n in article.walk() if n.link_chars < len(n.text) / 2}
            article_digest = _digest("\n".join(sorted(prose)))
            distinct_blocks.update(
                (article_digest, self._slots[node].key, _digest(leaf.text))
                for node in nodes
                for leaf in node.children
                if leaf.tag == TEXT_TAG
            )
        return sorted(distinct_blocks)

    def read(self, constants: Constants) -> list[str]:
        """Extract each page's main text using the host's constants. Mutates the trees; call once."""
        self._constants = constants
        for node, slot in self._slots.items():
            self._count_entries(node)
            for child in node.children:
                slot.chars += len(child.text)
                slot.link_chars += child.link_chars
        self.remove_entries(self._trees)
        for tree in self._trees:
            self.weigh(tree)
        return [" ".join(self.content(tree)) for tree in self._trees]

    def _count_entries(self, node: Node) -> None:
        """Score each child signature: add for entry-only repeats, subtract for non-entries."""
        elements = [child for child in node.children if child.tag != TEXT_TAG]
        non_entries = Counter(
            _get_signature(child) for child in elements if not child.is_entry
        )
        for signature, count in Counter(map(_get_signature, elements)).items():
            self._slots[node].entries[signature] += (
                -non_entries[signature] if non_entries[signature] else count - 1
            )

    def remove_entries(self, trees: Sequence[Node]) -> None:
        """Remove list entries, even from single-entry lists, unless there is little other content."""
        parents = [node for tree in trees for node in tree.walk() if node.children]
        entries = {
            child
            for node in parents
            for child in node.children
            if self._slots[node].entries[_get_signature(child)] > 0
            and not child.holds("h1")
        }
        entry_nodes = {node for entry in entries for node in entry.walk()}
        chars = Counter()
        for node in parents if entries else ():
            for leaf in node.children:
                if (
                    leaf.tag == TEXT_TAG
                    and node.tag != "h1"
                    and self._is_content(node, leaf.text)
                ):
                    chars[leaf in entry_nodes] += len(leaf.text)
        has_articles = chars[False] > _CAPTION_CHARS * len(trees)
        if has_articles or chars[True] < _LISTING_SHARE * chars.total():
            for node in parents:
                node.children = [
                    child for child in node.children if child not in entries
                ]

    def _is_content(self, parent: Node, text: str) -> bool:
        slot = self._slots[parent]
        is_headline = parent.tag == "h1"
        if slot.link_chars > _MENU_LINK_SHARE * slot.chars and not is_headline:
            return False
        is_prose = is_headline or parent.tag in (_PROSE, "td", "th", "article")
        min_support = _TEMPLATE_PAGES_FOR_PROSE if is_prose else TEMPLATE_PAGES
        return self._constants.get((slot.key, _digest(text)), 0) < min_support

    def weigh(self, node: Node) -> int:
        """Count the varying prose characters in each subtree, per page node and per slot."""
        slot, total = self._slots[node], 0
        for child in node.children:
            if child.tag != TEXT_TAG:
                total += self.weigh(child)
                slot.peak_chars = max(slot.peak_chars, self._slots[child].peak_chars)
            elif self._is_content(node, child.text):
                chars = len(child.text) - child.link_chars
                if (slot.key, _digest(child.text)) in self._constants:
                    chars = math.ceil(chars * _SUSPECT_WEIGHT)
                total += chars
                slot.own_chars += chars
        self._varying[node] = total
        slot.varying_chars += total
        slot.peak_chars = max(slot.peak_chars, slot.own_chars)
        return total

    def content(self, tree: Node) -> Iterator[str]:
        """Yield the article's varying text blocks, starting at a preceding headline if any."""
        region, header_nodes = tree, []
        while (article_child := self._article_child(region)) is not None:
            preceding = region.children[: region.children.index(article_child)]
            for index, child in enumerate(preceding):
                if child.tag == "h1" or (
                    child.tag in HEADING_TAGS and not header_nodes
                ):
                    header_nodes = preceding[index:]
                elif headlines := list(self._headlines(child)):
                    header_nodes = headlines[-1:]
            region = article_child
        for node in (
            [region] if any(self._headlines(region)) else [*header_nodes, region]
        ):
            yield from self._blocks(node)

    def _headlines(self, region: Node) -> Iterator[Node]:
        return (
            node for node in region.walk() if node.tag == "h1" and self._varying[node]
        )

    def _blocks(self, node: Node) -> Iterator[str]:
        for child in node.children:
            if child.tag == TEXT_TAG:
                if self._is_content(node, child.text):
                    yield child.text
            elif not self._is_caption(child):
                yield from self._blocks(child)

    def _is_caption(self, node: Node) -> bool:
        """Return whether an element holds only the short caption of a list of entries."""
        slot = self._slots[node]
        is_minor = 2 * slot.varying_chars < self._root.varying_chars
        is_short = is_minor and self._varying[node] <= _CAPTION_CHARS
        return (
            is_short
            and max(slot.entries.values(), default=0) > 0
            and not node.holds("h1")
        )

    def _article_child(self, node: Node) -> Node | None:
        """Return the child containing the whole article, if any, scored across all pages."""
        content_children = [
            child for child in node.children if self._varying.get(child)
        ]
        if node.tag == "article" or not content_children:
            return None
        scores = {
            child: self._claim(child, node, content_children)
            for child in _find_article_containers(content_children)
        }
        return max(scores, key=scores.get) if any(scores.values()) else None

    def _claim(self, child: Node, parent: Node, content_children: list[Node]) -> float:
        """Score ``child`` as the article container by its headline, tag and share of the text."""
        slot = self._slots[child]
        parent_chars = self._slots[parent].own_chars
        siblings = [
            self._slots[sibling] for sibling in content_children if sibling is not child
        ]
        other_chars = parent_chars + sum(sibling.varying_chars for sibling in siblings)
        share = slot.varying_chars / (slot.varying_chars + other_chars)
        peak_ratio = slot.peak_chars / max(
            parent_chars, 1, *(sibling.peak_chars for sibling in siblings)
        )
        is_sizeable = share >= _HEADLINE_SHARE or peak_ratio * _PEAK_LEAD >= 1
        has_headline_and_body = (
            0
            < sum(map(self._varying.get, self._headlines(child)))
            < self._varying[child]
        )
        markup_score = 2 * (is_sizeable and has_headline_and_body) + (
            child.tag in _MAIN_CONTENT_TAGS
        )
        is_dominant = peak_ratio >= _PEAK_LEAD or (
            peak_ratio >= 1 and share >= _DOMINANT_SHARE
        )
        if markup_score or (
            is_dominant and all(sibling.tag != _PROSE for sibling in siblings)
        ):
            return markup_score + share
        return 0


def _digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def _slot_to_outline(slot: Slot) -> Outline:
    return slot.tag, slot.marks, slot.key, list(map(_slot_to_outline, slot.children))


def _outline_to_slot(outline: Outline) -> Slot:
    *slot_fields, children = outline
    return Slot(*slot_fields, list(map(_outline_to_slot, children)))


def _get_signature(node: Node) -> NodeSignature:
    return node.tag, node.marks


def _find_article_containers(siblings: list[Node]) -> Iterator[Node]:
    """Yield candidate article containers, excluding paragraphs and repeated sections.

    Sections have the same tag and names, and share a mark. Numbered names such as "part2", and
    layout elements without a class, count as sections only next to a headline; generated names such
    as "c2" never do.
    """
    has_headline = any(node.tag == "h1" for node in siblings)

    def get_section_keys(node: Node) -> set[tuple]:
        match_by_name = not node.marks or (
            has_headline and len("".join(node.names)) > 3
        )
        return {
            (node.tag, node.names, mark)
            for mark in ([""] if match_by_name else node.marks)
        }

    key_counts = Counter(key for node in siblings for key in get_section_keys(node))
    for node in siblings:
        is_layout = node.tag in ("div", "td", "tr") and all(
            mark[0] == "#" for mark in node.marks
        )
        is_unique = all(key_counts[key] == 1 for key in get_section_keys(node))
        if node.tag not in _ARTICLE_PARTS and (
            is_unique or (is_layout and not has_headline)
        ):
            yield node


def _collapse_paragraphs(node: Node) -> Node:
    """Collapse consecutive paragraphs into one node, so all articles have the same structure."""
    children, node.children = list(map(_collapse_paragraphs, node.children)), []
    for is_prose, run in itertools.groupby(children, _is_paragraph):
        if is_prose:
            run = [
                Node(
                    _PROSE, children=[leaf for block in run for leaf in block.children]
                )
            ]
        node.children.extend(run)
    return node


def _is_paragraph(node: Node) -> bool:
    is_plain_prose = node.tag in _PROSE_TAGS and not node.names
    return is_plain_prose and all(child.tag == TEXT_TAG for child in node.children)
