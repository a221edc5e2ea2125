"""Simple tree matching (Yang, 1991): maximum-weight, order-preserving, top-down matching of two trees.

The result is exact. Matches are cached by subtree shape, and the dynamic programming (DP) table
for two lists of children is computed one vectorised row at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import numpy as np

from ordermill.llm.dom import TEXT_TAG

# These limits only bound memory use: evicted entries are recomputed.
_MAX_CACHED_MATCHES = 1 << 17
_MAX_CACHED_GAINS = 1 << 22


class Tree(Protocol):
    """A page element or a wrapper slot."""

    tag: str
    marks: tuple[str, ...]
    children: list


@dataclass(eq=False, slots=True)
class _Shape:
    """Canonical form of subtrees with the same tags and marks. ``size`` is the element count."""

    tag: str
    marks: tuple[str, ...]
    children: tuple[_Shape, ...]
    size: int


# The weight of a match and the index pairs of its matched children.
_Match = tuple[int, list[tuple[int, int]]]


def match_trees(wrapper: Tree, page: Tree) -> Iterator[tuple[Tree, Tree]]:
    """Yield the (slot, element) pairs in the best match between two trees.

    Elements match if they have the same tag and either share a mark or are both unmarked. Identical
    marks score higher than a partial overlap. A marked element that is out of order is paired with
    an unmatched slot that has the same tag and marks.
    """
    shapes_by_key: dict[tuple, _Shape] = {}
    shapes_by_tree: dict[Tree, _Shape] = {}

    def intern_shape(tree: Tree) -> _Shape:
        children = tuple(map(intern_shape, _get_child_elements(tree)))
        if (key := (tree.tag, tree.marks, children)) not in shapes_by_key:
            shapes_by_key[key] = _Shape(*key, 1 + sum(child.size for child in children))
        shapes_by_tree[tree] = shapes_by_key[key]
        return shapes_by_key[key]

    @lru_cache(_MAX_CACHED_MATCHES)
    def match_shapes(slot: _Shape, node: _Shape) -> _Match:
        weight = 1 + (slot.marks == node.marks)
        index_pairs = []
        for index, (left, right) in enumerate(
            zip(slot.children, node.children, strict=False)
        ):
            if left is not right:
                break
            weight += 2 * left.size
            index_pairs.append((index, index))
        if (prefix_len := len(index_pairs)) < min(
            len(slot.children), len(node.children)
        ):
            gain, suffix_pairs = _match_in_order(
                slot.children[prefix_len:], node.children[prefix_len:], match_shapes
            )
            weight += gain
            index_pairs += [(prefix_len + i, prefix_len + j) for i, j in suffix_pairs]
        return weight, index_pairs

    intern_shape(wrapper)
    intern_shape(page)
    pending = [(wrapper, page)]
    while pending:
        slot, node = pending.pop()
        yield slot, node
        if (nodes := _get_child_elements(node)) and (
            slots := _get_child_elements(slot)
        ):
            pairs = [
                (slots[i], nodes[j])
                for i, j in match_shapes(shapes_by_tree[slot], shapes_by_tree[node])[1]
            ]
            pending += [*pairs, *_match_out_of_order(slots, nodes, pairs)]
    match_shapes.cache_clear()


def _get_child_elements(tree: Tree) -> list[Tree]:
    return [child for child in tree.children if child.tag != TEXT_TAG]


def _get_match_keys(shape: _Shape) -> list[tuple[str, str]]:
    """Return the shape's (tag, mark) keys. Two elements can match if they share a key."""
    return [(shape.tag, mark) for mark in shape.marks or ("",)]


def _match_in_order(
    slots: Sequence[_Shape],
    nodes: Sequence[_Shape],
    match_shapes: Callable[[_Shape, _Shape], _Match],
) -> _Match:
    """Return the maximum-weight matching of two child lists that preserves the order of both.

    Cell ``(i, j)`` of the DP table holds the best weight for ``slots[i:]`` and ``nodes[j:]``. Only
    one checkpoint row is stored per block of rows; each block is recomputed during traceback.
    """
    shape_ids = {shape: shape_id for shape_id, shape in enumerate(dict.fromkeys(nodes))}
    node_shape_ids = np.array([shape_ids[shape] for shape in nodes])
    shapes_by_key = defaultdict(list)
    for shape in shape_ids:
        for key in _get_match_keys(shape):
            shapes_by_key[key].append(shape)

    @lru_cache(1 + _MAX_CACHED_GAINS // len(shape_ids))
    def compute_gains(slot: _Shape) -> np.ndarray:
        gains = np.zeros(len(shape_ids), np.int32)
        for shape in {
            shape
            for key in _get_match_keys(slot)
            for shape in shapes_by_key.get(key, ())
        }:
            gains[shape_ids[shape]] = match_shapes(slot, shape)[0]
        return gains

    candidates = [
        i
        for i, slot in enumerate(slots)
        if not shapes_by_key.keys().isdisjoint(_get_match_keys(slot))
    ]
    block_size = math.isqrt(len(candidates)) + 1
    blocks = [
        candidates[start : start + block_size]
        for start in range(0, len(candidates), block_size)
    ]
    checkpoints = [np.zeros(len(nodes) + 1, np.int32)]
    for block in reversed(blocks[1:]):
        checkpoints.append(checkpoints[-1])
        for i in reversed(block):
            checkpoints[-1] = _compute_dp_row(
                checkpoints[-1], compute_gains(slots[i])[node_shape_ids]
            )

    weight, index_pairs, j = 0, [], 0
    for block in blocks:
        rows = [checkpoints.pop()]
        for i in reversed(block):
            rows.append(
                _compute_dp_row(rows[-1], compute_gains(slots[i])[node_shape_ids])
            )
        for i in block:
            row = rows.pop()
            next_row = rows[-1]
            slot_gains = compute_gains(slots[i])
            while row[j]:
                if (gain := int(slot_gains[node_shape_ids[j]])) and row[j] == next_row[
                    j + 1
                ] + gain:
                    index_pairs.append((i, j))
                    weight, j = weight + gain, j + 1
                    break
                if row[j] == next_row[j]:
                    break
                j += 1
    return weight, index_pairs


def _compute_dp_row(next_row: np.ndarray, gains: np.ndarray) -> np.ndarray:
    row = next_row.copy()
    np.maximum(next_row[:-1], next_row[1:] + gains, out=row[:-1])
    return np.maximum.accumulate(row[::-1])[::-1]


def _match_out_of_order(
    slots: list[Tree], nodes: list[Tree], pairs: list[tuple[Tree, Tree]]
) -> Iterator[tuple[Tree, Tree]]:
    """Pair marked slots and nodes that are not in ``pairs`` and have identical tags and marks."""
    matched = {tree for pair in pairs for tree in pair}
    unmatched_slots = defaultdict(deque)
    for slot in slots:
        if slot.marks and slot not in matched:
            unmatched_slots[slot.tag, slot.marks].append(slot)
    for node in nodes:
        if node not in matched and (
            candidates := unmatched_slots.get((node.tag, node.marks))
        ):
            yield candidates.popleft(), node
