"""Align pages from the same host using simple tree matching (Yang, 1991).

Elements from different pages share a slot when they match the same element of the host's pivot
page. An unmatched element's slot is derived from its parent's slot and its own label, so pages
whose layout is absent from the pivot still align with each other.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import xxhash

from fitloom.llm.dom import FLOW_TAGS, Block, Element

# Above this count, siblings with the same label are treated as list items regardless of tag.
MAX_DISTINCT_SIBLINGS = 8
# Above this many child shapes, an element is treated as a list and aligned by label only.
MAX_MATCHED_CHILDREN = 100


class Shape(NamedTuple):
    """An element's tree structure, with the items of each list collapsed into one child."""

    label: str
    children: tuple["Shape", ...]


class _Group(NamedTuple):
    """The DOM elements represented by one node of a page's shape."""

    shape: Shape
    elements: list[Element]
    children: list["_Group"]


def _group_elements(elements: list[Element]) -> _Group:
    members = {}
    for element in elements:
        children = element.children
        label_counts = Counter(child.label for child in children) if children else {}
        ordinals = {}
        for child in children:
            is_list_item = (
                child.tag in FLOW_TAGS
                or label_counts[child.label] > MAX_DISTINCT_SIBLINGS
            )
            ordinals[child.label] = (
                0 if is_list_item else ordinals.get(child.label, -1) + 1
            )
            members.setdefault((child.label, ordinals[child.label]), []).append(child)
    groups = list(map(_group_elements, members.values()))
    shape = Shape(elements[0].label, tuple(group.shape for group in groups))
    return _Group(shape, elements, groups)


def get_page_shape(page: Element) -> Shape:
    """Return the tree structure of a parsed page, without its text."""
    return _group_elements([page]).shape


Matcher = Callable[[Shape, Shape], tuple[int, dict[int, int]]]


def make_tree_matcher() -> Matcher:
    """Create a memoized function that matches two shapes with the same root label.

    The function returns the size of the maximum matching that preserves labels, parents and
    sibling order, and a mapping from left child indices to their matched right child indices.
    """

    @cache
    def match(left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
        row, col = len(left.children), len(right.children)
        if max(row, col) > MAX_MATCHED_CHILDREN:
            return 1, {}
        dp = [[0] * (col + 1) for _ in range(row + 1)]
        for i, left_child in enumerate(left.children):
            for j, right_child in enumerate(right.children):
                score = dp[i][j] + (
                    left_child.label == right_child.label
                    and match(left_child, right_child)[0]
                )
                dp[i + 1][j + 1] = max(score, dp[i][j + 1], dp[i + 1][j])
        size, child_matches = 1 + dp[row][col], {}
        while dp[row][col]:
            if dp[row][col] == dp[row - 1][col]:
                row -= 1
            elif dp[row][col] == dp[row][col - 1]:
                col -= 1
            else:
                row, col = row - 1, col - 1
                child_matches[row] = col
        return size, child_matches

    return match


def _assign_slots(
    group: _Group,
    pivot: Shape | None,
    slot: int,
    match: Matcher,
    slots: dict[Element, int],
) -> None:
    slots.update(dict.fromkeys(group.elements, slot))
    child_matches = match(group.shape, pivot)[1] if pivot and group.children else {}
    unmatched_counts = {}
    for index, child in enumerate(group.children):
        if index in child_matches:
            pivot_child = pivot.children[child_matches[index]]
            slot_key = str(child_matches[index])
        else:
            unmatched_counts[child.shape.label] = (
                unmatched_counts.get(child.shape.label, 0) + 1
            )
            pivot_child = None
            slot_key = f"{child.shape.label} {unmatched_counts[child.shape.label]}"
        child_slot = xxhash.xxh64_intdigest(slot_key.encode(), slot) >> 1
        _assign_slots(child, pivot_child, child_slot, match, slots)


@dataclass
class SlotUse:
    """Per-page statistics for a slot, with the article's block range if it holds the main text."""

    slot: int
    first_block: int
    end_block: int
    in_article: bool
    chars: int = 0
    link_chars: int = 0


def align_page(
    page: Element, pivot: Shape | None, match: Matcher
) -> tuple[list[tuple[int, str]], list[SlotUse]]:
    """Return the page's blocks as `(slot, text)` in document order, and per-slot statistics.

    A block's article region is the nearest enclosing element marked as an article. It falls back
    to the container of the block's paragraphs, extended back to the preceding headline.
    """
    slots = {}
    _assign_slots(_group_elements([page]), pivot, 0, match, slots)
    blocks, block_metadata, block_ranges = [], [], {}
    headline_index = None

    def visit(element: Element, parent_region: Element, is_list_item: bool) -> None:
        nonlocal headline_index
        starts_region = element.is_article or not (is_list_item or element.in_article)
        region = element if starts_region else parent_region
        start = (
            len(blocks)
            if element.in_article or headline_index is None
            else headline_index
        )
        if element.tag == "h1":
            headline_index = len(blocks)
        labels = (
            [child.label for child in element.children] if element is not page else []
        )
        label_counts = Counter(labels) if labels else {}
        for item in element.content:
            if not isinstance(item, Block):
                is_repeated_leaf = (
                    label_counts.get(item.label, 0) > 1 and not item.children
                )
                visit(item, region, is_repeated_leaf or item.tag in FLOW_TAGS)
            elif text := item.text():
                blocks.append((slots[element], text))
                block_metadata.append((region, item.link_chars))
        block_ranges[element] = start, len(blocks)

    visit(page, page, False)
    slot_stats = {}
    for (slot, text), (region, link_chars) in zip(blocks, block_metadata):
        start, end = block_ranges[region]
        stats = slot_stats.get(slot) or slot_stats.setdefault(
            slot, SlotUse(slot, start, end, region.in_article)
        )
        stats.first_block, stats.end_block = min(stats.first_block, start), max(
            stats.end_block, end
        )
        stats.chars += len(text)
        stats.link_chars += min(link_chars, len(text))
    return blocks, list(slot_stats.values())
