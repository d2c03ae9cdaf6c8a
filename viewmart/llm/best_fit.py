"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for items of that size until it is full. Items of
equal size can therefore be placed in bulk, with the same result as placing them individually.
"""

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from random import Random
from typing import NamedTuple


class ShardAssignment(NamedTuple):
    """A range of same-size items, indexed `first` to `last` inclusive, assigned to one shard."""

    size: int
    first: int
    last: int
    shard: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class OpenBins:
    """Bins keyed by (free_space, bin_id) in a treap, a randomized binary search tree."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin."""
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _Node((free_space, bin_id), self._random.random())), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its (free_space, bin_id), or None."""
        node, best_key = self._root, None
        while node:
            if node.key[0] >= size:
                node, best_key = node.left, node.key
            else:
                node = node.right
        if best_key:
            left, right = _split(self._root, best_key)
            self._root = _merge(left, _split(right, (best_key[0], best_key[1] + 1))[1])
        return best_key


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys less than `key` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[ShardAssignment]:
    """Pack `counts[size]` items of each positive size. Each oversized item gets its own bin."""
    bins, num_bins, assignments = OpenBins(), 0, []
    for size in sorted(counts, reverse=True):
        num_placed = 0
        while num_placed < counts[size]:
            free_space, bin_id = bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(free_space // size, counts[size] - num_placed)
            assignments.append(
                ShardAssignment(size, num_placed, num_placed + num_items - 1, bin_id)
            )
            bins.add(free_space - num_items * size, bin_id)
            num_placed += num_items
    return assignments


def find_balanced_capacity(counts: Mapping[int, int], num_bins: int) -> int:
    """Find a capacity that just fits the items into `num_bins` bins, roughly balancing them."""

    def fits(capacity: int) -> bool:
        return all(
            assignment.shard < num_bins
            for assignment in best_fit_decreasing(counts, capacity)
        )

    remaining_size = sum(size * count for size, count in counts.items())
    remaining_bins = num_bins
    for size in sorted(counts, reverse=True):
        if size * remaining_bins > remaining_size:
            remaining_size = remaining_size - size * counts[size]
            remaining_bins = remaining_bins - counts[size]
    low = max(-(-remaining_size // remaining_bins), 1)
    step = 1
    while not fits(low + step - 1):
        low, step = low + step, step * 4
    return low + bisect_left(range(low, low + step - 1), True, key=fits)
