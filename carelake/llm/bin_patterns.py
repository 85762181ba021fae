"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so a packing is a list of patterns, each with the number
of bins that use it. Runtime depends on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A layout shared by ``bins`` bins, given as ordered ``runs`` of ``(size, item_count)``."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items: fix the provably optimal bins, then apply best-fit decreasing to the rest."""
    fixed_patterns, remaining_histogram = fix_dominant_bins(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply Martello and Toth's reduction and return the fixed bins and the remaining histogram.

    A feasible set for an item's bin dominates another if the other's items can be partitioned so
    that each subset fits in place of one of its own items. If one set dominates all others, some
    optimal packing contains that bin. Removing items only eliminates competing sets, so the
    pattern is repeated for as long as enough of its items remain.
    """
    inventory = _ItemInventory(histogram)
    fixed_patterns = []
    while True:
        num_fixed_before = len(fixed_patterns)
        for size in inventory.sizes[::-1]:
            while inventory.counts[size]:
                inventory.change(size, -1)
                dominant_items = _find_dominant_items(inventory, capacity - size)
                inventory.change(size, 1)
                if dominant_items is None:
                    break
                runs = Counter(sorted((size, *dominant_items), reverse=True))
                num_bins = min(
                    inventory.counts[item_size] // count
                    for item_size, count in runs.items()
                )
                for item_size, count in runs.items():
                    inventory.change(item_size, -count * num_bins)
                fixed_patterns.append(BinPattern(tuple(runs.items()), num_bins))
        if len(fixed_patterns) == num_fixed_before:
            return fixed_patterns, {
                size: inventory.counts[size] for size in inventory.sizes
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin it fits, batching identical bins."""
    by_free_space: list[tuple[int, BinPattern]] = []
    for size in sorted(histogram, reverse=True):
        num_pending = histogram[size]
        while num_pending:
            best_fit_index = bisect_left(by_free_space, (size,))
            fits_open_bin = best_fit_index < len(by_free_space)
            free_space, pattern = (
                by_free_space.pop(best_fit_index)
                if fits_open_bin
                else (capacity, BinPattern((), num_pending))
            )
            # A bin remains the best fit after taking an item, so fill it until no more items fit.
            items_per_bin = min(free_space // size, num_pending)
            num_bins = min(pattern.bins, num_pending // items_per_bin)
            insort(
                by_free_space,
                (
                    free_space - items_per_bin * size,
                    BinPattern((*pattern.runs, (size, items_per_bin)), num_bins),
                ),
            )
            if fits_open_bin and num_bins < pattern.bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(pattern.runs, pattern.bins - num_bins)),
                )
            num_pending -= items_per_bin * num_bins
    return [pattern for _, pattern in by_free_space]


class _ItemInventory:
    """Tracks the remaining items: ``counts`` by size and available ``sizes`` in ascending order."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = Counter(histogram)
        self.sizes = sorted(+self.counts)

    def change(self, size: int, delta: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += delta
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def items_up_to(self, max_size: int, max_per_size: int) -> Iterator[int]:
        """Yield items up to ``max_size`` in ascending order, at most ``max_per_size`` per size."""
        for size in islice(self.sizes, bisect_right(self.sizes, max_size)):
            yield from repeat(size, min(max_per_size, self.counts[size]))


def _find_dominant_items(
    inventory: _ItemInventory, free_space: int
) -> tuple[int, ...] | None:
    """Return a dominant set of up to two items for ``free_space``, or ``None`` if unproven."""
    smallest = list(islice(inventory.items_up_to(free_space, 3), 3))
    if not smallest:
        return ()
    largest = inventory.sizes[bisect_right(inventory.sizes, free_space) - 1]
    if largest == free_space or len(smallest) == 1 or sum(smallest[:2]) > free_space:
        return (largest,)
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    # Two items fit but three do not. Find the best pair for each choice of the smaller item.
    items = list(inventory.items_up_to(free_space, 2))
    pairs = []
    for smaller_index, smaller in enumerate(items):
        larger_index = bisect_right(items, free_space - smaller) - 1
        if larger_index <= smaller_index:
            break
        pairs.append((items[larger_index], smaller))
    if largest >= max(map(sum, pairs)):
        return (largest,)
    return pairs[-1] if pairs[-1][0] == largest else None
