"""Best-fit decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for further items of that size until it runs out of space. Items
can therefore be assigned in runs, and the cost scales with the number of distinct sizes and bins rather than items.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.sharding.tree import BalancedTree


class BinAssignment(NamedTuple):
    """Assignment of the next ``items`` items, in descending size order, to ``bin``."""

    items: int
    bin: int


def best_fit_decreasing(
    histogram: np.ndarray, capacity: int, max_bins: int | None = None
) -> Iterator[BinAssignment]:
    """Assign each item to the bin with the least free space that fits it, breaking ties by lowest bin id.

    ``histogram`` has rows of (positive size, count) in descending size order. An item that fits in no bin opens a new
    one, even if it exceeds ``capacity``. Once ``max_bins`` are open, it overfills the least loaded bin instead.
    """
    bins_by_free_space, num_bins = BalancedTree(), 0
    for size, remaining in map(np.ndarray.tolist, histogram):
        while remaining:
            if best_fit := bins_by_free_space.take_at_least((size, 0)):
                free_space, bin_id = best_fit
            elif num_bins == max_bins:
                free_space, bin_id = bins_by_free_space.take_largest()
            else:
                free_space = capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            num_items = min(remaining, max(free_space // size, 1))
            bins_by_free_space.add((free_space - num_items * size, bin_id))
            remaining -= num_items
            yield BinAssignment(num_items, bin_id)


def compute_balanced_capacity(histogram: np.ndarray, num_bins: int) -> int:
    """Return the average load per bin, rounded up, after giving each item above that average a dedicated bin."""
    total_size = int(histogram.prod(axis=1).sum())
    for size, count in map(np.ndarray.tolist, histogram):
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return max(-(-total_size // num_bins), 1)
