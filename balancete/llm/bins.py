"""Bin packing for one block of items within a task: best-fit decreasing, followed by swap-based local search."""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, assigning items longest first to the fullest bin with enough free space."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    longest_first = np.argsort(-lengths, kind="stable")
    for item, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(index)
            if index < len(open_bins)
            else (capacity, len(open_bins))
        )
        insort(open_bins, (free_space - length, bin_id))
        bins[item] = bin_id
    return bins


def _list_swap_candidates(
    bin_items: list[int], lengths: list[int]
) -> dict[int, list[int]]:
    """Return the subsets of zero, one or two items that can be swapped out of a bin, keyed by total length."""
    items_by_length = {}
    for item, length in zip(bin_items, lengths):
        items_by_length.setdefault(length, []).append(item)
    singles = [
        (length, item)
        for length, items in items_by_length.items()
        for item in items[:2]
    ]
    pairs = {
        length_a + length_b: [item_a, item_b]
        for (length_a, item_a), (length_b, item_b) in combinations(singles, 2)
    }
    return {0: [], **pairs, **{length: [item] for length, item in singles}}


def _apply_best_swaps(
    bin_id: int, lengths: np.ndarray, bins: np.ndarray, loads: np.ndarray, capacity: int
) -> None:
    """Greedily apply the best swap between this bin and any other while the sum of squared bin loads increases."""
    while 0 < loads[bin_id] < capacity:
        bin_items = np.flatnonzero(bins == bin_id)
        candidate_lengths, candidates = zip(
            *_list_swap_candidates(
                bin_items.tolist(), lengths[bin_items].tolist()
            ).items()
        )
        load_deltas = lengths - np.array(candidate_lengths)[:, None]
        other_loads = loads[bins]
        # Moving d tokens from a bin with load b to one with load a adds 2d(a - b + d) to the sum of squared loads.
        gains = load_deltas * (load_deltas + (loads[bin_id] - other_loads))
        gains *= (load_deltas <= capacity - loads[bin_id]) & (
            load_deltas >= other_loads - capacity
        )
        gains[:, bin_items] = 0
        candidate, item = divmod(gains.argmax(), len(lengths))
        if gains[candidate, item] <= 0:
            return
        other_bin_id = bins[item]
        bins[candidates[candidate]], bins[item] = other_bin_id, bin_id
        loads[bin_id] += load_deltas[candidate, item]
        loads[other_bin_id] -= load_deltas[candidate, item]


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improve a packing until no move, swap or two-for-one swap between underfull bins raises the sum of squared loads.

    This objective favours shifting load from lighter to heavier bins, consolidating free space until whole bins are empty.
    Bin IDs start at 0, and no new bins are created.
    """
    bins, loads = bins.copy(), np.bincount(bins, lengths).astype(np.int64)
    while True:
        movable_items = np.flatnonzero(loads[bins] < capacity)
        movable_lengths = lengths[movable_items]
        assignments = bins[movable_items]
        underfull_bins = np.unique(bins[movable_items])
        for bin_id in underfull_bins[np.argsort(-loads[underfull_bins], kind="stable")]:
            _apply_best_swaps(bin_id, movable_lengths, assignments, loads, capacity)
        if np.array_equal(assignments, bins[movable_items]):
            return bins
        bins[movable_items] = assignments
