"""Batched Smith-Waterman local alignment of term sequences."""

import numpy as np

from balancete.llm.arrays import concat_ranges, find_run_bounds

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start column into this many low bits, and its score into the high bits.
START_BITS = 32

RaggedArray = tuple[np.ndarray, np.ndarray]


def _pad_sequences(
    sequences: RaggedArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected sequences as rows of a zero-padded matrix, and a mask of the non-padding cells."""
    values, bounds = sequences
    lengths = np.diff(bounds)[indices]
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values[concat_ranges(bounds[indices], lengths)]
    return matrix, mask


def _align_batch(
    items: RaggedArray, passages: RaggedArray, indices: np.ndarray
) -> np.ndarray:
    (padded_items, item_mask), (padded_passages, passage_mask) = _pad_sequences(
        items, indices
    ), _pad_sequences(passages, indices)
    zero_score_cells = np.arange(padded_passages.shape[1] + 1)
    gap_penalties = zero_score_cells * (GAP << START_BITS)
    row = np.tile(zero_score_cells, (len(indices), 1))
    best_cells = row.copy()
    for i in range(padded_items.shape[1]):
        is_match = (
            (padded_passages == padded_items[:, i, None])
            & passage_mask
            & item_mask[:, i, None]
        )
        diagonal = row[:, :-1] + np.where(
            is_match, MATCH << START_BITS, MISMATCH << START_BITS
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + (GAP << START_BITS)), zero_score_cells[1:]
        )
        # With a linear gap penalty, the horizontal recurrence reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_cells, row, out=best_cells)
    stops = (best_cells >> START_BITS).argmax(axis=1)
    scores, starts = np.divmod(
        best_cells[np.arange(len(indices)), stops], 2**START_BITS
    )
    return np.stack([scores, starts, stops])


def align(items: RaggedArray, passages: RaggedArray) -> np.ndarray:
    """Return the best local alignment score and its start and stop offsets in the passage, per item-passage pair.

    Ties are broken by the earliest end position. Pairs of similar length are batched into one padded matrix,
    and only the current row of the scoring matrix is kept in memory.
    """
    item_buckets, passage_buckets = (
        np.frexp(np.diff(bounds))[1] for _, bounds in (items, passages)
    )
    order = np.lexsort([item_buckets, passage_buckets])
    bounds = find_run_bounds(item_buckets[order], passage_buckets[order])
    alignments = np.zeros((3, len(order)), np.int64)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        alignments[:, order[start:stop]] = _align_batch(
            items, passages, order[start:stop]
        )
    return alignments
