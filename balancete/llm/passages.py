"""Find each text's highest-scoring passage under a linear model, using a sliding window over its terms."""

import numpy as np

from balancete.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from balancete.llm.logistic import SparseRows

# Scores are summed in fixed point at this resolution, so a text's result does not depend on the preceding texts.
RESOLUTION = 2.0**-20


class TermOccurrences:
    """Occurrences of vocabulary terms in a batch of texts, each defining a passage of `length` terms that ends there.

    `positions` are ascending within a text, `term_ids` identify the term at each position, and `bounds` split both
    arrays by text. A passage's features are the square roots of its term counts. A term entering or leaving the sliding
    window changes only one feature, so all passages can be scored with two cumulative sums.
    """

    def __init__(
        self,
        positions: np.ndarray,
        term_ids: np.ndarray,
        bounds: np.ndarray,
        length: int,
    ):
        self._texts = bounds_to_segment_ids(bounds)
        self._columns = term_ids.astype(np.int64)
        self._n_texts = len(bounds) - 1
        gaps = np.diff(positions, prepend=0).astype(np.int64)
        gaps[find_run_bounds(self._texts)[:-1]] = length
        offsets = np.cumsum(gaps)
        self._first = np.searchsorted(offsets, offsets - length, "right")

        term_order = np.argsort(self._columns, kind="stable")
        offsets, rank = (self._columns * (gaps.sum() + length) + offsets)[
            term_order
        ], np.arange(len(offsets))
        self._alike_before, self._alike_after = np.empty((2, len(offsets)), np.int64)
        self._alike_before[term_order] = rank - np.searchsorted(
            offsets, offsets - length, "right"
        )
        self._alike_after[term_order] = (
            np.searchsorted(offsets, offsets + length) - rank - 1
        )

    def worst_passages(self, weights: np.ndarray) -> SparseRows:
        """Return the features of each text's highest-scoring passage, the first if tied. Weights must be non-negative."""
        scaled_weights = weights[self._columns] / RESOLUTION

        def compute_gains(counts: np.ndarray) -> np.ndarray:
            return (scaled_weights * np.sqrt(counts + 1)).astype(np.int64) - (
                scaled_weights * np.sqrt(counts)
            ).astype(np.int64)

        scores = (
            np.cumsum(compute_gains(self._alike_before))
            - lengths_to_bounds(compute_gains(self._alike_after))[self._first]
        )
        bounds = find_run_bounds(self._texts)
        max_indices = np.flatnonzero(
            scores
            == np.maximum.reduceat(scores, bounds[:-1])[bounds_to_segment_ids(bounds)]
        )
        window_ends = max_indices[np.searchsorted(max_indices, bounds[:-1])]
        window_indices = concat_ranges(
            self._first[window_ends], window_ends - self._first[window_ends] + 1
        )
        flat_indices, counts = np.unique(
            self._texts[window_indices] * len(weights) + self._columns[window_indices],
            return_counts=True,
        )
        return SparseRows(
            *np.divmod(flat_indices, len(weights)),
            np.sqrt(counts),
            (self._n_texts, len(weights))
        )
