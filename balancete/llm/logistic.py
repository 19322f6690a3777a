"""Logistic regression on a few dense features and many sparse ones, for a sample that fits in one process."""

from typing import NamedTuple

import numpy as np

NUM_ITERATIONS = 300
MOMENTUM = 0.8
# Unlike L1, an L2 penalty spreads weight across co-occurring terms, so each still contributes when it appears alone.
L2_PENALTY = 0.05


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a matrix of the same shape with all columns outside `column_mask` zeroed."""
        entry_mask = column_mask[self.columns]
        return SparseRows(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class LinearModel(NamedTuple):
    sparse_weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        return sigmoid(sparse.times(self.sparse_weights) + dense @ self.dense_weights)


def fit_logistic(
    sparse: SparseRows, dense: np.ndarray, targets: np.ndarray
) -> LinearModel:
    """Fit a logistic regression on 0/1 targets, ignoring rows with a NaN target. Sparse weights are non-negative.

    All weights take a Newton step simultaneously. Scaling each row's curvature by its L1 norm prevents overshooting.
    """
    is_labelled = ~np.isnan(targets)
    targets = np.nan_to_num(targets)
    row_norms = sparse.times(np.ones(sparse.shape[1])) + np.abs(dense).sum(axis=1)
    is_sparse = np.arange(sparse.shape[1] + dense.shape[1]) < sparse.shape[1]
    lower_bounds = np.where(is_sparse, 0, -np.inf)
    weights = lookahead = np.zeros(len(is_sparse))
    for _ in range(NUM_ITERATIONS):
        probs = LinearModel(lookahead[is_sparse], lookahead[~is_sparse]).probabilities(
            sparse, dense
        )
        errors = (probs - targets) * is_labelled
        row_curvatures = probs * (1 - probs) * row_norms * is_labelled
        gradient = (
            np.append(sparse.transposed_times(errors), errors @ dense)
            + L2_PENALTY * lookahead
        )
        curvature = (
            np.append(
                sparse.transposed_times(row_curvatures), row_curvatures @ np.abs(dense)
            )
            + L2_PENALTY
        )
        prev_weights = weights
        weights = np.maximum(
            lookahead - np.clip(gradient / curvature, -0.5, 0.5), lower_bounds
        )
        lookahead = np.maximum(
            weights + MOMENTUM * (weights - prev_weights), lower_bounds
        )
    return LinearModel(weights[is_sparse], weights[~is_sparse])
