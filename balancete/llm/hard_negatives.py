"""Hard negative mining for contrastive training, with exact inner products computed by Kronecker substitution.

Each task shifts its candidates' components to be non-negative and packs the same component of several candidates into
separate bit fields of one wide integer. One multiplication by an anchor component then covers all of them, and the
fields of the summed products hold their inner products. Fields are sized to prevent overflow.

Anchors are scored against every candidate block in two passes: first against same-label rows to find the positives,
then against the other rows to find negatives in the resulting score bands. Each block returns only its local top k.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.arrays import lengths_to_bounds, concat_ranges
from balancete.llm.vectors import (
    NO_SCORE,
    OVERFLOW,
    MAX_SCORE_MATRIX_CELLS,
    BlockGrid,
    clamp_to_int64,
    checked_score,
    top_n_by_score,
    to_integer_matrices,
)
from balancete.storage import materialize

WORD_BITS = 63
# Fields per arbitrary-precision Python integer, used when fewer than two fit in a machine word.
WIDE_FIELDS = 16


class PackedVectors:
    """Integer vectors packed several per word, in bit fields wide enough for inner products with the given anchors."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        self._count = len(vectors)
        self._bias = vectors.min(axis=0)
        self._spans = vectors.max(axis=0) - self._bias
        field_width = max(
            int((np.abs(anchors) * self._spans).sum(axis=1).max()).bit_length(), 1
        )
        fits_word = vectors.dtype != object and 2 * field_width <= WORD_BITS
        self.fields, self._type = (
            (WORD_BITS // field_width, np.int64) if fits_word else (WIDE_FIELDS, object)
        )
        self._mask, self._shifts = (
            2**field_width - 1,
            (np.arange(self.fields) * field_width).astype(self._type)[:, None],
        )

        num_words = -(-len(vectors) // self.fields)
        biased = np.zeros((self.fields * num_words, vectors.shape[1]), self._type)
        biased[: len(vectors)] = vectors - self._bias
        self._words = (
            biased.reshape(self.fields, num_words, vectors.shape[1])
            << self._shifts[:, None]
        ).sum(axis=0)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each anchor with each vector."""
        anchors = anchors.astype(self._type, copy=False)
        # This offset keeps every field of the sum non-negative, preventing borrows between adjacent fields.
        offset = (np.maximum(-anchors, 0) * self._spans).sum(axis=1, keepdims=True)
        sums = (
            np.einsum("ad,wd->aw", anchors, self._words)
            + offset * (1 << self._shifts).sum()
        )
        fields = (sums[:, None] >> self._shifts & self._mask).reshape(len(anchors), -1)
        return fields[:, : self._count] + (
            (anchors * self._bias).sum(axis=1, keepdims=True) - offset
        )


def _iter_anchor_scores(
    vectors: np.ndarray, anchors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each anchor's scores, processing anchors in batches to bound memory use."""
    packed = PackedVectors(vectors, anchors)
    batch_size = max(MAX_SCORE_MATRIX_CELLS // len(vectors), 1)
    for start in range(0, len(anchors), batch_size):
        yield from clamp_to_int64(packed.products(anchors[start : start + batch_size]))


def _top_k_per_band(
    scores: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band and row indices of the top `count` scores in each band. Ties go to the earlier row."""
    indices = np.flatnonzero(
        (scores >= lower_bounds.min()) & (scores <= upper_bounds.max())
    )
    indices = indices[np.argsort(-scores[indices], kind="stable")]
    starts = np.searchsorted(-scores[indices], -upper_bounds)
    stops = np.searchsorted(-scores[indices], -lower_bounds, "right")
    counts = np.clip(stops - starts, 0, count)
    return (
        np.repeat(np.arange(len(lower_bounds)), counts),
        indices[concat_ranges(starts, counts)],
    )


def _encode_labels(candidates: pa.Table, anchors: pa.Table) -> list[np.ndarray]:
    labels = pa.concat_arrays([*candidates["label"].chunks, *anchors["label"].chunks])
    return np.split(labels.dictionary_encode().indices.to_numpy(), [len(candidates)])


def _find_positives_in_cell(
    candidates: pa.Table, anchors: pa.Table, count: int
) -> Iterator[np.ndarray]:
    vectors, anchor_vectors, _ = to_integer_matrices(candidates, anchors)
    labels, anchor_labels = _encode_labels(candidates, anchors)
    ids, anchor_ids, anchor_hashes = (
        column.to_numpy()
        for column in (candidates["id"], anchors["id"], anchors["hash"])
    )
    for label in np.intersect1d(labels, anchor_labels):
        candidate_indices = np.flatnonzero(labels == label)
        anchor_indices = np.flatnonzero(anchor_labels == label)
        for anchor_idx, scores in zip(
            anchor_indices,
            _iter_anchor_scores(
                vectors[candidate_indices], anchor_vectors[anchor_indices]
            ),
        ):
            scores[ids[candidate_indices] == anchor_ids[anchor_idx]] = NO_SCORE
            min_score = max(np.sort(scores)[-count:][0], -OVERFLOW)
            _, rows = _top_k_per_band(
                scores, np.array([min_score]), np.array([OVERFLOW]), count
            )
            yield np.stack(
                np.broadcast_arrays(
                    anchor_ids[anchor_idx],
                    anchor_hashes[anchor_idx],
                    ids[candidate_indices[rows]],
                    scores[rows],
                )
            )


def _find_negatives_in_cell(
    candidates: pa.Table, anchors: pa.Table, count: int
) -> Iterator[np.ndarray]:
    vectors, anchor_vectors, _ = to_integer_matrices(candidates, anchors)
    labels, anchor_labels = _encode_labels(candidates, anchors)
    ids, anchor_ids, anchor_hashes = (
        column.to_numpy()
        for column in (candidates["id"], anchors["id"], anchors["hash"])
    )
    bands = anchors["bands"].combine_chunks()
    bands_per_anchor = np.split(
        np.stack(bands.flatten().flatten()),
        lengths_to_bounds(bands.value_lengths())[1:-1],
        axis=1,
    )
    for anchor_idx, (scores, (positive_ranks, lower_bounds, upper_bounds)) in enumerate(
        zip(_iter_anchor_scores(vectors, anchor_vectors), bands_per_anchor)
    ):
        scores[labels == anchor_labels[anchor_idx]] = NO_SCORE
        band_indices, rows = _top_k_per_band(scores, lower_bounds, upper_bounds, count)
        result_arrays = positive_ranks[band_indices], ids[rows], scores[rows]
        yield np.stack(
            np.broadcast_arrays(
                anchor_ids[anchor_idx], anchor_hashes[anchor_idx], *result_arrays
            )
        )


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 5,
    band: tuple[int, int] = (80, 100),
    block_rows: int = 2**15,
    anchor_rows: int = 2**15,
) -> DataFrame:
    """Find each anchor's top positives (same label) and the hard negatives (different label) for each positive.

    Both inputs need `vec_id`, `label` and an integer-valued `vector` (see `vectors.quantize`); other columns are
    ignored. Candidates are ranked by descending inner product with the anchor, then by ascending id. Each anchor gets
    up to `positives` positives, excluding its own id. Each positive gets up to `negatives` negatives that score within
    `band`, an inclusive percentage range of the positive's score, so a positive that scores below 0 gets none.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately, while duplicate anchors are deduplicated. If either input
    is empty, so is the result. Components can be of any magnitude, but a positive whose score overflows a long raises
    an error that identifies it. Each task holds about `block_rows` candidates and `anchor_rows` anchors, regardless
    of label skew; neither setting affects the result.
    """
    low_pct, high_pct = band
    if not 0 <= low_pct < high_pct <= 100 or min(positives, negatives) < 1:
        raise ValueError(
            "The band must be two rising percentages, and both counts at least 1."
        )
    max_rank = max(positives, negatives)
    grid = BlockGrid(
        candidates,
        anchors,
        ["label"],
        rankable=max_rank,
        block_rows=block_rows,
        query_rows=anchor_rows,
    )
    anchor_keys = ["id", "hash"]
    result_cols = ["vec_id", "score"]

    positive_candidates = grid.search(
        grid.queries,
        grid.blocks,
        partial(_find_positives_in_cell, count=positives),
        *anchor_keys,
        *result_cols,
    )
    top_positives = materialize(
        top_n_by_score(positive_candidates, anchor_keys, positives)
        .filter(F.col("score") >= 0)
        .select(
            *anchor_keys,
            F.col("rank").cast("long").alias("positive"),
            F.col("vec_id").alias("positive_id"),
            checked_score("score", "id", "vec_id").alias("positive_score"),
        )
    )
    decimal_score = "CAST(positive_score AS decimal(20, 0))"
    band_bounds = F.expr(
        f"struct(positive, ({decimal_score} * {low_pct} + 99) div 100 AS low, {decimal_score} * {high_pct} div 100 AS high)"
    )
    anchors_with_bands = grid.queries.join(
        top_positives.groupBy(anchor_keys).agg(
            F.collect_list(band_bounds).alias("bands")
        ),
        anchor_keys,
    )

    pair_keys = [*anchor_keys, "positive"]
    negative_candidates = grid.search(
        anchors_with_bands,
        grid.blocks,
        partial(_find_negatives_in_cell, count=negatives),
        *pair_keys,
        *result_cols,
    )
    return (
        top_n_by_score(negative_candidates, pair_keys, negatives)
        .join(top_positives, pair_keys)
        .selectExpr(
            "id AS anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )
