"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks. Each task takes one block of each and sorts its candidates
along every dimension. A query scans the lists of its non-zero components, descending for positive weights and ascending
for negative ones, and fully scores each row it encounters. The inner product with the values at the current depth is an
upper bound on any unseen row's score, so the query stops once this threshold cannot beat its k-th result.

A first pass searches a few blocks. Its k-th result is the cutoff for the remaining blocks, which therefore terminate
earlier and return few rows. The results of both passes are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.vectors import (
    NO_SCORE,
    MAX_SCORE_MATRIX_CELLS,
    BlockGrid,
    clamp_to_int64,
    checked_score,
    top_n_by_score,
    to_integer_matrices,
)
from balancete.storage import materialize

# Number of queries processed per vectorized batch.
QUERY_BATCH = 256
# When queries need this fraction of their combined rows on average, one matrix product beats row-by-row scoring.
SHARED_ROWS = 1 / 3

Scored = tuple[np.ndarray, np.ndarray, np.ndarray]


def _set_bit_positions(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and bit position of every set bit."""
    bitset_idx, word_idx = np.nonzero(bitsets)
    idx, bit = np.divmod(
        np.flatnonzero(
            np.unpackbits(
                bitsets[bitset_idx, word_idx].view(np.uint8), bitorder="little"
            )
        ),
        64,
    )
    return bitset_idx[idx], word_idx[idx] * 64 + bit


class SortedLists:
    """Index with one sorted list per dimension, over integer vectors given in ascending id order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._stretches = {}
        self.rows_scored = 0

    def top(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        cutoff: tuple = (NO_SCORE, NO_SCORE),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` scores and ids, highest score first. Unfilled slots hold NO_SCORE.

        `cutoff` gives a score and an id per query. Only rows that rank ahead of it are returned.
        """
        cutoff_scores, cutoff_ids = (
            np.broadcast_to(values, len(queries))[:, None] for values in cutoff
        )
        scores = np.tile(cutoff_scores, k)
        ids = np.tile(cutoff_ids, k)
        # The last list is sorted by id and is used to break ties.
        list_masks = np.column_stack(
            [queries > 0, queries < 0, np.ones(len(queries), bool)]
        )
        seen = np.zeros((len(queries), math.ceil(len(self.ids) / 64)), np.uint64)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            start = depth
            depth = min(max(2 * depth, k), len(self.ids))
            bitsets = self._stretch(start, depth)
            unseen = (
                np.stack(
                    [np.bitwise_or.reduce(bitsets[mask]) for mask in list_masks[active]]
                )
                & ~seen[active]
            )
            for query, row, score in self._random_access(
                queries, active, unseen, seen, scores[:, -1]
            ):
                new_ids = self.ids[row]
                kth_score = scores[query, -1]
                is_better = (
                    (score > kth_score)
                    | ((score == kth_score) & (new_ids < ids[query, -1]))
                ) & (new_ids != query_ids[query])
                _merge_top_k(
                    scores, ids, query[is_better], score[is_better], new_ids[is_better]
                )

            active = active[np.bitwise_count(seen[active]).sum(axis=1) < len(self.ids)]
            weights = queries[active]
            kth_score = scores[active, -1]
            frontier = np.where(
                weights > 0, self._values[-depth], self._values[depth - 1]
            )
            threshold = clamp_to_int64((weights * frontier).sum(axis=1))
            # An unseen row that ties the k-th score still ranks higher if its id is smaller.
            may_win_tie = (threshold == kth_score) & (
                self.ids.take(depth, mode="clip") < ids[active, -1]
            )
            active = active[(threshold > kth_score) | may_win_tie]
        scores[(scores == cutoff_scores) & (ids == cutoff_ids)] = NO_SCORE
        return scores, ids

    def _stretch(self, start: int, stop: int) -> np.ndarray:
        """Return the rows at depths `[start, stop)` as one cached bitset per list: descending, ascending, then by id."""
        if (start, stop) not in self._stretches:
            rows = np.column_stack(
                [
                    self._rows[::-1][start:stop],
                    self._rows[start:stop],
                    np.arange(start, stop),
                ]
            ).T
            row_mask = np.zeros((len(rows), math.ceil(len(self.ids) / 64) * 64), bool)
            np.put_along_axis(row_mask, rows, True, axis=1)
            self._stretches[start, stop] = np.packbits(
                row_mask, axis=1, bitorder="little"
            ).view(np.uint64)
        return self._stretches[start, stop]

    def _random_access(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        unseen: np.ndarray,
        seen: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[Scored]:
        """Score the active queries' `unseen` rows and mark them as seen. Scores below `min_scores` may be omitted."""
        union = np.bitwise_or.reduce(unseen, keepdims=True)
        _, rows = _set_bit_positions(union)
        if np.bitwise_count(unseen).sum() >= SHARED_ROWS * len(active) * len(rows):
            for chunk in np.array_split(
                rows, 1 + len(rows) * len(active) // MAX_SCORE_MATRIX_CELLS
            ):
                scores = clamp_to_int64(queries[active] @ self._vectors[chunk].T)
                idx, column = np.nonzero(scores >= min_scores[active, None])
                query, row = active[idx], chunk[column]
                is_new = seen.view(np.uint8)[query, row >> 3] >> (row & 7) & 1 == 0
                self.rows_scored += scores.size
                yield query[is_new], row[is_new], scores[idx, column][is_new]
            seen[active] |= union
        else:
            pairs = np.stack(_set_bit_positions(unseen))
            for idx, row in np.array_split(
                pairs,
                1 + pairs.shape[1] * queries.shape[1] // MAX_SCORE_MATRIX_CELLS,
                axis=1,
            ):
                self.rows_scored += len(row)
                yield active[idx], row, clamp_to_int64(
                    (queries[active[idx]] * self._vectors[row]).sum(axis=1)
                )
            seen[active] |= unseen


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new results into each query's top k in place, breaking ties by smaller id."""
    updated_queries = np.unique(query)
    k = scores.shape[1]
    query = np.append(np.repeat(updated_queries, k), query)
    new_scores = np.append(scores[updated_queries], new_scores)
    new_ids = np.append(ids[updated_queries], new_ids)
    order = np.lexsort([new_ids, ~new_scores, query])
    top_idx = order[
        np.searchsorted(query[order], updated_queries)[:, None] + np.arange(k)
    ]
    scores[updated_queries], ids[updated_queries] = (
        new_scores[top_idx],
        new_ids[top_idx],
    )


def _search_cell(
    candidates: pa.Table, queries: pa.Table, k: int
) -> Iterator[np.ndarray]:
    vectors, weights, score_bound = to_integer_matrices(candidates, queries)
    if score_bound < 2**52:
        vectors = vectors.astype(np.float64)
        weights = weights.astype(np.float64)
    index = SortedLists(candidates["id"].to_numpy(), vectors)
    for offset in range(0, len(weights), QUERY_BATCH):
        batch = slice(offset, offset + QUERY_BATCH)
        query_ids, hashes, *cutoff = (
            queries[name][batch].fill_null(NO_SCORE).to_numpy()
            for name in ("id", "hash", "score", "vec_id")
        )
        scores, ids = index.top(query_ids, weights[batch], k, cutoff)
        query, rank = np.nonzero(scores != NO_SCORE)
        yield np.stack(
            [query_ids[query], hashes[query], ids[query, rank], scores[query, rank]]
        )


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    block_rows: int = 2**15,
    query_rows: int = 2**15
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector` (see `vectors.quantize`); other columns are ignored. Candidates
    with the query's own id are excluded, and ties are broken by smaller id. If fewer than `k` exist, all are returned.
    Rows with a null id, vector or component are dropped, and shorter vectors are treated as zero-padded. Duplicate
    candidates are ranked separately, while queries are deduplicated. If either input is empty, so is the result.
    Components may have any magnitude, but a result whose score overflows a long raises an error identifying its rows.

    Each task holds about `block_rows` candidates and `query_rows` queries. Neither setting affects the result.
    """
    grid = BlockGrid(
        candidates, queries, rankable=k, block_rows=block_rows, query_rows=query_rows
    )
    query_keys = ["id", "hash"]
    result_cols = ["vec_id", "score"]
    split = math.isqrt(len(grid.blocks))

    def search_blocks(queries_df: DataFrame, blocks: range) -> DataFrame:
        return grid.search(
            queries_df,
            blocks,
            lambda candidate_block, query_block: _search_cell(
                candidate_block, query_block, k
            ),
            *query_keys,
            *result_cols
        )

    unbounded_queries = grid.queries.withColumns(
        {name: F.lit(None).cast("long") for name in result_cols}
    )
    first_pass = materialize(
        top_n_by_score(
            search_blocks(unbounded_queries, grid.blocks[:split]), query_keys, k
        )
    )
    second_pass = search_blocks(
        grid.queries.join(first_pass.filter(F.col("rank") == k), query_keys, "left"),
        grid.blocks[split:],
    )
    ranked = top_n_by_score(
        first_pass.drop("rank").unionByName(second_pass), query_keys, k
    )
    score = checked_score("score", "id", "vec_id")
    return ranked.select(
        F.col("id").alias("query_id"), "rank", "vec_id", score.alias("score")
    )
