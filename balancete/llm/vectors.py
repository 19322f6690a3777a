"""Integer vector quantization and a block-partitioned cross join of queries and candidates."""

import math
import sys
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike
from balancete.llm.arrays import from_lists
from balancete.llm.frames import estimate_num_partitions
from balancete.storage import materialize

# Scores that overflow a long are clamped to this magnitude, so they still rank above or below all others.
OVERFLOW = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min
# Maximum number of scores a task holds in memory at once.
MAX_SCORE_MATRIX_CELLS = 2**20

BlockPairSearch = Callable[[pa.Table, pa.Table], Iterable[np.ndarray]]


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Return `floor(scale * x)` per component, as a double to avoid overflow. Null or non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        max_double = F.lit(sys.float_info.max)
        clamped = F.when(
            F.abs(value.cast("double")) < math.inf,
            F.greatest(F.least(scaled, max_double), -max_double),
        )
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(clamped)

    return F.transform(vector, quantize_component)


def to_integer_matrices(*tables: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Return two tables' vectors as zero-padded matrices, along with a bound on their inner products.

    The matrices use int64 when there is enough headroom, and arbitrary-precision Python integers otherwise.
    """
    ragged = [from_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(bounds).max() for _, bounds in ragged)
    matrices = [
        np.zeros((len(bounds) - 1, width), values.dtype) for values, bounds in ragged
    ]
    for matrix, (values, bounds) in zip(matrices, ragged):
        matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    as_python_ints = np.frompyfunc(int, 1, 1)
    left_max_abs, right_max_abs = (
        np.maximum(as_python_ints(m.max(axis=0)), -as_python_ints(m.min(axis=0)))
        for m in matrices
    )
    score_bound = sum(left_max_abs * right_max_abs)
    fits_int64 = max([score_bound, *left_max_abs, *right_max_abs]) < 2**61
    return (
        *(
            matrix.astype(np.int64) if fits_int64 else as_python_ints(matrix)
            for matrix in matrices
        ),
        score_bound,
    )


def clamp_to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast exact scores to int64, clamping out-of-range values to +/-OVERFLOW."""
    return (
        scores.clip(-OVERFLOW, OVERFLOW) if scores.dtype == object else scores
    ).astype(np.int64, copy=False)


def checked_score(score: str, left_id: str, right_id: str) -> Column:
    """Return the score column, raising an error with both vector ids if a score overflows a long."""
    message = F.format_string(
        "The inner product of vectors %d and %d does not fit a long.", left_id, right_id
    )
    return F.when(F.abs(score) < OVERFLOW, F.col(score)).otherwise(
        F.raise_error(message)
    )


def top_n_by_score(matches: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the top `count` rows per key by `score`, with a 1-based `rank`. Ties go to the smaller `vec_id`."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= count)


def _prepare_vectors(vectors: DataFrame, needed: Sequence[str]) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "vector", *needed
    ).dropna(subset=["id", *needed])
    valid_rows = rows.filter(
        F.forall("vector", lambda component: F.abs(component.cast("double")) < math.inf)
    )
    return valid_rows.withColumn("hash", F.xxhash64(*valid_rows.columns))


class BlockGrid:
    """Candidates and queries, hash-partitioned into blocks. Each task processes one block of each.

    Both inputs have `vec_id`, `vector` and the `needed` columns. Rows with a null in any of them or a non-finite vector
    component are dropped. Tasks receive `vec_id` as `id`, plus a `hash` that distinguishes rows with the same id.
    `queries` are deduplicated. Identical candidates land in the same block, so they are capped at `rankable` copies
    to limit skew.
    """

    def __init__(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        needed: Sequence[str] = (),
        *,
        rankable: int,
        block_rows: int,
        query_rows: int,
    ):
        self.queries = materialize(_prepare_vectors(queries, needed).distinct())
        self._query_blocks = math.ceil(self.queries.count() / query_rows) or 1
        id_counts = candidates.filter(F.isnotnull("vec_id")).groupBy("vec_id").count()
        total, max_copies = id_counts.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        self.blocks = range(estimate_num_partitions(candidates, total, block_rows))
        self._candidates = rows = _prepare_vectors(candidates, needed)
        if max_copies > rankable:
            copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(rankable))))
            self._candidates = (
                rows.groupBy(rows.columns)
                .count()
                .withColumn("copy", copies)
                .select(rows.columns)
            )

    def search(
        self,
        queries: DataFrame,
        blocks: range,
        search_fn: BlockPairSearch,
        *columns: str,
    ) -> DataFrame:
        """Apply `search_fn` to every pair of a candidate block in `blocks`, sorted by id, and a block of `queries`.

        `search_fn` must return integer matrices with one row for each of the output `columns`.
        """

        def assign_blocks(
            rows: DataFrame,
            partition_col: str,
            num_blocks: int,
            replica_col: str,
            replica_blocks: range,
        ) -> DataFrame:
            replica_ids = F.explode(
                F.sequence(
                    F.lit(replica_blocks.start).cast("long"),
                    F.lit(replica_blocks.stop - 1),
                )
            )
            return rows.select(
                "*",
                F.pmod("hash", F.lit(num_blocks)).alias(partition_col),
                replica_ids.alias(replica_col),
            )

        def search_block_pair(candidates: pa.Table, query_block: pa.Table) -> pa.Table:
            results = (
                search_fn(candidates.sort_by("id"), query_block)
                if len(candidates) and len(query_block)
                else []
            )
            return pa.table(
                list(np.hstack([np.zeros((len(columns), 0), np.int64), *results])),
                list(columns),
            )

        candidate_blocks = assign_blocks(
            self._candidates,
            "block",
            len(self.blocks),
            "query_block",
            range(self._query_blocks),
        )
        query_blocks = assign_blocks(
            queries, "query_block", self._query_blocks, "block", blocks
        )
        candidate_blocks, query_blocks = (
            rows.filter(F.col("block").between(blocks.start, blocks.stop - 1)).groupBy(
                "block", "query_block"
            )
            for rows in (candidate_blocks, query_blocks)
        )
        return candidate_blocks.cogroup(query_blocks).applyInArrow(
            search_block_pair, ", ".join(f"{name} long" for name in columns)
        )
