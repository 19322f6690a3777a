"""The threshold algorithm matches brute-force top-k search and terminates early when possible."""

import math

import numpy as np
import pytest

from balancete.llm import queries
from balancete.llm import top_k as search
from balancete.llm.top_k import SortedLists, top_k
from balancete.llm.vectors import NO_SCORE, quantize
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def reference_top_k(candidates, query_rows, k):
    for query_id, query in query_rows:
        scored = [
            (sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(2, 2), (3, 1000), (24, 5), (4, 2**30)]
)
def test_matches_reference_with_multiple_blocks_and_ties(spark, dimensions, spread):
    embeddings = np.random.default_rng(dimensions).integers(
        -spread, spread + 1, (1200, dimensions)
    )
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    result_df = top_k(
        vectors(spark, rows),
        vectors(spark, rows[::40]),
        10,
        block_rows=100,
        query_rows=8,
    )
    assert_rows_equal(result_df, reference_top_k(rows, rows[::40], 10))


@pytest.mark.parametrize("query", [[3, -2], [0, 0], [0, 1]])
def test_search_terminates_early(query):
    embeddings = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    index = SortedLists(np.arange(len(embeddings)), embeddings)
    _, ids = index.top(np.array([-1]), np.array([query]), 10)
    assert list(ids[0]) == [
        row[2]
        for row in reference_top_k(
            list(enumerate(embeddings.tolist())), [(-1, query)], 10
        )
    ]
    assert index.rows_scored < len(embeddings) / 5


def test_batching_sparse_queries_scores_few_extra_rows():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 128, (20_000, 64)).astype(int)
    query_vectors = np.zeros((256, 64), int)
    for query in query_vectors:
        query[rng.choice(64, 2, replace=False)] = rng.choice([-1, 1], 2) * rng.integers(
            50, 200, 2
        )
    batched, unbatched = (
        SortedLists(np.arange(len(embeddings)), embeddings) for _ in range(2)
    )
    _, ids = batched.top(np.full(len(query_vectors), -1), query_vectors, 10)
    for query in query_vectors:
        unbatched.top(np.array([-1]), query[None], 10)
    assert (
        ids
        == np.argsort(
            -(query_vectors.astype(float) @ embeddings.T), axis=1, kind="stable"
        )[:, :10]
    ).all()
    assert (
        batched.rows_scored
        <= 1.1 * unbatched.rows_scored
        < 0.1 * len(query_vectors) * len(embeddings)
    )


def test_score_lower_bound_prunes_search_and_results():
    embeddings = np.random.default_rng(0).normal(0, 128, (20_000, 4)).astype(int)
    query = np.array([[3, 1, -2, 2]])
    unbounded, bounded = (
        SortedLists(np.arange(len(embeddings)), embeddings) for _ in range(2)
    )
    scores, ids = unbounded.top(np.array([-1]), query, 100)
    bounded_scores, bounded_ids = bounded.top(
        np.array([-1]), query, 100, (scores[:, 3], ids[:, 3])
    )
    assert list(bounded_ids[bounded_scores != NO_SCORE]) == list(ids[0, :3])
    assert bounded.rows_scored < unbounded.rows_scored / 2


def test_edge_cases_match_reference(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [5]),
        (2, []),
        (3, [1, 1, 9]),
        (3, [1, 1, 9]),
        (4, [2**62, 1]),
    ]
    invalid_rows = [(5, None), (6, [9, None]), (None, [9, 9])]
    candidates_df = with_conflicting_columns(
        vectors(spark, valid_rows + invalid_rows), "id", "hash", "score", "rank"
    )
    result_df = top_k(
        candidates_df,
        vectors(spark, [valid_rows[0], valid_rows[0], valid_rows[2], *invalid_rows]),
    )
    assert_rows_equal(
        result_df, reference_top_k(valid_rows, [valid_rows[0], valid_rows[2]], 10)
    )


def test_heavily_duplicated_rows_do_not_skew_block_sizes(spark, monkeypatch):
    rows = [
        *((vec_id, [vec_id % 7 - 3, vec_id % 5]) for vec_id in range(30)),
        *[(12, [2, 3])] * 500,
    ]
    original_search_cell = search._search_cell

    def search_cell_with_size_check(candidates, *args):
        assert candidates.num_rows <= 40
        return original_search_cell(candidates, *args)

    monkeypatch.setattr(search, "_search_cell", search_cell_with_size_check)
    assert_rows_equal(
        top_k(vectors(spark, rows), vectors(spark, rows[:15])),
        reference_top_k(rows, rows[:15], 10),
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_row_df, empty_df).collect()
        == top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, single_row_df).collect()
        == []
    )


def test_quantize_floors_scaled_values_and_maps_non_finite_to_null(spark):
    input_df = spark.createDataFrame(
        [([0.5, -0.0001, math.nan, -math.inf, None, 1e30],)], "x array<float>"
    )
    assert input_df.select(quantize("x", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        float(np.float32(1e30)) * 1024,
    ]


def test_large_components_rank_exactly_and_overflow_raises_only_for_returned_scores(
    spark,
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1e30]),
        (2, [1.5, 3.0]),
        (3, [0.0, -1.0]),
        (4, [0.0, 1.0]),
    ]
    input_df = spark.createDataFrame(rows, "vec_id long, x array<double>").withColumn(
        "vector", quantize("x", 2)
    )
    result_df = top_k(input_df, input_df.filter("vec_id IN (0, 3)"), 2)
    assert_rows_equal(
        result_df, [(0, 1, 1, 8), (0, 2, 2, 6), (3, 1, 0, 0), (3, 2, 4, -4)]
    )
    with pytest.raises(Exception, match="vectors 4 and 1 does not fit"):
        top_k(input_df, input_df.filter("vec_id = 4"), 2).collect()


def test_sample_embeddings(spark, sample_dir, sample_sql):
    assert_rows_equal(
        queries.nearest_vectors(spark, sample_dir),
        sample_sql(queries.NEAREST_VECTORS_SQL),
    )
