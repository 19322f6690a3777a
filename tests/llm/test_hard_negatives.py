"""Test that packed dot products are exact and hard negative mining matches a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.llm import queries
from balancete.llm.hard_negatives import PackedVectors, mine_hard_negatives
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows, label_type="int", component="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, label {label_type}, vector array<{component}>"
    ).coalesce(2)


def reference_hard_negatives(
    candidates, anchors, positives=5, negatives=5, band=(80, 100)
):
    triplets = []
    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (sum(int(a) * int(b) for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:positives]:
            in_band = [
                row
                for row in scored
                if row[2] != anchor_label
                and band[0] * positive_score <= 100 * row[0] <= band[1] * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                in_band[:negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    assert triplets
    return triplets


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(0, 5), st.sampled_from([0, 1, 100, 2**14, 2**28, 2**90]))
def test_packed_dot_products_are_exact(data, dimensions, spread):
    component = st.sampled_from([-spread, spread]) | st.integers(-spread, spread)
    matrix = st.lists(
        st.lists(component, min_size=dimensions, max_size=dimensions),
        min_size=1,
        max_size=20,
    )
    candidates, anchors = data.draw(matrix), data.draw(matrix)
    expected = [
        [sum(a * b for a, b in zip(anchor, vector)) for vector in candidates]
        for anchor in anchors
    ]
    candidates, anchors = (
        np.array(rows, object if spread > 2**28 else np.int64)
        for rows in (candidates, anchors)
    )
    assert PackedVectors(candidates, anchors).products(anchors).tolist() == expected


@pytest.mark.parametrize("spread", [32, 2**20])
def test_packs_multiple_candidates_per_multiplication(spread):
    values = np.random.default_rng(0).normal(0, spread, (1000, 64)).astype(np.int64)
    assert PackedVectors(values, values[::100]).fields >= 3


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 2), (16, 100), (4, 2**30)])
def test_blockwise_mining_matches_reference_with_ties_and_label_skew(
    spark, dimensions, spread
):
    rng = np.random.default_rng(dimensions)
    values = rng.integers(-spread, spread + 1, (900, dimensions))
    values[::3] = values[0]
    rows = list(
        zip(
            range(len(values)),
            rng.choice([0, 0, 0, 1, 2, 3, 4], len(values)).tolist(),
            values.tolist(),
        )
    )
    triplets_df = mine_hard_negatives(
        vectors(spark, rows), vectors(spark, rows[::50]), block_rows=80, anchor_rows=8
    )
    assert_rows_equal(triplets_df, reference_hard_negatives(rows, rows[::50]))


def test_score_band_is_inclusive_and_empty_below_zero(spark):
    same_label = [
        (vec_id, "same", [score]) for vec_id, score in enumerate([1, 100, 7, 0, -10])
    ]
    other_label = [
        (vec_id, "other", [score])
        for vec_id, score in enumerate([91, 90, 50, 49, 7, 6, 4, 3, 0, -5, -9, -10], 10)
    ]
    rows = same_label + other_label
    options = {"positives": 4, "negatives": 3, "band": (50, 90)}
    triplets_df = mine_hard_negatives(
        vectors(spark, rows, "string"), vectors(spark, rows[:1], "string"), **options
    )
    assert_rows_equal(
        triplets_df.select("positive_score", "negative_score"),
        [(100, 90), (100, 50), (7, 6), (7, 4), (0, 0)],
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 1, [1.0, 2.0]),
        (1, 1, [10.0]),
        (2, 1, []),
        (3, 2, [9.0, 0.0, 1e30]),
        (4, 3, [0.0]),
        (0, 1, [11.0]),
    ]
    valid_rows += [*[(5, 2, [4.0, 2.0])] * 40, *[(6, 1, [8.0])] * 2, (7, 9, [1.0])]
    invalid_rows = [
        (8, 2, None),
        (9, 2, [9.0, None]),
        (None, 2, [9.0]),
        (10, None, [9.0]),
        (11, 1, [math.nan]),
    ]
    candidates_df = with_conflicting_columns(
        vectors(spark, valid_rows + invalid_rows, component="double"),
        "id",
        "hash",
        "rank",
    )
    anchors = [valid_rows[0], valid_rows[2], valid_rows[-1]]
    triplets_df = mine_hard_negatives(
        candidates_df,
        vectors(spark, [valid_rows[0], *anchors, *invalid_rows], component="double"),
    )
    assert_rows_equal(triplets_df, reference_hard_negatives(valid_rows, anchors))


def test_positive_score_overflow_reports_vector_ids(spark):
    vectors_df = vectors(spark, [(0, 1, [2**40]), (1, 1, [2**40])])
    with pytest.raises(Exception, match="vectors 0 and 1 does not fit"):
        mine_hard_negatives(vectors_df, vectors_df.filter("vec_id = 0")).collect()


def test_empty_inputs(spark):
    single_row_df = vectors(spark, [(1, 1, [1])])
    empty_df = vectors(spark, [])
    assert (
        mine_hard_negatives(single_row_df, empty_df).collect()
        == mine_hard_negatives(empty_df, single_row_df).collect()
        == []
    )


def test_sample_embeddings(spark, sample_dir, sample_sql):
    embeddings = sample_sql("SELECT vec_id, label, embedding FROM embeddings")
    rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in embeddings
    ]
    expected = reference_hard_negatives(
        rows, [row for row in rows if row[0] % 100 == 0]
    )
    assert_rows_equal(queries.hard_negatives(spark, sample_dir), expected)
