"""SimHash fingerprints and near-duplicate clusters match a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from balancete.llm import queries
from balancete.llm.hamming import find_near_pairs, find_spanning_edges
from balancete.llm.simhash import (
    drop_near_duplicates,
    find_connected_components,
    group_near_duplicates,
)
from balancete.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_clusters(fingerprints, radius=3):
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(clusters, 2):
        if distance(left, right) <= radius and clusters[left] is not clusters[right]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return clusters


def reference_connected_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_clusters(fingerprint for _, fingerprint in doc_fingerprints)

    def get_component_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, candidate in doc_fingerprints
                if candidate in clusters[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_clustered_fingerprints(count, seed):
    """Generate distinct signed 64-bit fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    fingerprints = np.tile(generate_clustered_fingerprints(150, radius), 3)
    bounds = np.array([0, 1, 3, 64, 65, 128, 400, len(fingerprints)])
    actual = [
        pair
        for batch in find_near_pairs(fingerprints.view(np.uint64), bounds, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = (
        pair
        for start, stop in zip(bounds, bounds[1:])
        for pair in combinations(range(start, stop), 2)
    )
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if distance(int(fingerprints[i]), int(fingerprints[j])) <= radius
    ]


def test_dense_bucket_yields_spanning_tree_instead_of_all_pairs():
    nodes, roots = find_spanning_edges(np.arange(2048), np.array([0, 2048]), 3)
    assert (list(nodes), set(roots)) == (list(range(1, 2048)), {0})


@pytest.mark.parametrize("bucket_limit", [40, 4096])
def test_splitting_oversized_buckets_preserves_components(
    spark, as_if_large, bucket_limit
):
    fingerprints = generate_clustered_fingerprints(900, seed=5).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    expected = [
        (fingerprint, min(cluster))
        for fingerprint, cluster in reference_clusters(fingerprints).items()
        if fingerprint != min(cluster)
    ]
    assert_rows_equal(
        find_connected_components(fingerprints_df, 3, bucket_limit), expected
    )


def test_edge_cases_match_reference(spark):
    base_text = generate_text(600, seed=3)
    variants = [
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n "),
        base_text + " more",
        "one " + base_text,
    ]
    rows = [
        *enumerate([*generate_edge_case_texts(100), *variants]),
        (None, base_text),
        (None, "alone without id"),
        (4, "word"),
        (4, "other"),
    ]
    result_rows = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "root")
    ).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_connected_components(rows))
    assert_columns_preserved(result_rows)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [(None, text_a), (7, text_a), (7, text_a), (9, text_a.upper()), (7, text_b)]
    rows += [(None, text_c), (None, text_c), (3, ""), (2, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(7, text_a), (7, text_b), (None, text_c), (2, None)]
    )


def test_deduplication_shuffles_texts_once(spark, small_dir):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(
        read_corpus_table(no_broadcast_session, small_dir, "documents")
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir, sample_sql):
    expected = reference_connected_components(
        sample_sql("SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(queries.near_copies(spark, sample_dir), expected)
