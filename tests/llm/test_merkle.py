"""Test that the manifest matches a reference Merkle tree for any block size and that proofs detect changes."""

import random
from datetime import datetime
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.llm import queries
from balancete.llm.merkle import (
    LEAF_FIELDS,
    WitnessForest,
    build_manifest,
    verify_proofs,
    leaf_hash,
    proof_digest,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import generate_edge_case_texts, with_conflicting_columns


def corpus(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string"
    ).coalesce(3)


def hash_parts(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return hash_parts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Build the tree level by level and return the root hash and each leaf's inclusion proof."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            hash_parts(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for position, (row, proof) in enumerate(zip(group, proofs)):
            yield row[0], row[1], plain_leaf(
                row
            ), position, subroot, root, proof + subroot_proof


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_witness_forest_matches_reference_for_small_trees(arity):
    forest, leaf_ids, expected = WitnessForest(arity), [], []
    for size in range(1, 90):
        leaves = [hash_parts(str(size), "/", str(i)) for i in range(size)]
        root, proofs = reference_merkle_tree(leaves, arity)
        leaf_ids += map(forest.append, leaves)
        expected += proofs
        assert forest.close(len(proofs[0])) == root
    actual = chain.from_iterable(
        batch.to_pylist() for batch in forest.proofs(np.array(leaf_ids))
    )
    assert [
        [(step["left"], step["right"]) for step in proof] for proof in actual
    ] == expected


@pytest.mark.parametrize(("arity", "block_leaves"), [(3, 9), (2, 1024)])
def test_manifest_is_independent_of_block_size(spark, as_if_large, arity, block_leaves):
    sizes = {
        None: 10,
        "": 1,
        "a": 2,
        "B": 3,
        "b": 4,
        "é": 9,
        "￿": 27,
        "😀": 28,
        "full": 81,
        "hot": 82,
        "z": 1,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(0).shuffle(sources)
    rows = [
        (doc_id - 50, source, "pt", doc_id, f"text {doc_id}")
        for doc_id, source in enumerate(sources)
    ]
    manifest_df = build_manifest(
        corpus(spark, rows[::-1]), arity=arity, block_leaves=block_leaves
    )
    assert_rows_equal(manifest_df, reference_manifest(rows, arity))


def test_block_can_span_arrow_batches(spark):
    rows = [(doc_id, "one", None, None, "") for doc_id in range(40)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        assert_rows_equal(
            build_manifest(corpus(spark, rows), block_leaves=27),
            reference_manifest(rows),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_edge_case_rows(spark):
    rows = [
        (i // 2, "web", None, i, text)
        for i, text in enumerate(generate_edge_case_texts(40))
    ]
    rows += [(None, None, None, None, None)] * 2 + [
        (None, "web", "", -1, "-"),
        *[(7, "web", "en", 4, "same")] * 60,
    ]
    fetched_at = datetime(2025, 4, 24, 10, 30)
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "leaf", "tree", "position", "digest", "item", "number"
    )
    manifest_df = build_manifest(
        docs_df.withColumn("size", F.lit(fetched_at)),
        keep=["tree", "size", "leaf"],
        block_leaves=27,
    )
    assert_rows_equal(
        manifest_df,
        [(*row[:2], "tree", fetched_at, *row[2:]) for row in reference_manifest(rows)],
    )


def test_single_leaf_is_root_and_empty_corpus_has_empty_manifest(spark):
    row = (1, "web", "en", 2, "hi")
    leaf = plain_leaf(row)
    manifest_df = build_manifest(corpus(spark, [row]))
    assert collect_sorted_rows(verify_proofs(manifest_df)) == [
        (1, "web", leaf, 0, leaf, leaf, [], leaf, True)
    ]
    assert build_manifest(corpus(spark, [])).collect() == []


def test_only_unchanged_documents_pass_verification(spark):
    rows = [(doc_id, f"source {doc_id % 2}", "en", 3, "a\nb") for doc_id in range(6)]
    changed_rows = [
        (2, "source 0", "en", 3, "ab"),
        (3, "source 1", None, 3, "a\nb"),
        (9, "source 1", "en", 3, "a\nb"),
    ]
    copy_df = corpus(spark, rows[:2] + changed_rows).select(
        "doc_id", leaf_hash(*LEAF_FIELDS).alias("copied")
    )
    verification_df = verify_proofs(
        build_manifest(corpus(spark, rows)).join(copy_df, "doc_id", "full"), "copied"
    )
    digests = {
        row[0]: hash_parts(*chain.from_iterable(row[-1]))
        for row in reference_manifest(rows)
    }
    expected = [(doc_id, doc_id < 2, digests.get(doc_id)) for doc_id in [*range(6), 9]]
    assert_rows_equal(
        verification_df.select("doc_id", "verified", proof_digest()), expected
    )


def test_sample_corpus(spark, sample_dir, sample_sql):
    rows = sample_sql(f"SELECT {', '.join(LEAF_FIELDS)} FROM documents")
    assert_rows_equal(
        queries.corpus_manifest(spark, sample_dir), reference_manifest(rows)
    )
