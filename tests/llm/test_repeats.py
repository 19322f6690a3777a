"""Substring deduplication matches a sequential reference that tracks every window seen."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.llm import exchange, queries, repeats
from balancete.llm.arrays import (
    lengths_to_bounds,
    unpack_bits,
    delta_decode,
    pack_bits,
    to_gaps,
)
from balancete.llm.exchange import Exchange
from balancete.llm.repeats import (
    COUNTERS_PER_BYTE,
    CountMinSketch,
    FirstOccurrences,
    remove_repeated_passages,
    hash_windows,
)
from balancete.llm.text import WordSpans
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def full_block():
    """Return the word spans for 4 MB of generated text."""
    return WordSpans(pa.array([generate_text(500, seed) for seed in range(1250)]))


def reference_substring_dedup(texts, window):
    seen = set()
    for text in texts:
        words, removed = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_reference_dedup(spark, texts, window, **size_options):
    docs = with_conflicting_columns(documents(spark, texts), "n_words")
    result_rows = sorted(
        remove_repeated_passages(docs, window=window, **size_options).collect(),
        key=lambda row: row.doc_id,
    )
    actual = [
        (row.n_words, row.n_removed, WORD_PATTERN.findall(row.text or ""))
        for row in result_rows
    ]
    assert actual == list(reference_substring_dedup(texts, window))
    assert all(
        row.text == text for row, text in zip(result_rows, texts) if not row.n_removed
    )
    assert_columns_preserved(result_rows)


@pytest.mark.parametrize("window", [1, 20])
def test_edge_cases_and_shared_passages_match_reference(spark, window):
    overlapping_texts = [
        f"{generate_text(seed, seed)}\n{generate_text(19 + seed % 3, seed=99)} {generate_text(5, 100 + seed)}"
        for seed in range(10, 40)
    ]
    assert_matches_reference_dedup(
        spark, [*generate_edge_case_texts(), *overlapping_texts, "again " * 500], window
    )


def test_small_blocks_and_shards_match_reference(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]
    assert_matches_reference_dedup(spark, texts, 7, block_bytes=300, shard_bytes=500)


def test_sketch_collisions_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROW_MULTIPLIERS", np.zeros(1, np.uint64))
    assert_matches_reference_dedup(
        spark, [generate_text(30, seed % 7) for seed in range(10)], 20
    )


def test_bucket_saturated_by_frequent_phrase_does_not_affect_result(spark):
    texts = [
        f"{generate_text(12, seed)} {generate_text(19, seed=-1)} {generate_text(12, 5000 + seed % 1990)}"
        for seed in range(2, 2002)
    ]
    assert_matches_reference_dedup(spark, texts, 20)


def test_merged_sketch_never_underestimates_and_has_few_false_positives():
    rng = np.random.default_rng(0)
    windows = rng.integers(2**20, size=100_000)
    hashes = rng.integers(2**64, size=2**20, dtype=np.uint64)[windows]
    counts = np.bincount(windows)[windows]
    sketch = CountMinSketch(6 * len(windows), shards=1)
    partial_counters = [
        sketch.count(chunk)["counters"] for chunk in np.array_split(hashes, 7)
    ]
    merged = sketch.pool({"counters": np.concatenate(partial_counters)})[0]["counters"]
    assert np.array_equal(merged, sketch.count(hashes)["counters"])
    estimates = (1 + merged[np.searchsorted(merged, 2 * sketch.cells(hashes))] % 2).min(
        axis=0
    )
    assert (estimates >= np.minimum(counts, 2)).all()
    assert (estimates[counts == 1] > 1).mean() < 0.03


@pytest.mark.parametrize("fan_out", [4, 8])
def test_multi_stage_exchange_matches_reference(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]
    assert_matches_reference_dedup(spark, texts, 7, block_bytes=300, shard_bytes=500)


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_messages_per_block_are_bounded_at_any_corpus_size(corpus_bytes):
    rng = np.random.default_rng(0)
    num_shards = corpus_bytes // 2**23
    hashes = rng.integers(2**64, size=600_000, dtype=np.uint64)
    sketch = CountMinSketch(corpus_bytes, num_shards)
    candidates = {
        "digests": hashes.view(repeats.DIGEST_DTYPE),
        "doc_ids": np.arange(len(hashes) // 2),
    }
    counter_messages = Exchange(sketch).send(0, sketch.count(hashes))
    digest_messages = Exchange(FirstOccurrences(num_shards)).send(0, candidates)
    assert max(len(counter_messages), len(digest_messages)) <= exchange.FAN_OUT
    assert counter_messages.nbytes < 10 * len(hashes)


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_full_block_counters_use_about_three_bytes_per_window_at_any_corpus_size(
    full_block, corpus_bytes
):
    hashes, _ = hash_windows(full_block, 20)
    sketch = CountMinSketch(corpus_bytes * COUNTERS_PER_BYTE, corpus_bytes // 2**23)
    assert Exchange(sketch).send(0, sketch.count(hashes))[
        "counters"
    ].nbytes < 3.1 * len(hashes)


@given(st.lists(st.text("ab ", max_size=60), max_size=6), st.integers(1, 8))
def test_window_hashes_are_position_independent(texts, window):
    words = [word for text in texts for word in text.split()]
    hash_by_ngram = {}
    hashes, starts = hash_windows(WordSpans(pa.array(texts, pa.string())), window)
    assert len(starts) == sum(max(len(text.split()) - window + 1, 0) for text in texts)
    assert all(
        hash_by_ngram.setdefault(tuple(words[start : start + window]), window_hash)
        == window_hash
        for window_hash, start in zip(hashes, starts)
    )


def test_sketch_distinguishes_windows_that_share_buckets():
    texts = pa.array([generate_text(500, seed) for seed in range(200)])
    (hashes, _), sketch = hash_windows(WordSpans(texts), 20), CountMinSketch(
        texts.nbytes * COUNTERS_PER_BYTE, shards=1
    )
    counters = sketch.count(hashes)["counters"]
    assert (counters[np.searchsorted(counters, 2 * sketch.cells(hashes))] % 2).all(
        axis=0
    ).mean() < 0.01


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_delta_encoding_and_bit_packing_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    bounds = lengths_to_bounds(list(map(len, sequences)))
    assert all(
        map(np.array_equal, delta_decode(to_gaps(values, bounds)), (values, bounds))
    )
    assert np.array_equal(
        unpack_bits(pack_bits(values > 99, bounds), bounds), values > 99
    )


def test_preserves_whitespace_and_other_columns(spark):
    docs = documents(spark, ["a b c", " x\ty a  b\nc\n\nz\n", None])
    docs = docs.withColumns(
        {
            "seen": F.lit(datetime(2025, 9, 7, 2)),
            "tags": F.expr("map('k', array(1, NULL))"),
        }
    )
    deduplicated_df = remove_repeated_passages(docs, window=3)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_removed") == [
        (0, "a b c", 0),
        (1, " x\ty z\n", 3),
        (2, None, 0),
    ]
    assert (
        deduplicated_df.select("seen", "tags").collect()
        == docs.select("seen", "tags").collect()
    )


def test_null_ids_sort_last_and_duplicate_ids_keep_one_copy_at_any_block_size(
    spark, monkeypatch
):
    rows = [
        (None, "a b c"),
        (9, "a b c"),
        (9, "a b c"),
        *((5, f"d e f {suffix}") for suffix in "uvwxyz"),
    ]
    large_block_rows, small_block_rows = (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows), window=3, block_bytes=size)
        )
        for size in (10**6, 20)
    )
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    multi_stage_df = remove_repeated_passages(
        documents(spark, rows), window=3, block_bytes=20
    )
    assert large_block_rows == small_block_rows == collect_sorted_rows(multi_stage_df)
    assert sorted(row[3] for row in large_block_rows if row[0] == 9) == [0, 3]
    assert sorted(row[3] for row in large_block_rows if row[0] == 5) == [
        0,
        3,
        3,
        3,
        3,
        3,
    ]
    assert large_block_rows[0] == (None, "", 3, 3)


def test_heavily_duplicated_rows_do_not_skew_block_sizes(spark, monkeypatch):
    duplicate_rows = [
        (None, None),
        (None, "p q r s"),
        (4, " \ta b\x0bc d\n"),
        (4, "too short"),
    ] * 150
    rows = [
        *duplicate_rows,
        (1, "b c d"),
        (7, "x a b c"),
        (8, "p q r"),
        (9, "u v w"),
        (9, "u v w"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "size", "is_crowd"
    )
    expected = Counter(remove_repeated_passages(docs, window=3).collect())
    original_sketch = repeats._sketch

    def sketch_with_size_check(block, *args):
        assert block.num_rows < 20
        return original_sketch(block, *args)

    monkeypatch.setattr(repeats, "_sketch", sketch_with_size_check)
    actual = remove_repeated_passages(docs, window=3, block_bytes=5000).collect()
    assert len(actual) == len(rows) and Counter(actual) == expected
    assert_columns_preserved(actual)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("fan_out", [3, exchange.FAN_OUT])
def test_sample_corpus_matches_sql_with_single_file_scan(
    spark, sample_dir, sample_sql, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_rows_equal(result_df, sample_sql(queries.REPEATED_PASSAGES_SQL))
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
