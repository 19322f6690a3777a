"""Test that token IDs match `tokenizers`, packing is lossless and contiguous, and search finds a local optimum."""

import math
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from balancete.llm import packing, queries
from balancete.llm.bins import best_fit_decreasing, local_search
from balancete.llm.packing import tokenize_and_chunk, pack_pieces, assemble_sequences
from balancete.llm.tables import resolve_tokenizer_path
from balancete.llm.token_ids import build_text_encoder
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    TEXT_FRAGMENTS,
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)

TEXT_PARTS = st.sampled_from([*TEXT_FRAGMENTS, "×", "÷", "|", "<|"]) | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return build_text_encoder(vocabulary.read_text(encoding="utf-8"))


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(stop - capacity, 0)
            yield doc_id, chunk_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def group_lengths_by_bin(lengths, bin_ids):
    return sorted(
        sorted(np.array(lengths)[bin_ids == bin_id].tolist()) for bin_id in set(bin_ids)
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(TEXT_PARTS).map("".join)))
def test_encoder_matches_reference_tokenizer(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([[6], [3]], [[3, 6]]),
        ([[6, 3], [4, 5]], [[3, 5], [4, 6]]),
        ([[4, 4], [3, 3, 3], [3]], [[3, 3, 4], [3, 3, 4]]),
        ([[5, 2, 2], [5, 4]], [[2, 2, 4], [5, 5]]),
    ],
)
def test_local_search_applies_moves_and_swaps(before, after):
    lengths = np.concatenate(before)
    bin_ids = np.repeat(np.arange(len(before)), list(map(len, before)))
    assert group_lengths_by_bin(lengths, local_search(lengths, bin_ids, 10)) == after


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=30))
def test_no_swap_increases_squared_bin_loads_after_local_search(lengths):
    initial_bin_ids = best_fit_decreasing(np.array(lengths), 50)
    packed_bins = group_lengths_by_bin(
        lengths, local_search(np.array(lengths), initial_bin_ids, 50)
    )
    assert max(map(sum, packed_bins)) <= 50 and len(packed_bins) <= len(
        set(initial_bin_ids)
    )
    for bin_a, bin_b in combinations(packed_bins, 2):
        for n_from_a, n_from_b in [(0, 1), (1, 0), (1, 1), (2, 1), (1, 2)]:
            for delta in {
                sum(b) - sum(a)
                for a in combinations(bin_a, n_from_a)
                for b in combinations(bin_b, n_from_b)
            }:
                loads = sum(bin_a) + delta, sum(bin_b) - delta
                assert (
                    max(loads) > 50
                    or loads[0] ** 2 + loads[1] ** 2
                    <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.random.default_rng(0).integers(273, 1366, 2000)
    initial_bin_ids = best_fit_decreasing(lengths, 2048)
    lower_bound = math.ceil(lengths.sum() / 2048)
    assert (
        len(set(local_search(lengths, initial_bin_ids, 2048))) - lower_bound
        <= 2
        < 8
        <= len(set(initial_bin_ids)) - lower_bound
    )


def test_later_passes_consolidate_free_space_across_blocks(spark, monkeypatch):
    lengths = np.random.default_rng(0).integers(1, 60, 6000).tolist() + [7] * 3000
    chunks_df = spark.createDataFrame(
        [(length,) for length in lengths], "length long"
    ).coalesce(1)

    def count_excess_sequences():
        packed_rows = pack_pieces(chunks_df, 100, block_pieces=200).collect()
        assert sorted(row.length for row in packed_rows) == sorted(lengths)
        return validate_and_count_sequences(packed_rows, 100) - math.ceil(
            sum(lengths) / 100
        )

    multi_pass_excess = count_excess_sequences()
    monkeypatch.setattr(packing, "CARRIED_SHARE", 0)
    assert multi_pass_excess < count_excess_sequences() / 2


def test_consolidates_free_space_when_no_sequence_can_be_full(spark):
    chunks_df = spark.range(40_000, numPartitions=2).selectExpr("3 AS length")
    packed_rows = pack_pieces(chunks_df, block_pieces=3000).collect()
    assert len(packed_rows) == 40_000 and validate_and_count_sequences(
        packed_rows, 2048
    ) == math.ceil(40_000 / (2048 // 3))


def test_invalid_chunks_are_unassigned_and_large_chunks_are_packed_separately(spark):
    lengths = [None, -1, 0, 11, 10, 10, *[6] * 40]
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    packed_rows = pack_pieces(
        with_conflicting_columns(chunks_df, "offset", "number", "_number"),
        10,
        block_pieces=8,
    ).collect()
    assert_columns_preserved(packed_rows)
    unassigned = [
        (row.length, row.offset) for row in packed_rows if row.sequence_id is None
    ]
    assert sort_rows(unassigned) == [(length, None) for length in lengths[:4]]
    assert (
        validate_and_count_sequences(
            [row for row in packed_rows if row.sequence_id is not None], 10
        )
        == 42
    )


def test_edge_case_rows_round_trip_through_sequences(spark, library, vocabulary):
    boundary_rows = [(-n_words, " a" * n_words) for n_words in (62, 63, 64, 127)]
    rows = [
        *enumerate(generate_edge_case_texts()),
        *boundary_rows,
        (None, "no id"),
        (4, "word"),
        (4, "other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "length", "ids", "piece")
    packed_df = pack_pieces(tokenize_and_chunk(docs_df, vocabulary, 0, 64), 64)
    chunks = packed_df.collect()
    assert sort_rows(row[:5] for row in chunks) == sort_rows(
        reference_chunks(library, rows, 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(chunks, 64) == len(sequences)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_empty_input(spark, vocabulary):
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack_pieces(tokenize_and_chunk(documents(spark, []), vocabulary, 0))
            )
        )
        == []
    )


def test_sample_corpus(spark, library, sample_dir, sample_sql):
    packed_rows = queries.packed_documents(spark, sample_dir).collect()
    expected = reference_chunks(
        library, sample_sql("SELECT doc_id, text FROM documents"), 2048
    )
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
