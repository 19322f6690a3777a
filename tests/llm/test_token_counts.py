"""Token counts match the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from balancete.llm import queries
from balancete.llm.byte_bpe import ByteBpeTokenizer
from balancete.llm.tables import resolve_tokenizer_path
from balancete.llm.token_counts import TokenCounter, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TEXT_FRAGMENTS,
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)

REPEATED_FRAGMENTS = st.builds(
    lambda fragment, count: fragment * count,
    st.sampled_from([*TEXT_FRAGMENTS, *"-=e"]),
    st.integers(1, 50),
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library_count(model_file):
    processor = SentencePieceProcessor(model_file=str(model_file))
    return lambda text: len(processor.encode(text or ""))


def test_edge_case_counts_match_sentencepiece(spark, model_file, library_count):
    rows = [*enumerate(generate_edge_case_texts()), (None, "no id"), (4, "word")]
    result_rows = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), model_file
    ).collect()
    assert [(row.doc_id, row.n_tokens) for row in result_rows] == [
        (doc_id, library_count(text)) for doc_id, text in rows
    ]
    assert_columns_preserved(result_rows)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(model_file.read_bytes())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(REPEATED_FRAGMENTS).map("".join)))
def test_merging_runs_of_identical_pairs_matches_sequential_bpe(
    counter, library_count, texts
):
    assert counter(pa.array(["", *texts])).to_pylist() == [
        0,
        *map(library_count, texts),
    ]


@pytest.mark.parametrize(
    "letters", ["今天的气非常好我们一起去公园散步，。", "acgt", "etaoinshr", "a", " "]
)
def test_long_unsegmented_texts_need_few_merge_passes(
    monkeypatch, counter, library_count, letters
):
    text = "".join(random.Random(0).choices(letters, k=100_000)) + "end"
    merge_calls = []
    original_merge = counter._merge
    monkeypatch.setattr(
        counter,
        "_merge",
        lambda *arrays: merge_calls.append(1) or original_merge(*arrays),
    )
    assert counter(pa.array([text])).to_pylist() == [library_count(text)]
    assert 0 < len(merge_calls) < len(text) / 50


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_empty_or_null_input_has_zero_tokens(spark, model_file, texts):
    assert [
        row.n_tokens
        for row in count_tokens(documents(spark, texts), model_file).collect()
    ] == [0] * len(texts)


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        TokenCounter(
            ByteBpeTokenizer(resolve_tokenizer_path(queries.BYTE_RANKS_FILE)).model
        )


def test_sample_corpus(spark, sample_dir, sample_sql, library_count):
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 4096)
        for doc_id, text in sample_sql("SELECT doc_id, text FROM documents")
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)
