"""Tests that the serialised byte-level BPE model matches tiktoken and that decoding restores the original bytes."""

import base64
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PythonException

from balancete.llm import queries
from balancete.llm.byte_bpe import SPLIT_PATTERN, ByteBpeTokenizer
from balancete.llm.tables import resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def write_ranks(path, tokens):
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return path


def round_trip(docs, path):
    tokenizer = ByteBpeTokenizer(path)
    return (
        docs.withColumn("ids", tokenizer.encode())
        .withColumn("decoded", tokenizer.decode("ids"))
        .collect()
    )


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_round_trip(spark, name):
    rows = [*enumerate(generate_edge_case_texts(1500)), (None, "no id"), (4, "word")]
    actual = round_trip(
        with_conflicting_columns(documents(spark, rows), "ids"),
        resolve_tokenizer_path(name),
    )
    encode = load_tiktoken_encoder(resolve_tokenizer_path(name))
    assert [row.ids for row in actual] == [encode(text or "") for _, text in rows]
    assert [row.decoded for row in actual] == [
        (text or "").encode() for _, text in rows
    ]
    assert_columns_preserved(actual)


def test_exact_match_uses_token_unreachable_by_merges(spark, tmp_path):
    path = write_ranks(
        tmp_path / "ranks", [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    )
    actual = round_trip(documents(spark, ["xyz", "xyzz", "aaa"]), path)
    assert [row.ids for row in actual] == [[257], list(b"xyzz"), [256, 97]]
    assert [row.ids for row in actual] == [
        load_tiktoken_encoder(path)(row.text) for row in actual
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_tokens(spark, texts):
    actual = round_trip(
        documents(spark, texts), resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )
    assert [(row.ids, row.decoded) for row in actual] == [([], b"")] * len(texts)


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    decoded = ByteBpeTokenizer(resolve_tokenizer_path(queries.BYTE_RANKS_FILE)).decode(
        "ids"
    )
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids").select(decoded).first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="between 0 and 50255"):
        spark.sql("SELECT array(50256) AS ids").select(decoded).collect()


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpeTokenizer(write_ranks(tmp_path / "ranks", [b"a", b"b"]))


def test_sample_corpus_matches_tiktoken(spark, sample_dir, sample_sql):
    encode = load_tiktoken_encoder(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))

    def compute_count_and_digests(text):
        token_ids = encode(text)
        return (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_sql("SELECT doc_id, text FROM documents")
    ]
    assert_rows_equal(queries.byte_bpe_round_trip(spark, sample_dir), expected)
