"""Token files store the reference tokenizer's IDs in order and can be read by document or by sequence."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from balancete.llm import queries, token_files
from balancete.llm.tables import resolve_tokenizer_path
from balancete.llm.text import TokenCache
from balancete.llm.token_files import TokenShard, read_token_files, write_token_files
from balancete.llm.token_ids import build_text_encoder
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_edge_cases_round_trip_across_batches_and_shards(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 100)
    rows = [
        (-3, "twice"),
        (-3, "twice"),
        *enumerate(generate_edge_case_texts()),
        (2**62, "last id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1]), "shard", "file")
    manifest = write_token_files(
        docs,
        resolve_tokenizer_path(name),
        tmp_path / "odd name",
        EOS_TOKEN_ID,
        sequence_length=16,
    )
    expected = reference_token_ids(name, [text for _, text in rows])
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        read_token_files(spark, tmp_path / "odd name").collect(),
        key=lambda row: row.start,
    )
    assert manifest.count() > 1
    assert actual == [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, expected)
    ]


def test_sequences_are_fixed_length_and_zero_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 100)
    texts = [generate_text(40, seed) for seed in range(30)]
    tokenizer_path = resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE)
    manifest = write_token_files(
        documents(spark, texts),
        tokenizer_path,
        tmp_path,
        EOS_TOKEN_ID,
        sequence_length=32,
        pad_id=70_000,
    )
    token_stream, sequences, baseline_bytes = [], [], pa.total_allocated_bytes()
    for entry in manifest.orderBy("shard").collect():
        shard = TokenShard(str(tmp_path / entry.file))
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            len(sequences),
        )
        assert len(shard) == entry.n_sequences
        sequences += list(shard)
        token_stream += [
            token_id
            for ids, mask in shard
            for token_id, is_valid in zip(ids, mask.to_pylist())
            if is_valid
        ]
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert all(
        len(ids) == 32 and mask.to_pylist() == list(ids != 70_000)
        for ids, mask in sequences
    )
    assert token_stream == sum(
        reference_token_ids(queries.WORD_VOCABULARY_FILE, texts), []
    )


def test_consecutive_long_texts_do_not_skew_shard_sizes(spark, tmp_path):
    texts = [
        generate_text(2000 if 500 <= doc_id < 560 else 3, doc_id)
        for doc_id in range(1500)
    ]
    tokenizer_path = resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE)
    total_size = sum(map(len, texts))
    manifest = write_token_files(
        documents(spark, texts),
        tokenizer_path,
        tmp_path,
        EOS_TOKEN_ID,
        shard_bytes=total_size // 16,
    )
    tokens_per_shard = [shard.n_tokens for shard in manifest.collect()]
    assert max(tokens_per_shard) < 3 * sum(tokens_per_shard) / 16
    result_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.ids for row in result_rows] == reference_token_ids(
        queries.WORD_VOCABULARY_FILE, texts
    )


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(TokenCache, "MAX_BYTES", 2000)
    encode = build_text_encoder(
        resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE).read_text(encoding="utf-8")
    )
    texts = [generate_text(60, seed % 4) for seed in range(12)]
    actual = [encode(pa.array([text]))[0].as_py() + [EOS_TOKEN_ID] for text in texts]
    assert actual == reference_token_ids(queries.WORD_VOCABULARY_FILE, texts)


def test_empty_table_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE)
    assert (
        write_token_files(
            documents(spark, []), tokenizer_path, tmp_path, EOS_TOKEN_ID
        ).count()
        == 0
    )
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["more"]), tokenizer_path, tmp_path, EOS_TOKEN_ID
        )


def test_sample_corpus(spark, sample_dir, sample_sql):
    doc_ids, texts = zip(
        *sample_sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    encoded = reference_token_ids(queries.WORD_VOCABULARY_FILE, texts)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded]
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert_rows_equal(queries.token_files(spark, sample_dir), expected)
