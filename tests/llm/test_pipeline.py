"""Test that each pipeline stage takes effect and that clean documents pass through unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from balancete.llm.byte_bpe import ByteBpeTokenizer
from balancete.llm.queries import BYTE_RANKS_FILE
from balancete.llm.tables import resolve_tokenizer_path
from balancete.storage import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(30, seed=500)
PASSAGE = generate_text(60, seed=501)
CLEAN_DOCS = {
    doc_id: generate_text(80, doc_id).replace(" a", "\n a") for doc_id in range(60)
}
CLEAN_DOCS |= {
    60: f"{PASSAGE} opens",
    61: None,
    62: generate_text(40_000, seed=62),
    None: generate_text(80, seed=63),
}
# The last two words are made-up placeholders for toxic language.
TOXIC_DOCS = {
    doc_id: f"{generate_text(80, doc_id)} zork wyxx" for doc_id in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2].upper(), 202: " "}
REPEATED_SUBSTRING_DOCS = {
    300: f"before {PASSAGE} after",
    301: " ".join(CLEAN_DOCS[3].split()[10:40]),
}
CONTAMINATED_DOCS = {400: f"{generate_text(50, 400)} {ITEM}"}


def write_input_dir(spark, input_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id, _ in rows
        if doc_id is not None and doc_id % 4
    ]
    with_conflicting_columns(
        docs_df, "n_words", "fingerprint", "toxic_score"
    ).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_SUBSTRING_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (0, CLEAN_DOCS[0]),
    ]
    input_dir = write_input_dir(spark, tmp_path_factory.mktemp("corpus"), rows)
    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    return results


def test_each_stage_drops_expected_documents(results):
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in results
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        set(TOXIC_DOCS),
        set(DUPLICATE_DOCS),
        {301},
        set(CONTAMINATED_DOCS),
        set(),
    ]


def test_filter_stages_preserve_columns(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert_columns_preserved(results[-1].collect())


def test_token_ids_decode_to_clean_texts(results):
    decoded_text = (
        ByteBpeTokenizer(resolve_tokenizer_path(BYTE_RANKS_FILE))
        .decode("token_ids")
        .cast("string")
    )
    expected = {doc_id: text or "" for doc_id, text in CLEAN_DOCS.items()} | {
        300: "before after"
    }
    actual = results[-1].select("doc_id", decoded_text).collect()
    assert len(actual) == len(expected) and dict(actual) == expected
    assert collect_sorted_rows(
        results[-1].filter("doc_id = 300"), "n_chars", "n_tokens"
    ) == [(12, 2)]


def test_encoding_overwrites_existing_output_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "Hello")] * 2), "n_tokens", "token_ids", "_round_trip"
    )
    encoded_df = corpus_pipeline.with_token_ids(spark, docs_df, "unused")
    assert (
        collect_sorted_rows(encoded_df, "n_tokens", "token_ids", "_round_trip")
        == [(1, [15496], "_round_trip")] * 2
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, [])).collect() == []
    )
