"""Corpus preprocessing: toxicity filtering, near-duplicate removal, substring dedup, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but the last
preserve the input columns. Null and blank texts pass the filters and are treated as duplicates of each other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.byte_bpe import ByteBpeTokenizer
from balancete.llm.decontamination import drop_contaminated
from balancete.llm.frames import unique_column_name
from balancete.llm.queries import BYTE_RANKS_FILE, fit_toxicity_chain
from balancete.llm.repeats import remove_repeated_passages
from balancete.llm.simhash import drop_near_duplicates
from balancete.llm.tables import read_corpus_table, resolve_tokenizer_path
from balancete.llm.toxicity import drop_toxic
from balancete.storage import IterationCheckpoints


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in `sf_dir`.

    Each text is scored by its most toxic passage, regardless of length. Duplicate rows get the same prediction.
    Input columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_toxic(docs, fit_toxicity_chain(spark, sf_dir), ["toxic"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Texts are fingerprinted without truncation, and identical rows are also deduplicated. Input columns are preserved
    regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update `n_chars`. Drop documents that have all their words removed.

    Passages are also deduplicated within a document, and a duplicate row is treated as a later document. Other columns
    are preserved regardless of name, and empty input produces empty output.
    """
    word_count_col = unique_column_name(docs, "n_words")
    removed_count_col = unique_column_name(docs, "n_removed")
    has_removals = F.col(removed_count_col) > 0
    deduped_df = remove_repeated_passages(
        docs, count_columns=(word_count_col, removed_count_col)
    ).filter(~has_removals | (F.col(removed_count_col) < F.col(word_count_col)))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_removals, text_length).otherwise(F.col("n_chars"))
        )
    return deduped_df.drop(word_count_col, removed_count_col)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or text shared by several benchmark items.

    Matches are detected anywhere in a text, regardless of length. Duplicate rows get the same result. Input columns
    are preserved regardless of name, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with byte-level BPE `token_ids`, the token count and the SHA-256 digest of the decoded bytes.

    Texts are encoded without truncation, and duplicate rows are encoded separately. Existing `token_ids`, `n_tokens`
    and `decoded_sha256` columns are overwritten and all others are preserved. Empty input produces empty output.
    """
    round_trip_col = unique_column_name(docs, "_round_trip")
    encoded_df = docs.withColumn(
        round_trip_col,
        ByteBpeTokenizer(resolve_tokenizer_path(BYTE_RANKS_FILE)).round_trip(),
    )
    token_ids = F.col(round_trip_col)["ids"]
    decoded = F.col(round_trip_col)["decoded"]
    new_columns = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("long"),
        "decoded_sha256": F.sha2(decoded, 256),
    }
    return encoded_df.withColumns(new_columns).drop("text", round_trip_col)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("byte_level_bpe", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs
