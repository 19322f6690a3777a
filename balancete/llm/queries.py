"""Queries that run each corpus operator on a directory of tables with production settings and summarize its output."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete import storage
from balancete.llm import toxicity
from balancete.llm.byte_bpe import ByteBpeTokenizer
from balancete.llm.decontamination import flag_contamination
from balancete.llm.frames import to_valid_utf8, with_struct_fields
from balancete.llm.hard_negatives import mine_hard_negatives
from balancete.llm.language import fit_language_model, identify_languages
from balancete.llm.merkle import LEAF_FIELDS, build_manifest
from balancete.llm.packing import tokenize_and_chunk, pack_pieces
from balancete.llm.repeats import remove_repeated_passages
from balancete.llm.simhash import group_near_duplicates
from balancete.llm.tables import read_corpus_table, resolve_tokenizer_path
from balancete.llm.token_counts import count_tokens
from balancete.llm.token_files import read_token_files, write_token_files
from balancete.llm.top_k import top_k
from balancete.llm.vectors import quantize
from balancete.llm.warc import read_warc, write_warc

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"

CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 2
PACKED_EOS_TOKEN_ID = 0
VECTOR_SCALE = 1024
MINING_SCALE = 256


def _load_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


# DuckDB equivalents that return the same rows as the Spark queries of the same name.
REPEATED_PASSAGES_SQL = _load_sql("repeated_passages")
WARC_RECORDS_SQL = _load_sql("warc_records")
NEAREST_VECTORS_SQL = _load_sql("nearest_vectors")


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and return each document's closest matching item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "similarity", "only_shared"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow files of token ids, then read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_path = output_dir or storage.create_scratch_folder(spark)
    write_token_files(
        docs,
        resolve_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir),
        output_path,
        EOS_TOKEN_ID,
    )
    tokenized_docs = read_token_files(spark, output_path, packed=True)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents", "lang")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts, and a digest of what remains."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(to_valid_utf8(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read back each record's payload size, digest, type and revisit target."""
    output_path = output_dir or storage.create_scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_path)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on both targets in `labels`. Low quality goes first so it is a feature for toxicity."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return toxicity.fit_chain(
        docs,
        labels.withColumn("low_quality", 1 - F.col("quality")),
        ["low_quality", "toxic"],
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the classifier chain's predicted probabilities."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, fit_toxicity_chain(spark, data_dir))
    is_toxic = (F.col("toxic_score") >= toxicity.THRESHOLD).alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_score", "low_quality_score")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    tokenizer = ByteBpeTokenizer(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = with_struct_fields(
        read_corpus_table(spark, data_dir, "documents"), tokenizer.round_trip()
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of every hundredth embedding, ranked by integer inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed training sequence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, PACKED_EOS_TOKEN_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's Merkle root, with each document's leaf hash and inclusion proof."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents", *LEAF_FIELDS))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding and its top five same-label positives, mine five negatives ranked just below."""
    return mine_embedding_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings", "label")
    )


def mine_embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Run the `hard_negatives` query on any DataFrame with `vec_id`, `embedding` and `label` columns."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", MINING_SCALE).alias("vector")
    )
    return mine_hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
