"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

TEXT_FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "\0"],
    *[
        "a",
        "b",
        "A",
        "the",
        "The",
        "ing",
        "é",
        "é",
        "ß",
        "ÿ",
        "İ",
        "Σ",
        "中",
        "😀",
        "▁",
        "՘",
    ],
    *["'s", "'", "'LL", "1", "23", ".", ",", "?!", "#", "<s>", "<|endoftext|>"],
]

# Names that the operators use for temporary columns.
INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "_KEY_",
    "_facts",
    "_record",
    "_copy",
    "_0",
    "block",
    "order",
    "lot",
    "terms",
    "a.b",
]


def generate_edge_case_texts(count: int = 400) -> list[str | None]:
    """Generate null, blank and very long texts, plus `count` random combinations of edge-case characters."""
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]
    long_texts = [
        " " * 3000,
        "a" * 20_000,
        "ab" * 4000,
        "".join(rng.choices("acgt", k=20_000)),
        generate_text(30_000, seed=2),
    ]
    return [None, "", " ", "\n\t", "word", "two words", *random_texts, *long_texts]


def generate_text(
    num_words: int, seed: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate a text of random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a corpus DataFrame from `(doc_id, text)` pairs, or from texts that are assigned IDs starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with internal columns and `extra_names`. Each column's value is its name."""
    return docs.withColumns(
        {name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names]}
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )
