"""Read corpus tables and resolve tokenizer file paths."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from balancete.sources.tables import SourceError, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read all columns of a table, validating that its required columns and `extra_columns` are present."""
    df = spark.read.parquet(table_path(data_dir, table))
    missing = [
        name
        for name in dict.fromkeys([*REQUIRED_COLUMNS[table], *extra_columns])
        if name not in df.columns
    ]
    if missing:
        raise SourceError(
            f"Table '{table}' in {data_dir} lacks the column(s) {', '.join(missing)}"
        )
    return df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SourceError(f"Set TOKENIZER_DIR, or pass the folder that holds {name}.")
    return Path(folder, name)
