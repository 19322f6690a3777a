"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column
from balancete.llm.text import BLOCK_BYTES, ROW_OVERHEAD_BYTES, blocks
from balancete.operators.joins import look_up
from balancete.storage import materialize

BlockFunction = Callable[[pa.Array], pa.Array]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches sent to Python to about one block, unless the session already sets a limit.

    With Spark's 64 MB default, the JVM and Python copies of a batch use several hundred MB of off-heap memory.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, BLOCK_BYTES * 7 // 8)


def to_valid_utf8(text: ColumnLike = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def map_blocks(
    values: Column,
    make_block_fn: Callable[[], BlockFunction],
    return_type: str,
    *,
    block_size: int = BLOCK_BYTES,
    compute_once: bool = False,
) -> Column:
    """Apply an Arrow array function to a string or array column in blocks of bounded size.

    `make_block_fn` builds the function once per non-empty task. When the result is filtered on, Spark evaluates it
    for both the filter and the projection; `compute_once` prevents that, but also blocks pushdown of other filters.
    """
    limit_arrow_batch_size()

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for batch in batches:
            block_fn = make_block_fn() if block_fn is None else block_fn
            for block in blocks(batch, block_size):
                yield block_fn(batch[block])

    return (process_batches.asNondeterministic() if compute_once else process_batches)(
        values
    )


def document_key() -> Column:
    """Build a null-safe join key from `doc_id` and a text hash, to distinguish documents with null or duplicate ids."""
    # Make the hash nullable to match its stored schema. Otherwise a join would cast the key and add a shuffle.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, struct_expr)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` to `docs`. It must have one row per `key` (see `document_key`)."""
    key_col = unique_column_name(docs, "_key")
    struct_col = unique_column_name(docs, "_facts")
    packed = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(struct_col),
    )
    joined = look_up(docs.withColumn(key_col, document_key()), packed, [key_col], how)
    return with_struct_fields(joined, F.col(struct_col)).drop(key_col, struct_col)


def split_duplicates(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `docs` deduplicated on the given `keys`, and the removed rows, without collecting any key's rows."""
    key_col = unique_column_name(docs, "_key")
    row_id_col = unique_column_name(docs, "_copy")
    keyed_docs = docs.withColumn(key_col, document_key())
    dedup_keys = materialize(keys.select(F.col("key").alias(key_col)))
    # Duplicates can only be distinguished by a nondeterministic row id, so materialize the ids before using them.
    numbered_rows = materialize(
        look_up(keyed_docs, dedup_keys, [key_col], "left_semi").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    first_row_ids = materialize(
        numbered_rows.groupBy(key_col)
        .agg(F.min(row_id_col).alias(row_id_col))
        .select(row_id_col)
    )
    deduplicated, duplicates = (
        numbered_rows.join(first_row_ids, row_id_col, how).drop(key_col, row_id_col)
        for how in ("left_semi", "left_anti")
    )
    return (
        look_up(keyed_docs, dedup_keys, [key_col], "left_anti")
        .drop(key_col)
        .union(deduplicated),
        duplicates,
    )


def estimate_row_bytes() -> Column:
    """Estimate a document's size in bytes, including row overhead, for sizing a corpus or block."""
    return F.zeroifnull(F.octet_length("text")) + ROW_OVERHEAD_BYTES


def estimate_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return a partition count that keeps each partition within about `partition_size` and uses every core."""
    return max(
        math.ceil(total_size / partition_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )
