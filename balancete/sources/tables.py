"""Readers for the input tables. Each table is one Parquet file or folder, read with an explicit schema."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from balancete import storage


def _entry_table_schema(columns_ddl: str) -> str:
    return f"entry_id bigint, shop_id bigint, data_mov timestamp_ntz, {columns_ddl}, saved_at timestamp_ntz"


SCHEMAS = {
    "compras": _entry_table_schema(
        "itens string, tipo string, quantidade double, total double"
    ),
    "custos": _entry_table_schema("tipo string, valor string"),
    "recebimentos": _entry_table_schema("fonte string, valor double"),
    "vendas": _entry_table_schema("total string"),
    "gastos": _entry_table_schema("valor double"),
    "vendas_simples": _entry_table_schema("valor double"),
    "workbooks": (
        "workbook_id bigint, shop_id bigint, file_path string, uploaded_at timestamp_ntz, file_bytes binary"
    ),
    "sheet_rows": (
        "sheet_id bigint, shop_id bigint, sheet_name string, day_first boolean, row_no int, "
        "cells array<string>"
    ),
    "compra_edits": (
        "edit_id bigint, entry_id bigint, shop_id bigint, edit_kind string, data_mov timestamp_ntz, "
        "itens string, tipo string, quantidade double, total double, edited_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "shops": "shop_id bigint, shop_name string, city string, layout string, parent_id bigint",
    "report_requests": (
        "request_id bigint, shop_id bigint, report string, ano int, range_start timestamp_ntz, "
        "range_end timestamp_ntz, requested_at timestamp_ntz"
    ),
    "report_runs": (
        "run_id bigint, shop_id bigint, report string, ano int, mes int, outcome string, "
        "logged_at timestamp_ntz, log_text string"
    ),
    "item_checks": "check_id bigint, item_a string, item_b string, same_product boolean, checked_at timestamp_ntz",
}

# Maximum input bytes per micro-batch for each core in the cluster.
STREAM_BYTES_PER_CORE = 512 * 2**20


class SourceError(ValueError):
    """Raised when an input table or one of its columns is missing."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the input folder."""
    return storage.join_path(data_dir, f"{table}.parquet")


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the input folder."""
    return storage.exists(spark, table_path(data_dir, table))


def _require_table(spark: SparkSession, data_dir: str, table: str) -> None:
    if not has_table(spark, data_dir, table):
        raise SourceError(
            f"Table '{table}' is missing: nothing at {table_path(data_dir, table)}"
        )


def _require_columns(spark: SparkSession, path: str, table: str) -> None:
    """Raise if a column is missing, since reading with an explicit schema would silently fill it with nulls."""
    stored_cols = {name.lower() for name in spark.read.parquet(path).columns}
    missing_cols = [
        name
        for name in StructType.fromDDL(SCHEMAS[table]).names
        if name not in stored_cols
    ]
    if missing_cols:
        raise SourceError(
            f"Table '{table}' at {path} lacks the column(s) {', '.join(missing_cols)}"
        )


def read_table(
    spark: SparkSession, data_dir: str, table: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Validate that a table and its required columns exist, then read it along with any `extra` columns it has."""
    _require_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    _require_columns(spark, path, table)
    base_schema = StructType.fromDDL(SCHEMAS[table])
    # Merge schemas because a column added later exists only in the newer files.
    stored_schema = (
        spark.read.option("mergeSchema", True).parquet(path).schema if extra else ()
    )
    extra_fields = [
        field
        for field in stored_schema
        if field.name in extra and field.name not in base_schema.names
    ]
    return spark.read.schema(StructType([*base_schema, *extra_fields])).parquet(path)


def read_optional_table(
    spark: SparkSession, data_dir: str, table: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if has_table(spark, data_dir, table):
        return read_table(spark, data_dir, table, extra)
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's files as a stream, picking up new ones as they appear in its folder."""
    _require_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    try:
        _require_columns(spark, path, table)
    except AnalysisException as error:
        # A stream may start before its first file has arrived.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(StructType.fromDDL(SCHEMAS[table]))
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        table_path(data_dir, f"{{{table}}}")
    )
