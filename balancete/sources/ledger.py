"""The ledger: entries from any sheet in a common schema, which every operator and plan takes as input.

    source    the sheet's table         ts        the entry's date; null if missing
    entry_id  row id in that table      category  as entered; null if missing
    shop_id   the owning shop           item      as entered
    kind      purchase, cost, ...       millis    quantity in thousandths
    saved_at  when it was saved         cents     amount in cents; null if missing

Ingestion does not filter or deduplicate: empty and duplicate entries are all kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from balancete.functions import money
from balancete.functions.columns import conform_to_schema, union_by_name
from balancete.sources.sheets import ALL_SHEETS, FIELDS, PURCHASES, Sheet
from balancete.sources.tables import (
    SCHEMAS,
    SourceError,
    read_optional_table,
    read_table,
    stream_table,
)


def entry_fields(df: DataFrame, sheet: Sheet) -> list[Column]:
    """Build `ts`, `category`, `item`, `millis` and `cents` for a DataFrame with the columns of the sheet's table."""

    def text_field(field: str) -> Column:
        column = sheet.column(field)
        return F.col(column) if column else F.lit(None).cast("string")

    def scaled_field(field: str, scale: int) -> Column:
        column = sheet.column(field)
        if column is None:
            return F.lit(None).cast("bigint")
        is_text = isinstance(df.schema[column].dataType, StringType)
        return (
            money.scaled_text(column, scale)
            if is_text
            else money.scaled_number(column, scale)
        )

    return [
        F.col(sheet.column("date")).alias("ts"),
        text_field("category").alias("category"),
        text_field("item").alias("item"),
        scaled_field("quantity", money.QUANTITY_SCALE).alias("millis"),
        scaled_field("amount", money.MONEY_SCALE).alias("cents"),
    ]


def published_fields() -> list[Column]:
    """Return an entry's output columns: `ts`, `category`, `item`, and decimal `quantity` and `amount`."""
    return [
        F.col("ts"),
        F.col("category"),
        F.col("item"),
        money.quantity(),
        money.amount(),
    ]


def to_ledger(df: DataFrame, sheet: Sheet, *extra_cols: Column) -> DataFrame:
    """Convert a sheet's table, batch or streaming and from any source, to ledger entries."""
    return df.select(
        F.lit(sheet.table).alias("source"),
        "entry_id",
        "shop_id",
        F.lit(sheet.kind).alias("kind"),
        "saved_at",
        *entry_fields(df, sheet),
        *extra_cols,
    )


def to_sheet_table(entries_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Convert ledger entries to the schema of the sheet's table. This is the inverse of `to_ledger`."""
    fields = dict(zip(FIELDS, published_fields(), strict=True))
    columns = {sheet.column(field): fields[field] for field in sheet.headers}
    return conform_to_schema(entries_df.withColumns(columns), SCHEMAS[sheet.table])


def read_ledger(
    spark: SparkSession,
    data_dir: str,
    sheets: Sequence[Sheet] = ALL_SHEETS,
    optional: Sequence[Sheet] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Read the given sheets' tables into one ledger. Only the sheets listed in `optional` may be missing.

    `by` lists the grouping columns that identify a book: extra sheet table columns, such as an outlet, or else
    columns of `shops`, such as the city. They are null for sheets that lack them and for shops not in `shops`.
    """
    extra_cols = [name for name in by if name != "shop_id"]

    def read_entries(sheet: Sheet) -> DataFrame:
        df = (read_optional_table if sheet in optional else read_table)(
            spark, data_dir, sheet.table, extra_cols
        )
        return to_ledger(
            df, sheet, *(F.col(name) for name in extra_cols if name in df.columns)
        )

    ledger_df = union_by_name(map(read_entries, sheets))
    if not (
        shop_cols := [name for name in extra_cols if name not in ledger_df.columns]
    ):
        return ledger_df
    shops_df = read_table(spark, data_dir, "shops", shop_cols)
    if missing_cols := [name for name in shop_cols if name not in shops_df.columns]:
        raise SourceError(
            f"Neither the sheet tables nor 'shops' have the column(s) {', '.join(missing_cols)}"
        )
    return ledger_df.join(shops_df.select("shop_id", *shop_cols), "shop_id", "left")


def read_purchases(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Read a ledger containing only purchases."""
    return read_ledger(spark, data_dir, [PURCHASES], by=by)


def stream_ledger(
    spark: SparkSession, data_dir: str, sheets: Sequence[Sheet]
) -> DataFrame:
    """Read the given sheets' tables as a streaming ledger."""
    return union_by_name(
        to_ledger(stream_table(spark, data_dir, sheet.table), sheet) for sheet in sheets
    )
