"""Views of cleaned headers, dates, amounts and item names alongside their raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import union_by_name
from balancete.functions.text import is_blank, trimmed
from balancete.sources import exported
from balancete.sources.ledger import read_purchases, to_ledger
from balancete.sources.sheets import COSTS, SALES
from balancete.sources.tables import read_table


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the column names of exported sheets and flag any resulting name collisions."""
    return exported.clean_headers(read_table(spark, data_dir, "sheet_rows"))


def parse_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the date cells of exported sheets as timestamps, flagging invalid and ambiguous values.

    With `strict`, an invalid date fails the query and is included in the error. `date_formats` lists additional
    Spark datetime patterns to accept.
    """
    return exported.parse_date_cells(
        read_table(spark, data_dir, "sheet_rows"), strict, date_formats
    )


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text amounts to numbers. Non-numeric values become null instead of failing the query."""
    entries = union_by_name(
        to_ledger(
            read_table(spark, data_dir, sheet.table),
            sheet,
            F.col(sheet.column("amount")).alias("raw_text"),
        )
        for sheet in (COSTS, SALES)
    )
    status = (
        F.when(F.isnotnull("cents"), "number")
        .when(is_blank("raw_text"), "blank")
        .otherwise("not_numeric")
    )
    return entries.select(
        "source", "entry_id", "raw_text", status.alias("status"), money.amount()
    )


def trim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw item name and the trimmed name that spend reports group by."""
    purchases = read_purchases(spark, data_dir)
    return purchases.select(
        "entry_id", F.col("item").alias("raw_item"), trimmed("item").alias("item")
    )
