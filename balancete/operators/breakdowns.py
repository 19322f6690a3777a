"""Shares and rankings within a breakdown: the totals per category of one book and period.

These use plain window functions and expect rows already aggregated by category. Item names have high
cardinality, so items are ranked with `ordered.scan_groups` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike
from balancete.functions.money import percent, percent_or_zero


def labelled_shares(
    totals: DataFrame, keys: Sequence[str], label: str = "category"
) -> DataFrame:
    """Return labelled rows with their `pct` of the labelled total. Shares sum to 100, or are null if the total is 0.

    Unlabelled rows are dropped after the window, so other consumers of `totals` can reuse its scan and shuffle.
    """
    labelled_total = F.sum(F.when(F.isnotnull(label), F.col("cents"))).over(
        Window.partitionBy(*keys)
    )
    return totals.withColumn("pct", percent("cents", labelled_total)).filter(
        F.isnotnull(label)
    )


def with_overall_shares(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `whole`, the total including unlabelled rows, and each row's `pct` of it (0 if the total is 0)."""
    return totals.withColumn(
        "whole", F.sum("cents").over(Window.partitionBy(*keys))
    ).withColumn("pct", percent_or_zero("cents", "whole"))


def numbered(
    rows: DataFrame, keys: Sequence[str], *order: ColumnLike, name: str = "seq"
) -> DataFrame:
    """Add a 1-based row number within each key, in the given order."""
    return rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def with_week_no(rows: DataFrame, keys: Sequence[str], week_col: str) -> DataFrame:
    """Add `week_no`, the 1-based dense rank of the week within each key."""
    return rows.withColumn(
        "week_no", F.dense_rank().over(Window.partitionBy(*keys).orderBy(week_col))
    )


def top_label(
    totals: DataFrame, keys: Sequence[str], label: str, measure: str
) -> DataFrame:
    """Return the labelled row with the highest measure per key, breaking ties by the smallest label.

    Each task keeps only its top row per key, so this is safe for any number of labels.
    """
    ranked = numbered(totals.filter(F.isnotnull(label)), keys, F.desc(measure), label)
    return ranked.filter(F.col("seq") == 1)
