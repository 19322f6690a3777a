"""Ledger aggregations. Each is a single hash aggregate with partial aggregation before the shuffle."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike
from balancete.functions.periods import month_period, month_start
from balancete.operators.filters import filter_dated, is_from_sheets
from balancete.sources.sheets import RECEIPTS, Sheet

# Default key columns that identify a book.
SHOP_KEY = ("shop_id",)


def per_book(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a per-shop plan to accept `by`, alternative key columns for a book. The keys may contain nulls."""

    @wraps(plan)
    def wrapper(
        df: DataFrame, *args: object, by: Sequence[str] = SHOP_KEY, **kwargs: object
    ) -> DataFrame:
        if tuple(by) == SHOP_KEY:
            return plan(df, *args, **kwargs)
        report = plan(df.withColumn("shop_id", F.struct(*by)), *args, **kwargs)
        return report.select("shop_id.*", *report.drop("shop_id", *by).columns)

    return wrapper


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def cash_flow() -> Column:
    """Return a cash entry's signed amount: `cents` for receipts, negated for purchases and costs."""
    return F.when(is_from_sheets(RECEIPTS), F.col("cents")).otherwise(-F.col("cents"))


def totals_by(ledger: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Return the row count (`entries`) and the sums of `millis` and `cents` per key."""
    return ledger.groupBy(*keys).agg(
        F.count("*").alias("entries"), *sum_columns("millis", "cents")
    )


def pivot_by_sheet(
    ledger: DataFrame, sheets: Sequence[Sheet], *keys: ColumnLike, **extra_aggs: Column
) -> DataFrame:
    """Pivot the given sheets to one row per key, with an `entries` count and a total and flag per sheet.

    For example, purchases yield `purchases` and `has_purchases`; the flag distinguishes a zero sum from no entries.
    Equivalent to a full outer join of the per-sheet totals, in a single aggregate that also computes `extra_aggs`.
    """
    agg_exprs = [
        F.count("*").alias("entries"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    ]
    for sheet in sheets:
        agg_exprs.append(
            total(F.when(is_from_sheets(sheet), F.col("cents"))).alias(sheet.measure)
        )
        agg_exprs.append(F.bool_or(is_from_sheets(sheet)).alias(f"has_{sheet.measure}"))
    return ledger.filter(is_from_sheets(*sheets)).groupBy(*keys).agg(*agg_exprs)


def month_key() -> Column:
    """Return the `month_start` grouping key."""
    return month_start().alias("month_start")


def monthly_subtotals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate the ledger by key, sheet and month, with an `entries` count and `ts` set to the month start.

    Undated entries are grouped together. Monthly and yearly sums per sheet match those of the original ledger.
    """
    grouped = ledger.groupBy(
        *dict.fromkeys([*keys, "source", "kind"]),
        month_start().cast("timestamp_ntz").alias("ts"),
    )
    measures = [name for name in ("millis", "cents") if name in ledger.columns]
    return grouped.agg(F.count("*").alias("entries"), *sum_columns(*measures))


def with_month_columns(months: DataFrame) -> DataFrame:
    """Derive `year`, `month` and `period` from `month_start`, once per aggregated month rather than per entry."""
    start = F.col("month_start")
    return months.withColumns(
        {"year": F.year(start), "month": F.month(start), "period": month_period(start)}
    )


def totals_by_month(ledger: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Apply `totals_by` to dated entries, grouped by the keys and calendar month."""
    return with_month_columns(totals_by(filter_dated(ledger), *keys, month_key()))


def pivot_monthly_by_sheet(
    ledger: DataFrame,
    sheets: Sequence[Sheet],
    by: Sequence[str] = SHOP_KEY,
    **extra_aggs: Column,
) -> DataFrame:
    """Apply `pivot_by_sheet` to dated entries, grouped by book and calendar month."""
    return with_month_columns(
        pivot_by_sheet(filter_dated(ledger), sheets, *by, month_key(), **extra_aggs)
    )
