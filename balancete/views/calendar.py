"""Calendar views: date keys for each purchase, entries filtered by period, and distinct periods."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import labels, periods
from balancete.functions.columns import explode_records
from balancete.operators import filters
from balancete.operators.breakdowns import numbered, with_week_no
from balancete.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    DateRange,
    filter_dated,
)
from balancete.operators.totals import SHOP_KEY, month_key, with_month_columns
from balancete.plans import date_range
from balancete.sources.ledger import published_fields, read_ledger, read_purchases
from balancete.sources.sheets import CASH_SHEETS, SIMPLE_BOOK


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's year, month and week keys and the formatted date labels used in reports."""
    day = periods.day()
    keys = {
        "year": F.year(day),
        "month": F.month(day),
        "period": periods.month_period(),
        "month_name": labels.month_name(F.month(day)),
        "monday_week": periods.monday_week(),
        "week_end": periods.week_end(),
        "iso_week": periods.iso_week(),
        "sunday_week": periods.sunday_week(),
        "prior_sunday_week": periods.prior_sunday_week(),
        "day_label": labels.day_label(day),
        "day_code": labels.day_code(day),
        "month_label": labels.month_label(day),
        "short_month_label": labels.short_month_label(day),
    }
    return read_purchases(spark, data_dir).withColumns(keys).select("entry_id", *keys)


def _entries(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    filtered = read_ledger(spark, data_dir, CASH_SHEETS).filter(condition)
    return filtered.select("source", "entry_id", "shop_id", *published_fields())


def filter_year(spark: SparkSession, data_dir: str, *, year: int = 2025) -> DataFrame:
    """Return the purchases, costs and receipts included in an annual report."""
    return _entries(spark, data_dir, filters.in_year(year))


def filter_month(
    spark: SparkSession, data_dir: str, *, year: int = 2025, month: int = 4
) -> DataFrame:
    """Return the purchases, costs and receipts included in a monthly report."""
    return _entries(spark, data_dir, filters.in_month(year, month))


def filter_week(
    spark: SparkSession, data_dir: str, *, first_day: date = date(2025, 4, 27)
) -> DataFrame:
    """Return the purchases, costs and receipts for the seven days starting on `first_day`."""
    return _entries(spark, data_dir, filters.in_week(first_day))


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END
) -> DataFrame:
    """Return the purchases, costs and receipts between `start` and `end`, inclusive."""
    return _entries(spark, data_dir, DateRange(start, end).covers())


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years, months and Monday-to-Sunday weeks in which each shop has purchases."""
    days = (
        filter_dated(read_purchases(spark, data_dir))
        .select("shop_id", periods.day().alias("ts"))
        .distinct()
    )
    grains = [
        ("year", periods.year_period()),
        ("month", periods.month_period()),
        ("week", periods.format_day_period(periods.monday_week())),
    ]
    return days.select(
        "shop_id", explode_records(["grain", "period"], grains)
    ).distinct()


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each shop's purchase periods chronologically within each grain."""
    return numbered(distinct_periods(spark, data_dir), ["shop_id", "grain"], "period")


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's latest year with purchases, which is its default reporting year."""
    return (
        filter_dated(read_purchases(spark, data_dir))
        .groupBy("shop_id")
        .agg(F.year(F.max("ts")).alias("year"))
    )


def union_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sunday-to-Saturday weeks in which a simple workbook has a sale or an expense."""
    entries = filter_dated(read_ledger(spark, data_dir, SIMPLE_BOOK))
    return entries.select(
        "shop_id", periods.sunday_week().alias("week_start")
    ).distinct()


def week_ordinal_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report's week number for each ISO week with purchases."""
    purchases = filter_dated(read_purchases(spark, data_dir))
    weeks = purchases.select(
        "shop_id", month_key(), periods.iso_week().alias("iso_week")
    ).distinct()
    weeks = with_week_no(
        with_month_columns(weeks), ["shop_id", "month_start"], "iso_week"
    )
    return weeks.select("shop_id", "period", "iso_week", "week_no")


def week_ordinal_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END
) -> DataFrame:
    """Return the date-range report's week number for each week with purchases."""
    weeks = date_range.purchase_weeks(
        read_purchases(spark, data_dir), DateRange(start, end)
    )
    return weeks.select(*SHOP_KEY, "week_start", "week_no").distinct()
