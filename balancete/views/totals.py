"""Totals by period, category and item. Unlabelled entries count towards totals but are excluded from breakdowns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import money, periods
from balancete.functions.columns import explode_records
from balancete.functions.text import trimmed
from balancete.operators.breakdowns import (
    labelled_shares,
    numbered,
    top_label,
    with_overall_shares,
)
from balancete.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    DateRange,
    filter_dated,
    is_from_sheets,
)
from balancete.operators.totals import (
    month_key,
    sum_columns,
    totals_by,
    totals_by_month,
)
from balancete.plans import date_range, monthly
from balancete.plans.monthly import MONTH_KEY
from balancete.sources.ledger import read_ledger, read_purchases
from balancete.sources.sheets import CASH_SHEETS, COSTS, RECEIPTS

WEEK_KEYS = ("shop_id", "week_start")


def _filter_categorized(entries_df: DataFrame) -> DataFrame:
    return entries_df.filter(F.isnotnull("category"))


def _normalize_items(purchases_df: DataFrame) -> DataFrame:
    return purchases_df.filter(F.isnotnull("item")).withColumn("item", trimmed("item"))


def _totals_by_sunday_week(entries_df: DataFrame, group_col: str) -> DataFrame:
    return totals_by(
        filter_dated(entries_df),
        "shop_id",
        periods.sunday_week().alias("week_start"),
        group_col,
    )


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's totals by Monday-to-Sunday week, month, year and all time, numbered chronologically."""
    partial_totals_df = totals_by(
        read_ledger(spark, data_dir),
        "shop_id",
        "source",
        month_key(),
        periods.monday_week().alias("monday"),
    )
    grains = [
        ("week", periods.format_day_period("monday")),
        ("month", periods.month_period("month_start")),
        ("year", periods.year_period("month_start")),
        ("all", "all"),
    ]
    series_keys = ["shop_id", "source", "grain"]
    totals_df = (
        partial_totals_df.repartition("shop_id", "source")
        .select("*", explode_records(["grain", "period"], grains))
        .filter(F.isnotnull("period"))
        .groupBy(*series_keys, "period")
        .agg(*sum_columns("entries", "cents"))
    )
    return numbered(totals_df, series_keys, "period").select(
        *series_keys, "period", "seq", "entries", money.amount()
    )


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time total per shop and sheet, including undated entries."""
    totals_df = totals_by(read_ledger(spark, data_dir), "shop_id", "source")
    return totals_df.select("shop_id", "source", money.amount())


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's total per month, omitting months without entries."""
    totals_df = totals_by_month(read_ledger(spark, data_dir), "shop_id", "source")
    return totals_df.select("shop_id", "source", "period", money.amount())


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's total per Sunday-to-Saturday week."""
    return _totals_by_sunday_week(read_ledger(spark, data_dir), "source").select(
        *WEEK_KEYS, "source", money.amount()
    )


def total_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time purchase totals per category."""
    totals_df = totals_by(
        _filter_categorized(read_purchases(spark, data_dir)), "shop_id", "category"
    )
    return totals_df.select("shop_id", "category", money.amount())


def total_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time purchase totals per trimmed item name."""
    totals_df = totals_by(
        _normalize_items(read_purchases(spark, data_dir)), "shop_id", "item"
    )
    return totals_df.select("shop_id", "item", money.amount())


def weekly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per Sunday-to-Saturday week and category."""
    totals_df = _totals_by_sunday_week(
        _filter_categorized(read_purchases(spark, data_dir)), "category"
    )
    return totals_df.select(*WEEK_KEYS, "category", money.amount())


def weekly_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per Sunday-to-Saturday week and trimmed item name."""
    totals_df = _totals_by_sunday_week(
        _normalize_items(read_purchases(spark, data_dir)), "item"
    )
    return totals_df.select(*WEEK_KEYS, "item", money.amount())


def weekly_item_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity and spend per month, ISO week and raw item name."""
    period = periods.month_period("month_start").alias("period")
    items_df = monthly.weekly_items(read_purchases(spark, data_dir))
    return items_df.select(
        "shop_id", period, "iso_week", "item", money.quantity(), money.amount()
    )


def monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per month and category."""
    totals_df = totals_by_month(
        _filter_categorized(read_purchases(spark, data_dir)), "shop_id", "category"
    )
    return totals_df.select("shop_id", "period", "category", money.amount())


def monthly_cost_receipt_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly costs by type and receipts by source."""
    entries_df = _filter_categorized(read_ledger(spark, data_dir, [COSTS, RECEIPTS]))
    totals_df = totals_by_month(entries_df, "shop_id", "kind", "category")
    return totals_df.select("shop_id", "period", "kind", "category", money.amount())


def weekly_cost_receipt_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END
) -> DataFrame:
    """Return full-week costs by type and receipts by source for each week with a purchase in the range."""
    weekly_df = date_range.purchase_weeks(
        read_ledger(spark, data_dir, CASH_SHEETS), DateRange(start, end)
    )
    return (
        _filter_categorized(weekly_df)
        .filter(is_from_sheets(COSTS, RECEIPTS))
        .select(*WEEK_KEYS, "kind", "category", money.amount())
    )


def _monthly_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_shares(
        totals_by_month(read_purchases(spark, data_dir), "shop_id", "category"),
        MONTH_KEY,
    )


def share_of_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of the month's labelled purchases."""
    return _monthly_category_shares(spark, data_dir).select(
        "shop_id", "period", "category", money.amount(), "pct"
    )


def share_of_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of the week's total purchases, including unlabelled ones."""
    shares_df = with_overall_shares(
        _totals_by_sunday_week(read_purchases(spark, data_dir), "category"), WEEK_KEYS
    )
    return _filter_categorized(shares_df).select(
        *WEEK_KEYS, "category", money.amount(), "pct"
    )


def rank_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's categories by amount and by share. The ranks differ when the monthly total is not positive."""
    share_ranked_df = numbered(
        _monthly_category_shares(spark, data_dir),
        MONTH_KEY,
        F.desc("pct"),
        "category",
        name="share_seq",
    )
    ranked_df = numbered(
        share_ranked_df, MONTH_KEY, F.desc("cents"), "category", name="amount_seq"
    )
    return ranked_df.select("shop_id", "period", "category", "amount_seq", "share_seq")


def top_item_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top item by quantity purchased, breaking ties by name."""
    items_df = totals_by_month(read_purchases(spark, data_dir), "shop_id", "item")
    return top_label(items_df, MONTH_KEY, "item", "millis").select(
        "shop_id", "period", "item", money.quantity()
    )


def top_category_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top category by spend, breaking ties by name."""
    totals_df = totals_by_month(read_purchases(spark, data_dir), "shop_id", "category")
    return top_label(totals_df, MONTH_KEY, "category", "cents").select(
        "shop_id", "period", "category", money.amount()
    )
