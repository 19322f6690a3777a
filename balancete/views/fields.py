"""Narrow views of calendar keys and formatted labels, for joining to other tables. Spark prunes unused columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import labels
from balancete.plans import annual
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import CASH_SHEETS
from balancete.views.calendar import calendar_keys
from balancete.views.statements import align_active_months
from balancete.views.wording import money_labels, share_lines


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's calendar year and month."""
    return calendar_keys(spark, data_dir).select("entry_id", "year", "month")


def month_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's month as a period string, such as '2025-04'."""
    return calendar_keys(spark, data_dir).select("entry_id", "period")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's month name in Portuguese."""
    return calendar_keys(spark, data_dir).select("entry_id", "month_name")


def monday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each purchase's Monday-to-Sunday week."""
    return calendar_keys(spark, data_dir).select("entry_id", "monday_week", "week_end")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's ISO week number."""
    return calendar_keys(spark, data_dir).select("entry_id", "iso_week")


def sunday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sunday on or before each purchase date."""
    return calendar_keys(spark, data_dir).select("entry_id", "sunday_week")


def prior_sunday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last Sunday strictly before each purchase date."""
    return calendar_keys(spark, data_dir).select("entry_id", "prior_sunday_week")


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's date in the four formats used in reports."""
    keys = calendar_keys(spark, data_dir)
    return keys.select(
        "entry_id", "day_label", "day_code", "month_label", "short_month_label"
    )


def format_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each receipt amount as Brazilian currency (BRL)."""
    return money_labels(spark, data_dir).select("entry_id", "brl")


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt amount in the three legacy currency formats."""
    return money_labels(spark, data_dir).select("entry_id", "grouped", "plain", "whole")


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each category's share of monthly purchases as a percentage."""
    return share_lines(spark, data_dir).select(
        "shop_id", "period", "category", "pct_text"
    )


def balance_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign ('positivo' or 'negativo') and absolute value of each month's balance."""
    sign = labels.balance_sign("balance").alias("balance_sign")
    magnitude = F.abs("balance").alias("magnitude")
    return align_active_months(spark, data_dir).select(
        "shop_id", "period", sign, magnitude
    )


def commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual report's comment on each month's balance."""
    report = annual.statement(read_ledger(spark, data_dir, CASH_SHEETS))
    return report.filter(F.col("month") != annual.WHOLE_YEAR).select(
        "shop_id", "year", "month", "comment"
    )
