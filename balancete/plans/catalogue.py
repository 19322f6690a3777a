"""Report catalogue: each shop's reports, their names, and which ones need to be regenerated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import sentences
from balancete.functions.columns import explode_records
from balancete.functions.dates import timestamp_ntz_literal
from balancete.functions.money import cent_columns_to_reais
from balancete.functions.periods import month_period, year_period
from balancete.operators.breakdowns import numbered
from balancete.operators.filters import DateRange, filter_dated
from balancete.operators.statements import CASH_MEASURES, with_balance
from balancete.operators.totals import month_key, pivot_monthly_by_sheet, sum_columns
from balancete.sources.sheets import CASH_SHEETS, PURCHASES

REPORT_KEY = ("shop_id", "report", "period")


def names(ledger: DataFrame, span: DateRange) -> DataFrame:
    """List each shop's annual, monthly and range reports for periods with purchases, with titles and output names."""
    month = F.col("month_start")
    start = timestamp_ntz_literal(span.start)
    end = timestamp_ntz_literal(span.end)
    year = F.year(month)
    range_type = F.when(F.col("in_range"), "range")
    reports = [
        (
            "annual",
            year_period(month),
            sentences.format_annual_title(year),
            sentences.format_annual_output_name(year),
        ),
        (
            "monthly",
            month_period(month),
            sentences.format_monthly_title(month),
            sentences.format_monthly_output_name(month),
        ),
        (
            range_type,
            span.period,
            sentences.format_range_title(start, end),
            sentences.format_range_output_name(start, end),
        ),
    ]
    catalogue = (
        filter_dated(ledger, [PURCHASES])
        .groupBy("shop_id", month_key())
        .agg(F.bool_or(span.covers()).alias("in_range"))
        .repartition("shop_id")
        .select(
            "shop_id",
            explode_records(["report", "period", "title", "output_name"], reports),
        )
        .filter(F.isnotnull("report"))
        .distinct()
    )
    return numbered(catalogue, ["shop_id", "report"], "period").select(
        *REPORT_KEY, "seq", "title", "output_name"
    )


def expected_closings(ledger: DataFrame) -> DataFrame:
    """Return annual and monthly closings for periods with purchases, adding `last_saved_at` if `saved_at` exists."""
    timestamp_aggs = (
        {"last_saved_at": F.max("saved_at")} if "saved_at" in ledger.columns else {}
    )
    monthly_totals = pivot_monthly_by_sheet(ledger, CASH_SHEETS, **timestamp_aggs).drop(
        "period"
    )
    reports = [
        ("annual", year_period("month_start")),
        ("monthly", month_period("month_start")),
    ]
    return (
        with_balance(monthly_totals)
        .select("*", explode_records(["report", "period"], reports))
        .groupBy(*REPORT_KEY)
        .agg(
            F.bool_or("has_purchases").alias("is_owed"),
            *(F.max(name).alias(name) for name in timestamp_aggs),
            *sum_columns(*CASH_MEASURES),
        )
        .filter("is_owed")
        .select(*REPORT_KEY, *cent_columns_to_reais(*CASH_MEASURES), *timestamp_aggs)
    )


def logged_attempts(report_runs: DataFrame) -> DataFrame:
    """Convert the run log to attempts with shop, report, period and `ok_at` (null unless the run succeeded)."""
    period = F.when(
        F.col("report") == "annual", F.format_string("%04d", "ano")
    ).otherwise(F.format_string("%04d-%02d", "ano", "mes"))
    succeeded_at = F.when(F.col("outcome") == "ok", F.col("logged_at"))
    return report_runs.select(
        "shop_id", "report", period.alias("period"), succeeded_at.alias("ok_at")
    )


def due_closings(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return expected closings that are 'never_run', 'failed' (never succeeded) or 'stale' (have newer entries)."""
    history = attempts.groupBy(*REPORT_KEY).agg(
        F.max("ok_at").alias("last_ok_at"), F.count("*").alias("attempts")
    )
    reason = (
        F.when(F.isnull("attempts"), "never_run")
        .when(F.isnull("last_ok_at"), "failed")
        .when(F.col("last_saved_at") > F.col("last_ok_at"), "stale")
    )
    return (
        expected_closings(ledger)
        .join(history, list(REPORT_KEY), "left")
        .select(
            *REPORT_KEY,
            reason.alias("reason"),
            "last_ok_at",
            *CASH_MEASURES,
            "last_saved_at",
        )
        .filter(F.isnotnull("reason"))
    )
