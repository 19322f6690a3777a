"""Jobs that build reports from the sheet tables, one job per report.

Given a `year` or a `month`, a job reads and overwrites only that period. Otherwise it overwrites its whole table.

Reports are grouped by shop, unless `by` specifies other grouping columns (see `read_ledger`). In that case the output
is written to separate tables, such as `report_annual_by_city`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    DateRange,
    PeriodFilter,
)
from balancete.operators.totals import SHOP_KEY
from balancete.plans import annual, dashboard, date_range, monthly, profit, spend
from balancete.sinks.run import Run
from balancete.sources.ledger import read_ledger, read_purchases
from balancete.sources.sheets import (
    CASH_SHEETS,
    OUTFLOW_SHEETS,
    PROFIT_SHEETS,
    SALES,
    SIMPLE_BOOK,
)
from balancete.storage import materialize


def report_annual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report each shop's monthly cash totals, balance, growth and comment, plus each year's closing."""
    with Run.for_books(spark, "annual", output_dir, by) as run:
        period_filter = PeriodFilter(year)
        report = annual.statement(
            period_filter.entries(read_ledger(spark, data_dir, CASH_SHEETS, by=by)),
            by=by,
        )
        written = run.publish("report_annual", report, "year", period_filter.years)
        run.log_written(
            written.filter(F.col("month") == annual.WHOLE_YEAR), period="year"
        )
        return written


def report_annual_composition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report the relative shares of purchases, costs, receipts and balance for each month and year.

    Shares are undefined for periods in which these sum to 0. Such periods are listed in `skipped_compositions`.
    """
    with Run.for_books(spark, "annual_composition", output_dir, by) as run:
        period_filter = PeriodFilter(year)
        entries = period_filter.entries(
            read_ledger(spark, data_dir, CASH_SHEETS, by=by)
        )
        closings = materialize(annual.closings(entries, by=by))
        run.publish(
            "skipped_compositions",
            annual.periods_without_composition(closings, by=by),
            "year",
            period_filter.years,
        )
        written = run.publish(
            "report_annual_composition",
            annual.composition(closings, by=by),
            "year",
            period_filter.years,
        )
        run.log_written(written, period="year")
        return written


def report_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
    weeks_by_date: bool = False,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report each month's numbered weeks with ranked categories, cost and receipt breakdowns, and balance."""
    with Run.for_books(spark, "monthly", output_dir, by) as run:
        period_filter = PeriodFilter(year, month)
        entries = period_filter.entries(
            read_ledger(spark, data_dir, CASH_SHEETS, by=by)
        )
        report = monthly.statement(entries, weeks_by_date, by=by)
        written = run.publish("report_monthly", report, "period", period_filter.months)
        run.log_written(
            written.filter((F.col("section") == "closing") & (F.col("seq") == 1)),
            period="period",
        )
        return written


def report_monthly_outflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report each month's purchase breakdown per ISO week, cost breakdown and total outflow."""
    with Run.for_books(spark, "monthly_outflow", output_dir, by) as run:
        period_filter = PeriodFilter(year, month)
        report = monthly.outflow(
            period_filter.entries(read_ledger(spark, data_dir, OUTFLOW_SHEETS, by=by)),
            by=by,
        )
        return run.publish(
            "report_monthly_outflow", report, "period", period_filter.months
        )


def report_monthly_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report each month's total, most purchased item, top category by spend, weekly item detail and categories."""
    with Run.for_books(spark, "monthly_items", output_dir, by) as run:
        period_filter = PeriodFilter(year, month)
        report = monthly.items(
            period_filter.entries(read_purchases(spark, data_dir, by)), by=by
        )
        return run.publish(
            "report_monthly_items", report, "period", period_filter.months
        )


def report_monthly_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report each month's total purchases and each category's share of that total."""
    with Run.for_books(spark, "monthly_categories", output_dir, by) as run:
        period_filter = PeriodFilter(year, month)
        report = monthly.categories(
            period_filter.entries(read_purchases(spark, data_dir, by)), by=by
        )
        return run.publish(
            "report_monthly_categories", report, "period", period_filter.months
        )


def report_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    clip_weeks: bool = False,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report weekly purchase, cost and receipt breakdowns between two timestamps, plus the range's closing.

    The partition value includes the range's full dates, so the same days of another year don't overwrite it.
    """
    with Run.for_books(spark, "range", output_dir, by) as run:
        report_range = DateRange(start, end)
        report = date_range.statement(
            read_ledger(spark, data_dir, CASH_SHEETS, by=by),
            report_range,
            clip_weeks,
            by=by,
        )
        written = run.replace_part(
            "report_date_range", report, "period", report_range.period
        )
        run.log_written(written, period=F.lit(report_range.period))
        return written


def report_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report monthly purchases, costs and receipts for one year, by default each shop's latest year with a purchase.

    The years available for each shop are written to `dashboard_years`.
    """
    with Run.for_books(spark, "dashboard", output_dir, by) as run:
        ledger = read_ledger(spark, data_dir, CASH_SHEETS, by=by)
        run.replace("dashboard_years", dashboard.year_selector(ledger, by=by))
        series = dashboard.selectable_series(PeriodFilter(year).entries(ledger), by=by)
        return run.replace(
            "report_dashboard", dashboard.select_year_series(series, year)
        )


def report_profit_highlights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report monthly profit, outflow shares, peak months and a closing. Missing sales count as zero."""
    with Run.for_books(spark, "profit_highlights", output_dir, by) as run:
        ledger = read_ledger(spark, data_dir, PROFIT_SHEETS, optional=[SALES], by=by)
        return run.replace("report_profit_highlights", profit.highlights(ledger, by=by))


def report_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report monthly and total profit. Shops with no sales records are excluded and listed in `shops_without_sales`."""
    with Run.for_books(spark, "profit", output_dir, by) as run:
        monthly_totals = materialize(
            profit.months_checked_for_sales(
                read_ledger(spark, data_dir, PROFIT_SHEETS, by=by), by=by
            )
        )
        run.replace(
            "shops_without_sales", profit.shops_without_sales(monthly_totals, by=by)
        )
        return run.replace("report_profit", profit.plain(monthly_totals, by=by))


def report_sales_vs_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report weekly and monthly sales, expenses and profit for books that use the simple layout."""
    with Run.for_books(spark, "sales_vs_expenses", output_dir, by) as run:
        report = profit.sales_vs_expenses(
            read_ledger(spark, data_dir, SIMPLE_BOOK, by=by), by=by
        )
        return run.replace("report_sales_vs_expenses", report, "grain")


def report_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report total spend, ranked category shares and ranked items for each Sunday-to-Saturday week.

    The long item lists are written to the `output=items` partition, and the totals and categories to
    `output=summary`.
    """
    with Run.for_books(spark, "weekly_spend", output_dir, by) as run:
        output_partition = F.when(F.col("section") == "item", "items").otherwise(
            "summary"
        )
        report = spend.weekly(read_purchases(spark, data_dir, by), by=by).withColumn(
            "output", output_partition
        )
        return run.replace("report_weekly_spend", report, "output").drop("output")


def report_weekly_spend_prior_sunday(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report weekly spend for Monday-to-Sunday weeks, each labelled with the preceding Sunday."""
    with Run.for_books(spark, "weekly_spend_prior_sunday", output_dir, by) as run:
        report = spend.weekly(
            read_purchases(spark, data_dir, by), prior_sunday=True, by=by
        )
        return run.replace("report_weekly_spend_prior_sunday", report)


def report_overall_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Report each shop's all-time spend, ranked category shares and ranked items."""
    with Run.for_books(spark, "overall_spend", output_dir, by) as run:
        return run.replace(
            "report_overall_spend",
            spend.overall(read_purchases(spark, data_dir, by), by=by),
        )
