"""Profit reports: sales minus purchases and costs, or minus expenses for a simple book."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.columns import explode_records
from balancete.functions.labels import brl_plain, short_month_label
from balancete.functions.money import cent_columns_to_reais, percent
from balancete.functions.periods import (
    format_day_period,
    month_period,
    month_start,
    sunday_week,
)
from balancete.functions.sentences import format_amount_line
from balancete.operators import statements
from balancete.operators.breakdowns import numbered
from balancete.operators.filters import filter_dated
from balancete.operators.statements import PEAK_LABELS, PROFIT_MEASURES
from balancete.operators.totals import (
    SHOP_KEY,
    month_key,
    per_book,
    pivot_by_sheet,
    sum_columns,
    with_month_columns,
)
from balancete.sources.sheets import PROFIT_SHEETS, SIMPLE_BOOK

ALL_TIME = "all"


def _with_all_time(months: DataFrame) -> DataFrame:
    lines = statements.append_closing_rows(
        months.repartition("shop_id"), SHOP_KEY, "period", ALL_TIME, PROFIT_MEASURES
    )
    return lines.withColumn("is_month", F.col("period") != ALL_TIME)


@per_book
def highlights(ledger: DataFrame) -> DataFrame:
    """Return profit, outflow share and peak flags for each month with purchases, plus an all-time closing row."""
    partition_keys = ["shop_id", "is_month"]
    is_month = F.col("is_month")
    peak_periods = {
        f"peak_{name}": F.min_by("period", F.struct(-F.col(name), "period")).over(
            Window.partitionBy(*partition_keys)
        )
        for name in PEAK_LABELS
    }
    lines = statements.with_outflow_share(
        _with_all_time(statements.profit_months(ledger)), partition_keys
    )
    return lines.select(
        "shop_id",
        "period",
        *cent_columns_to_reais(*PROFIT_MEASURES),
        F.when(is_month, F.col("outflow_pct")).alias("outflow_pct"),
        *(
            (is_month & (F.col("period") == peak_period)).alias(name)
            for name, peak_period in peak_periods.items()
        ),
    )


@per_book
def months_checked_for_sales(ledger: DataFrame) -> DataFrame:
    """Return months with purchases, flagged `keeps_sales` if the shop has any sales row, even an undated one."""
    months = pivot_by_sheet(ledger, PROFIT_SHEETS, "shop_id", month_key())
    flagged_df = months.withColumn(
        "keeps_sales", F.bool_or("has_sales").over(Window.partitionBy("shop_id"))
    )
    purchase_months = flagged_df.filter(
        F.col("has_purchases") & F.isnotnull("month_start")
    )
    return statements.with_profit(with_month_columns(purchase_months))


@per_book
def plain(months: DataFrame) -> DataFrame:
    """Return monthly and total profit for shops with sales, given the output of `months_checked_for_sales`."""
    is_month = F.col("is_month")
    heading = F.when(is_month, short_month_label("period")).otherwise(
        "Fechamento Anual"
    )
    caption = F.when(F.col("period") == ALL_TIME, "Lucro Total").otherwise("Lucro")
    lines = numbered(
        _with_all_time(months.filter("keeps_sales")),
        SHOP_KEY,
        F.desc("is_month"),
        "period",
    )
    return lines.select(
        "shop_id",
        "period",
        "seq",
        heading.alias("heading"),
        *cent_columns_to_reais("purchases", "sales", "costs", "profit"),
    ).withColumn("profit_text", format_amount_line(caption, "profit", brl_plain))


@per_book
def shops_without_sales(months: DataFrame) -> DataFrame:
    """Return the shops that `plain` excludes, given the output of `months_checked_for_sales`."""
    return months.filter(~F.col("keeps_sales")).select("shop_id").distinct()


def yearly_closings(ledger: DataFrame) -> DataFrame:
    """Aggregate months with purchases by calendar year, adding the margin and the best and worst month."""
    profit, sales = F.col("profit"), F.col("sales")
    measures = ("purchases", "sales", "costs", "profit")
    yearly_totals = (
        statements.profit_months(ledger)
        .groupBy("shop_id", "year")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min_by("month", F.struct(-profit, "month")).alias("best_month"),
            F.min_by("month", F.struct(profit, "month")).alias("worst_month"),
            *sum_columns(*measures),
        )
        .withColumn("margin_pct", F.when(sales > 0, percent(profit, sales)))
    )
    return yearly_totals.select(
        "shop_id",
        "year",
        "months",
        *cent_columns_to_reais(*measures),
        "margin_pct",
        "best_month",
        "worst_month",
    )


def net_by_period(ledger: DataFrame) -> DataFrame:
    """Return a simple book's sales, expenses and profit in cents by `grain`: 'week' (starting Sunday) and 'month'."""
    grains = explode_records(
        ["grain", "first_day"], [("week", sunday_week()), ("month", month_start())]
    )
    entries = filter_dated(ledger, SIMPLE_BOOK).select("*", grains)
    period = F.when(F.col("grain") == "week", format_day_period("first_day")).otherwise(
        month_period("first_day")
    )
    return pivot_by_sheet(
        entries, SIMPLE_BOOK, "shop_id", "grain", "first_day"
    ).withColumns({"period": period, "profit": F.col("sales") - F.col("expenses")})


@per_book
def sales_vs_expenses(ledger: DataFrame) -> DataFrame:
    """Return `net_by_period` in reais, with periods numbered chronologically within each grain."""
    lines = numbered(net_by_period(ledger), ["shop_id", "grain"], "first_day")
    return lines.select(
        "shop_id",
        "grain",
        "period",
        "seq",
        *cent_columns_to_reais("sales", "expenses", "profit"),
    )
