"""Financial statement views that combine sheets: balances, profit, growth, closing totals and chart series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.money import cent_columns_to_reais
from balancete.operators import statements
from balancete.operators.filters import DEFAULT_END, DEFAULT_START, DateRange
from balancete.operators.statements import CASH_MEASURES, PROFIT_MEASURES
from balancete.operators.totals import pivot_monthly_by_sheet, sum_columns
from balancete.plans import annual, charts, dashboard, date_range, profit
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import (
    CASH_SHEETS,
    FULL_BOOK,
    OUTFLOW_SHEETS,
    PROFIT_SHEETS,
    SALES,
    SIMPLE_BOOK,
)


def _read_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, data_dir, CASH_SHEETS)


def _load_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.profit_months(read_ledger(spark, data_dir, PROFIT_SHEETS))


def skip_empty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months that have entries, with a presence flag per sheet. Months that total zero are included."""
    monthly_df = statements.active_months(_read_cash_ledger(spark, data_dir))
    return monthly_df.select(
        "shop_id", "period", "entries", "has_purchases", "has_costs", "has_receipts"
    )


def align_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, costs, receipts and balance for each month with an entry in any cash sheet."""
    return statements.active_months(_read_cash_ledger(spark, data_dir)).select(
        "shop_id", "period", *cent_columns_to_reais(*CASH_MEASURES)
    )


def purchase_years_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active months covered by the annual report, which only includes years with a purchase."""
    monthly_df = statements.months_of_purchase_years(_read_cash_ledger(spark, data_dir))
    return monthly_df.select(
        "shop_id", "period", *cent_columns_to_reais(*CASH_MEASURES)
    )


def align_purchase_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, sales, costs, outflow and profit for each month with a purchase."""
    return _load_monthly_profit(spark, data_dir).select(
        "shop_id", "period", *cent_columns_to_reais(*PROFIT_MEASURES)
    )


def optional_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and a `has_sales` flag for each purchase month. The sales table is optional."""
    monthly_df = statements.profit_months(
        read_ledger(spark, data_dir, PROFIT_SHEETS, optional=[SALES])
    )
    return monthly_df.select(
        "shop_id", "period", "has_sales", *cent_columns_to_reais("sales", "profit")
    )


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outflow, cash balance and profit for each month with an entry in a full book."""
    monthly_df = pivot_monthly_by_sheet(
        read_ledger(spark, data_dir, FULL_BOOK), FULL_BOOK
    )
    monthly_df = statements.with_profit(statements.with_balance(monthly_df))
    return monthly_df.select(
        "shop_id", "period", *cent_columns_to_reais("outflow", "balance", "profit")
    )


def net_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales minus expenses for simple books, by Sunday-to-Saturday week and by month."""
    net_df = profit.net_by_period(read_ledger(spark, data_dir, SIMPLE_BOOK))
    return net_df.select(
        "shop_id", "grain", "first_day", *cent_columns_to_reais("profit")
    )


def balance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in balance from the previous active month of the same year, in reais and percent."""
    monthly_df = statements.with_growth(
        statements.months_of_purchase_years(_read_cash_ledger(spark, data_dir))
    )
    return monthly_df.select(
        "shop_id", "period", *cent_columns_to_reais("balance", "delta"), "growth_pct"
    )


def outflow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase month's percentage of the shop's total outflow."""
    monthly_df = statements.with_outflow_share(
        statements.profit_months(read_ledger(spark, data_dir, OUTFLOW_SHEETS))
    )
    return monthly_df.select(
        "shop_id", "period", *cent_columns_to_reais("outflow"), "outflow_pct"
    )


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest outflow, profit, sales and costs for each shop."""
    peaks_df = statements.peak_months(_load_monthly_profit(spark, data_dir))
    return peaks_df.select("shop_id", "measure", "period", money.amount())


def annual_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash totals and balance for each year with a purchase."""
    return statements.purchase_years(_read_cash_ledger(spark, data_dir)).select(
        "shop_id", "year", *cent_columns_to_reais(*CASH_MEASURES)
    )


def profit_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each shop's profit measures across all its purchase months."""
    totals_df = (
        _load_monthly_profit(spark, data_dir)
        .groupBy("shop_id")
        .agg(*sum_columns(*PROFIT_MEASURES))
    )
    return totals_df.select("shop_id", *cent_columns_to_reais(*PROFIT_MEASURES))


def yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit totals, margin, and the best and worst month for each calendar year."""
    return profit.yearly_closings(read_ledger(spark, data_dir, PROFIT_SHEETS))


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard summary cards: yearly totals and balance, also formatted as reais."""
    return dashboard.cards(_read_cash_ledger(spark, data_dir))


def range_closing(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END
) -> DataFrame:
    """Return cash totals and balance from `start` to `end` for shops with a purchase in that range."""
    closings_df = date_range.closing(
        _read_cash_ledger(spark, data_dir), DateRange(start, end)
    )
    return closings_df.select("shop_id", *cent_columns_to_reais(*CASH_MEASURES))


def match_purchase_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END
) -> DataFrame:
    """Return date-range report totals per purchase week: in-range purchases, full-week costs and receipts."""
    group_keys = ["shop_id", "week_start", "kind"]
    weekly_df = date_range.purchase_weeks(
        _read_cash_ledger(spark, data_dir), DateRange(start, end)
    )
    return (
        weekly_df.groupBy(*group_keys)
        .agg(*sum_columns("cents"))
        .select(*group_keys, money.amount())
    )


def range_weeks_clipped(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END
) -> DataFrame:
    """Return weekly totals with all three cash sheets filtered to the range, alongside full-week totals."""
    return date_range.clipped_weeks(
        _read_cash_ledger(spark, data_dir), DateRange(start, end)
    )


def closing_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each year's closing totals to one row per measure."""
    unpivoted_df = statements.unpivot_closings(
        statements.purchase_years(_read_cash_ledger(spark, data_dir))
    )
    return unpivoted_df.select("shop_id", "year", "seq", "label", money.amount())


def closing_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage shares of purchases, costs, receipts and balance in each year's closing totals."""
    yearly_df = statements.purchase_years(
        _read_cash_ledger(spark, data_dir)
    ).withColumn("month", F.lit(annual.WHOLE_YEAR))
    return annual.composition(yearly_df).select(
        "shop_id", "year", "measure", "amount", "pct"
    )


def closing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's closing totals as four chart-ready rows, with both signed and absolute balance."""
    return charts.closing_bars(_read_cash_ledger(spark, data_dir))


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison chart series: four measures by month, and expenses versus sales by week."""
    return charts.comparison_charts(
        read_ledger(spark, data_dir, PROFIT_SHEETS + SIMPLE_BOOK)
    )
