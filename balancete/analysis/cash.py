"""Cash flow analyses per shop. Entries are pre-aggregated by day or month to bound window partition sizes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.money import cent_columns_to_reais, percent, reais
from balancete.functions.periods import day, month_index, month_period
from balancete.operators import statements
from balancete.operators.filters import filter_dated
from balancete.operators.spelling import with_folded
from balancete.operators.totals import (
    month_key,
    pivot_monthly_by_sheet,
    pivot_by_sheet,
    sum_columns,
)
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import (
    CASH_SHEETS,
    COSTS,
    OUTFLOW_SHEETS,
    PURCHASES,
    RECEIPTS,
    SALES,
)


def compute_daily_cash_position(ledger: DataFrame) -> DataFrame:
    """Compute net cash flow, running balance, drawdown and rolling 30-day outflow per shop and active day."""
    daily_totals = pivot_by_sheet(
        filter_dated(ledger), CASH_SHEETS, "shop_id", day().alias("day")
    )
    shop_window = Window.partitionBy("shop_id").orderBy("day_no")
    balance = F.col("running_balance")
    return (
        statements.with_outflow(daily_totals)
        .withColumns(
            {"net": F.col("receipts") - F.col("outflow"), "day_no": F.unix_date("day")}
        )
        .withColumns(
            {
                "running_balance": F.sum("net").over(shop_window),
                "outflow_30d": F.sum("outflow").over(shop_window.rangeBetween(-29, 0)),
            }
        )
        .withColumn("drawdown", F.max(balance).over(shop_window) - balance)
        .select(
            "shop_id",
            "day",
            *cent_columns_to_reais("net", "running_balance", "drawdown", "outflow_30d"),
        )
    )


def running_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily cash position: running balance, drawdown and rolling 30-day outflow."""
    return compute_daily_cash_position(read_ledger(spark, data_dir, CASH_SHEETS))


def compare_sales_to_receipts(ledger: DataFrame) -> DataFrame:
    """Compute monthly sales and receipts per shop, their difference (`gap`) and its running total (`open_gap`)."""
    coverage = F.when(~F.col("has_sales"), "receipts_only").when(
        ~F.col("has_receipts"), "sales_only"
    )
    return (
        pivot_monthly_by_sheet(ledger, [SALES, RECEIPTS])
        .withColumn("gap", F.col("sales") - F.col("receipts"))
        .withColumn(
            "open_gap",
            F.sum("gap").over(Window.partitionBy("shop_id").orderBy("month_start")),
        )
        .select(
            "shop_id",
            "period",
            coverage.otherwise("both").alias("coverage"),
            *cent_columns_to_reais("sales", "receipts", "gap", "open_gap"),
            percent("receipts", "sales").alias("received_pct"),
        )
    )


def sales_receipts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shop's monthly sales with its receipts and track the outstanding difference."""
    return compare_sales_to_receipts(read_ledger(spark, data_dir, [SALES, RECEIPTS]))


def find_negative_balance_streaks(ledger: DataFrame) -> DataFrame:
    """Find maximal streaks of consecutive negative-balance months; `ongoing` if no later active month exists."""
    shop_window = Window.partitionBy("shop_id")
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index("month_start") - F.row_number().over(
        shop_window.orderBy("month_start")
    )
    return (
        statements.active_months(ledger)
        .withColumn(
            "is_last", F.col("month_start") == F.max("month_start").over(shop_window)
        )
        .filter(F.col("balance") < 0)
        .withColumn("run", streak_id)
        .groupBy("shop_id", "run")
        .agg(
            month_period(F.min("month_start")).alias("first_period"),
            month_period(F.max("month_start")).alias("last_period"),
            F.count("*").cast("int").alias("months"),
            reais(F.sum("balance")).alias("loss"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("run")
    )


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's streaks of consecutive months with a negative balance."""
    return find_negative_balance_streaks(read_ledger(spark, data_dir, CASH_SHEETS))


def find_missing_recurring_costs(
    ledger: DataFrame, lookback_months: int = 3
) -> DataFrame:
    """Find purchase months missing a normalized cost category booked in each of the previous `lookback_months`."""
    category_window = Window.partitionBy("shop_id", "category").orderBy("month_no")
    lookback_window = category_window.rangeBetween(1 - lookback_months, 0)
    monthly_costs = (
        with_folded(filter_dated(ledger, [COSTS]), "category")
        .filter(F.col("category") != "")
        .groupBy("shop_id", "category", month_key())
        .agg(*sum_columns("cents"))
        .withColumn("month_no", month_index("month_start"))
    )
    is_recurring = F.count("*").over(lookback_window) == lookback_months
    is_missing_next_month = F.count("*").over(category_window.rangeBetween(1, 1)) == 0
    missing_costs = monthly_costs.select(
        "shop_id",
        "category",
        F.add_months("month_start", 1).alias("month_start"),
        (F.avg("cents").over(lookback_window) / 100).alias("expected_amount"),
        (is_recurring & is_missing_next_month).alias("is_skipped"),
    ).filter("is_skipped")
    purchase_months = (
        filter_dated(ledger, [PURCHASES]).select("shop_id", month_key()).distinct()
    )
    return missing_costs.join(purchase_months, ["shop_id", "month_start"]).select(
        "shop_id",
        month_period("month_start").alias("period"),
        "category",
        "expected_amount",
    )


def missing_recurring_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring costs missing from a month with purchases, which overstates that month's balance."""
    return find_missing_recurring_costs(read_ledger(spark, data_dir, OUTFLOW_SHEETS))
