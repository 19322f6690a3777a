"""Balance, profit, growth and closing calculations.

These operate on one row per book and period, so window size is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, explode_records
from balancete.functions.money import percent, percent_or_zero
from balancete.operators.filters import filter_dated
from balancete.operators.totals import (
    SHOP_KEY,
    pivot_monthly_by_sheet,
    pivot_by_sheet,
    sum_columns,
)
from balancete.sources.sheets import CASH_SHEETS, PROFIT_SHEETS

CASH_MEASURES = ("purchases", "costs", "receipts", "balance")
PROFIT_MEASURES = ("purchases", "sales", "costs", "outflow", "profit")

# Display labels for the measures in charts and report comments.
CLOSING_LABELS = {
    "purchases": "Comprado",
    "costs": "Custos",
    "receipts": "Recebido",
    "balance": "Saldo",
}
PEAK_LABELS = {
    "outflow": "gasto",
    "profit": "lucro",
    "sales": "venda",
    "costs": "custo",
}


def with_balance(totals: DataFrame) -> DataFrame:
    """Add `balance`: receipts minus purchases and costs."""
    return totals.withColumn(
        "balance", F.col("receipts") - F.col("purchases") - F.col("costs")
    )


def with_outflow(totals: DataFrame) -> DataFrame:
    """Add `outflow`: purchases plus costs."""
    return totals.withColumn("outflow", F.col("purchases") + F.col("costs"))


def with_profit(totals: DataFrame) -> DataFrame:
    """Add `outflow` and `profit` (sales minus outflow)."""
    return with_outflow(totals).withColumn("profit", F.col("sales") - F.col("outflow"))


def filter_groups_with_flag(
    df: DataFrame, flag: ColumnLike, keys: Sequence[str]
) -> DataFrame:
    """Keep groups where `flag` is true for any row. Acts as a semi-join without a second scan."""
    has_flag = F.bool_or(flag).over(Window.partitionBy(*keys))
    return df.withColumn("_found", has_flag).filter("_found").drop("_found")


def active_months(ledger: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Return the cash totals and balance for each month with a purchase, cost or receipt."""
    return with_balance(pivot_monthly_by_sheet(ledger, CASH_SHEETS, by))


def months_of_purchase_years(
    ledger: DataFrame, by: Sequence[str] = SHOP_KEY
) -> DataFrame:
    """Return the active months of years with at least one purchase."""
    return filter_groups_with_flag(
        active_months(ledger, by), "has_purchases", [*by, "year"]
    )


def purchase_years(ledger: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Return the cash totals and balance for each year with at least one purchase."""
    yearly_totals = pivot_by_sheet(
        filter_dated(ledger), CASH_SHEETS, *by, F.year("ts").alias("year")
    )
    return with_balance(yearly_totals.filter("has_purchases"))


def profit_months(ledger: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Return the profit for each month with at least one purchase. Amounts in other months are excluded."""
    return with_profit(
        pivot_monthly_by_sheet(ledger, PROFIT_SHEETS, by).filter("has_purchases")
    )


def append_closing_rows(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    total_marker: object,
    measures: Sequence[str],
) -> DataFrame:
    """Append a total row per key, with `period_col` set to `total_marker`.

    Unlike a rollup, this needs no shuffle if the input is already partitioned by the keys.
    """
    exploded = df.withColumn(
        period_col, F.explode(F.array(F.col(period_col), F.lit(total_marker)))
    )
    return exploded.groupBy(*keys, period_col).agg(*sum_columns(*measures))


def with_growth(months: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Add `delta` from the year's previous available balance, and `growth_pct` relative to its absolute value.

    Both are null for a year's first month and for its closing row (month 0). Growth from zero is 0%.
    """
    year_window = Window.partitionBy(*by, "year").orderBy("month")
    previous_balance = F.lag(F.when(F.col("month") > 0, F.col("balance"))).over(
        year_window
    )
    delta = F.col("balance") - F.col("_previous")
    return (
        months.withColumn("_previous", previous_balance)
        .withColumns(
            {"delta": delta, "growth_pct": percent_or_zero(delta, F.abs("_previous"))}
        )
        .drop("_previous")
    )


def with_outflow_share(months: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Add `outflow_pct`, each month's percentage of the book's total outflow."""
    return months.withColumn(
        "outflow_pct",
        percent("outflow", F.sum("outflow").over(Window.partitionBy(*by))),
    )


def unpivot_closings(
    closings: DataFrame, measures: Sequence[str] = CASH_MEASURES
) -> DataFrame:
    """Unpivot to one row per closing and measure, with `seq`, `label` and `cents`.

    `bar_cents` is the plotted value. It equals `cents`, except that balances use their absolute value.
    """
    records = [
        (
            seq,
            measure,
            F.col(measure),
            F.abs(measure) if measure == "balance" else F.col(measure),
        )
        for seq, measure in enumerate(measures, 1)
    ]
    return closings.select(
        "*", explode_records(["seq", "label", "cents", "bar_cents"], records)
    )


def closing_composition(closings: DataFrame) -> DataFrame:
    """Unpivot cash closings and add each bar's `measure` label and `pct` of the sum of all four bars."""
    bar_total = (
        F.col("purchases") + F.col("costs") + F.col("receipts") + F.abs("balance")
    )
    label = F.element_at(
        F.lit([CLOSING_LABELS[measure] for measure in CASH_MEASURES]), F.col("seq")
    )
    return unpivot_closings(closings).withColumns(
        {"measure": label, "pct": percent("bar_cents", bar_total)}
    )


def peak_months(months: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """From `profit_months`, return the month with the highest `cents` per book and `measure` (earliest on ties)."""
    values = explode_records(
        ["measure", "cents"],
        [(label, F.col(measure)) for measure, label in PEAK_LABELS.items()],
    )
    peak = F.min_by(
        F.struct("month_start", "period", "cents"),
        F.struct(-F.col("cents"), "month_start"),
    )
    return (
        months.select(*by, "month_start", "period", values)
        .groupBy(*by, "measure")
        .agg(peak.alias("peak"))
        .select(*by, "measure", "peak.*")
    )
