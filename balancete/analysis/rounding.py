"""Rounding error in totals, caused by rounding entries with more than two decimal places to cents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from balancete.functions import money
from balancete.functions.columns import union_by_name
from balancete.functions.periods import month_period, year_period
from balancete.operators.totals import month_key, sum_columns
from balancete.plans.profit import ALL_TIME
from balancete.sources.ledger import to_ledger
from balancete.sources.sheets import ALL_SHEETS, Sheet
from balancete.sources.tables import read_table

FINE_DECIMALS, MAX_DECIMALS = 6, 10


def build_high_precision_ledger(
    df: DataFrame, sheet: Sheet, decimals: int = FINE_DECIMALS
) -> DataFrame:
    """Convert a sheet's table to ledger entries, adding each amount's rounding residual as `beyond_cents`.

    The residual is an integer in units of 10^-decimals, so high-precision totals are integer sums like all others.
    """
    if not money.MONEY_SCALE <= decimals <= MAX_DECIMALS:
        raise ValueError(
            f"Amounts can be kept to between {money.MONEY_SCALE} and {MAX_DECIMALS} decimals"
        )
    amount_column = sheet.column("amount")
    raw_amount = F.col("typed")
    to_scaled_int = (
        money.scaled_text
        if isinstance(df.schema[amount_column].dataType, StringType)
        else money.scaled_number
    )
    residual = to_scaled_int(raw_amount, decimals) - F.try_multiply(
        "cents", F.lit(10 ** (decimals - money.MONEY_SCALE))
    )
    decimal_residual = raw_amount.try_cast(
        f"decimal({17 + decimals},{decimals})"
    ) - money.reais("cents")
    overflow_fallback = (
        decimal_residual.cast(f"decimal({decimals},{decimals})") * 10**decimals
    ).cast("bigint")
    beyond_cents = F.when(F.isnotnull("cents"), F.coalesce(residual, overflow_fallback))
    return (
        to_ledger(df, sheet, F.col(amount_column).alias("typed"))
        .withColumn("beyond_cents", beyond_cents)
        .drop("typed")
    )


def compute_rounding_differences(
    ledger: DataFrame, decimals: int = FINE_DECIMALS
) -> DataFrame:
    """Compare each sheet's monthly, yearly and all-time totals when rounded once and when rounded per entry.

    Expects the output of `build_high_precision_ledger`.
    """
    sheet_keys = ["shop_id", "source"]
    measures = ["cents", "beyond_cents"]
    periods = F.array_compact(
        F.array(
            month_period("month_start"), year_period("month_start"), F.lit(ALL_TIME)
        )
    )
    high_precision_total = money.reais("cents") + F.col("beyond_cents") * F.expr(
        f"1E-{decimals}BD"
    )
    rounded_once = F.bround("fine_total", money.MONEY_SCALE).cast("decimal(18,2)")
    return (
        ledger.groupBy(*sheet_keys, month_key())
        .agg(
            F.count_if(F.col("beyond_cents") != 0).alias("fine_entries"),
            *sum_columns(*measures),
        )
        .withColumn("period", F.explode(periods))
        .groupBy(*sheet_keys, "period")
        .agg(*sum_columns("fine_entries", *measures))
        .withColumn(
            "fine_total",
            high_precision_total.cast(f"decimal({22 + decimals},{decimals})"),
        )
        .withColumns(
            {"rounded_once": rounded_once, "rounded_each": money.reais("cents")}
        )
        .withColumn(
            "difference",
            (F.col("rounded_once") - F.col("rounded_each")).cast("decimal(18,2)"),
        )
        .drop(*measures)
    )


def reconcile_rounding(
    spark: SparkSession, data_dir: str, *, decimals: int = FINE_DECIMALS
) -> DataFrame:
    """Reconcile the reports' totals of rounded entries with high-precision totals that are rounded once.

    Entries are rounded half away from zero, to cents or to `decimals` places, and the high-precision total is
    rounded half to even. Undated entries are included only in the period 'all'.
    """
    ledger = union_by_name(
        build_high_precision_ledger(
            read_table(spark, data_dir, sheet.table), sheet, decimals
        )
        for sheet in ALL_SHEETS
    )
    return compute_rounding_differences(ledger, decimals)
