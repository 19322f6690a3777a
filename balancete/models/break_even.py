"""Estimate each shop's fixed and variable outflow with a least-squares regression, in a single aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import statements
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import CASH_SHEETS

MIN_MONTHS = 6

# Differences smaller than this, relative to the input values, are treated as floating-point noise.
TOLERANCE = 1e-11


def fit_outflow_regression(ledger: DataFrame) -> DataFrame:
    """Fit outflow = fixed_outflow + variable_rate * receipts over months that have purchases, costs and receipts."""
    outflow = F.col("outflow")
    receipts = F.col("receipts")
    regressions = (
        statements.with_outflow(statements.active_months(ledger))
        .filter(F.col("has_purchases") & F.col("has_costs") & F.col("has_receipts"))
        .groupBy("shop_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            (F.regr_intercept(outflow, receipts) / 100).alias("fixed_outflow"),
            F.regr_slope(outflow, receipts).alias("variable_rate"),
            F.when(F.min(outflow) < F.max(outflow), F.regr_r2(outflow, receipts)).alias(
                "r_squared"
            ),
            (F.min(receipts) < F.max(receipts)).alias("receipts_vary"),
            (F.max(F.abs(outflow)) / 100).alias("scale"),
        )
    )
    fixed_outflow = F.col("fixed_outflow")
    margin = 1 - F.col("variable_rate")
    break_even = F.when(
        (fixed_outflow > F.col("scale") * TOLERANCE) & (margin > TOLERANCE),
        fixed_outflow / margin,
    )
    return regressions.filter(
        (F.col("months") >= MIN_MONTHS) & F.col("receipts_vary")
    ).select(
        "shop_id",
        "months",
        "fixed_outflow",
        "variable_rate",
        "r_squared",
        break_even.alias("break_even"),
    )


def fit_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's fixed and variable monthly outflow, and the receipts it needs to break even."""
    return fit_outflow_regression(read_ledger(spark, data_dir, CASH_SHEETS))
