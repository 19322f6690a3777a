"""Annual report: a shop's monthly cash totals for each year with at least one purchase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.labels import balance_sign
from balancete.functions.money import cent_columns_to_reais, reais
from balancete.functions.sentences import format_balance_comment
from balancete.operators import statements
from balancete.operators.statements import CASH_MEASURES
from balancete.operators.totals import SHOP_KEY

WHOLE_YEAR = 0


def closings(ledger: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Return the cash measures in cents for each active month, plus the yearly total as month 0."""
    monthly_totals = statements.months_of_purchase_years(ledger, by)
    return statements.append_closing_rows(
        monthly_totals, [*by, "year"], "month", WHOLE_YEAR, CASH_MEASURES
    )


def statement(ledger: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Return the closings in reais, with each month's growth over the previous active month and a comment."""
    comment = F.when(
        F.col("month") != WHOLE_YEAR, format_balance_comment("month", "balance")
    )
    return (
        statements.with_growth(closings(ledger, by), by)
        .select(
            *by,
            "year",
            "month",
            *cent_columns_to_reais(*CASH_MEASURES, "delta"),
            "growth_pct",
        )
        .withColumn("comment", comment)
    )


def composition(period_totals: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
    """Return the share of each of the four measures per `closings` row, skipping periods that sum to 0."""
    shares = statements.closing_composition(period_totals).filter(F.isnotnull("pct"))
    return shares.select(
        *by,
        "year",
        "month",
        "measure",
        reais("bar_cents").alias("amount"),
        "pct",
        balance_sign("balance").alias("balance_sign"),
    )


def periods_without_composition(
    period_totals: DataFrame, by: Sequence[str] = SHOP_KEY
) -> DataFrame:
    """Return the periods in `closings` that `composition` skips."""
    shares = statements.closing_composition(period_totals)
    return shares.filter(F.isnull("pct") & (F.col("seq") == 1)).select(
        *by, "year", "month"
    )
