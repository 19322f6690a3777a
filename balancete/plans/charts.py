"""Chart data for the reports, in long format for use with any plotting tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import union_by_name, explode_records
from balancete.functions.labels import brl
from balancete.operators import statements
from balancete.operators.breakdowns import numbered
from balancete.operators.totals import SHOP_KEY
from balancete.plans.profit import net_by_period

# Series labels for each comparison chart, keyed by measure column.
MONTHLY_SERIES = {
    "purchases": "Compras",
    "sales": "Vendas",
    "costs": "Custos",
    "profit": "Lucro",
}
WEEKLY_SERIES = {"expenses": "Gastos", "sales": "Vendas"}


def closing_bars(ledger: DataFrame) -> DataFrame:
    """Return four labelled bars per month of the annual report, with both the signed and absolute balance."""
    bars = statements.closing_composition(statements.months_of_purchase_years(ledger))
    return bars.select(
        "shop_id",
        "period",
        "measure",
        "seq",
        money.amount(),
        money.reais("bar_cents").alias("bar_amount"),
    ).withColumn("bar_label", brl("bar_amount"))


def _build_chart(
    totals: DataFrame, chart: str, series_labels: dict[str, str]
) -> DataFrame:
    points = explode_records(
        ["series", "cents"],
        [(label, F.col(measure)) for measure, label in series_labels.items()],
    )
    return numbered(totals, SHOP_KEY, "period").select(
        "shop_id", F.lit(chart).alias("chart"), "period", "seq", points
    )


def comparison_charts(ledger: DataFrame) -> DataFrame:
    """Return the 'monthly' and 'weekly' comparison chart data. All series in a chart cover the same periods."""
    weekly_totals = net_by_period(ledger).filter(F.col("grain") == "week")
    charts = [
        _build_chart(statements.profit_months(ledger), "monthly", MONTHLY_SERIES),
        _build_chart(weekly_totals, "weekly", WEEKLY_SERIES),
    ]
    return union_by_name(charts).select(
        "shop_id", "chart", "series", "period", "seq", money.amount()
    )
