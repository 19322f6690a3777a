"""Dashboard tables: monthly series, the year selector and summary cards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.labels import brl
from balancete.operators import statements
from balancete.operators.filters import filter_dated, is_from_sheets
from balancete.operators.statements import CASH_MEASURES
from balancete.operators.totals import per_book, totals_by_month
from balancete.sources.sheets import CASH_SHEETS, PURCHASES


def _is_latest_year() -> Column:
    return F.col("year") == F.max("year").over(Window.partitionBy("shop_id"))


def monthly_series(ledger: DataFrame) -> DataFrame:
    """Return monthly `cents` per `series` (purchases, costs and receipts), omitting months with no entries."""
    months = totals_by_month(
        filter_dated(ledger, CASH_SHEETS), "shop_id", "source", "kind"
    )
    return months.withColumn("series", F.concat("kind", F.lit("s")))


@per_book
def selectable_series(ledger: DataFrame) -> DataFrame:
    """Return the series for each year with a purchase, flagging the latest year with `is_default`."""
    months = (
        monthly_series(ledger)
        .withColumn("bought", is_from_sheets(PURCHASES))
        .repartition("shop_id")
    )
    return statements.filter_groups_with_flag(
        months, "bought", ["shop_id", "year"]
    ).select(
        "shop_id",
        "series",
        "month",
        "year",
        money.amount(),
        _is_latest_year().alias("is_default"),
    )


def select_year_series(series: DataFrame, year: int | None = None) -> DataFrame:
    """Filter the output of `selectable_series` to one year, defaulting to each shop's latest."""
    return series.filter(
        F.col("is_default") if year is None else F.col("year") == year
    ).drop("is_default")


@per_book
def year_selector(ledger: DataFrame) -> DataFrame:
    """Return the selectable years for each shop."""
    years = (
        filter_dated(ledger, [PURCHASES])
        .select("shop_id", F.year("ts").alias("year"))
        .distinct()
    )
    return years.withColumn("is_default", _is_latest_year())


def requested_series(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its year's `points` (at most 36), which are null if the year is not selectable."""
    points = F.collect_list(F.struct("series", "month", "amount")).alias("points")
    # The default year matches both explicit requests for it and requests with a null year.
    matching_years = F.when(
        F.col("is_default"), F.array("year", F.lit(None))
    ).otherwise(F.array("year"))
    series_lookup = (
        series.groupBy("shop_id", "year", "is_default")
        .agg(points)
        .withColumn("ano", F.explode(matching_years))
        .select(F.struct("shop_id", "ano").alias("choice"), "year", "points")
    )
    keyed_requests = requests.select(
        "request_id", "shop_id", "ano", F.struct("shop_id", "ano").alias("choice")
    )
    return keyed_requests.join(series_lookup, "choice", "left").drop("choice")


@per_book
def cards(ledger: DataFrame) -> DataFrame:
    """Return the totals and balance for each year with a purchase, as numbers and as formatted text."""
    yearly_totals = statements.purchase_years(ledger).select(
        "shop_id",
        "year",
        _is_latest_year().alias("is_default"),
        *money.cent_columns_to_reais(*CASH_MEASURES),
    )
    return yearly_totals.withColumns(
        {f"{name}_text": brl(name) for name in CASH_MEASURES}
    )
