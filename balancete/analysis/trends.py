"""Time series analyses: year-over-year comparisons, weekly trends and day-of-week profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.periods import day, month_index, sunday_week
from balancete.operators.breakdowns import numbered
from balancete.operators.filters import filter_dated
from balancete.operators.totals import SHOP_KEY, sum_columns, totals_by
from balancete.plans.dashboard import monthly_series
from balancete.sources.ledger import read_ledger, read_purchases
from balancete.sources.sheets import CASH_SHEETS, SALES, SIMPLE_SALES


def compare_year_over_year(ledger: DataFrame) -> DataFrame:
    """Compare each cash series' monthly and year-to-date totals with the same period of the prior year."""
    series_window = Window.partitionBy("shop_id", "series").orderBy("month_no")
    ytd_window = Window.partitionBy("shop_id", "series", "year").orderBy("month_no")
    prior_amount = F.col("prior_amount")
    # The latest row at least 12 months back holds the prior year's YTD total, unless it is from an earlier year.
    year_ago = F.last(F.struct("year", "ytd")).over(
        series_window.rangeBetween(-23, -12)
    )
    return (
        monthly_series(ledger)
        .withColumn("month_no", month_index("month_start"))
        .withColumn(
            "prior_amount", F.sum("cents").over(series_window.rangeBetween(-12, -12))
        )
        .withColumn("ytd", F.sum("cents").over(ytd_window))
        .withColumn(
            "prior_ytd",
            F.when(year_ago.year == F.col("year") - 1, year_ago.ytd).otherwise(0),
        )
        .select(
            "shop_id",
            "series",
            "year",
            "month",
            money.amount(),
            *money.cent_columns_to_reais("prior_amount"),
            money.percent(F.col("cents") - prior_amount, F.abs(prior_amount)).alias(
                "change_pct"
            ),
            *money.cent_columns_to_reais("ytd", "prior_ytd"),
        )
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and year-to-date totals with the same period a year earlier."""
    return compare_year_over_year(read_ledger(spark, data_dir, CASH_SHEETS))


def build_dense_weekly_series(entries: DataFrame) -> DataFrame:
    """Build a zero-filled weekly series with a four-week moving average.

    Weeks run from Sunday to Saturday and span each shop's first to last entry.
    """
    shop_window = Window.partitionBy("shop_id").orderBy("week_start")
    four_week_window = shop_window.rowsBetween(-3, 0)
    gap_weeks = F.zeroifnull(
        F.datediff(F.lead("week_start").over(shop_window), "week_start") / 7 - 1
    ).cast("int")
    has_entries = F.col("idle_weeks") == 0
    weekly_totals = (
        totals_by(filter_dated(entries), "shop_id", sunday_week().alias("week_start"))
        .withColumn("empty_after", gap_weeks)
        .withColumn("idle_weeks", F.explode(F.sequence(F.lit(0), "empty_after")))
        .withColumn("week_start", F.date_add("week_start", F.col("idle_weeks") * 7))
        .withColumns(
            {
                name: F.when(has_entries, F.col(name)).otherwise(0)
                for name in ("entries", "cents")
            }
        )
    )
    moving_average = F.when(
        F.count("*").over(four_week_window) == 4,
        F.avg("cents").over(four_week_window) / 100,
    )
    return weekly_totals.select(
        "shop_id",
        "week_start",
        "entries",
        money.amount(),
        moving_average.alias("average_4w"),
        "idle_weeks",
    )


def weekly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly purchases as a dense series that includes weeks with no entries."""
    return build_dense_weekly_series(read_purchases(spark, data_dir))


def aggregate_daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum `cents` per shop and `day`, dropping days with no priced entries."""
    daily_totals = (
        filter_dated(sales)
        .groupBy("shop_id", day().alias("day"))
        .agg(F.sum("cents").alias("cents"))
    )
    return daily_totals.filter(F.isnotnull("cents"))


def aggregate_revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Compute each shop's mean and median daily revenue per weekday (Monday = 1), ranked by the median."""
    weekday_stats = (
        aggregate_daily_revenue(sales)
        .repartition("shop_id")
        .groupBy("shop_id", (F.weekday("day") + 1).alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            *sum_columns("cents"),
            (F.avg("cents") / 100).alias("mean_takings"),
            (F.median("cents") / 100).alias("median_takings"),
        )
        .select(
            "shop_id",
            "weekday",
            "days",
            money.amount(),
            "mean_takings",
            "median_takings",
        )
    )
    return numbered(weekday_stats, SHOP_KEY, F.desc("median_takings"), "weekday")


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's typical revenue by day of the week, for both full and simple workbooks."""
    return aggregate_revenue_by_weekday(
        read_ledger(spark, data_dir, [SALES, SIMPLE_SALES])
    )
