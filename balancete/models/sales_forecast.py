"""Forecast daily revenue four weeks ahead as a shop's recent level times its weekly seasonality.

Both use medians to be robust to refunds and misplaced decimal points. Sales are aggregated by day first,
so each shop has a few hundred rows regardless of its size.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.analysis.trends import aggregate_daily_revenue
from balancete.functions.dates import timestamp_ntz_literal
from balancete.functions.money import reais
from balancete.operators.filters import in_interval
from balancete.sinks.run import Run
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import SALES

HORIZON_DAYS = 28
LEVEL_DAYS = 56
MIN_TRADING_DAYS = 28
SEASONALITY_DAYS = 364
# Weight, in days, of the prior that shrinks each weekday factor towards 1.
PRIOR_DAYS = 0.25


def forecast(
    sales: DataFrame, start: date, history_days: int = SEASONALITY_DAYS
) -> DataFrame:
    """Return a daily `forecast` from `start` for recently active shops, fitted only on earlier data.

    Weekly seasonality is estimated from the last `history_days`. `baseline` is the mean of recent daily
    revenue, and `actual` is the observed revenue, if available.
    """
    if history_days < LEVEL_DAYS:
        raise ValueError(f"A forecast needs at least {LEVEL_DAYS} days of history")
    sales_in_range = sales.filter(
        in_interval(
            timestamp_ntz_literal(start - timedelta(history_days)),
            f"{history_days + HORIZON_DAYS} days",
        )
    )
    is_past = F.col("day") < start
    past_revenue = F.when(is_past, F.col("cents") / 100)
    recent_revenue = F.when(F.col("day") >= start - timedelta(LEVEL_DAYS), past_revenue)

    shop_window = Window.partitionBy("shop_id")
    weekday_window = Window.partitionBy("shop_id", "weekday")
    ratio = F.when(
        F.col("typical") > 0,
        F.greatest(F.median(past_revenue).over(weekday_window), F.lit(0))
        / F.col("typical"),
    )
    observed_days = F.count(past_revenue).over(weekday_window)
    factor = F.coalesce(
        (ratio * observed_days + PRIOR_DAYS) / (observed_days + PRIOR_DAYS), F.lit(1.0)
    )
    shop_stats = (
        aggregate_daily_revenue(sales_in_range)
        .withColumns(
            {
                "weekday": F.weekday("day"),
                "typical": F.median(past_revenue).over(shop_window),
            }
        )
        .withColumn("factor", factor)
        .groupBy("shop_id")
        .agg(
            F.count(recent_revenue).alias("trading_days"),
            F.avg(recent_revenue).alias("baseline"),
            F.median(recent_revenue / F.col("factor")).alias("level"),
            F.map_from_entries(F.collect_set(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
            F.map_from_entries(
                F.collect_list(F.when(~is_past, F.struct("day", "cents")))
            ).alias("actuals"),
        )
        .filter(F.col("trading_days") >= MIN_TRADING_DAYS)
    )
    forecast_dates = F.sequence(
        F.lit(start), F.lit(start + timedelta(HORIZON_DAYS - 1))
    )
    prediction = F.col("level") * F.coalesce(
        F.try_element_at("factors", F.weekday("day")), F.lit(1.0)
    )
    return shop_stats.withColumn("day", F.explode(forecast_dates)).select(
        "shop_id",
        "day",
        reais(F.try_element_at("actuals", F.col("day"))).alias("actual"),
        "baseline",
        F.greatest(prediction, F.lit(0.0)).alias("forecast"),
    )


def held_out_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of the forecast and the baseline, over days with actuals."""
    errors = [
        F.percentile_approx(F.abs(F.col(name) - F.col("actual")), 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(F.count("actual").alias("days"), *errors)


def forecast_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = date(2025, 12, 1),
    history_days: int = SEASONALITY_DAYS,
) -> DataFrame:
    """Forecast each shop's daily revenue for four weeks, and write the holdout error to `sales_forecast_error`."""
    with Run(spark, "forecast_daily_sales", output_dir) as run:
        forecasts = run.replace(
            "sales_forecast",
            forecast(read_ledger(spark, data_dir, [SALES]), start, history_days),
        )
        run.replace("sales_forecast_error", held_out_error(forecasts))
        return forecasts
