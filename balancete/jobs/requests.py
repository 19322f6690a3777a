"""Jobs that process all pending report requests in one run. Repeated requests are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.plans import dashboard, date_range
from balancete.sinks.run import Run
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import CASH_SHEETS
from balancete.sources.tables import read_table


def _read_report_requests(
    spark: SparkSession, data_dir: str, report_type: str
) -> DataFrame:
    return read_table(spark, data_dir, "report_requests").filter(
        F.col("report") == report_type
    )


def range_closings_on_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the closing for each request's shop and date range."""
    with Run(spark, "range_requests", output_dir) as run:
        ledger = read_ledger(spark, data_dir, CASH_SHEETS)
        responses = date_range.requested_closings(
            ledger, _read_report_requests(spark, data_dir, "range")
        )
        return run.replace("range_answers", responses)


def dashboard_on_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the three monthly series for each dashboard request, using the requested year or the default.

    `dashboard_answers` has one row per request, with its data points in an array. Requests for a year without
    purchases are also listed in `unanswered_dashboards`.
    """
    with Run(spark, "dashboard_requests", output_dir) as run:
        series = dashboard.selectable_series(read_ledger(spark, data_dir, CASH_SHEETS))
        responses = dashboard.requested_series(
            series, _read_report_requests(spark, data_dir, "dashboard")
        )
        responses = run.replace("dashboard_answers", responses)
        cause = (
            F.when(F.isnull("ano"), "no_purchases")
            .otherwise("no_purchases_in_year")
            .alias("cause")
        )
        unanswered_requests = responses.filter(F.isnull("year")).select(
            "request_id", "shop_id", "ano", cause
        )
        run.replace("unanswered_dashboards", unanswered_requests)
        points = responses.select("request_id", "shop_id", "year", F.inline("points"))
        return points.select(
            "request_id", "series", "month", "shop_id", "year", "amount"
        )
