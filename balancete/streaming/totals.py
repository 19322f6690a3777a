"""Streaming aggregations. Spark's state store holds the sums, and each batch upserts only the changed rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import union_by_name
from balancete.functions.periods import sunday_week
from balancete.operators.breakdowns import with_overall_shares
from balancete.operators.filters import filter_dated
from balancete.operators.statements import CASH_MEASURES, active_months
from balancete.operators.totals import pivot_by_sheet, sum_columns
from balancete.sinks.keyed import KeyedTableSpec, KeyedTable
from balancete.sinks.run import Run
from balancete.sources.ledger import stream_ledger
from balancete.sources.sheets import CASH_SHEETS, PURCHASES, SIMPLE_BOOK
from balancete.storage import materialize
from balancete.streaming.runner import run_stream

WEEK_KEY = ["shop_id", "week_start"]
WEEKS_PER_WINDOW = 4

MONTHLY_BALANCE = KeyedTableSpec(
    "live_monthly_balance",
    "shop_id bigint, period string, entries bigint, purchases decimal(18,2), costs decimal(18,2), "
    "receipts decimal(18,2), balance decimal(18,2)",
    key=["shop_id", "period"],
    period="period",
    split_batches=False,
)
WEEKLY_SPEND = KeyedTableSpec(
    "live_weekly_spend",
    "shop_id bigint, week_start date, category string, cents bigint, amount decimal(18,2), "
    "week_total decimal(18,2), pct double",
    key=WEEK_KEY,
    period="week_start",
)
ROLLING_PROFIT = KeyedTableSpec(
    "live_rolling_profit",
    "shop_id bigint, window_start date, sales decimal(18,2), expenses decimal(18,2), profit decimal(18,2)",
    key=["shop_id", "window_start"],
    period="window_start",
    split_batches=False,
)


def stream_monthly_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Update each shop's monthly totals and balance as purchases, costs and receipts arrive."""
    with Run(spark, "stream_monthly_balance", output_dir) as run:
        table = run.keyed(MONTHLY_BALANCE)
        monthly_totals = active_months(stream_ledger(spark, data_dir, CASH_SHEETS))
        changes = monthly_totals.select(
            "shop_id", "period", "entries", *money.cent_columns_to_reais(*CASH_MEASURES)
        )
        run_stream(run, changes, table, every=every)
        return table.read()


def restate_weeks(table: KeyedTable, changed: DataFrame, batch: int) -> None:
    """Recompute and upsert each week in `changed` in full, since one category's total affects every share."""
    if table.next_batch() > 0:
        changed = materialize(changed)
        combined = union_by_name(
            [
                changed.withColumnRenamed("cents", "fresh"),
                table.read(changed.select(*WEEK_KEY)),
            ]
        )
        latest_cents = F.coalesce(F.max("fresh"), F.max("cents")).alias("cents")
        changed = (
            combined.repartition(*WEEK_KEY)
            .groupBy(*WEEK_KEY, "category")
            .agg(latest_cents)
        )
    weekly_shares = with_overall_shares(changed, WEEK_KEY)
    table.upsert(
        weekly_shares.select(
            "*", money.amount(), money.reais("whole").alias("week_total")
        ),
        batch,
    )


def stream_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Update each shop's Sunday-to-Saturday spend and category shares as purchases arrive."""
    with Run(spark, "stream_weekly_spend", output_dir) as run:
        table = run.keyed(WEEKLY_SPEND)
        purchases = filter_dated(stream_ledger(spark, data_dir, [PURCHASES]))
        totals = purchases.groupBy(
            "shop_id", sunday_week().alias("week_start"), "category"
        ).agg(*sum_columns("cents"))
        run_stream(run, totals, table, partial(restate_weeks, table), every)
        return table.read().filter(F.isnotnull("category")).drop("cents")


def stream_rolling_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Update simple workbooks' sales, expenses and profit over four-week sliding windows starting each Sunday."""
    with Run(spark, "stream_rolling_profit", output_dir) as run:
        table = run.keyed(ROLLING_PROFIT)
        window_starts = F.array(
            *(
                F.date_sub(sunday_week(), 7 * offset)
                for offset in range(WEEKS_PER_WINDOW)
            )
        )
        entries = filter_dated(stream_ledger(spark, data_dir, SIMPLE_BOOK)).withColumn(
            "window_start", F.explode(window_starts)
        )
        window_totals = (
            pivot_by_sheet(entries, SIMPLE_BOOK, "shop_id", "window_start")
            .withColumn("profit", F.col("sales") - F.col("expenses"))
            .select(
                "shop_id",
                "window_start",
                *money.cent_columns_to_reais("sales", "expenses", "profit")
            )
        )
        run_stream(run, window_totals, table, every=every)
        return table.read()
