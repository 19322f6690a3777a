"""Streaming alerts for duplicate purchases saved within a week of each other."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete import storage
from balancete.functions.money import reais
from balancete.functions.periods import monday_week
from balancete.operators.filters import filter_dated
from balancete.operators.joins import semi_join
from balancete.sinks.keyed import KeyedTableSpec
from balancete.sinks.run import Run
from balancete.sources.ledger import stream_ledger
from balancete.sources.sheets import PURCHASES
from balancete.storage import materialize
from balancete.streaming.runner import run_stream

DEDUP_COLUMNS = ("shop_id", "ts", "cents", "millis", "category", "item")
DUPLICATE_WINDOW = timedelta(hours=168)
COPIES_PER_SALT_BUCKET = 256

DUPLICATE_ALERTS = KeyedTableSpec(
    "duplicate_alerts",
    "first_entry_id bigint, second_entry_id bigint, shop_id bigint, amount decimal(18,2), seconds_apart bigint",
    key=(),
)
SEEN_PURCHASES = "seen_purchases"


def _find_duplicate_candidates(entries: DataFrame) -> DataFrame:
    """Return entries in duplicate hash groups that include a new entry, with the salt bucket count in `lanes`."""
    hashed = entries.withColumn("hash", F.xxhash64(*DEDUP_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("hash")
        .agg(
            F.count("*").alias("copies"),
            F.ceil(F.count_if("is_new") / COPIES_PER_SALT_BUCKET).alias("lanes"),
        )
        .filter((F.col("copies") > 1) & (F.col("lanes") > 0))
    )
    return hashed.join(materialize(duplicate_hashes), "hash").select(
        F.struct(*DEDUP_COLUMNS).alias("content"),
        monday_week("saved_at").alias("week"),
        "lanes",
        "is_new",
        F.struct("saved_at", "entry_id").alias("entry"),
    )


def find_duplicates(entries: DataFrame) -> DataFrame:
    """Return an alert for each duplicate pair saved at most 168 hours apart where at least one entry `is_new`.

    New entries are joined only to their duplicates in the same and adjacent weeks, so the cost scales with
    the number of alerts. Hot keys are salted to spread the skewed join across tasks.
    """
    candidates = materialize(_find_duplicate_candidates(entries))
    salt = F.pmod(F.xxhash64("entry.entry_id"), F.col("lanes")).alias("lane")
    new_entries = candidates.filter("is_new").select(
        "content", "week", salt, F.col("entry").alias("arrival")
    )
    # When both entries are new the earlier one raises the alert, so only old ones are replicated to the next week.
    max_week = F.when(F.col("is_new"), F.col("week")).otherwise(F.date_add("week", 7))
    replicated = (
        candidates.withColumn(
            "week",
            F.explode(
                F.array_distinct(F.array(F.date_sub("week", 7), "week", max_week))
            ),
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .hint("merge")
    )
    first = F.least("arrival", "entry")
    second = F.greatest("arrival", "entry")
    time_gap = second.saved_at - first.saved_at
    return (
        new_entries.join(replicated, ["content", "week", "lane"])
        .filter(
            (~F.col("is_new") | (F.col("arrival") < F.col("entry")))
            & (time_gap <= F.lit(DUPLICATE_WINDOW))
        )
        .select(
            first.entry_id.alias("first_entry_id"),
            second.entry_id.alias("second_entry_id"),
            "content.shop_id",
            reais("content.cents").alias("amount"),
            time_gap.cast("bigint").alias("seconds_apart"),
        )
    )


def read_candidate_originals(
    history_dir: str, new_entries: DataFrame, batch: int
) -> DataFrame:
    """Read possible matches for `new_entries` from earlier batches, pruning to the same and adjacent weeks."""
    spark = new_entries.sparkSession
    week = monday_week("saved_at")
    weeks = new_entries.select(
        F.explode(
            F.array(F.date_sub(week, 7), week, F.date_add(week, 7)).cast(
                "array<string>"
            )
        )
    )
    folders = (
        storage.join_path(history_dir, f"week={day}")
        for (day,) in weeks.distinct().collect()
    )
    if not (folders := [folder for folder in folders if storage.exists(spark, folder)]):
        return new_entries.limit(0)
    history = (
        spark.read.option("basePath", history_dir)
        .parquet(*folders)
        .filter(F.col("batch") < batch)
    )
    return semi_join(
        history.select(*new_entries.columns), new_entries, ["shop_id", "ts", "cents"]
    )


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per pair of duplicate purchases saved within a week, regardless of when either arrives.

    Earlier entries are stored in a table rather than in streaming join state because they must never expire.
    """
    with Run(spark, "stream_duplicate_alerts", output_dir) as run:
        alerts = run.keyed(DUPLICATE_ALERTS)

        def process_batch(batch_df: DataFrame, batch: int) -> None:
            new_entries = materialize(batch_df)
            history = read_candidate_originals(
                run.path(SEEN_PURCHASES), new_entries, batch
            ).withColumn("is_new", F.lit(False))
            new_alerts = find_duplicates(
                new_entries.withColumn("is_new", F.lit(True)).unionByName(history)
            )
            partition_cols = {"week": monday_week("saved_at"), "batch": F.lit(batch)}
            run.replace_periods(
                SEEN_PURCHASES, new_entries.withColumns(partition_cols), *partition_cols
            )
            alerts.upsert(new_alerts, batch)

        purchases = filter_dated(stream_ledger(spark, data_dir, [PURCHASES]))
        valid_purchases = purchases.filter(F.isnotnull("cents")).select(
            "entry_id", "saved_at", *DEDUP_COLUMNS
        )
        run_stream(run, valid_purchases, alerts, process_batch, every)
        return alerts.read()
