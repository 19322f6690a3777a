"""Approximate aggregates across all shops using fixed-size sketches. Only sketches are shuffled, not raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.money import reais
from balancete.functions.periods import month_period, year_period
from balancete.functions.text import trim_to_null
from balancete.operators.filters import filter_dated, filter_named_items
from balancete.operators.spelling import with_folded
from balancete.operators.totals import month_key, sum_columns
from balancete.sources.ledger import read_ledger, read_purchases
from balancete.sources.sheets import CASH_SHEETS

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# KLL sketches are exact up to this many entries; beyond that, the rank error is under 0.1%.
QUANTILE_SKETCH_SIZE = 4_096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error in an item's count is well under 0.1% of all entries, so a 0.75% threshold includes every item with
# a share of at least 1% and none below 0.5%. No more than 134 items can exceed the threshold.
TRACKED_ITEMS = 10_000
MIN_HEAVY_HITTER_SHARE = 0.0075
CANDIDATE_ITEMS = 200
# Partial sketches are first merged within this many salt buckets, so no single task has to merge them all.
NUM_SALT_BUCKETS = 512


def _salt_bucket() -> Column:
    return (F.spark_partition_id() % NUM_SALT_BUCKETS).alias("lane")


def estimate_distinct_counts(purchases: DataFrame) -> DataFrame:
    """Estimate distinct trimmed items and shops per period. Years and 'all' are merged from monthly HLL sketches."""
    sketch_inputs = {
        "distinct_items": trim_to_null("item"),
        "distinct_shops": F.col("shop_id"),
    }
    monthly_sketches = (
        filter_dated(purchases)
        .groupBy(month_key(), _salt_bucket())
        .agg(
            F.count("*").alias("entries"),
            *(
                F.hll_sketch_agg(value, HLL_LOG_REGISTERS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    periods = F.array(
        month_period("month_start"), year_period("month_start"), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(*sum_columns("entries"), *estimates)
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct purchased items and purchasing shops per month, per year and overall."""
    return estimate_distinct_counts(read_purchases(spark, data_dir))


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate quantiles per sheet, normalized category and year."""
    partial_sketches = (
        with_folded(filter_dated(ledger).filter(F.isnotnull("cents")), "category")
        .groupBy("source", "category", F.year("ts").alias("year"), _salt_bucket())
        .agg(
            F.count("*").alias("entries"),
            F.min("cents").alias("lowest"),
            F.max("cents").alias("highest"),
            F.kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    amount_aggs = {
        "min_amount": F.min("lowest"),
        "max_amount": F.max("highest"),
        **quantiles,
    }
    group_stats = partial_sketches.groupBy("source", "category", "year").agg(
        *sum_columns("entries"),
        *(cents.alias(name) for name, cents in amount_aggs.items()),
    )
    return group_stats.withColumns({name: reais(name) for name in amount_aggs})


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate entry amount quantiles per sheet, category and year across all shops, for use as benchmarks."""
    return estimate_amount_quantiles(read_ledger(spark, data_dir, CASH_SHEETS))


def find_heavy_hitters(purchases: DataFrame) -> DataFrame:
    """Find the trimmed items that account for roughly 1% or more of a year's entries, in a single pass."""
    partial_sketches = (
        filter_named_items(filter_dated(purchases))
        .groupBy(F.year("ts").alias("year"), _salt_bucket())
        .agg(
            F.count("*").alias("year_entries"),
            F.expr(f"approx_top_k_accumulate(item, {TRACKED_ITEMS})").alias("sketch"),
        )
    )
    candidates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {CANDIDATE_ITEMS})"
    )
    yearly_top_k = partial_sketches.groupBy("year").agg(
        *sum_columns("year_entries"), candidates.alias("candidates")
    )
    return yearly_top_k.select(
        "year",
        F.inline("candidates").alias("item", "estimated_entries"),
        "year_entries",
    ).filter(
        F.col("estimated_entries") >= F.col("year_entries") * MIN_HEAVY_HITTER_SHARE
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequently purchased items across all shops, without an exact count per spelling."""
    return find_heavy_hitters(read_purchases(spark, data_dir))
