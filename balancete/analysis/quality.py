"""Data quality checks for the ledger and the reports derived from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from balancete.functions import money
from balancete.functions.columns import union_by_name
from balancete.functions.periods import day, month_index, month_period
from balancete.functions.text import is_blank, trim_to_null
from balancete.operators.breakdowns import numbered
from balancete.operators.filters import filter_dated, is_from_sheets
from balancete.operators.totals import (
    month_key,
    sum_columns,
    totals_by,
    totals_by_month,
)
from balancete.sources.ledger import read_ledger, read_purchases, to_ledger
from balancete.sources.sheets import (
    ALL_SHEETS,
    CASH_SHEETS,
    FULL_BOOK,
    PURCHASES,
    Sheet,
)
from balancete.sources.tables import read_table

LATE_AFTER_DAYS = 30


def profile_sheet(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Count the rows of a sheet's table that fail each data quality check, per shop. The counts may overlap."""
    amount_column = sheet.column("amount")
    is_amount_missing = (
        is_blank(amount_column)
        if isinstance(df.schema[amount_column].dataType, StringType)
        else F.isnull(amount_column)
    )
    label = F.col("label")
    issue_conditions = {
        "undated": F.isnull("ts"),
        "blank_amounts": F.col("no_amount"),
        "bad_amounts": F.isnull("cents") & ~F.col("no_amount"),
        "negative_amounts": F.col("cents") < 0,
        "blank_labels": label.isNull() & F.lit("category" in sheet.headers),
        "padded_labels": label != F.col("category"),
        "late": F.datediff(day("saved_at"), day()) > LATE_AFTER_DAYS,
    }
    return (
        to_ledger(df, sheet, is_amount_missing.alias("no_amount"))
        .withColumn("label", trim_to_null("category"))
        .groupBy("shop_id", "source")
        .agg(
            F.count("*").alias("entries"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.min(day()).alias("first_day"),
            F.max(day()).alias("last_day"),
        )
    )


def ledger_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's sheets for missing dates, invalid amounts, blank or padded labels and late entries."""
    return union_by_name(
        profile_sheet(read_table(spark, data_dir, sheet.table), sheet)
        for sheet in ALL_SHEETS
    )


def summarize_exclusion_reasons(ledger: DataFrame) -> DataFrame:
    """Aggregate each sheet's amounts by the first reason that excludes them from the monthly breakdowns."""
    is_unlabelled = (is_from_sheets(*CASH_SHEETS) & F.isnull("category")).alias(
        "is_unlabelled"
    )
    monthly_totals = totals_by(
        ledger, "shop_id", "source", month_key(), is_unlabelled
    ).repartition("shop_id")
    has_purchases = F.bool_or(is_from_sheets(PURCHASES))
    reason = (
        F.when(F.isnull("month_start"), "undated")
        .when(
            ~has_purchases.over(Window.partitionBy("shop_id", F.year("month_start"))),
            "no_purchase_year",
        )
        .when(
            ~has_purchases.over(Window.partitionBy("shop_id", "month_start")),
            "no_purchase_month",
        )
        .when(F.col("is_unlabelled"), "unlabelled")
        .otherwise("reported")
    )
    by_reason = monthly_totals.withColumn("reason", reason).groupBy(
        "shop_id", "source", "reason"
    )
    return by_reason.agg(*sum_columns("entries", "cents")).select(
        "shop_id", "source", "reason", "entries", money.amount()
    )


def unreported_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amounts silently excluded from the monthly reports and their breakdowns, by reason."""
    return summarize_exclusion_reasons(read_ledger(spark, data_dir, FULL_BOOK))


def find_duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return one row per group of dated, priced entries that are identical except for id and save timestamp."""
    groups = (
        filter_dated(ledger)
        .groupBy("source", "shop_id", "ts", "cents", "millis", "category", "item")
        .agg(
            F.min("entry_id").alias("first_entry_id"), F.count("cents").alias("copies")
        )
    )
    return groups.filter(F.col("copies") > 1).select(
        "source",
        "first_entry_id",
        "shop_id",
        "ts",
        F.col("category").alias("label"),
        money.amount(),
        "copies",
        money.reais(F.col("cents") * (F.col("copies") - 1)).alias("excess"),
    )


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate entries and the amount by which they inflate the totals."""
    return find_duplicate_groups(read_ledger(spark, data_dir, CASH_SHEETS))


def find_isolated_months(purchases: DataFrame, min_gap: int = 3) -> DataFrame:
    """Find months at least `min_gap` months from the shop's nearest other purchase month (the earlier on ties)."""
    shop_window = Window.partitionBy("shop_id").orderBy("month_start")

    def build_neighbour_struct(month):
        gap = F.abs(month_index(month) - month_index("month_start")).alias("gap_months")
        return F.when(
            month.isNotNull(),
            F.struct(gap, month_period(month).alias("nearest_period")),
        )

    adjacent_months = {
        "before": F.lag("month_start").over(shop_window),
        "after": F.lead("month_start").over(shop_window),
    }
    return (
        totals_by_month(purchases, "shop_id")
        .withColumns(adjacent_months)
        .withColumn(
            "nearest",
            F.least(*(build_neighbour_struct(F.col(name)) for name in adjacent_months)),
        )
        .filter(F.col("nearest.gap_months") >= min_gap)
        .select(
            "shop_id",
            "period",
            "nearest.nearest_period",
            "nearest.gap_months",
            "entries",
            money.amount(),
        )
    )


def stray_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated purchase months, usually mistyped dates, that would each produce a spurious report."""
    return find_isolated_months(read_purchases(spark, data_dir))


def sample_entries_by_month(entries: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a uniform stratified sample of up to `size` entries per shop and month, with sampling weights.

    Entries are ordered by a seeded hash of their id, so the sample is deterministic. Each task keeps only
    its local top `size` rows per stratum, which avoids shuffling all of a large shop's entries.
    """
    stratum_keys = ["shop_id", "month_start"]
    dated_entries = filter_dated(entries).select(
        "shop_id", month_key(), "entry_id", "cents"
    )
    stratum_sizes = dated_entries.groupBy(*stratum_keys).agg(
        F.count("*").alias("population")
    )
    sampled = numbered(
        dated_entries, stratum_keys, F.xxhash64(F.lit(seed), "entry_id"), "entry_id"
    ).filter(F.col("seq") <= size)
    return sampled.join(stratum_sizes, stratum_keys).select(
        "shop_id",
        month_period("month_start").alias("period"),
        F.col("seq").alias("pick_no"),
        "population",
        (F.col("population") / F.least("population", F.lit(size))).alias("weight"),
        "entry_id",
        money.amount(),
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each shop's monthly purchases, to check against paper receipts."""
    return sample_entries_by_month(read_purchases(spark, data_dir), size, seed)
