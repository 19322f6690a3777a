"""Change tracking: balance drift since a report was generated, and diffs between workbook uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.columns import union_by_name
from balancete.functions.money import cent_columns_to_reais, reais
from balancete.operators.filters import filter_dated
from balancete.operators.joins import semi_join
from balancete.operators.ordered import scan_groups
from balancete.operators.totals import (
    SHOP_KEY,
    cash_flow,
    month_key,
    sum_columns,
    total,
)
from balancete.sources import workbooks
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import CASH_SHEETS, PURCHASES
from balancete.sources.tables import read_table
from balancete.sources.workbooks import UPLOAD_ORDER
from balancete.storage import materialize


def compute_balance_drift(ledger: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Compare the month's balance as of each successful monthly report run with its current balance.

    Report runs are unioned with the month's save events and read their balance from a running total
    ordered by time, so a month is aggregated only once however often it was reported.
    """
    shop_month_keys = ["shop_id", "year", "month"]
    save_events = (
        filter_dated(ledger, CASH_SHEETS)
        .groupBy("shop_id", month_key(), F.col("saved_at").alias("at"))
        .agg(F.count("*").alias("entries"), total(cash_flow()).alias("net"))
        .withColumns(
            {
                "year": F.year("month_start"),
                "month": F.month("month_start"),
                "is_report": F.lit(False),
            }
        )
        .drop("month_start")
    )
    is_successful_monthly_run = (F.col("report") == "monthly") & (
        F.col("outcome") == "ok"
    )
    report_events = (
        report_runs.filter(
            is_successful_monthly_run & F.isnotnull("ano") & F.col("mes").between(1, 12)
        )
        .select("shop_id", "ano", "mes", "logged_at", F.lit(True))
        .toDF(*shop_month_keys, "at", "is_report")
        .distinct()
    )
    running_totals = scan_groups(
        union_by_name(
            [semi_join(save_events, report_events, shop_month_keys), report_events]
        ),
        shop_month_keys,
        ["at", "is_report"],
        running={"balance_then": "net", "entries_then": "entries"},
        overall={"balance_now": "net", "entries_now": "entries"},
    )
    return running_totals.filter("is_report").select(
        *shop_month_keys,
        F.col("at").alias("logged_at"),
        *cent_columns_to_reais("balance_then", "balance_now"),
        reais(F.col("balance_now") - F.col("balance_then")).alias("drift"),
        (F.col("entries_now") - F.col("entries_then")).alias("later_entries"),
    )


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time balance and the current balance for every generated monthly report."""
    ledger = read_ledger(spark, data_dir, CASH_SHEETS)
    return compute_balance_drift(ledger, read_table(spark, data_dir, "report_runs"))


def diff_sheet_versions(entries: DataFrame) -> DataFrame:
    """Count the entries kept, added and removed in each valid upload relative to the previous one.

    Expects the output of `parse_sheet_entries` for a single sheet. Entries are compared as multisets,
    by content and number of occurrences, ignoring row position.
    """
    content = F.when(
        F.isnotnull("row_no"), F.struct("ts", "item", "category", "millis", "cents")
    )
    content_counts = materialize(
        entries.groupBy(
            "shop_id", *UPLOAD_ORDER, "fault", content.alias("content")
        ).agg(F.count("row_no").alias("entries"), *sum_columns("cents"))
    )
    valid_versions = (
        content_counts.groupBy("shop_id", *UPLOAD_ORDER)
        .agg(F.count("fault").alias("faults"), *sum_columns("entries", "cents"))
        .filter(F.col("faults") == 0)
    )
    previous_version = {"previous": F.struct(*UPLOAD_ORDER, "entries", "cents")}
    version_pairs = materialize(
        scan_groups(
            valid_versions, SHOP_KEY, UPLOAD_ORDER, highest_before=previous_version
        )
        .filter(F.isnotnull("previous"))
        .withColumn("previous_id", F.col("previous.workbook_id"))
    )
    previous_counts = content_counts.select(
        F.col("workbook_id").alias("previous_id"),
        "content",
        F.col("entries").alias("earlier"),
    )
    unchanged_counts = (
        content_counts.join(
            version_pairs.select("workbook_id", "previous_id"), "workbook_id"
        )
        .join(previous_counts, ["previous_id", "content"])
        .groupBy("workbook_id")
        .agg(F.sum(F.least("entries", "earlier")).alias("kept"))
    )
    num_unchanged = F.zeroifnull("kept")
    return version_pairs.join(unchanged_counts, "workbook_id", "left").select(
        "workbook_id",
        "shop_id",
        "previous_id",
        num_unchanged.alias("kept"),
        (F.col("entries") - num_unchanged).alias("added"),
        (F.col("previous.entries") - num_unchanged).alias("removed"),
        reais(F.col("cents") - F.col("previous.cents")).alias("amount_change"),
    )


def workbook_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the purchases sheet between consecutive uploads of each shop's workbook."""
    return diff_sheet_versions(
        workbooks.parse_sheet_entries(
            workbooks.read_uploads(spark, data_dir), [PURCHASES]
        )
    )
