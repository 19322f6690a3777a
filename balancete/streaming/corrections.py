"""Incrementally update monthly purchase totals from entry-level edits and new workbook versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.columns import union_by_name, explode_records
from balancete.functions.money import reais
from balancete.functions.periods import month_period, month_start
from balancete.operators.feeds import EDIT_ORDER, get_latest_edits
from balancete.operators.totals import month_key, sum_columns
from balancete.sinks.keyed import KeyedTableSpec, KeyedTable, get_latest_records
from balancete.sinks.run import Run
from balancete.sources import workbooks
from balancete.sources.ledger import read_purchases
from balancete.sources.sheets import PURCHASES
from balancete.sources.tables import stream_table
from balancete.sources.workbooks import REJECTION_SCHEMA, UPLOAD_ORDER
from balancete.storage import materialize
from balancete.streaming.runner import FIRST_BATCH, run_stream

MONTH_KEY = ["shop_id", "month_start"]

CORRECTED_ENTRIES = KeyedTableSpec(
    "corrected_entries",
    "entry_id bigint, edited_at timestamp_ntz, edit_id bigint, shop_id bigint, month_start date, cents bigint",
    key=["entry_id"],
)
CORRECTED_TOTALS = KeyedTableSpec(
    "live_corrected_totals",
    "shop_id bigint, month_start date, entries bigint, cents bigint",
    key=MONTH_KEY,
    period="month_start",
)
UPLOADED_MONTHS = KeyedTableSpec(
    "live_uploaded_months",
    "shop_id bigint, period string, workbook_id bigint, entries bigint, purchases decimal(18,2), "
    "uploaded_at timestamp_ntz",
    key=["shop_id"],
    version=UPLOAD_ORDER,
)
REJECTED_UPLOADS = KeyedTableSpec("refused_uploads", REJECTION_SCHEMA, key=())


def apply_edits(
    entries: KeyedTable, totals: KeyedTable, edits: DataFrame, batch: int
) -> None:
    """Retract each edited entry from its old month's totals and add it to its new month's totals.

    `entries` stores each entry's current contribution and last applied edit. Deleted or undated entries have
    a null month. Edits that are not newer than the stored one are ignored.
    """
    new_state = F.struct(
        *EDIT_ORDER,
        "shop_id",
        F.when(~F.col("is_delete"), month_start()).alias("month_start"),
        "cents"
    )
    latest_edits = materialize(
        get_latest_edits(edits).select("entry_id", new_state.alias("now"))
    )
    # Most edits target recent entries, so an ID range filter lets the scan skip older files.
    min_id, max_id = latest_edits.agg(F.min("entry_id"), F.max("entry_id")).first()
    stored_entries = (
        entries.read(latest_edits.select("entry_id"), before=batch)
        .filter(F.col("entry_id").between(min_id, max_id))
        .select("entry_id", F.struct(*EDIT_ORDER, *MONTH_KEY, "cents").alias("was"))
    )
    changes = materialize(
        latest_edits.join(stored_entries, "entry_id", "left").filter(
            F.isnull("was") | (F.col("now") > F.col("was"))
        )
    )
    entries.upsert(changes.select("entry_id", "now.*"), batch)

    deltas = (
        changes.select(
            explode_records(
                ["entries", "entry"], [(1, F.col("now")), (-1, F.col("was"))]
            )
        )
        .filter(F.isnotnull("entry.month_start"))
        .select("entry.*", "entries")
        .select(
            *MONTH_KEY, "entries", (F.col("entries") * F.col("cents")).alias("cents")
        )
    )
    monthly_totals = (
        union_by_name([deltas, totals.read(deltas.select(*MONTH_KEY))])
        .groupBy(*MONTH_KEY)
        .agg(*sum_columns("entries", "cents"))
    )
    totals.upsert(monthly_totals, batch, delete_if=F.col("entries") == 0)


def stream_corrected_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain monthly purchase totals from a change feed that may contain duplicate or out-of-order edits."""
    with Run(spark, "stream_corrected_totals", output_dir) as run:
        entries = run.keyed(CORRECTED_ENTRIES)
        totals = run.keyed(CORRECTED_TOTALS)
        entries.upsert(
            read_purchases(spark, data_dir).select("*", month_key()), batch=0
        )
        by_month = (
            entries.read(before=FIRST_BATCH)
            .filter(F.isnotnull("month_start"))
            .groupBy(*MONTH_KEY)
        )
        totals.upsert(
            by_month.agg(F.count("*").alias("entries"), *sum_columns("cents")), batch=0
        )

        edits = stream_table(spark, data_dir, "compra_edits")
        run_stream(run, edits, totals, partial(apply_edits, entries, totals), every)
        return totals.read().select(
            "shop_id",
            month_period("month_start").alias("period"),
            "entries",
            reais("cents").alias("purchases"),
        )


def stream_workbook_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Replace a shop's monthly purchase totals whenever a newer valid version of its workbook arrives.

    Invalid uploads are quarantined in `refused_uploads`. Each version includes a row with a null period, so
    even a workbook without dated purchases replaces the previous version's totals.
    """
    with Run(spark, "stream_workbook_uploads", output_dir) as run:
        table = run.keyed(UPLOADED_MONTHS)
        quarantine = run.keyed(REJECTED_UPLOADS)

        def upsert_workbooks(uploads: DataFrame, batch: int) -> None:
            monthly_totals = materialize(
                workbooks.propagate_errors(
                    workbooks.aggregate_sheet_months(uploads, [PURCHASES])
                )
            )
            quarantine.upsert(workbooks.get_rejected_sheets(monthly_totals), batch)
            latest_valid = get_latest_records(
                monthly_totals.filter(F.isnull("fault")), ["shop_id"], UPLOAD_ORDER
            )
            table.upsert(
                latest_valid.withColumns(
                    {"period": month_period(), "purchases": reais("cents")}
                ),
                batch,
            )

        run_stream(
            run,
            stream_table(spark, data_dir, "workbooks"),
            table,
            upsert_workbooks,
            every,
        )
        return table.read().filter(F.isnotnull("period")).drop("uploaded_at")
