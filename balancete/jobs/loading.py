"""Jobs that load entries into stored tables and update those tables incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete import storage
from balancete.functions.columns import union_by_name
from balancete.functions.dates import timestamp_ntz_literal
from balancete.functions.money import cent_columns_to_reais
from balancete.operators.feeds import (
    EDIT_ORDER,
    split_by_arrival_time,
    is_known_edit,
    get_latest_edits,
)
from balancete.operators.statements import CASH_MEASURES, with_balance
from balancete.operators.totals import pivot_monthly_by_sheet
from balancete.sinks.keyed import KeyedTableSpec, KeyedTable
from balancete.sinks.run import Run
from balancete.sinks.seen import SeenIds
from balancete.sources.exported import ORIGIN_COLUMNS, parse_exported_entries
from balancete.sources.headed import read_csv_sheet
from balancete.sources.ledger import published_fields, read_ledger, read_purchases
from balancete.sources.repairs import repaired_cells, reparse_entries_leniently
from balancete.sources.sheets import ALL_SHEETS, CASH_SHEETS, Sheet
from balancete.sources.tables import has_table, read_table
from balancete.storage import materialize

MONTH_KEY = ["shop_id", "period"]

EDITED_PURCHASES = KeyedTableSpec(
    "edited_purchases",
    "entry_id bigint, shop_id bigint, ts timestamp_ntz, category string, item string, "
    "quantity decimal(18,3), amount decimal(18,2), edit_id bigint, edited_at timestamp_ntz",
    key=["entry_id"],
    version=EDIT_ORDER,
)
REFRESHED_TOTALS = KeyedTableSpec(
    "refreshed_totals",
    "shop_id bigint, period string, refresh_no bigint, cut_off timestamp_ntz, new_entries bigint, "
    "balance_before decimal(18,2), purchases decimal(18,2), costs decimal(18,2), receipts decimal(18,2), "
    "balance decimal(18,2)",
    key=MONTH_KEY,
    period="period",
    split_batches=False,
)

# Default boundary between the initial load and late-arriving entries.
DEFAULT_CUT_OFF = datetime(2025, 7, 1)


def load_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day_first: bool = False,
) -> DataFrame:
    """Union the six sheet tables into one typed ledger table, without filtering or deduplication.

    A sheet with no table is read from `<table>.csv`. Set `day_first` if the CSV dates put the day before the month.
    """

    def read_sheet_entries(sheet: Sheet) -> DataFrame:
        csv_path = storage.join_path(data_dir, f"{sheet.table}.csv")
        if storage.exists(spark, csv_path) and not has_table(
            spark, data_dir, sheet.table
        ):
            return read_csv_sheet(spark, csv_path, sheet, day_first)
        return read_ledger(spark, data_dir, [sheet])

    with Run(spark, "load_ledger", output_dir) as run:
        ledger_df = union_by_name(map(read_sheet_entries, ALL_SHEETS)).select(
            "source", "entry_id", "shop_id", "kind", *published_fields()
        )
        return run.replace("ledger", ledger_df)


def load_exported_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load sheets exported as text and return every row with its load status.

    Loaded rows are written to `exported_ledger`, and rejected rows to `exported_quarantine` with their raw cells.
    `date_formats` lists additional Spark datetime patterns to accept.
    """
    with Run(spark, "load_exported_sheets", output_dir) as run:
        is_loaded = F.col("status") == "loaded"
        parsed_df = parse_exported_entries(
            read_table(spark, data_dir, "sheet_rows"), date_formats
        )
        parsed_df = materialize(
            parsed_df.withColumn("cells", F.when(~is_loaded, F.col("cells")))
        )
        result_df = parsed_df.select(
            *ORIGIN_COLUMNS, "status", "kind", *published_fields()
        )
        run.replace("exported_ledger", result_df.filter(is_loaded).drop("status"))
        run.replace(
            "exported_quarantine",
            parsed_df.filter(~is_loaded).select(
                *ORIGIN_COLUMNS, "sheet_name", "status", "cells"
            ),
        )
        return result_df


def repair_exported_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Repair alternative date formats, unflagged day-first dates and Brazilian-formatted amounts, listing each repair.

    Rows that `load_exported_sheets` loads, or rejects only for their date, are reparsed and written to
    `repaired_ledger`. Rows whose date is still unparseable go to `unresolved_rows` with their raw cells; an entry
    with an unparseable amount is kept with a null amount. `date_formats` lists additional Spark datetime patterns.
    """
    with Run(spark, "repair_exported_cells", output_dir) as run:
        parsed_df = reparse_entries_leniently(
            read_table(spark, data_dir, "sheet_rows"), date_formats
        )
        has_invalid_date = F.isnotnull("date") & F.isnull("ts")
        run.replace(
            "repaired_ledger",
            parsed_df.filter(~has_invalid_date).select(
                *ORIGIN_COLUMNS, "kind", *published_fields()
            ),
        )
        run.replace(
            "unresolved_rows",
            parsed_df.filter(has_invalid_date).select(
                *ORIGIN_COLUMNS, "sheet_name", "cells"
            ),
        )
        return run.replace("cell_repairs", repaired_cells(parsed_df))


def merge_edits(purchases_table: KeyedTable, edits_df: DataFrame) -> None:
    """Upsert one batch of edits. The table keeps the latest edit of each entry, regardless of arrival order."""
    latest_edits_df = get_latest_edits(edits_df).select(
        "entry_id", "shop_id", *published_fields(), *EDIT_ORDER, "is_delete"
    )
    purchases_table.upsert(latest_edits_df, delete_if=F.col("is_delete"))


def merge_purchase_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the stored purchases, in arrival order.

    Edits merged by a previous run are skipped. Edits with any other operation type are written to `refused_edits`.
    """
    with Run(spark, "merge_purchase_edits", output_dir) as run:
        purchases_table = run.keyed(EDITED_PURCHASES)
        if purchases_table.next_batch() == 0:
            purchases_table.upsert(
                read_purchases(spark, data_dir).select(
                    "entry_id", "shop_id", *published_fields()
                )
            )
        edits_df = read_table(spark, data_dir, "compra_edits")
        run.replace("refused_edits", edits_df.filter(~is_known_edit()).distinct())
        merged_ids = SeenIds(run, "merged_edits", F.col("edit_id"))
        if (new_ids_df := merged_ids.news(edits_df)) is not None:
            for batch_df in split_by_arrival_time(
                merged_ids.new_rows(edits_df, new_ids_df), "received_at", batches
            ):
                merge_edits(purchases_table, batch_df)
            merged_ids.table.upsert(new_ids_df)
        return purchases_table.read().drop("edited_at")


def _upsert_monthly_totals(
    totals_table: KeyedTable,
    ledger_df: DataFrame,
    refresh_no: int,
    until: datetime | None,
) -> None:
    cut_off = (
        F.max("saved_at") + F.expr("INTERVAL 1 MICROSECOND")
        if until is None
        else timestamp_ntz_literal(until)
    )
    increments_df = with_balance(
        pivot_monthly_by_sheet(ledger_df, CASH_SHEETS, cut_off=cut_off)
    ).select(
        *MONTH_KEY,
        "cut_off",
        F.col("entries").alias("new_entries"),
        *cent_columns_to_reais(*CASH_MEASURES),
    )
    previous_df = totals_table.read().select(
        *MONTH_KEY, F.struct("cut_off", *CASH_MEASURES).alias("earlier")
    )
    updated_columns = {
        "refresh_no": F.lit(refresh_no),
        "cut_off": F.greatest("cut_off", "earlier.cut_off"),
        "balance_before": F.col("earlier.balance"),
        **{
            name: F.col(name) + F.zeroifnull(f"earlier.{name}")
            for name in CASH_MEASURES
        },
    }
    totals_table.upsert(
        increments_df.join(previous_df, MONTH_KEY, "left").withColumns(updated_columns),
        refresh_no,
    )


def refresh_monthly_totals(
    totals_table: KeyedTable,
    processed_ids: SeenIds,
    ledger_df: DataFrame,
    until: datetime | None = None,
) -> DataFrame:
    """Add entries not yet in `processed_ids` to the monthly totals, optionally only those saved before `until`.

    Entries are tracked by ID because a late-arriving entry can have any `saved_at`. IDs are recorded first,
    and a refresh interrupted after that step is completed by the next one, so each entry is counted exactly once.
    Returns all months, each marked as new, restated or unchanged by this refresh.
    """
    refresh_no = totals_table.next_batch()
    if processed_ids.table.next_batch() > refresh_no:
        _upsert_monthly_totals(
            totals_table,
            processed_ids.new_rows(ledger_df, processed_ids.table.changes(refresh_no)),
            refresh_no,
            until,
        )
        refresh_no += 1
    new_ids_df = processed_ids.news(
        ledger_df
        if until is None
        else ledger_df.filter(F.col("saved_at") < timestamp_ntz_literal(until))
    )
    if new_ids_df is not None:
        processed_ids.table.upsert(new_ids_df, refresh_no)
        _upsert_monthly_totals(
            totals_table,
            processed_ids.new_rows(ledger_df, new_ids_df),
            refresh_no,
            until,
        )

    is_unchanged = F.col("refresh_no") < refresh_no
    state = (
        F.when(is_unchanged, "unchanged")
        .when(F.isnull("balance_before"), "new")
        .otherwise("restated")
    )
    return totals_table.read().select(
        *MONTH_KEY,
        state.alias("state"),
        F.when(is_unchanged, 0).otherwise(F.col("new_entries")).alias("new_entries"),
        F.when(is_unchanged, F.col("balance"))
        .otherwise(F.col("balance_before"))
        .alias("balance_before"),
        *CASH_MEASURES,
    )


def refresh_after_late_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Incrementally update the stored monthly totals with new entries and show which months were restated.

    If no totals are stored yet, they are first initialized from the entries saved before `cut_off`.
    """
    with Run(spark, "refresh_after_late_entries", output_dir) as run:
        ledger_df = read_ledger(spark, data_dir, CASH_SHEETS)
        totals_table = run.keyed(REFRESHED_TOTALS)
        processed_ids = SeenIds(
            run, "counted_entries", F.col("entry_id"), F.col("source")
        )
        if totals_table.next_batch() == 0:
            refresh_monthly_totals(
                totals_table, processed_ids, ledger_df, until=cut_off
            )
        return refresh_monthly_totals(totals_table, processed_ids, ledger_df)
