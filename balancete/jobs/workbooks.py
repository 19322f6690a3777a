"""Jobs that read Excel files from a `workbooks` table or a directory of .xlsx files.

Each job parses a file once. An invalid file or sheet is recorded with its failure reason and never blocks the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.feeds import split_by_arrival_time
from balancete.operators.filters import is_from_sheets
from balancete.plans import books
from balancete.sinks.keyed import KeyedTableSpec, KeyedTable, get_latest_records
from balancete.sinks.run import Run
from balancete.sinks.seen import SeenIds
from balancete.sources import workbooks
from balancete.sources.ledger import published_fields, read_ledger, to_sheet_table
from balancete.sources.sheets import (
    ALL_SHEETS,
    CASH_SHEETS,
    COSTS,
    PROFIT_SHEETS,
    SALES,
)
from balancete.sources.tables import read_table
from balancete.sources.workbooks import (
    REJECTION_SCHEMA,
    UPLOAD_COLUMNS,
    UPLOAD_ORDER,
    read_uploads,
)
from balancete.storage import materialize

SHEET_KEY = ("shop_id", "sheet_name")

CURRENT_LEDGER = KeyedTableSpec(
    "current_ledger",
    "shop_id bigint, sheet_name string, uploaded_at timestamp_ntz, workbook_id bigint, row_no int, "
    "kind string, ts timestamp_ntz, category string, item string, quantity decimal(18,3), amount decimal(18,2)",
    key=SHEET_KEY,
    version=UPLOAD_ORDER,
)
UNUSABLE_SHEETS = KeyedTableSpec(
    "unusable_sheets", REJECTION_SCHEMA, key=["workbook_id", "sheet_name"]
)


def scan_named_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sheet: str = COSTS.name,
) -> DataFrame:
    """Read the typed cells of one sheet, by exact name, from every file. `unscanned_files` lists the skipped files."""
    with Run(spark, "scan_named_sheet", output_dir) as run:
        return _scan_workbook_cells(run, read_uploads(spark, data_dir), sheet).drop(
            "sheet_name"
        )


def scan_first_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the typed cells of every file's first sheet, regardless of its name."""
    with Run(spark, "scan_first_sheet", output_dir) as run:
        return _scan_workbook_cells(
            run, read_uploads(spark, data_dir), workbooks.FIRST_SHEET
        )


def _scan_workbook_cells(run: Run, uploads: DataFrame, sheet: str) -> DataFrame:
    blocks = materialize(workbooks.unpack_sheets(uploads, [sheet]))
    failed_files = run.replace(
        "unscanned_files",
        blocks.filter(F.isnotnull("fault")).select(*UPLOAD_COLUMNS, "fault", "error"),
    )
    return run.replace(
        "scanned_cells",
        workbooks.parse_typed_cells(
            blocks.join(failed_files, "workbook_id", "left_anti")
        ),
    )


def source_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit whether every shop has a readable file with the sheets and headers that its layout requires."""
    with Run(spark, "source_check", output_dir) as run:
        audit = books.audit_uploads(
            read_table(spark, data_dir, "shops"), read_uploads(spark, data_dir)
        )
        return run.replace("source_check", audit)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid sheets of every file into one typed ledger. Invalid sheets are listed in `quarantined_sheets`."""
    with Run(spark, "ingest_workbooks", output_dir) as run:
        parsed_rows = materialize(
            workbooks.parse_sheet_entries(read_uploads(spark, data_dir), ALL_SHEETS)
        )
        rejected_sheets = run.replace(
            "quarantined_sheets", workbooks.get_rejected_sheets(parsed_rows)
        )
        accepted_rows = workbooks.filter_accepted_sheets(
            parsed_rows, rejected_sheets
        ).filter(F.isnotnull("row_no"))
        ledger = accepted_rows.select(
            "workbook_id",
            "sheet_name",
            "row_no",
            "shop_id",
            "kind",
            *published_fields(),
        )
        return run.replace("workbook_ledger", ledger)


def workbooks_to_sheet_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shop's latest valid sheets as the six sheet tables, so that any query can run on Excel workbooks.

    The output directory can then be used as an input directory. Invalid sheets are listed in `quarantined_sheets`.
    """
    with Run(spark, "workbooks_to_sheet_tables", output_dir) as run:
        parsed_rows = materialize(
            workbooks.parse_sheet_entries(read_uploads(spark, data_dir), ALL_SHEETS)
        )
        rejected_sheets = run.replace(
            "quarantined_sheets", workbooks.get_rejected_sheets(parsed_rows)
        )
        latest_sheets = get_latest_records(
            workbooks.filter_accepted_sheets(
                parsed_rows.filter(F.isnull("row_no")), rejected_sheets
            ),
            SHEET_KEY,
            UPLOAD_ORDER,
        )
        latest_sheet_keys = materialize(latest_sheets.select("workbook_id", "source"))
        # Assign IDs directly on the materialized rows so that a retried task generates the same IDs.
        metadata_columns = {
            "entry_id": F.monotonically_increasing_id(),
            "saved_at": F.col("uploaded_at"),
        }
        for sheet in ALL_SHEETS:
            entries = parsed_rows.filter(
                is_from_sheets(sheet) & F.isnotnull("row_no")
            ).withColumns(metadata_columns)
            run.replace(
                f"{sheet.table}.parquet",
                to_sheet_table(
                    entries.join(latest_sheet_keys, latest_sheet_keys.columns), sheet
                ),
            )
        return read_ledger(spark, run.folder).select(
            "source", "shop_id", "saved_at", *published_fields()
        )


def workbooks_to_annual_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly and annual closings from each shop's latest file. An invalid workbook yields one error row."""
    with Run(spark, "workbook_annual", output_dir) as run:
        uploads = workbooks.latest_uploads(read_uploads(spark, data_dir))
        monthly_totals = materialize(
            workbooks.propagate_errors(
                workbooks.aggregate_sheet_months(uploads, CASH_SHEETS)
            )
        )
        # Overwrite the whole table, or a corrected workbook would leave a stale error row in the year 0 partition.
        written = run.replace(
            "workbook_annual_report", books.annual_closings(monthly_totals), "year"
        )
        run.log_written(written.filter(F.col("status") == "ok"), period="year")
        run.log_failed(
            monthly_totals.filter(F.isnotnull("fault")),
            cause=F.concat_ws(": ", "file_path", "fault", "detail"),
        )
        return written


def workbooks_to_profit_optional_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly profit from every file, treating an invalid sales sheet as zero sales and flagging it.

    `unused_profit_sheets` records the reasons for both ignored sales sheets and rejected workbooks.
    """
    with Run(spark, "workbook_profit", output_dir) as run:
        monthly_totals = materialize(
            workbooks.aggregate_sheet_months(
                read_uploads(spark, data_dir), PROFIT_SHEETS
            )
        )
        effect = F.when(F.col("sheet_name") == SALES.name, "sales_ignored").otherwise(
            "book_refused"
        )
        run.replace(
            "unused_profit_sheets",
            workbooks.get_rejected_sheets(monthly_totals).withColumn("effect", effect),
        )
        return run.replace(
            "workbook_profit_report", books.monthly_profit(monthly_totals)
        )


def first_sheet_to_overall_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all-time spend by category and item from each file's first sheet, or one 'rejected' row if invalid."""
    with Run(spark, "first_sheet_spend", output_dir) as run:
        return run.replace(
            "first_sheet_spend_report",
            books.first_sheet_spend(read_uploads(spark, data_dir)),
        )


def apply_uploads(
    uploads: DataFrame, ledger: KeyedTable, quarantine: KeyedTable
) -> None:
    """Upsert each valid sheet in a batch, replacing its shop's previous version, and quarantine the invalid sheets.

    Each sheet's marker row is also stored, so that a version with no entries still replaces the previous one.
    """
    parsed_rows = materialize(workbooks.parse_sheet_entries(uploads, ALL_SHEETS))
    rejected_sheets = workbooks.get_rejected_sheets(parsed_rows)
    quarantine.upsert(rejected_sheets)
    accepted_rows = workbooks.filter_accepted_sheets(parsed_rows, rejected_sheets)
    entries = accepted_rows.select(
        *SHEET_KEY, *UPLOAD_ORDER, "row_no", "kind", *published_fields()
    )
    ledger.upsert(get_latest_records(entries, SHEET_KEY, UPLOAD_ORDER))


def replace_resubmitted_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Incrementally upsert new workbook versions into `current_ledger` and return a summary of the table."""
    with Run(spark, "replace_resubmitted_books", output_dir) as run:
        ledger = run.keyed(CURRENT_LEDGER)
        quarantine = run.keyed(UNUSABLE_SHEETS)
        uploads = read_uploads(spark, data_dir)
        applied_ids = SeenIds(run, "applied_uploads", F.xxhash64(*UPLOAD_ORDER))
        if (unseen_ids := applied_ids.news(uploads)) is not None:
            for batch in split_by_arrival_time(
                applied_ids.new_rows(uploads, unseen_ids), "uploaded_at", batches
            ):
                apply_uploads(batch, ledger, quarantine)
            applied_ids.table.upsert(unseen_ids)
        return (
            ledger.read()
            .groupBy(*SHEET_KEY, "workbook_id")
            .agg(
                F.count("row_no").alias("entries"),
                F.zeroifnull(F.sum("amount")).cast("decimal(18,2)").alias("amount"),
            )
        )
