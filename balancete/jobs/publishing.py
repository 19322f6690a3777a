"""Jobs that publish reports in bulk: all reports, selected periods, or only those that are missing or stale."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.functions.dates import timestamp_ntz_literal
from balancete.jobs.loading import DEFAULT_CUT_OFF
from balancete.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    DateRange,
    PeriodFilter,
)
from balancete.operators.ordered import GROUP_ROWS
from balancete.operators.statements import CASH_MEASURES
from balancete.operators.totals import SHOP_KEY, monthly_subtotals
from balancete.plans import catalogue, documents, pages
from balancete.plans.catalogue import REPORT_KEY
from balancete.sinks.keyed import KeyedTableSpec
from balancete.sinks.run import SUCCESS_LOG, Run
from balancete.sources.ledger import read_ledger
from balancete.sources.sheets import CASH_SHEETS, SALES, SIMPLE_BOOK
from balancete.sources.tables import read_table
from balancete.storage import materialize

MAX_CONCURRENT_REPORTS = 4
OPTIONAL_SHEETS = (SALES, *SIMPLE_BOOK)

RESUMED_CLOSINGS = KeyedTableSpec(
    "resumed_closings",
    "shop_id bigint, report string, period string, reason string, last_ok_at timestamp_ntz, "
    "purchases decimal(18,2), costs decimal(18,2), receipts decimal(18,2), balance decimal(18,2), "
    "last_saved_at timestamp_ntz",
    key=REPORT_KEY,
    period="period",
    split_batches=False,
)


def publish_closings(run: Run, ledger_df: DataFrame, run_no: int) -> DataFrame:
    """Overwrite one partition per annual and monthly closing in the ledger, leaving other periods untouched."""
    closings_df = catalogue.expected_closings(ledger_df).select(
        "report", "period", "shop_id", F.lit(run_no).alias("run_no"), *CASH_MEASURES
    )
    run.replace_periods("closings", closings_df, "report", "period")
    return run.read("closings", closings_df.schema)


def write_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Publish all closings as of `cut_off`, then republish only the cut-off year and later years.

    Closed years keep their originally published figures, even if late entries arrive.
    """
    with Run(spark, "write_reports", output_dir) as run:
        ledger_df = read_ledger(spark, data_dir, CASH_SHEETS)
        publish_closings(
            run,
            ledger_df.filter(F.col("saved_at") < timestamp_ntz_literal(cut_off)),
            run_no=1,
        )
        return publish_closings(
            run,
            ledger_df.filter(
                F.col("ts") >= timestamp_ntz_literal(date(cut_off.year, 1, 1))
            ),
            run_no=2,
        )


def resume_report_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate only the closings that are missing or stale, and return each with the reason.

    Run history comes from both the `report_runs` table and the output directory's success log. A closing is
    logged only after it is stored, so a restart neither repeats completed work nor skips pending work.
    """
    with Run(spark, "resume_report_runs", output_dir) as run:
        success_log_df = run.read_log(SUCCESS_LOG).select(
            *REPORT_KEY, F.col("logged_at").alias("ok_at")
        )
        attempts_df = catalogue.logged_attempts(
            read_table(spark, data_dir, "report_runs")
        ).unionByName(success_log_df)
        pending_df = catalogue.due_closings(
            read_ledger(spark, data_dir, CASH_SHEETS), attempts_df
        )
        closings_table = run.keyed(RESUMED_CLOSINGS)
        batch_id = closings_table.next_batch()
        closings_table.upsert(pending_df, batch_id)
        written_df = closings_table.changes(batch_id)
        # Guard against clock skew: a shop's clock running ahead must not make a fresh closing look stale.
        logged_at = F.greatest(run.started_at, "last_saved_at")
        run.log_written(
            written_df, period="period", report="report", logged_at=logged_at
        )
        return written_df.drop("last_saved_at")


def regenerate_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    prior_sunday: bool = False,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Load the ledger once and rebuild all twelve reports as printable lines in one table, logging each report.

    Reports run concurrently so that their small final stages don't leave the cluster idle. If one fails,
    the others are still written and logged before the job fails. The sales and simple-book tables are
    optional. Set `by` to group by columns other than the shop, which writes to a table such as `reports_by_city`.
    """
    with Run.for_books(spark, "regenerate_all_reports", output_dir, by) as run:
        date_range = DateRange(start, end)
        ledger_df = materialize(
            read_ledger(spark, data_dir, optional=OPTIONAL_SHEETS, by=by).drop(
                "entry_id", "saved_at"
            )
        )
        subtotals_df = materialize(monthly_subtotals(ledger_df, *by))
        months_within_row_limit = subtotals_df.filter(
            F.col("entries") > GROUP_ROWS
        ).isEmpty()
        reports = documents.all_documents(
            date_range, prior_sunday, months_within_row_limit
        )

        def write_report(report: documents.Document) -> None:
            report_df = report.lines(
                subtotals_df if report.from_subtotals else ledger_df, by
            )
            run.replace_part("reports", report_df.drop("report"), "report", report.name)

        with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
            futures = {
                report.name: pool.submit(
                    inheritable_thread_target(spark)(write_report), report
                )
                for report in reports
            }
        successful_reports = [
            name for name, future in futures.items() if future.exception() is None
        ]
        if successful_reports:
            fields = [
                *ledger_df.select(*by).schema,
                *StructType.fromDDL(documents.LINE_SCHEMA),
            ]
            lines_df = run.read("reports", StructType(fields))
            run.log_written(
                lines_df.filter(F.col("report").isin(successful_reports)),
                period="period",
                report="report",
            )
        for future in futures.values():
            future.result()
        return lines_df


def print_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    report: str = "annual",
    year: int | None = None,
    month: int | None = None,
    lines_per_page: int = 40,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    prior_sunday: bool = False,
    by: Sequence[str] = SHOP_KEY,
) -> DataFrame:
    """Render one of the twelve reports as numbered text pages, ready to send to each shop.

    Annual and monthly reports can be filtered to one `year`, and monthly reports to one `month` of that year. Only
    matching entries are read, and the pages are written to a separate table, such as `pages_2025_04`, instead of
    `pages`. Grouping `by` columns other than the shop also writes to a separate table, such as `pages_by_city`.
    """
    with Run.for_books(spark, "print_report", output_dir, by) as run:
        documents_by_name = {
            document.name: document
            for document in documents.all_documents(DateRange(start, end), prior_sunday)
        }
        if report not in documents_by_name:
            raise ValueError(
                f"There is no report '{report}'. Choose from: {', '.join(documents_by_name)}"
            )
        document = documents_by_name[report]
        period_filter = PeriodFilter(year, month)
        if (year and not document.grain) or (month and document.grain != "month"):
            raise ValueError(
                f"The report '{report}' is not made by {'month' if month else 'year'}"
            )
        entries_df = period_filter.entries(
            read_ledger(spark, data_dir, optional=OPTIONAL_SHEETS, by=by)
        )
        pages_df = pages.paginate(
            materialize(document.lines(entries_df, by)), lines_per_page, by=by
        )
        table_name = "_".join(
            ["pages", *(f"{number:02d}" for number in (year, month) if number)]
        )
        return run.replace_part(table_name, pages_df.drop("report"), "report", report)
