"""Incrementally update the stored annual and monthly reports after purchase corrections, per shop and period.

Each new edit marks as pending the reports that contained its entry before the edit or contain it now. Late-arriving
entries do the same. A pending report is recomputed and merged into its period's partition, and only then removed from
the pending table. An interrupted run, or one limited to some periods, therefore leaves the rest to a later run, and a
run with no new input writes nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, union_by_name, explode_records
from balancete.functions.periods import month_period, year_period
from balancete.operators.feeds import is_known_edit, get_latest_edits
from balancete.operators.filters import PeriodFilter, filter_dated, in_years
from balancete.operators.joins import semi_join
from balancete.operators.statements import CASH_MEASURES
from balancete.operators.totals import month_key, monthly_subtotals
from balancete.plans import annual, catalogue, monthly
from balancete.sinks.keyed import KeyedTableSpec
from balancete.sinks.run import Run
from balancete.sinks.seen import SeenIds
from balancete.sources.ledger import entry_fields, read_ledger, read_purchases
from balancete.sources.sheets import COSTS, PURCHASES, RECEIPTS
from balancete.sources.tables import read_table
from balancete.storage import materialize

SHOP_PERIOD_KEY = ["shop_id", "period"]

PENDING_REPORTS = KeyedTableSpec(
    "pending_reports",
    "shop_id bigint, report string, period string, year int",
    key=SHOP_PERIOD_KEY,
)
REISSUED_CLOSINGS = KeyedTableSpec(
    "reissued_closings",
    "shop_id bigint, period string, action string, balance_before decimal(18,2), purchases decimal(18,2), "
    "costs decimal(18,2), receipts decimal(18,2), balance decimal(18,2)",
    key=SHOP_PERIOD_KEY,
    period="period",
    split_batches=False,
)


def _extract_annual_closings(report: DataFrame) -> DataFrame:
    period = year_period(F.make_date("year", F.lit(1), F.lit(1))).alias("period")
    return report.filter(F.col("month") == annual.WHOLE_YEAR).select(
        "shop_id", period, *CASH_MEASURES
    )


def _extract_monthly_closings(report: DataFrame) -> DataFrame:
    closing_rows = report.filter(F.col("section") == "closing")
    return (
        closing_rows.groupBy(SHOP_PERIOD_KEY)
        .pivot("label", list(CASH_MEASURES))
        .agg(F.max("amount"))
    )


@dataclass(frozen=True)
class StoredReport:
    """Definition of a report table partitioned by `column`, including how to extract its closings.

    If `from_subtotals` is set, the report gives the same result on a ledger's `monthly_subtotals` as on its entries.
    """

    name: str
    column: str
    period_of: Callable[[ColumnLike], Column]
    statement: Callable[[DataFrame], DataFrame]
    closings: Callable[[DataFrame], DataFrame]
    from_subtotals: bool = False

    @property
    def table(self) -> str:
        return f"report_{self.name}"

    def folders(self, periods: list) -> list:
        """Return this report's partition values from the rows returned by `_collect_distinct_periods`."""
        return [period[self.column] for period in periods if period.report == self.name]


REPORTS = (
    StoredReport(
        "annual",
        "year",
        year_period,
        annual.statement,
        _extract_annual_closings,
        from_subtotals=True,
    ),
    StoredReport(
        "monthly", "period", month_period, monthly.statement, _extract_monthly_closings
    ),
)


def _find_affected_reports(entries: DataFrame, *keys: str) -> DataFrame:
    """Return the `report`, `period` and `year` of the annual and monthly reports covering the entries, per key."""
    reports = explode_records(
        ["report", "period"],
        [(report.name, report.period_of("month_start")) for report in REPORTS],
    )
    months = filter_dated(entries).select(*keys, month_key()).distinct()
    return months.select(*keys, reports, F.year("month_start").alias("year")).distinct()


def _collect_distinct_periods(reports: DataFrame) -> list:
    """Collect the distinct periods to the driver. The result is small: at most one row per calendar month and year."""
    return reports.select("report", "period", "year").distinct().collect()


def _build_year_filter(periods: list) -> Column:
    """Build a predicate for the range of years that the periods span. It is pushed down to the scan."""
    return in_years(
        min(period.year for period in periods), max(period.year for period in periods)
    )


def _edits_to_purchases(latest_edits: DataFrame) -> DataFrame:
    return latest_edits.filter(~F.col("is_delete")).withColumn(
        "source", F.lit(PURCHASES.table)
    )


class _ReissueRun:
    """The inputs of one run, and the state tables that persist between runs."""

    def __init__(self, run: Run, data_dir: str):
        self.run = run
        self.edits = read_table(run.spark, data_dir, "compra_edits")
        self.typed = read_purchases(run.spark, data_dir)
        self.others = read_ledger(run.spark, data_dir, [COSTS, RECEIPTS])
        self.pending = run.keyed(PENDING_REPORTS)
        self.closings = run.keyed(REISSUED_CLOSINGS)
        self.noted_edits = SeenIds(run, "noted_edits", F.col("edit_id"))
        self.noted_entries = SeenIds(
            run, "noted_entries", F.col("entry_id"), F.col("source")
        )

    def note_new_entries(self) -> None:
        """Mark reports as pending if they have received new entries since closings were first recorded."""
        ledger = union_by_name([self.typed, self.others])
        if (unseen_ids := self.noted_entries.news(ledger)) is None:
            return
        if self.closings.next_batch():
            self.pending.upsert(
                _find_affected_reports(
                    self.noted_entries.new_rows(ledger, unseen_ids), "shop_id"
                )
            )
        self.noted_entries.table.upsert(unseen_ids)

    def take_on(self, periods: list) -> None:
        """Initialize new periods from the unedited entries: write missing report partitions and record the closings."""
        ledger = union_by_name([self.typed, self.others]).filter(
            _build_year_filter(periods)
        )
        period_names = [row.period for row in periods]
        subtotals = materialize(monthly_subtotals(ledger.drop("millis"), "shop_id"))
        closings = materialize(
            catalogue.expected_closings(subtotals).filter(
                F.col("period").isin(period_names)
            )
        )
        for report in REPORTS:
            existing_partitions = self.run.parts(report.table, report.column)
            missing_periods = [
                row
                for row in periods
                if row.report == report.name
                and str(row[report.column]) not in existing_partitions
            ]
            if missing_names := [row.period for row in missing_periods]:
                entries = subtotals if report.from_subtotals else ledger
                report_rows = report.statement(
                    entries.filter(report.period_of("ts").isin(missing_names))
                )
                self.run.publish(
                    report.table,
                    report_rows,
                    report.column,
                    report.folders(missing_periods),
                )
                self.run.log_written(
                    closings.filter(F.col("period").isin(missing_names)),
                    period="period",
                    report="report",
                )
        self.closings.upsert(
            closings.withColumns(
                {"action": F.lit("kept"), "balance_before": F.col("balance")}
            )
        )

    def note_new_edits(self) -> None:
        """Mark reports affected by new edits as pending, ignoring edits superseded by an already processed one."""
        if (unseen_ids := self.noted_edits.news(self.edits)) is None:
            return
        new_edits = materialize(
            self.noted_edits.new_rows(self.edits, unseen_ids)
            .select("edit_id", "entry_id")
            .distinct()
        )
        edit_history = semi_join(self.edits, new_edits, ["entry_id"])
        latest_new_edits = materialize(
            get_latest_edits(edit_history).join(new_edits, "edit_id", "left_semi")
        )
        previous_edits = get_latest_edits(
            edit_history.join(new_edits, "edit_id", "left_anti")
        )
        previous_purchases = union_by_name(
            [
                self.typed.join(previous_edits, "entry_id", "left_anti"),
                _edits_to_purchases(previous_edits),
            ]
        )
        changed_purchases = union_by_name(
            [
                previous_purchases.join(latest_new_edits, "entry_id", "left_semi"),
                _edits_to_purchases(latest_new_edits),
            ]
        )
        self.pending.upsert(_find_affected_reports(changed_purchases, "shop_id"))
        self.noted_edits.table.upsert(unseen_ids)

    def _entries(self, pending: DataFrame, periods: list) -> DataFrame:
        """Return the entries for the pending reports' shops and years.

        Superseded original purchases are flagged `is_replaced`, and their edited versions are flagged `is_edit`.
        """

        def filter_to_pending(entries: DataFrame) -> DataFrame:
            entries_in_range = entries.filter(_build_year_filter(periods)).withColumn(
                "year", F.year("ts")
            )
            return semi_join(entries_in_range, pending, ["shop_id", "year"])

        candidate_edits = self.edits.select(
            "entry_id", "shop_id", *entry_fields(self.edits, PURCHASES)
        )
        latest_edits = materialize(
            get_latest_edits(
                semi_join(self.edits, filter_to_pending(candidate_edits), ["entry_id"])
            )
        )
        replaced_ids = materialize(
            self.edits.filter(is_known_edit()).select("entry_id").distinct()
        )
        original_purchases = filter_to_pending(self.typed).join(
            replaced_ids.withColumn("is_replaced", F.lit(True)), "entry_id", "left"
        )
        edited_purchases = filter_to_pending(
            _edits_to_purchases(latest_edits)
        ).withColumn("is_edit", F.lit(True))
        output_columns = [
            "source",
            "kind",
            "shop_id",
            "ts",
            "category",
            "cents",
            "is_replaced",
            "is_edit",
        ]
        return materialize(
            union_by_name(
                [original_purchases, edited_purchases, filter_to_pending(self.others)]
            )
            .select(output_columns)
            .fillna(False)
        )

    def _splice(
        self,
        report: StoredReport,
        pending: DataFrame,
        ledger: DataFrame,
        partitions: list,
    ) -> DataFrame:
        """Recompute the pending reports, merge them into their partitions and return their closings."""
        entries = semi_join(
            ledger.withColumn("period", report.period_of("ts")),
            pending,
            SHOP_PERIOD_KEY,
        ).drop("period")
        report_rows = recomputed_rows = materialize(
            report.statement(entries).withColumn("run_id", F.lit(self.run.id))
        )
        if self.run.parts(report.table, report.column):
            existing_rows = self.run.read(report.table, recomputed_rows.schema).filter(
                F.col(report.column).isin(partitions)
            )
            report_rows = union_by_name(
                [
                    recomputed_rows,
                    existing_rows.join(
                        pending, ["shop_id", report.column], "left_anti"
                    ),
                ]
            )
        self.run.publish(report.table, report_rows, report.column, partitions)
        return report.closings(recomputed_rows)

    def settle(self, pending: DataFrame) -> None:
        """Issue, reissue or withdraw the given pending reports."""
        if not (periods := _collect_distinct_periods(pending)):
            return
        pending = materialize(pending)
        ledger = self._entries(pending, periods)
        is_edit = F.col("is_edit")
        is_replaced = F.col("is_replaced")
        subtotals = materialize(
            monthly_subtotals(ledger, "shop_id", "is_edit", "is_replaced")
        )
        recomputed_closings = []
        for report in REPORTS:
            if partitions := report.folders(periods):
                corrected_entries = (
                    subtotals if report.from_subtotals else ledger
                ).filter(~is_replaced)
                recomputed_closings.append(
                    self._splice(
                        report,
                        pending.filter(F.col("report") == report.name),
                        corrected_entries,
                        partitions,
                    )
                )
        original_closings = catalogue.expected_closings(subtotals.filter(~is_edit))
        previous_closings = self.closings.read(pending.select(SHOP_PERIOD_KEY))
        edited_reports = _find_affected_reports(
            subtotals.filter(is_edit | is_replaced), "shop_id"
        )
        is_new = F.isnull("balance_before")
        is_removed = F.isnull("balance")
        action = (
            F.when(is_new, "issued")
            .when(is_removed, "withdrawn")
            .when(F.col("is_touched"), "reissued")
        )
        outcomes = materialize(
            pending.join(
                original_closings.selectExpr(
                    *SHOP_PERIOD_KEY, "balance AS balance_before"
                ),
                SHOP_PERIOD_KEY,
                "left",
            )
            .join(
                previous_closings.selectExpr(
                    *SHOP_PERIOD_KEY, "balance AS last_balance"
                ),
                SHOP_PERIOD_KEY,
                "left",
            )
            .join(union_by_name(recomputed_closings), SHOP_PERIOD_KEY, "left")
            .join(
                edited_reports.selectExpr(*SHOP_PERIOD_KEY, "true AS is_touched"),
                SHOP_PERIOD_KEY,
                "left",
            )
            .withColumn("action", action.otherwise("kept"))
        )
        self.run.log_written(
            outcomes.filter(~is_removed), period="period", report="report"
        )
        self.run.log_withdrawn(
            outcomes.filter(is_removed & F.isnotnull("last_balance")),
            period="period",
            report="report",
        )
        self.closings.upsert(outcomes, delete_if=is_new & is_removed)
        self.pending.upsert(pending, delete_if=True)


def reissue_corrected_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Recompute the annual and monthly reports affected by purchase edits, and withdraw those left without purchases.

    Periods not yet stored are first built from the original purchases. After that, only the shops and periods affected
    by a new edit or a late-arriving entry are recomputed and logged; other partitions are not rewritten. `year` limits
    the run to that year's reports, and `month` to a single monthly report. Returns each shop's closings and their
    status relative to the original purchases.
    """
    with Run(spark, "reissue_corrected_periods", output_dir) as run:
        period_filter = PeriodFilter(year, month)
        job = _ReissueRun(run, data_dir)
        annual_periods = [f"{year:04d}"] if year is not None and month is None else []
        is_requested = (
            F.lit(True)
            if year is None
            else F.col("period").isin(annual_periods + period_filter.months)
        )
        job.note_new_entries()
        expected_reports = _find_affected_reports(
            period_filter.entries(job.typed)
        ).filter(is_requested)
        if new_periods := _collect_distinct_periods(
            expected_reports.join(
                job.closings.read().select("period").distinct(), "period", "left_anti"
            )
        ):
            job.take_on(new_periods)
        job.note_new_edits()
        job.settle(job.pending.read().filter(is_requested))
        return job.closings.read().filter(is_requested)
