"""Test that a report with custom grouping keys matches running it separately for each group."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from balancete.operators.filters import DEFAULT_END, DEFAULT_START, DateRange
from balancete.plans import annual, dashboard, date_range, monthly, profit, spend
from balancete.sources.ledger import read_ledger
from balancete.storage import materialize
from tests.books import generate_dirty_tables, write_tables
from tests.compare import assert_rows_equal

REPORT_BUILDERS = {
    "annual": annual.statement,
    "monthly": monthly.statement,
    "monthly_outflow": monthly.outflow,
    "monthly_items": monthly.items,
    "monthly_categories": monthly.categories,
    "range": partial(date_range.statement, span=DateRange(DEFAULT_START, DEFAULT_END)),
    "dashboard": lambda ledger, **kwargs: dashboard.select_year_series(
        dashboard.selectable_series(ledger, **kwargs)
    ),
    "profit_highlights": profit.highlights,
    "profit": lambda ledger, **kwargs: profit.plain(
        profit.months_checked_for_sales(ledger, **kwargs), **kwargs
    ),
    "sales_vs_expenses": profit.sales_vs_expenses,
    "weekly_spend": spend.weekly,
    "overall_spend": spend.overall,
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    entries_df = read_ledger(
        spark, write_tables(tmp_path_factory.mktemp("books"), **generate_dirty_tables())
    )
    return materialize(
        entries_df.withColumn(
            "outlet", F.when(F.col("entry_id") % 2 == 0, "kiosk")
        ).coalesce(1)
    )


@pytest.mark.parametrize("report", REPORT_BUILDERS)
def test_custom_grouping_matches_separate_runs(ledger, report):
    build_report = REPORT_BUILDERS[report]
    rows_by_outlet = {
        outlet: build_report(
            ledger.filter(F.col("outlet").eqNullSafe(outlet))
        ).collect()
        for outlet in ("kiosk", None)
    }
    assert all(rows_by_outlet.values())
    grouped_df = build_report(
        ledger.withColumnRenamed("shop_id", "owner"), by=["outlet", "owner"]
    )
    assert_rows_equal(
        grouped_df,
        [(outlet, *row) for outlet, rows in rows_by_outlet.items() for row in rows],
    )
