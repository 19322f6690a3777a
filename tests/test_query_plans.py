"""Check the physical plan properties that the queries need to scale on a cluster."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from balancete.catalog import discover_queries
from balancete.functions.columns import lot
from balancete.functions.text import WHITESPACE_CHARS
from balancete.operators.filters import DateRange, PeriodFilter
from balancete.operators.ordered import with_row_number, downsample
from balancete.plans import annual, dashboard, date_range, monthly, profit, spend
from balancete.sources.ledger import read_ledger

DATE_RANGE = DateRange(datetime(2025, 4, 24), datetime(2025, 5, 17))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        # Skip the indented initial plan that AQE prints after every adaptive plan, including those of subqueries.
        plan_lines, initial_plan_depth = [], None
        for line in capsys.readouterr().out.replace(WHITESPACE_CHARS, "").splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                plan_lines.append(line)
        return "\n".join(plan_lines)

    return explain


@pytest.mark.parametrize(
    "report, scans",
    [
        (annual.statement, 3),
        (monthly.statement, 3),
        (monthly.outflow, 2),
        (monthly.categories, 1),
        (monthly.items, 1),
        (profit.highlights, 3),
        (profit.sales_vs_expenses, 2),
        (spend.weekly, 1),
        (spend.overall, 1),
        (lambda ledger: date_range.statement(ledger, DATE_RANGE), 3),
    ],
)
def test_report_sections_reuse_file_scans(
    spark, small_dir, as_if_large, plan_of, report, scans
):
    df = report(read_ledger(spark, small_dir))
    assert df.collect()
    assert plan_of(df).count("FileScan") == scans


@pytest.mark.parametrize("report", [monthly.items, spend.weekly])
def test_months_fit_returns_same_rows_with_one_shuffle(
    spark, small_dir, as_if_large, plan_of, report
):
    ledger = read_ledger(spark, small_dir)
    df = report(ledger, months_fit=True)
    assert Counter(df.collect()) == Counter(report(ledger).collect())
    assert plan_of(df).count("- Exchange") == 1


def test_views_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, small_dir, plan_of
):
    for name, query in discover_queries().items():
        if ".views." in query.__module__:
            plan = plan_of(query(spark, small_dir))
            assert not re.search(
                "Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan
            ), name


@pytest.mark.parametrize(
    "name", ["filter_year", "filter_month", "filter_week", "range_weeks_clipped"]
)
def test_date_filters_are_pushed_down_to_every_scan(spark, small_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, small_dir), "formatted")
    assert (
        len(
            re.findall(r"PushedFilters: .*GreaterThanOrEqual\(data_mov.*LessThan", plan)
        )
        == 3
    )


def test_annual_report_reads_three_columns_and_shuffles_twice(
    spark, small_dir, plan_of
):
    df = annual.statement(read_ledger(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(df, "formatted"))
    assert [len(schema.split(",")) for schema in schemas] == [3, 3, 3]
    assert plan_of(df).count("Exchange") == 2


@pytest.mark.parametrize(
    "report", [annual.statement, monthly.statement, dashboard.selectable_series]
)
def test_report_pushes_down_period_filter_and_shuffles_twice(
    spark, small_dir, plan_of, report
):
    df = report(PeriodFilter(2025, 4).entries(read_ledger(spark, small_dir)))
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(data_mov.*LessThan",
                plan_of(df, "formatted"),
            )
        )
        == 3
    )
    assert plan_of(df).count("Exchange") == 2


def test_downsample_size_is_independent_of_partition_and_row_counts(spark):
    def count_sampled_rows(num_rows: int, num_partitions: int) -> int:
        return downsample(
            spark.range(num_rows, numPartitions=num_partitions).withColumn(
                "_lot", lot("id")
            ),
            2**14,
        ).count()

    assert (
        count_sampled_rows(2_000_000, 100)
        == count_sampled_rows(2_000_000, 25)
        == pytest.approx(2**14, rel=0.05)
    )
    assert count_sampled_rows(20_000_000, 100) == pytest.approx(2**14, rel=0.05)


def test_audit_sample_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(discover_queries()["audit_sample"](spark, small_dir)),
    )


def test_row_number_plan_stays_bounded_with_many_shuffle_partitions(
    spark, as_if_large, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50_000)
    df = session.range(10**9).select((F.col("id") / 500).cast("int").alias("g"), "id")
    plan = plan_of(with_row_number(df, ["g"], ["id"]).filter("seq = 1 AND g = 1"))
    assert "limit=16383" in plan and len(plan) < 30_000
