"""Test analysis queries against hand-computed edge cases: ties, zeros, year boundaries and exact thresholds."""

from datetime import date, datetime

import pytest

from balancete.catalog import discover_queries
from tests.books import entry, purchase, write_tables
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the named query on the given tables."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_cash_balance_uses_30_day_outflow_window_and_first_balance_as_peak(run):
    result_df = run(
        "running_cash_balance",
        compras=[purchase("2024-12-15 23:00", 10), purchase(None, 99)],
        recebimentos=[entry("2025-01-13", 50)],
        custos=[entry("2025-01-14", "5"), entry("2025-01-14", "1,50")],
    )
    days = [date(2024, 12, 15), date(2025, 1, 13), date(2025, 1, 14)]
    assert_rows_equal(
        result_df,
        [
            (1, days[0], -10, -10, 0, 10),
            (1, days[1], 50, 40, 0, 10),
            (1, days[2], -5, 35, 5, 5),
        ],
    )


def test_reconciliation_carries_gap_across_years_and_counts_unpriced_sales_as_present(
    run,
):
    result_df = run(
        "sales_receipts_reconciliation",
        vendas=[entry("2024-12-31", "100"), entry("2025-01-01", "pendente")],
        recebimentos=[entry("2025-01-02", 60), entry("2025-03-01", 50)],
    )
    expected = [
        (1, "2024-12", "sales_only", 100, 0, 100, 100, 0.0),
        (1, "2025-01", "both", 0, 60, -60, 40, None),
        (1, "2025-03", "receipts_only", 0, 50, -50, -10, None),
    ]
    assert_rows_equal(result_df, expected)


def test_loss_streak_spans_years_and_ends_at_zero_or_missing_month(run):
    monthly_spend = {
        "2024-12": 1,
        "2025-01": 2,
        "2025-02": 0,
        "2025-03": 4,
        "2025-05": 8,
    }
    result_df = run(
        "loss_streaks",
        compras=[
            purchase(f"{month}-10", total) for month, total in monthly_spend.items()
        ],
    )
    expected = [
        ("2024-12", "2025-01", 2, -3, False),
        ("2025-03", "2025-03", 1, -4, False),
    ]
    assert_rows_equal(
        result_df.drop("shop_id"), [*expected, ("2025-05", "2025-05", 1, -8, True)]
    )


def test_missing_recurring_cost_requires_three_consecutive_months_by_normalized_name(
    run,
):
    water = [
        entry("2024-10-01", "30", "Água"),
        entry("2024-11-01", None, " agua"),
        entry("2024-12-01", "60", "ÁGUA"),
    ]
    electricity = [
        entry(f"2024-{month}-01", "9", "Luz") for month in ("09", "11", "12")
    ]
    result_df = run(
        "missing_recurring_costs",
        custos=water + electricity,
        compras=[purchase("2025-01-05", None)],
    )
    assert_rows_equal(result_df, [(1, "2025-01", "agua", 30.0)])


def test_report_drift_treats_entry_saved_at_report_time_as_reported(run):
    report_run = dict(
        report="monthly", outcome="ok", ano=2025, mes=1, logged_at="2025-02-01"
    )
    result_df = run(
        "report_drift",
        compras=[
            purchase("2025-01-05", total, saved_at=ts)
            for total, ts in [(10, "2025-02-01"), (None, "2025-03-01")]
        ],
        recebimentos=[entry("2025-01-31", 25, saved_at="2025-02-01 00:00:01")],
        report_runs=[
            report_run,
            report_run,
            report_run | {"mes": 2},
            report_run | {"mes": 3, "outcome": "error"},
        ],
    )
    logged_at = datetime(2025, 2, 1)
    assert_rows_equal(
        result_df,
        [(1, 2025, 1, logged_at, -10, 15, 25, 2), (1, 2025, 2, logged_at, 0, 0, 0, 0)],
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    item_totals = [
        ("a", 40),
        ("b ", 15),
        ("b", 25),
        ("c", 15),
        ("d", 5),
        ("refund", -9),
        ("free", 0),
        (" ", 7),
    ]
    result_df = run(
        "item_abc_classes",
        compras=[
            purchase("2025-01-01", total, item=item) for item, total in item_totals
        ],
    )
    expected = [
        ("a", 1, 40, 40.0, "A"),
        ("b", 2, 40, 80.0, "A"),
        ("c", 3, 15, 95.0, "B"),
        ("d", 4, 5, 100.0, "C"),
    ]
    assert_rows_equal(result_df.drop("shop_id", "year"), expected)


def test_city_rollup_normalizes_city_names_and_keeps_unknown_shops(run):
    purchases = [(1, 10, "Frios"), (1, 20, "FRIOS"), (2, 45, "frios "), (3, 25, None)]
    result_df = run(
        "city_rollup",
        shops=[dict(shop_id=1, city="Belém"), dict(shop_id=2, city="belem")],
        compras=[
            purchase("2025-01-01", total, category, shop_id=shop)
            for shop, total, category in purchases
        ],
    )
    known = (3, 2, 75, 75.0)
    unknown = (1, 1, 25, 25.0)
    expected = [
        ("all", "*", "*", 4, 3, 100, 100.0),
        *(
            ("city_category", "belem", "frios", *known),
            ("city_category", "", "", *unknown),
        ),
        *(("city", "belem", "*", *known), ("city", "", "*", *unknown)),
        *(("category", "*", "frios", *known), ("category", "*", "", *unknown)),
    ]
    assert_rows_equal(result_df.drop("year"), expected)


def test_tied_peers_share_rank_and_median_ignores_null_margins(run):
    result_df = run(
        "peer_ranking",
        shops=[dict(shop_id=shop, city="Natal") for shop in (1, 2, 3)],
        compras=[
            purchase("2025-01-01", total, shop_id=shop)
            for shop, total in enumerate([50, 150, 5, 1], 1)
        ],
        recebimentos=[entry("2025-12-31", 100), entry("2025-12-31", 200, shop_id=2)],
    )
    expected = [
        (1, 50, 50.0, 3, 1, 37.5),
        (2, 50, 25.0, 3, 1, 37.5),
        (3, -5, None, 3, 3, 37.5),
    ]
    assert_rows_equal(result_df.drop("year", "city"), expected)


def test_price_change_compares_with_previous_purchase_month(run):
    purchases = [
        ("2023-05-01", 10, 3),
        ("2025-01-01", 20, 6),
        ("2025-02-01", 10, 2),
        ("2025-03-01", 10, 0),
    ]
    result_df = run(
        "item_price_changes",
        compras=[
            purchase(day, total, None, "Sal", qty) for day, total, qty in purchases
        ],
    )
    expected = [
        ("2023-05", 3, 10, 10 / 3, None, None, None),
        ("2025-01", 6, 20, 10 / 3, "2023-05", 0, 0),
        ("2025-02", 2, 10, 5.0, "2025-01", 50.0, 10 / 3),
    ]
    assert_rows_equal(result_df.drop("shop_id", "item"), expected)


def test_missing_total_is_imputed_from_latest_entry_at_or_before_its_timestamp(run):
    purchases = [
        (1, None, 1),
        (2, None, 4),
        (2, 10, 2),
        (2, 6, 2),
        (2, -9, 1),
        (3, 99, 1),
    ]
    rows = [
        purchase(f"2025-01-0{day}", total, None, "Sal", qty, entry_id=i)
        for i, (day, total, qty) in enumerate(purchases)
    ]
    result_df = run("estimate_missing_totals", compras=rows)
    assert_rows_equal(
        result_df, [(0, 1, "Sal", None, None, None), (1, 1, "Sal", 3, 3.0, 12.0)]
    )


def test_price_outliers_exclude_exact_threshold_and_groups_under_ten(run):
    salt = [
        purchase("2025-01-01", total, None, "Sal", 3)
        for total in [1.99, 2, *[10] * 6, 50, 50.01]
    ]
    oil = [purchase("2025-01-01", total, None, "Óleo", 1) for total in [*[1] * 8, 1000]]
    result_df = run("unusual_unit_prices", compras=salt + oil).drop(
        "entry_id", "shop_id"
    )
    assert_rows_equal(
        result_df.filter("unit_price < 1"), [("sal", 1.99 / 3, 10 / 3, 10)]
    )
    assert_rows_equal(
        result_df.filter("unit_price >= 1"), [("sal", 50.01 / 3, 10 / 3, 10)]
    )


def test_quality_profile_counts_each_issue_at_its_threshold(run):
    costs = [
        entry("2025-01-01", "-0.004", "Luz\xa0", saved_at="2025-01-31 23:59"),
        entry("2025-01-01 23:59", "-0.005", "\t", saved_at="2025-02-01"),
        entry("2025-03-01", "1,50", "Luz"),
        entry(None, " "),
    ]
    result_df = run("ledger_quality_profile", custos=costs, gastos=[entry(None, 1)])
    expected = [
        (1, "custos", 4, 1, 1, 1, 1, 2, 1, 1, date(2025, 1, 1), date(2025, 3, 1)),
        (1, "gastos", 1, 1, 0, 0, 0, 0, 0, 0, None, None),
    ]
    assert_rows_equal(result_df, expected)


def test_unreported_money_uses_first_matching_reason(run):
    costs = [
        entry(None, "1"),
        entry("2024-12-31", "2"),
        entry("2025-02-01", "4"),
        entry("2025-01-31", "8"),
    ]
    result_df = run(
        "unreported_money",
        compras=[purchase("2025-01-01", None, " ")],
        custos=costs,
        vendas=[entry("2025-01-02", "16")],
    )
    reasons = {
        "undated": 1,
        "no_purchase_year": 2,
        "no_purchase_month": 4,
        "unlabelled": 8,
    }
    expected = [("custos", reason, 1, amount) for reason, amount in reasons.items()]
    assert_rows_equal(
        result_df.drop("shop_id"),
        [*expected, ("compras", "reported", 1, 0), ("vendas", "reported", 1, 16)],
    )


def test_duplicate_detection_rounds_amounts_and_is_null_safe(run):
    duplicates = [
        purchase("2025-01-01", total, entry_id=i)
        for i, total in enumerate([2.5, 2.504, 2.495])
    ]
    others = [
        purchase("2025-01-01 00:00:01", 2.5),
        purchase("2025-01-01", 2.5, ""),
        *[purchase(None, 1)] * 2,
    ]
    result_df = run(
        "duplicate_entries",
        compras=duplicates + others + [purchase("2025-01-01", None)] * 2,
    )
    assert_rows_equal(
        result_df, [("compras", 0, 1, datetime(2025, 1, 1), None, 2.5, 3, 5)]
    )


def test_isolated_month_requires_three_month_gap_and_breaks_ties_by_earlier_neighbour(
    run,
):
    months = ["2024-08", "2024-10", "2025-01", "2025-04", "2025-05"]
    single_purchase = purchase("2020-01-01", 1, shop_id=2)
    result_df = run(
        "stray_months",
        compras=[*(purchase(f"{month}-28", 7) for month in months), single_purchase],
    )
    assert_rows_equal(result_df, [(1, "2025-01", "2024-10", 3, 1, 7)])


def test_year_over_year_change_uses_absolute_baseline_and_is_null_for_zero_baseline(
    run,
):
    monthly_spend = {
        "2024-01": -10,
        "2024-02": 0,
        "2024-03": 7,
        "2025-01": 10,
        "2025-02": 5,
        "2025-04": 1,
    }
    result_df = run(
        "year_over_year",
        compras=[
            purchase(f"{month}-01", total) for month, total in monthly_spend.items()
        ],
    )
    expected = [
        (1, 10, -10, 200.0, 10, -10),
        (2, 5, 0, None, 15, -10),
        (4, 1, None, None, 16, -3),
    ]
    assert_rows_equal(
        result_df.filter("year = 2025").drop("shop_id", "series", "year"), expected
    )


def test_weekly_trend_fills_missing_weeks_across_year_boundary(run):
    result_df = run(
        "weekly_spend_trend",
        compras=[purchase("2024-12-28 23:59", 10), purchase("2025-01-12", 30)],
    )
    expected = [
        (date(2024, 12, 22), 1, 10, None, 0),
        (date(2024, 12, 29), 0, 0, None, 1),
        (date(2025, 1, 5), 0, 0, None, 2),
        (date(2025, 1, 12), 1, 30, 10.0, 0),
    ]
    assert_rows_equal(result_df.drop("shop_id"), expected)


def test_weekdays_with_equal_medians_rank_in_calendar_order(run):
    daily_sales = {5: "10", 12: "30", 19: "pendente", 6: "5", 13: "-1", 20: "80"}
    result_df = run(
        "weekday_sales_profile",
        vendas=[
            entry(f"2025-01-{day:02d}", total) for day, total in daily_sales.items()
        ],
        vendas_simples=[entry("2025-01-06 18:00", 15)],
    )
    assert_rows_equal(
        result_df, [(1, 1, 3, 99, 33.0, 20.0, 1), (1, 7, 2, 40, 20.0, 20.0, 2)]
    )


def test_break_even_requires_six_months_and_cost_rate_below_one(run):
    months = [
        (shop, month)
        for shop, count in {1: 6, 2: 6, 3: 6, 4: 5}.items()
        for month in range(1, count + 1)
    ]
    cost_rates = {1: 0.5, 2: 1, 3: 0, 4: 0.5}
    result_df = run(
        "fit_break_even",
        recebimentos=[
            entry(f"2025-0{month}-01", 100 * month, shop_id=shop)
            for shop, month in months
        ],
        compras=[
            purchase(f"2025-0{month}-01", 100 * month * cost_rates[shop], shop_id=shop)
            for shop, month in months
        ],
        custos=[
            entry(f"2025-0{month}-01", "40", shop_id=shop) for shop, month in months
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (1, 6, 40.0, 0.5, 1.0, 80.0),
            (2, 6, 40.0, 1.0, 1.0, None),
            (3, 6, 40.0, 0.0, None, 40.0),
        ],
    )


def test_requested_range_has_inclusive_bounds_and_counts_weeks(run):
    bounds = [(5, 6), (6, 6), (1, 4), (6, 5)]
    ranges = [
        dict(range_start=datetime(2025, 1, start), range_end=datetime(2025, 1, end))
        for start, end in bounds
    ]
    result_df = run(
        "range_closings_on_request",
        compras=[
            purchase("2025-01-05", 1),
            purchase("2025-01-06", 2),
            purchase("2025-01-06 00:00:01", 4),
        ],
        recebimentos=[entry("2025-01-04", 8), entry("2025-01-05 12:00", 16)],
        report_requests=[
            dict(request_id=i, report="range", **span)
            for i, span in enumerate([*ranges, {}])
        ],
    )
    rejected = [
        (i, status, *[None] * 5)
        for i, status in enumerate(["no_purchases", "invalid", "invalid"], 2)
    ]
    assert_rows_equal(
        result_df.drop("shop_id"),
        [(0, "ok", 2, 3, 0, 16, 13), (1, "ok", 1, 2, 0, 0, -2), *rejected],
    )


def test_week_spans_year_boundary_and_undated_entries_count_only_in_grand_total(run):
    result_df = run(
        "period_totals",
        gastos=[entry("2024-12-31", 5), entry("2025-01-05", -5), entry(None, 7)],
    )
    expected = [
        *(("week", "2024-12-30", 1, 2, 0), ("all", "all", 1, 3, 7)),
        *(("month", "2024-12", 1, 1, 5), ("month", "2025-01", 2, 1, -5)),
        *(("year", "2024", 1, 1, 5), ("year", "2025", 2, 1, -5)),
    ]
    assert_rows_equal(result_df.drop("shop_id", "source"), expected)


def test_yearly_profit_counts_only_purchase_months_and_breaks_ties_by_earliest(run):
    result_df = run(
        "yearly_profit",
        compras=[
            purchase("2024-12-31", 5),
            purchase("2025-02-01", 10),
            purchase("2025-03-01", 30),
        ],
        vendas=[
            entry("2025-01-01", "999"),
            entry("2025-02-01", "40"),
            entry("2025-03-01", "60"),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (1, 2024, 1, 5, 0, 0, -5, None, 12, 12),
            (1, 2025, 2, 40, 100, 0, 60, 60.0, 2, 2),
        ],
    )
