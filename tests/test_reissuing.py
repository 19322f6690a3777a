"""Check that corrections update the stored reports for the affected periods only."""

import pytest
from pyspark.sql import functions as F

from balancete import storage
from balancete.jobs.reissuing import reissue_corrected_periods
from balancete.jobs.reports import report_annual, report_monthly
from balancete.sinks.run import Run
from tests.books import append_rows, entry, purchase, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows

MISTYPED = purchase("2013-03-02", 20, "Frios", entry_id=1)
UNTOUCHED = purchase("2024-06-01", 7, "Frios")
OTHER_TABLES = {"recebimentos": [entry("2025-03-05", 100, "Pix")]}


def edit(edit_id: int, kind: str, row: dict) -> dict:
    return row | dict(
        edit_id=edit_id,
        edit_kind=kind,
        edited_at="2025-06-01",
        received_at="2025-06-01",
    )


def test_affected_periods_are_rebuilt_or_withdrawn_idempotently(spark, tmp_path):
    march_purchase = purchase("2025-03-01", 10, "Frios")
    out = tmp_path / "out"
    corrected = MISTYPED | {"data_mov": "2025-03-02"}
    reassigned = purchase("2025-03-09", 5, entry_id=2, shop_id=2)
    data_dir = write_tables(
        tmp_path / "in",
        compras=[MISTYPED, UNTOUCHED, march_purchase, reassigned],
        **OTHER_TABLES,
    )
    report_monthly(spark, data_dir, out, year=2024)
    june_files = set((out / "report_monthly").rglob("*.parquet"))

    edits = [
        edit(2, "update", corrected),
        edit(1, "delete", MISTYPED),
        edit(3, "update", reassigned | {"shop_id": 3}),
    ]
    append_rows(data_dir, "compra_edits", edits * 2)
    actions = {
        (1, "2013-03"): ("withdrawn", -20, None, None, None, None),
        (1, "2024-06"): ("kept", -7, 7, 0, 0, -7),
        (1, "2025-03"): ("reissued", 90, 30, 0, 100, 70),
        (2, "2025-03"): ("withdrawn", -5, None, None, None, None),
        (3, "2025-03"): ("issued", None, 5, 0, 0, -5),
    }
    expected = [
        (shop, period, *row)
        for (shop, month), row in actions.items()
        for period in (month, month[:4])
    ]
    assert_rows_equal(reissue_corrected_periods(spark, data_dir, out), expected)
    files = set(out.glob("report_*/*/*.parquet"))
    assert june_files < files

    march_df = reissue_corrected_periods(spark, data_dir, out, year=2025, month=3)
    assert_rows_equal(march_df, [row for row in expected if row[1] == "2025-03"])
    assert_rows_equal(reissue_corrected_periods(spark, data_dir, out), expected)
    assert set(out.glob("report_*/*/*.parquet")) == files

    corrected_dir = write_tables(
        tmp_path / "right",
        compras=[corrected, UNTOUCHED, march_purchase, reassigned | {"shop_id": 3}],
        **OTHER_TABLES,
    )
    for job in (report_annual, report_monthly):
        rebuilt_df = job(spark, corrected_dir)
        assert collect_sorted_rows(
            spark.read.parquet(str(out / job.__name__)), *rebuilt_df.columns
        ) == collect_sorted_rows(rebuilt_df)
    withdrawals = spark.read.parquet(str(out / "success_log")).filter(
        "cause = 'withdrawn'"
    )
    assert collect_sorted_rows(withdrawals, "shop_id", "period") == [
        (1, "2013"),
        (1, "2013-03"),
        (2, "2025"),
        (2, "2025-03"),
    ]


def test_period_populated_only_by_superseded_edit_is_withdrawn(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", compras=[MISTYPED])
    out = tmp_path / "out"
    append_rows(
        data_dir,
        "compra_edits",
        [edit(1, "update", MISTYPED | {"data_mov": "2025-02-02"})],
    )
    issued_df = reissue_corrected_periods(spark, data_dir, out, year=2025, month=2)
    assert collect_sorted_rows(issued_df, "period", "action") == [("2025-02", "issued")]

    append_rows(
        data_dir,
        "compra_edits",
        [edit(2, "update", MISTYPED | {"data_mov": "2025-03-02"})],
    )
    assert (
        collect_sorted_rows(
            reissue_corrected_periods(spark, data_dir, out, year=2025, month=2)
        )
        == []
    )
    assert spark.read.parquet(str(out / "report_monthly")).isEmpty()


def test_new_edit_rebuilds_and_logs_only_affected_reports(spark, tmp_path):
    purchases = [
        purchase(f"2025-0{month}-02", 10, entry_id=shop * month, shop_id=shop)
        for shop in (1, 2)
        for month in (1, 3)
    ]
    data_dir = write_tables(tmp_path / "in", compras=purchases)
    out = tmp_path / "out"
    reissue_corrected_periods(spark, data_dir, out)

    def run_with_edit(new_edit):
        """Append the edit and rerun; return the (shop_id, period) keys logged, written monthly, and reported as changed."""
        is_prior_run = F.col("run_id").isin(
            [
                row.run_id
                for row in spark.read.parquet(str(out / "success_log")).collect()
            ]
        )
        append_rows(data_dir, "compra_edits", [new_edit])
        changed_df = reissue_corrected_periods(spark, data_dir, out).filter(
            "action != 'kept'"
        )
        written_dfs = (
            spark.read.parquet(str(out / table)).filter(~is_prior_run)
            for table in ("success_log", "report_monthly")
        )
        return [
            sorted(set(collect_sorted_rows(df, "shop_id", "period")))
            for df in (*written_dfs, changed_df)
        ]

    affected_keys = [(1, "2025"), (1, "2025-01"), (2, "2025"), (2, "2025-03")]
    latest_edit = edit(9, "update", purchases[0])
    assert run_with_edit(edit(5, "update", purchases[3] | {"entry_id": 1})) == [
        affected_keys,
        [(2, "2025-03")],
        affected_keys,
    ]
    assert run_with_edit(latest_edit) == [
        affected_keys,
        affected_keys[1::2],
        affected_keys[:2],
    ]
    assert run_with_edit(edit(7, "delete", purchases[0])) == [[], [], affected_keys[:2]]
    files = set(out.rglob("*"))
    assert (
        run_with_edit(latest_edit) == [[], [], affected_keys[:2]]
        and set(out.rglob("*")) == files
    )
    rebuilt_df = report_monthly(spark, data_dir)
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "report_monthly")), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)


def test_rerun_completes_failed_run_even_in_year_9999(spark, tmp_path, monkeypatch):
    max_date_purchase = purchase("9999-12-31", 20, entry_id=1)
    edits = [edit(1, "update", max_date_purchase | {"total": 30})]
    out = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in", compras=[max_date_purchase], compra_edits=edits
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "log_withdrawn", lambda *args, **kwargs: 1 / 0)
        reissue_corrected_periods(spark, data_dir, out, year=9999, month=12)
    actions = collect_sorted_rows(
        reissue_corrected_periods(spark, data_dir, out),
        "period",
        "action",
        "balance_before",
        "balance",
    )
    assert actions == [(period, "reissued", -20, -30) for period in ("9999", "9999-12")]


def test_late_arriving_entries_update_stored_periods_with_earlier_edits_applied(
    spark, tmp_path
):
    early_edit = edit(1, "update", MISTYPED | {"data_mov": "2024-06-09"})
    out = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in", compras=[UNTOUCHED], compra_edits=[early_edit]
    )
    reissue_corrected_periods(spark, data_dir, out)

    append_rows(data_dir, "compras", [MISTYPED, purchase("2024-06-03", 4, shop_id=2)])
    append_rows(data_dir, "recebimentos", [entry("2024-06-05", 100, "Pix")])
    assert_matches_sql(
        reissue_corrected_periods(spark, data_dir, out),
        reissue_corrected_periods,
        data_dir,
    )
    balances = spark.read.parquet(str(out / "report_monthly")).filter(
        "label = 'balance'"
    )
    assert collect_sorted_rows(balances, "shop_id", "period", "amount") == [
        (1, "2024-06", 73),
        (2, "2024-06", -4),
    ]


def test_only_rebuilt_report_lines_are_materialized(spark, tmp_path, monkeypatch):
    purchases = [
        purchase("2025-03-02", 10, "Frios", entry_id=shop, shop_id=shop)
        for shop in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        compras=purchases,
        compra_edits=[edit(1, "update", purchases[0] | {"total": 30})],
    )
    materialized = []
    original_stored = storage._stored
    monkeypatch.setattr(
        storage,
        "_stored",
        lambda *args: materialized.append(original_stored(*args)) or materialized[-1],
    )
    assert_matches_sql(
        reissue_corrected_periods(spark, data_dir), reissue_corrected_periods, data_dir
    )
    assert [
        set(collect_sorted_rows(df, "shop_id"))
        for df in materialized
        if "section" in df.columns
    ] == [{(1,)}]
