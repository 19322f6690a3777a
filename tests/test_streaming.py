"""Streams give the batch answer however their input is split, and whenever they are stopped."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from balancete.sinks import keyed
from balancete.sinks.keyed import KeyedTable
from balancete.sources.tables import SourceError
from balancete.streaming.alerts import stream_duplicate_alerts
from balancete.streaming.corrections import stream_corrected_totals
from balancete.streaming.totals import (
    MONTHLY_BALANCE,
    stream_monthly_balance,
    stream_rolling_profit,
    stream_weekly_spend,
)
from tests.books import append_rows, generate_dirty_tables, purchase, write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows

STREAMED_TABLES = {
    stream_monthly_balance: ["compras", "custos", "recebimentos"],
    stream_weekly_spend: ["compras"],
    stream_rolling_profit: ["gastos", "vendas_simples"],
    stream_corrected_totals: ["compra_edits"],
    stream_duplicate_alerts: ["compras"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_three_deliveries_with_a_crash_in_between(spark, tmp_path, monkeypatch, job):
    tables = generate_dirty_tables(2)
    out = tmp_path / "out"
    feeds = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", **tables)
    upsert = KeyedTable.upsert

    def deliver(part: int) -> None:
        for name, rows in feeds.items():
            append_rows(data_dir, name, rows[part::3])

    def upsert_then_crash(table, changes, batch=None, **options):
        upsert(table, changes, batch, **options)
        if batch == 2:
            raise RuntimeError(
                "stopped after a write, before Spark noted the batch as done"
            )

    deliver(0)
    assert_matches_sql(job(spark, data_dir, out), job, data_dir)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job(spark, data_dir, out)
    deliver(2)
    assert_matches_sql(job(spark, data_dir, out), job, data_dir)
    assert_matches_sql(job(spark, data_dir, out), job, data_dir)


def test_a_moved_entry_empties_its_month_and_a_late_update_does_not_undo_a_delete(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", compras=[purchase("2025-01-05", 10, entry_id=1)]
    )

    def edit(edit_id: int, kind: str, day: str | None) -> list[tuple]:
        made = dict(
            entry_id=1, edit_id=edit_id, edit_kind=kind, edited_at=f"2025-06-0{edit_id}"
        )
        append_rows(data_dir, "compra_edits", [purchase(day, 7, **made)])
        return collect_sorted_rows(
            stream_corrected_totals(spark, data_dir, tmp_path / "out")
        )

    assert edit(1, "update", "2025-02-05") == [(1, "2025-02", 1, 7)]
    assert edit(3, "delete", None) == []
    assert edit(2, "update", "2025-03-05") == []
    assert edit(4, "insert", "2025-01-05") == [(1, "2025-01", 1, 7)]


def test_a_closed_month_is_not_written_again_with_every_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 1)
    data_dir = write_tables(tmp_path / "in")
    out = tmp_path / "out"
    for day in ("2025-01-05", "2025-02-05", "2025-02-06"):
        append_rows(data_dir, "compras", [purchase(day, 10)])
        months = stream_monthly_balance(spark, data_dir, out)
    assert collect_sorted_rows(months, "period", "balance") == [
        ("2025-01", -10),
        ("2025-02", -20),
    ]
    assert [
        len(list(out.rglob(f"_period={period}"))) for period in ("2025-01", "2025-02")
    ] == [1, 2]
    superseded = MONTHLY_BALANCE.superseded_folders(spark, out)
    assert [folder.rpartition("/")[2] for folder in superseded] == [
        "01-changes",
        "02-changes",
    ]


def test_a_stream_left_running_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", compras=[purchase("2025-01-05", 10)])
    out = tmp_path / "out"

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(list(out.glob("*_checkpoint/commits/[0-9]"))) < count:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_monthly_balance, spark, data_dir, out, every="1 second"
        )
        try:
            wait_for_batches(1)
            assert collect_sorted_rows(MONTHLY_BALANCE.read(spark, out), "balance") == [
                (-10,)
            ]
            append_rows(data_dir, "compras", [purchase("2025-01-06", 5)])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(running.result(), "period", "entries", "balance") == [
        ("2025-01", 2, -15)
    ]


def test_an_entry_typed_very_often_raises_each_alert_once(spark, tmp_path):
    alerts = stream_duplicate_alerts(
        spark, write_tables(tmp_path, compras=[purchase("2025-01-05", 10)] * 600)
    )
    assert (
        alerts.count()
        == alerts.filter("first_entry_id < second_entry_id").distinct().count()
        == 600 * 599 // 2
    )


def test_a_stream_checks_its_columns_but_may_start_without_files(
    spark, tmp_path, small_dir
):
    (tmp_path / "compras.parquet").mkdir()
    assert stream_weekly_spend(spark, tmp_path).collect() == []
    spark.read.parquet(f"{small_dir}/compras.parquet").drop("total").write.parquet(
        f"{tmp_path}/b/compras.parquet"
    )
    with pytest.raises(SourceError, match="lacks the column.* total"):
        stream_weekly_spend(spark, tmp_path / "b")


def test_copies_exactly_a_week_apart_raise_an_alert_and_a_second_more_does_not(
    spark, tmp_path
):
    for entry_id, saved_at in enumerate(
        ["2025-01-12 12:00:00", "2025-01-05 12:00:00", "2025-01-19 12:00:01"]
    ):
        append_rows(
            tmp_path,
            "compras",
            [purchase("2025-01-05", 10, entry_id=entry_id, saved_at=saved_at)],
        )
        alerts = stream_duplicate_alerts(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_rows(alerts) == [(1, 0, 1, 10, 168 * 3600)]
