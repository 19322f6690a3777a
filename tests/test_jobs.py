"""Test job outputs: partition overwrites, run logs, quarantined rows and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from balancete import cli
from balancete.jobs import loading, publishing, reports, requests
from balancete.operators.filters import in_year
from balancete.plans import spend
from balancete.sinks.keyed import KeyedTable
from balancete.sinks.run import Run
from balancete.sources.ledger import read_ledger
from balancete.sources.tables import SourceError
from balancete.views.cleaning import parse_dates
from tests.books import (
    append_rows,
    edge_case_tables,
    entry,
    generate_dirty_tables,
    purchase,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def book(tmp_path) -> str:
    return write_tables(tmp_path / "in", **edge_case_tables())


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def read_parquet_rows(spark, path: Path, *columns: str) -> list[tuple]:
    return collect_sorted_rows(spark.read.parquet(str(path)), *columns)


def test_rerun_overwrites_reports_and_appends_to_log(spark, book, out):
    reports.report_annual(spark, book, out)
    append_rows(book, "compras", [purchase("2024-12-05", 1)])
    report_df = reports.report_annual(spark, book, out)
    assert collect_sorted_rows(
        report_df.filter("year = 2024"), "month", "purchases"
    ) == [(0, 101), (12, 101)]
    assert len(read_parquet_rows(spark, out / "report_annual")) == 8
    assert {path.name for path in (out / "report_annual").glob("year=*")} == {
        f"year={y}" for y in (2023, 2024, 2025)
    }
    log_rows = read_parquet_rows(
        spark, out / "success_log", "report", "shop_id", "period"
    )
    assert log_rows == sorted(
        [("annual", 1, year) for year in ("2023", "2024", "2025")] * 2
    )


PERIOD_JOBS = [
    reports.report_annual,
    reports.report_annual_composition,
    reports.report_monthly,
    reports.report_monthly_outflow,
    reports.report_monthly_items,
    reports.report_monthly_categories,
]


@pytest.mark.parametrize("job", PERIOD_JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    "rerun", [[{}], [{"year": 2013}, {"year": 2025}]], ids=["whole", "by_year"]
)
def test_rerun_after_year_correction_removes_stale_partitions(
    spark, tmp_path, out, job, rerun
):
    mistyped_dir, corrected_dir = (
        write_tables(
            tmp_path / year,
            compras=[purchase("2025-03-01", 10), purchase(f"{year}-03-02", 20)],
        )
        for year in ("2013", "2025")
    )
    job(spark, mistyped_dir, out)
    report_df = [job(spark, corrected_dir, out, **options) for options in rerun][-1]
    assert read_parquet_rows(
        spark, out / job.__name__, *report_df.columns
    ) == collect_sorted_rows(report_df)
    assert_matches_sql(report_df, job, corrected_dir)


def test_single_month_run_overwrites_only_its_partition(spark, book, out):
    all_rows = collect_sorted_rows(reports.report_monthly(spark, book, out))
    files_before = set((out / "report_monthly").rglob("*.parquet"))
    april_df = reports.report_monthly(spark, book, out, year=2025, month=4)
    assert collect_sorted_rows(april_df) == [
        row for row in all_rows if row[1] == "2025-04"
    ]
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "period=2025-04"
    }
    with pytest.raises(ValueError, match="needs a year"):
        reports.report_monthly(spark, book, out, month=4)


def test_missing_table_raises_and_logs_source_error(spark, tmp_path, out):
    append_rows(tmp_path, "compras", [])
    with pytest.raises(SourceError, match="'custos' is missing"):
        reports.report_monthly(spark, tmp_path, out)
    [(report, cause)] = read_parquet_rows(spark, out / "error_log", "report", "cause")
    assert report == "monthly" and "'custos' is missing" in cause


def test_missing_column_raises_source_error(spark, book, tmp_path):
    spark.read.parquet(f"{book}/compras.parquet").drop("total").write.parquet(
        f"{tmp_path}/compras.parquet"
    )
    with pytest.raises(SourceError, match="lacks the column.* total"):
        reports.report_overall_spend(spark, tmp_path)


def test_unmanaged_output_directory_is_not_overwritten(spark, book, out):
    (out / "ledger").mkdir(parents=True)
    (out / "ledger" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        loading.load_ledger(spark, book, out)
    assert (out / "ledger" / "notes.txt").read_text() == "mine"


def test_sales_are_optional_for_highlights_but_required_for_plain_profit(
    spark, tmp_path, out
):
    append_rows(
        tmp_path,
        "compras",
        [purchase("2025-01-01", 5), purchase("2025-01-01", 7, shop_id=2)],
    )
    append_rows(tmp_path, "custos", [])
    highlights_df = reports.report_profit_highlights(spark, tmp_path).filter(
        "period = 'all'"
    )
    assert collect_sorted_rows(highlights_df, "sales", "profit") == [(0, -7), (0, -5)]
    with pytest.raises(SourceError, match="vendas"):
        reports.report_profit(spark, tmp_path)
    append_rows(tmp_path, "vendas", [entry(None, None)])
    assert collect_sorted_rows(
        reports.report_profit(spark, tmp_path, out), "shop_id", "seq"
    ) == [(1, 1), (1, 2)]
    assert read_parquet_rows(spark, out / "shops_without_sales") == [(2,)]


def test_date_range_report_overwrites_only_its_partition(spark, book, out):
    reports.report_date_range(
        spark, book, out, start=datetime(2024, 12, 1), end=datetime(2024, 12, 31)
    )
    december_files = set((out / "report_date_range").rglob("*.parquet"))
    row_count = reports.report_date_range(spark, book, out).count()
    assert reports.report_date_range(spark, book, out).count() == row_count
    assert december_files < set((out / "report_date_range").rglob("*.parquet"))
    periods = set(read_parquet_rows(spark, out / "report_date_range", "period"))
    assert periods == {("2024-12-01_2024-12-31",), ("2025-04-24_2025-05-17",)}


def test_dashboard_filters_by_year_and_lists_available_years(spark, book, out):
    assert collect_sorted_rows(
        reports.report_dashboard(spark, book, out, year=2024)
    ) == [(1, "purchases", 12, 2024, 100)]
    assert read_parquet_rows(spark, out / "dashboard_years") == [
        (1, 2023, False),
        (1, 2024, False),
        (1, 2025, True),
    ]


def test_dashboard_requests_without_data_are_recorded(spark, book, out):
    request_rows = [(1, 1, None), (2, 1, 2026), (3, 2, None)]
    append_rows(
        book,
        "report_requests",
        [
            dict(request_id=i, shop_id=s, ano=y, report="dashboard")
            for i, s, y in request_rows
        ],
    )
    assert set(
        collect_sorted_rows(
            requests.dashboard_on_request(spark, book, out), "request_id", "year"
        )
    ) == {(1, 2025)}
    unanswered = read_parquet_rows(
        spark, out / "unanswered_dashboards", "request_id", "cause"
    )
    assert unanswered == [(2, "no_purchases_in_year"), (3, "no_purchases")]


def test_closed_years_keep_their_published_figures(spark, book, out):
    append_rows(book, "compras", [purchase("2024-12-05", 1, saved_at="2025-08-01")])
    first_run_rows = collect_sorted_rows(publishing.write_reports(spark, book, out))
    assert ("annual", "2024", 1, 1, 100, 0, 0, -100) in first_run_rows
    assert ("annual", "2025", 1, 2, 1525.5, 1174.5, 2550, -150) in first_run_rows
    assert (
        collect_sorted_rows(publishing.write_reports(spark, book, out))
        == first_run_rows
    )
    assert (out / "closings" / "report=monthly" / "period=2024-12").is_dir()


def test_publishing_one_year_preserves_other_partitions(spark, book, out):
    ledger_df = read_ledger(spark, book)
    run = Run(spark, "closings", out)
    publishing.publish_closings(run, ledger_df, run_no=1)
    files_before = set(out.rglob("*.parquet"))
    publishing.publish_closings(run, ledger_df.filter(in_year(2025)), run_no=2)
    preserved_partitions = {
        path.parent.name for path in files_before & set(out.rglob("*.parquet"))
    }
    assert preserved_partitions == {
        "period=2023",
        "period=2023-04",
        "period=2024",
        "period=2024-12",
    }


def test_refresh_is_incremental_and_idempotent(spark, book, out, tmp_path):
    balances = collect_sorted_rows(
        loading.refresh_after_late_entries(spark, book, out), "period", "balance"
    )
    rerun_df = loading.refresh_after_late_entries(spark, book, out)
    assert collect_sorted_rows(rerun_df, "period", "balance") == balances
    assert set(collect_sorted_rows(rerun_df, "state", "new_entries")) == {
        ("unchanged", 0)
    }

    late_data_dir = write_tables(
        tmp_path / "late", custos=[entry("2024-12-01", "5", saved_at="2026-02-01")]
    )
    changed_df = loading.refresh_after_late_entries(spark, late_data_dir, out).filter(
        "state != 'unchanged'"
    )
    assert collect_sorted_rows(changed_df) == [
        (1, "2024-12", "restated", 1, -100, 100, 5, 0, -105)
    ]


def test_refresh_includes_out_of_order_entries(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", compras=[purchase("2025-08-01", 15)])
    total = 15
    loading.refresh_after_late_entries(spark, data_dir, out)
    for entry_id, saved_at in enumerate(
        ["2025-08-01", "2025-01-01", "2999-01-01", "2025-09-01"], -2
    ):
        append_rows(
            data_dir,
            "compras",
            [purchase("2025-08-02", 100, saved_at=saved_at, entry_id=entry_id)],
        )
        total += 100
        refreshed_df = loading.refresh_after_late_entries(spark, data_dir, out)
        assert collect_sorted_rows(
            refreshed_df, "state", "new_entries", "purchases"
        ) == [("restated", 1, total)]


def test_refresh_recovers_from_failure_between_writes(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", compras=[purchase("2025-08-01", 15)])
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable, "upsert", lambda *args: original_upsert(*args) or 1 / 0
        )
        loading.refresh_after_late_entries(spark, data_dir, out)
    append_rows(data_dir, "compras", [purchase("2025-08-02", 100)])
    assert collect_sorted_rows(
        loading.refresh_after_late_entries(spark, data_dir, out), "purchases"
    ) == [(115,)]


def test_resume_recomputes_only_stale_reports(spark, book, out):
    assert publishing.resume_report_runs(spark, book, out).count() == 7
    assert publishing.resume_report_runs(spark, book, out).count() == 0
    append_rows(book, "custos", [entry("2024-12-01", "5", saved_at="2999-01-01")])
    recomputed = collect_sorted_rows(
        publishing.resume_report_runs(spark, book, out), "period", "reason", "costs"
    )
    assert recomputed == [("2024", "stale", 5), ("2024-12", "stale", 5)]
    assert publishing.resume_report_runs(spark, book, out).count() == 0


def test_purchase_merge_is_idempotent_and_independent_of_batching(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", **generate_dirty_tables(1))
    job = loading.merge_purchase_edits
    assert_matches_sql(job(spark, data_dir, out, batches=6), job, data_dir)
    batch_paths = set(out.rglob("*-changes"))
    assert_matches_sql(job(spark, data_dir, out, batches=1), job, data_dir)
    assert set(out.rglob("*-changes")) == batch_paths
    late_edit = dict(
        edit_id=-1, edit_kind="insert", edited_at="2020-01-01", received_at="2020-01-01"
    )
    append_rows(data_dir, "compra_edits", [purchase("2025-01-01", 1, **late_edit)])
    assert_matches_sql(job(spark, data_dir, out, batches=1), job, data_dir)
    assert set(read_parquet_rows(spark, out / "refused_edits", "edit_kind")) == {
        ("Delete",)
    }


def test_invalid_exported_rows_are_quarantined_with_cells_and_raise_in_strict_mode(
    spark, tmp_path, out
):
    cells = [["data", "valor"], ["ontem", "1"], ["2025-01-02", "2"]]
    rows = [
        dict(sheet_id=9, sheet_name="Gastos", row_no=n, cells=row)
        for n, row in enumerate(cells, 1)
    ]
    data_dir = write_tables(tmp_path / "in", sheet_rows=rows * 2)
    for _ in range(2):
        loading.load_exported_sheets(spark, data_dir, out)
    assert read_parquet_rows(spark, out / "exported_ledger", "row_no", "amount") == [
        (3, 2)
    ]
    assert read_parquet_rows(spark, out / "exported_quarantine", "status", "cells") == [
        ("bad_date", ["ontem", "1"])
    ]
    with pytest.raises(Exception, match="Bad date 'ontem' in sheet 9, row 2"):
        parse_dates(spark, data_dir, strict=True).count()


def test_regenerates_all_twelve_reports_with_expected_text(spark, book, out):
    lines = publishing.regenerate_all_reports(spark, book, out).collect()
    assert all(line.title and line.text for line in lines)
    assert len(
        {
            (row.shop_id, row.report, row.period, row.section, row.bucket, row.seq)
            for row in lines
        }
    ) == len(lines)
    assert {(line.report, line.title, line.text) for line in lines} >= {
        ("annual", "Relatório Anual - 2025", "Maio: Saldo negativo de R$ -300,00."),
        ("annual", "Relatório Anual - 2025", "Crescimento mensal: R$ 450,00 (150.0%)"),
        ("annual", "Relatório Anual - 2025", "Saldo do Ano: R$ -150,00"),
        ("monthly", "Relatório - Abril", "Aluguel: R$ 500,00 (83.3%)"),
        ("monthly_outflow", "Relatório - 5/2025", "Total Geral: R$ 1.300,00"),
        ("monthly_items", "Relatório - 5/2025", "Queijo: 3 un - R$ 1200.50"),
        ("monthly_items", "Relatório - 4/2025", "Item mais comprado: Leite"),
        ("monthly_categories", "Relatório - 5/2025", "Frios: R$ 1200.50 (98.0%)"),
        (
            "range",
            "Relatório - 24/04/2025 a 17/05/2025",
            "Saldo do Fechamento: R$ -755,00",
        ),
        ("dashboard", "Dashboard Financeiro", "Julho: R$ 650,00"),
        (
            "profit_highlights",
            "Relatório Anual",
            "Mês com maior gasto: 05/2025 - R$ 1.300,00",
        ),
        ("profit", "Relatório Anual", "Lucro Total: R$ 700.00"),
        ("sales_vs_expenses", "Relatório Financeiro", "Lucro (R$): -100.00"),
        ("weekly_spend", "Relatório de Gastos Semanais", "Frios: R$ 1,200.50 (91.6%)"),
        (
            "overall_spend",
            "Relatório de Gastos por Tipo",
            "Total Geral de Gastos: R$ 1,630.50",
        ),
    }
    assert all(line.part and line.section_no for line in lines)
    december_lines = [
        line for line in lines if (line.report, line.period) == ("monthly", "2024-12")
    ]
    december_lines.sort(
        key=lambda line: (line.part, line.bucket or "", line.section_no, line.seq)
    )
    assert [(line.heading, line.text) for line in december_lines] == [
        ("Semana 1 de Dezembro", "Bebidas: R$ 80,00 (100.0%)"),
        ("Semana 2 de Dezembro", "Padaria: R$ 20,00 (100.0%)"),
        ("Fechamento do Mês", "Total Comprado: R$ 100,00"),
        ("Fechamento do Mês", "Total Custos: R$ 0,00"),
        ("Fechamento do Mês", "Total Recebido: R$ 0,00"),
        ("Fechamento do Mês", "Saldo do Fechamento: R$ -100,00"),
    ]
    report_keys = sorted({(line.shop_id, line.report, line.period) for line in lines})
    assert (
        read_parquet_rows(spark, out / "success_log", "shop_id", "report", "period")
        == report_keys
    )


def test_pagination_repeats_title_and_heading_on_new_page(spark, book, as_if_large):
    pages_df = publishing.print_report(spark, book, report="monthly", lines_per_page=4)
    first_page, second_page = (
        text.split("\n")
        for _, text in collect_sorted_rows(
            pages_df.filter("period = '2024-12'"), "page", "text"
        )
    )
    assert first_page == [
        *("Relatório - Dezembro", ""),
        *("Semana 1 de Dezembro", "  Bebidas: R$ 80,00 (100.0%)", ""),
        *("Semana 2 de Dezembro", "  Padaria: R$ 20,00 (100.0%)", ""),
        *(
            "Fechamento do Mês",
            "  Total Comprado: R$ 100,00",
            "  Total Custos: R$ 0,00",
            "",
        ),
        "Página 1 de 2 - 2024-12",
    ]
    assert second_page == [
        *("Relatório - Dezembro", ""),
        *(
            "Fechamento do Mês",
            "  Total Recebido: R$ 0,00",
            "  Saldo do Fechamento: R$ -100,00",
            "",
        ),
        "Página 2 de 2 - 2024-12",
    ]


def test_failing_report_does_not_block_other_reports(spark, book, out, monkeypatch):
    monkeypatch.setattr(spend, "overall", lambda ledger: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publishing.regenerate_all_reports(spark, book, out)
    assert len(set(read_parquet_rows(spark, out / "success_log", "report"))) == 11
    assert (
        "ZeroDivisionError"
        in read_parquet_rows(spark, out / "error_log", "cause")[0][0]
    )


def test_cli_runs_job_with_options(spark, book, out):
    args = [
        "--input",
        book,
        "--output",
        str(out),
        "--start",
        "2025-05-01",
        "--end",
        "2025-05-17T18:00",
    ]
    assert cli.main(["report_date_range", *args, "--clip-weeks"]) == 0
    lines = read_parquet_rows(
        spark, out / "report_date_range", "period", "label", "amount"
    )
    assert ("2025-05-01_2025-05-17T180000", "purchases", 1225.5) in lines
