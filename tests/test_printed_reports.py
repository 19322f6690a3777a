"""Check the full text of each printed report, using a dataset with one or two entries per sheet."""

import pytest

from balancete.jobs import publishing
from balancete.jobs.publishing import print_report
from tests.books import entry, purchase, write_tables
from tests.compare import collect_sorted_rows

APRIL_TOTAL_LINES = [
    "Total Comprado: R$ 30,00",
    "Total Custos: R$ 20,00",
    "Total Recebido: R$ 100,00",
]
MAY_TOTAL_LINES = [
    "Total Comprado: R$ 0,00",
    "Total Custos: R$ 0,00",
    "Total Recebido: R$ 25,00",
]
YEAR_TOTAL_LINES = [
    "Total Comprado: R$ 30,00",
    "Total Custos: R$ 20,00",
    "Total Recebido: R$ 125,00",
]
WEEK_HEADING = "Semana 1 (21/04/2025 a 27/04/2025)"

# Per report: its title, the period in its footer, and each heading followed by its lines.
EXPECTED_REPORTS = {
    "annual": (
        "Relatório Anual - 2025",
        "2025",
        [
            "Abril",
            *APRIL_TOTAL_LINES,
            "Saldo do Mês: R$ 50,00",
            "Abril: Saldo positivo de R$ 50,00.",
        ],
        [
            "Maio",
            *MAY_TOTAL_LINES,
            "Saldo do Mês: R$ 25,00",
            "Maio: Saldo positivo de R$ 25,00.",
        ],
        ["Resumo Anual - 2025 - Abril", *APRIL_TOTAL_LINES, "Saldo: R$ 50,00"],
        [
            "Resumo Anual - 2025 - Maio",
            *MAY_TOTAL_LINES,
            "Saldo: R$ 25,00",
            "Crescimento mensal: R$ -25,00 (-50.0%)",
        ],
        ["Fechamento do Ano - 2025", *YEAR_TOTAL_LINES, "Saldo do Ano: R$ 75,00"],
    ),
    "monthly": (
        "Relatório - Abril",
        "2025-04",
        ["Semana 1 de Abril", "Frios: R$ 30,00 (100.0%)"],
        ["Custos - Consolidado do Mês", "Luz: R$ 20,00 (100.0%)"],
        ["Recebimentos - Consolidado do Mês", "Pix: R$ 100,00 (100.0%)"],
        ["Fechamento do Mês", *APRIL_TOTAL_LINES, "Saldo do Fechamento: R$ 50,00"],
    ),
    "monthly_outflow": (
        "Relatório - 4/2025",
        "2025-04",
        ["Semana 17", "Frios: R$ 30,00 (100.0%)"],
        ["Custos - Consolidado do Mês", "Luz: R$ 20,00 (100.0%)"],
        ["Fechamento do Mês", *APRIL_TOTAL_LINES[:2], "Total Geral: R$ 50,00"],
    ),
    "monthly_items": (
        "Relatório - 4/2025\n  Total Comprado: R$ 30.00\n  Item mais comprado: Queijo\n  Categoria mais cara: Frios",
        "2025-04",
        ["Semana 17", "Total da Semana: R$ 30.00", "Queijo: 2 un - R$ 30.00"],
        ["Fechamento do Mês 4/2025", "Frios: R$ 30.00"],
    ),
    "monthly_categories": (
        "Relatório - 4/2025\n  Total Comprado: R$ 30.00",
        "2025-04",
        ["Resumo", "Frios: R$ 30.00 (100.0%)"],
    ),
    "range": (
        "Relatório - 24/04/2025 a 17/05/2025",
        "2025-04-24_2025-05-17",
        [
            f"{WEEK_HEADING} - Compras",
            "Frios: R$ 30,00 (100.0%)",
            "Total da Semana: R$ 30,00",
        ],
        [f"{WEEK_HEADING} - Custos da Semana", "Luz: R$ 20,00"],
        [f"{WEEK_HEADING} - Recebimentos da Semana", "Pix: R$ 100,00"],
        ["Fechamento do Período", *YEAR_TOTAL_LINES, "Saldo do Fechamento: R$ 75,00"],
    ),
    "dashboard": (
        "Dashboard Financeiro",
        "2025",
        ["Total Comprado por Mês", "Abril: R$ 30,00"],
        ["Total Custos por Mês", "Abril: R$ 20,00"],
        ["Total Recebido por Mês", "Abril: R$ 100,00", "Maio: R$ 25,00"],
    ),
    "profit_highlights": (
        "Relatório Anual",
        None,
        [
            "04/2025",
            "Compras: R$ 30,00",
            "Vendas: R$ 90,00",
            "Custos: R$ 20,00",
            "Lucro: R$ 40,00",
        ],
        ["Resumo", "04/2025: R$ 50,00 (100.0%)"],
        [
            "Observações e Apontamentos",
            "Mês com maior gasto: 04/2025 - R$ 50,00",
            "Mês com maior lucro: 04/2025 - R$ 40,00",
            "Mês com maior venda: 04/2025 - R$ 90,00",
            "Mês com maior custo: 04/2025 - R$ 20,00",
        ],
        [
            "Fechamento Anual",
            *(
                "Total Compras: R$ 30,00",
                "Total Vendas: R$ 90,00",
                "Total Custos: R$ 20,00",
                "Lucro Total: R$ 40,00",
            ),
        ],
    ),
    "profit": (
        "Relatório Anual",
        None,
        [
            "04/2025",
            "Compras: R$ 30.00",
            "Vendas: R$ 90.00",
            "Custos: R$ 20.00",
            "Lucro: R$ 40.00",
        ],
        ["Fechamento Anual", "Lucro Total: R$ 40.00"],
    ),
    "sales_vs_expenses": (
        "Relatório Financeiro",
        None,
        [
            "Resumo Semanal - 2025-04-20",
            "Vendas (R$): 0.00",
            "Gastos (R$): 10.00",
            "Lucro (R$): -10.00",
        ],
        [
            "Resumo Semanal - 2025-04-27",
            "Vendas (R$): 15.00",
            "Gastos (R$): 0.00",
            "Lucro (R$): 15.00",
        ],
        [
            "Resumo Mensal - 2025-04",
            "Vendas (R$): 15.00",
            "Gastos (R$): 10.00",
            "Lucro (R$): 5.00",
        ],
    ),
    "weekly_spend": (
        "Relatório de Gastos Semanais",
        None,
        ["Semana de: 2025-04-27", "Total da Semana: R$ 30.00"],
        ["Semana de: 2025-04-27 - Resumo por Tipo", "Frios: R$ 30.00 (100.0%)"],
        ["Semana de: 2025-04-27 - Totais por Item", "Queijo: R$ 30.00"],
    ),
    "overall_spend": (
        "Relatório de Gastos por Tipo\n  Total Geral de Gastos: R$ 30.00",
        None,
        ["Resumo por Tipo", "Frios: R$ 30.00 (100.0%)"],
        ["Totais por Item", "Queijo: R$ 30.00"],
    ),
}


def page(title: str, period: str | None, *sections: list[str]) -> str:
    footer = f"Página 1 de 1 - {period}" if period else "Página 1 de 1"
    return "\n\n".join([title, *map("\n  ".join, sections), footer])


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("book"),
        compras=[purchase("2025-04-27", 30, "Frios", "Queijo", 2)],
        custos=[entry("2025-04-25", "20", "Luz")],
        recebimentos=[entry("2025-04-26", 100, "Pix"), entry("2025-05-10", 25, "Pix")],
        vendas=[entry("2025-04-26", "90")],
        gastos=[entry("2025-04-26", 10, shop_id=2)],
        vendas_simples=[entry("2025-04-27", 15, shop_id=2)],
    )


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_matches_expected_text(spark, book, report):
    assert [row.text for row in print_report(spark, book, report=report).collect()] == [
        page(*EXPECTED_REPORTS[report])
    ]


def test_weeks_can_be_labeled_by_prior_sunday(spark, book):
    text = (
        print_report(spark, book, report="weekly_spend", prior_sunday=True).first().text
    )
    assert text == page(*EXPECTED_REPORTS["weekly_spend"]).replace(
        "2025-04-27", "2025-04-20"
    )


def test_printing_one_period_reads_only_its_entries(spark, tmp_path, monkeypatch):
    purchases = [
        purchase(day, 10, "Frios") for day in ("2024-04-02", "2025-04-02", "2025-05-02")
    ]
    data_dir = write_tables(tmp_path / "in", compras=purchases)
    out = tmp_path / "out"
    text_by_period = dict(
        collect_sorted_rows(
            print_report(spark, data_dir, out, report="monthly_categories"),
            "period",
            "text",
        )
    )
    assert collect_sorted_rows(
        print_report(spark, data_dir, out, year=2024), "period"
    ) == [("2024",)]

    materialized = []
    monkeypatch.setattr(
        publishing, "materialize", lambda df: materialized.append(df) or df
    )
    april_df = print_report(
        spark, data_dir, out, report="monthly_categories", year=2025, month=4
    )
    assert collect_sorted_rows(april_df, "period", "text") == [
        ("2025-04", text_by_period["2025-04"])
    ]
    assert (
        "GreaterThanOrEqual(data_mov,2025-04-01"
        in materialized[0]._jdf.queryExecution().executedPlan().toString()
    )
    assert spark.read.parquet(str(out / "pages")).count() == 3


@pytest.mark.parametrize(("report", "month"), [("annual", 4), ("overall_spend", None)])
def test_rejects_unsupported_period_filter(spark, book, report, month):
    with pytest.raises(ValueError, match="is not made by"):
        print_report(spark, book, report=report, year=2025, month=month)
