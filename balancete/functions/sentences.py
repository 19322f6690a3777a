"""Formatters for the Portuguese report titles and text lines. Money arguments are decimal reais."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions import labels, periods
from balancete.functions.columns import ColumnLike, as_column
from balancete.functions.labels import brl, concat_text

MoneyFormatter = Callable[[ColumnLike], Column]


def format_amount_line(
    label: ColumnLike, amount: ColumnLike, formatter: MoneyFormatter = brl
) -> Column:
    """Format a label and amount, e.g. 'Carnes: R$ 1.200,50'."""
    return concat_text(as_column(label), ": ", formatter(amount))


def format_share_suffix(pct: ColumnLike) -> Column:
    """Format a percentage as a suffix, e.g. ' (91.6%)'."""
    return concat_text(" (", labels.format_percent(pct), ")")


def format_share_line(
    label: ColumnLike,
    amount: ColumnLike,
    pct: ColumnLike,
    formatter: MoneyFormatter = brl,
) -> Column:
    """Format a label, amount and percentage, e.g. 'Carnes: R$ 1.200,50 (91.6%)'."""
    return concat_text(
        format_amount_line(label, amount, formatter), format_share_suffix(pct)
    )


def format_item_line(
    item: ColumnLike, quantity: ColumnLike, amount: ColumnLike
) -> Column:
    """Format an item, quantity and amount, e.g. 'Presunto: 2.5 un - R$ 1200.50'."""
    return concat_text(
        as_column(item),
        ": ",
        labels.format_quantity(quantity),
        " un - ",
        labels.brl_plain(amount),
    )


def format_balance_comment(month: ColumnLike, balance: ColumnLike) -> Column:
    """Format a monthly balance, e.g. 'Março: Saldo negativo de R$ -1.300,00.'"""
    return concat_text(
        labels.month_name(month),
        ": Saldo ",
        labels.balance_sign(balance),
        " de ",
        brl(balance),
        ".",
    )


def format_growth_comment(delta: ColumnLike, pct: ColumnLike) -> Column:
    """Format monthly growth, e.g. 'Crescimento mensal: R$ -1.450,00 (-150.0%)'."""
    return format_share_line(F.lit("Crescimento mensal"), delta, pct)


def format_peak_comment(
    measure: ColumnLike, month: ColumnLike, amount: ColumnLike
) -> Column:
    """Format a measure's peak month, e.g. 'Mês com maior lucro: 05/2025 - R$ -1.300,00'."""
    return concat_text(
        "Mês com maior ",
        as_column(measure),
        ": ",
        labels.month_label(month),
        " - ",
        brl(amount),
    )


def format_date_range(start: ColumnLike, end: ColumnLike) -> Column:
    """'24/04/2025 a 17/05/2025'"""
    return concat_text(labels.day_label(start), " a ", labels.day_label(end))


def format_week_heading(week_no: ColumnLike, monday: ColumnLike) -> Column:
    """'Semana 1 (21/04/2025 a 27/04/2025)'"""
    return concat_text(
        "Semana ",
        as_column(week_no),
        " (",
        format_date_range(monday, periods.week_end(monday)),
        ")",
    )


def format_annual_title(year: ColumnLike) -> Column:
    """'Relatório Anual - 2025'"""
    return concat_text("Relatório Anual - ", as_column(year))


def format_monthly_title(month: ColumnLike) -> Column:
    """Format a monthly report title from any date in the month, e.g. 'Relatório - Março'."""
    return concat_text("Relatório - ", labels.month_name(F.month(month)))


def format_numeric_monthly_title(month: ColumnLike) -> Column:
    """Format a numeric monthly report title from any date in the month, e.g. 'Relatório - 3/2025'."""
    return concat_text("Relatório - ", labels.short_month_label(month))


def format_range_title(start: ColumnLike, end: ColumnLike) -> Column:
    """'Relatório - 24/04/2025 a 17/05/2025'"""
    return concat_text("Relatório - ", format_date_range(start, end))


def format_annual_output_name(year: ColumnLike) -> Column:
    """Format an annual report's output name, e.g. 'relatorio_anual_2025'."""
    return concat_text("relatorio_anual_", as_column(year))


def format_monthly_output_name(month: ColumnLike) -> Column:
    """Format a monthly report's output name from any date in the month, e.g. 'relatorio_2025_3'."""
    return concat_text("relatorio_", F.year(month), "_", F.month(month))


def format_range_output_name(start: ColumnLike, end: ColumnLike) -> Column:
    """Format a date-range report's output name, e.g. 'relatorio_2404_1705'.

    The name omits the year, so stored reports are keyed by the full dates instead.
    """
    return concat_text("relatorio_", labels.day_code(start), "_", labels.day_code(end))
