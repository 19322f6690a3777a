"""Locale-independent formatting of money, percentages and dates for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column
from balancete.functions.periods import day, has_four_digit_year

# Portuguese month names.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def _format_with_separators(
    reais: ColumnLike, thousands_sep: str, decimal_sep: str
) -> Column:
    """Format reais with the given separators. Whole-cent amounts under a million skip the slow `format_number`."""
    reais = as_column(reais)
    rounded = reais.try_cast("decimal(18,2)")
    ungrouped = F.replace(plain(rounded), F.lit("."), F.lit(decimal_sep))
    with_thousands_sep = F.reverse(
        F.overlay(F.reverse(ungrouped), F.lit(thousands_sep), len("000.00") + 1, 0)
    )
    magnitude = F.when(rounded == reais, F.abs(rounded))
    fallback = F.translate(F.format_number(reais, 2), ",.", thousands_sep + decimal_sep)
    return (
        F.when(magnitude < 10**3, ungrouped)
        .when(magnitude < 10**6, with_thousands_sep)
        .otherwise(fallback)
    )


def grouped(reais: ColumnLike) -> Column:
    """Format decimal reais as '-1,234.50'."""
    return _format_with_separators(reais, ",", ".")


def plain(reais: ColumnLike) -> Column:
    """Format decimal reais as '-1234.50'."""
    return as_column(reais).cast("string")


def brl(reais: ColumnLike) -> Column:
    """Format decimal reais in Brazilian style: 'R$ -1.234,50'."""
    return concat_text("R$ ", _format_with_separators(reais, ".", ","))


def brl_grouped(reais: ColumnLike) -> Column:
    """Format decimal reais as 'R$ -1,234.50'."""
    return concat_text("R$ ", grouped(reais))


def brl_plain(reais: ColumnLike) -> Column:
    """Format decimal reais as 'R$ -1234.50'."""
    return concat_text("R$ ", plain(reais))


def brl_whole(reais: ColumnLike) -> Column:
    """Format decimal reais as 'R$ -1,234', rounding half to even."""
    return concat_text("R$ ", F.format_number(reais, 0))


def format_quantity(quantity: ColumnLike) -> Column:
    """Format a decimal quantity without trailing zeros: '30', '0', '-1.25'."""
    return F.rtrim(
        F.rtrim(as_column(quantity).cast("decimal(18,3)").cast("string"), F.lit("0")),
        F.lit("."),
    )


def format_percent(pct: ColumnLike) -> Column:
    """Format a percentage as '91.6%', rounding half to even.

    Near a rounding tie, the double is first cast to decimal so that a value like 0.35 counts as an exact tie. The
    cast is slow, so floating-point arithmetic is used wherever it gives the same result.
    """
    scaled = as_column(pct).cast("double") * 10
    tenths = F.rint(scaled)
    is_float_safe = scaled.between(0, 1e9) & (F.abs(scaled - tenths) < 0.499)
    float_result = concat_text(F.floor(tenths / 10), ".", F.floor(tenths) % 10)
    decimal_result = F.replace(
        F.format_number(as_column(pct).cast("decimal(38,17)"), 1), F.lit(",")
    )
    return concat_text(
        F.when(is_float_safe, float_result).otherwise(decimal_result), "%"
    )


def balance_sign(balance: ColumnLike) -> Column:
    """Return 'positivo' for a non-negative balance and 'negativo' for a negative one."""
    balance = as_column(balance)
    return F.when(balance >= 0, "positivo").when(balance < 0, "negativo")


def month_name(month: ColumnLike) -> Column:
    """Return the Portuguese name for months 1 to 12, or a fallback such as 'Mês 13' for other numbers."""
    month = as_column(month)
    return F.coalesce(
        F.get(F.lit(list(MONTH_NAMES)), month - 1), concat_text("Mês ", month)
    )


def day_label(ts: ColumnLike) -> Column:
    """Format the date as '04/03/2025'."""
    return F.date_format(day(ts), "dd/MM/yyyy")


def day_code(ts: ColumnLike) -> Column:
    """Format the day and month as '0403'."""
    return F.date_format(day(ts), "ddMM")


def month_label(ts: ColumnLike) -> Column:
    """Format the month as '03/2025'."""
    return F.date_format(day(ts), "MM/yyyy")


def short_month_label(ts: ColumnLike) -> Column:
    """Format the month as '3/2025'."""
    label = concat_text(F.month(day(ts)), "/", F.year(day(ts)))
    return F.when(has_four_digit_year(ts), label).otherwise(
        F.date_format(day(ts), "M/yyyy")
    )
