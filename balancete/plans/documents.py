"""Format the twelve reports as printable lines with a common schema and Portuguese titles and text.

A document is identified by book, report and period, and is sorted by `part`, `bucket` (the week or month,
if any), `section_no` and `seq`. Each line keeps its numeric values alongside `text`, so a renderer can
produce charts as well as text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import labels, money, sentences
from balancete.functions.columns import (
    ColumnLike,
    as_column,
    conform_to_schema,
    explode_records,
)
from balancete.functions.dates import timestamp_ntz_literal
from balancete.functions.labels import brl, brl_grouped, brl_plain, concat_text
from balancete.functions.sentences import MoneyFormatter, format_amount_line
from balancete.operators import statements
from balancete.operators.filters import DateRange
from balancete.operators.statements import PEAK_LABELS
from balancete.operators.totals import SHOP_KEY, per_book
from balancete.plans import annual, dashboard, date_range, monthly, profit, spend
from balancete.plans.charts import MONTHLY_SERIES
from balancete.plans.profit import ALL_TIME

# The output columns that follow the book key columns.
LINE_SCHEMA = (
    "report string, period string, title string, part int, bucket string, section_no int, section string, "
    "heading string, seq int, label string, quantity decimal(18,3), amount decimal(18,2), pct double, text string"
)

# The caption printed before each measure in the closing sections.
CLOSING_CAPTIONS = {
    "purchases": "Total Comprado",
    "costs": "Total Custos",
    "receipts": "Total Recebido",
    "balance": "Saldo do Fechamento",
    "outflow": "Total Geral",
}
PROFIT_CAPTIONS = {
    "purchases": "Total Compras",
    "sales": "Total Vendas",
    "costs": "Total Custos",
    "profit": "Lucro Total",
}


def _map_value(key: ColumnLike, mapping: Mapping[str, object]) -> Column:
    """Look up the value of the `key` column in `mapping`, returning null if there is no match."""
    return F.coalesce(
        *(F.when(as_column(key) == name, value) for name, value in mapping.items())
    )


def _format_line(caption: Column, formatter: MoneyFormatter) -> Column:
    """Format a caption and the row's amount, followed by its percentage share if present."""
    return concat_text(
        format_amount_line(caption, "amount", formatter),
        F.coalesce(sentences.format_share_suffix("pct"), F.lit("")),
    )


def _format_captioned_line(formatter: MoneyFormatter, **captions: object) -> Column:
    """Apply `_format_line` with the section's caption, falling back to the row's label."""
    return _format_line(F.coalesce(_map_value("section", captions), "label"), formatter)


def _week_bucket(week_col: str) -> Column:
    return F.when(F.col(week_col) > 0, F.lpad(F.col(week_col).cast("string"), 2, "0"))


def _with_document_columns(df: DataFrame, **columns: object) -> DataFrame:
    return df.withColumns({name: F.lit(value) for name, value in columns.items()})


def _unpivot_measures(
    df: DataFrame, measure_captions: Mapping[str, object]
) -> DataFrame:
    measure_records = [
        (seq, name, F.col(name), caption)
        for seq, (name, caption) in enumerate(measure_captions.items(), 1)
    ]
    return df.drop("seq").select(
        "*", explode_records(["seq", "label", "amount", "caption"], measure_records)
    )


def _annual_lines(ledger: DataFrame) -> DataFrame:
    is_month = F.col("month") != annual.WHOLE_YEAR
    is_balance = F.col("label") == "balance"
    balance_caption = _map_value(
        "section",
        {"month": "Saldo do Mês", "summary": "Saldo", "closing": "Saldo do Ano"},
    )
    amount_text = format_amount_line(
        _map_value("label", {**CLOSING_CAPTIONS, "balance": balance_caption}), "amount"
    )
    section_records = [
        (
            F.when(is_month, "month").otherwise("closing"),
            F.col("seq"),
            F.col("cents"),
            F.col("pct"),
        ),
        (F.when(is_balance & is_month, "comment"), 1, F.col("cents"), None),
        (F.when(is_month, "summary"), F.col("seq"), F.col("cents"), None),
        (
            F.when(is_balance & F.isnotnull("delta"), "growth"),
            1,
            F.col("delta"),
            F.col("growth_pct"),
        ),
    ]
    lines = (
        statements.closing_composition(statements.with_growth(annual.closings(ledger)))
        .select(
            "shop_id",
            "year",
            "month",
            "label",
            explode_records(["section", "seq", "cents", "pct"], section_records),
        )
        .filter(F.isnotnull("section"))
        .select("*", money.amount())
    )
    comments = {
        "comment": sentences.format_balance_comment("month", "amount"),
        "growth": sentences.format_growth_comment("amount", "pct"),
    }
    month_name = labels.month_name("month")
    summary_heading = concat_text("Resumo Anual - ", F.col("year"), " - ", month_name)
    headings = {
        "summary": summary_heading,
        "growth": summary_heading,
        "closing": concat_text("Fechamento do Ano - ", F.col("year")),
    }
    return _with_document_columns(
        lines,
        period=F.format_string("%04d", "year"),
        title=sentences.format_annual_title("year"),
        bucket=F.when(is_month, F.format_string("%04d-%02d", "year", "month")),
        heading=F.coalesce(_map_value("section", headings), month_name),
        text=F.coalesce(_map_value("section", comments), amount_text),
    )


def _monthly_breakdown_lines(
    df: DataFrame, title: Column, week_col: str, week_heading: Column
) -> DataFrame:
    headings = {
        "week": week_heading,
        "cost": "Custos - Consolidado do Mês",
        "receipt": "Recebimentos - Consolidado do Mês",
        "closing": "Fechamento do Mês",
    }
    return _with_document_columns(
        df,
        title=title,
        bucket=_week_bucket(week_col),
        heading=_map_value("section", headings),
        text=_format_captioned_line(brl, closing=_map_value("label", CLOSING_CAPTIONS)),
    )


def _monthly_lines(ledger: DataFrame) -> DataFrame:
    heading = concat_text(
        "Semana ", F.col("week_no"), " de ", labels.month_name(F.month("period"))
    )
    return _monthly_breakdown_lines(
        monthly.statement(ledger),
        sentences.format_monthly_title("period"),
        "week_no",
        heading,
    )


def _monthly_outflow_lines(ledger: DataFrame) -> DataFrame:
    title = sentences.format_numeric_monthly_title("period")
    heading = concat_text("Semana ", F.col("iso_week"))
    return _monthly_breakdown_lines(monthly.outflow(ledger), title, "iso_week", heading)


def _monthly_item_lines(ledger: DataFrame, months_fit: bool) -> DataFrame:
    week_heading = concat_text("Semana ", F.col("iso_week"))
    closing_heading = concat_text(
        "Fechamento do Mês ", labels.short_month_label("period")
    )
    text_overrides = {
        "top_item": concat_text("Item mais comprado: ", F.col("label")),
        "top_category": concat_text("Categoria mais cara: ", F.col("label")),
        "week_item": sentences.format_item_line("label", "quantity", "amount"),
    }
    amount_text = _format_captioned_line(
        brl_plain, total="Total Comprado", week_total="Total da Semana"
    )
    return _with_document_columns(
        monthly.items(ledger, months_fit).withColumn("pct", F.lit(None)),
        title=sentences.format_numeric_monthly_title("period"),
        bucket=_week_bucket("iso_week"),
        heading=_map_value(
            "section",
            {
                "week_total": week_heading,
                "week_item": week_heading,
                "category": closing_heading,
            },
        ),
        text=F.coalesce(_map_value("section", text_overrides), amount_text),
    )


def _monthly_category_lines(ledger: DataFrame) -> DataFrame:
    return _with_document_columns(
        monthly.categories(ledger),
        title=sentences.format_numeric_monthly_title("period"),
        heading=_map_value("section", {"category": "Resumo"}),
        text=_format_captioned_line(brl_plain, total="Total Comprado"),
    )


def _date_range_lines(ledger: DataFrame, span: DateRange) -> DataFrame:
    week_heading = sentences.format_week_heading("week_no", "week_start")
    headings = {
        "cost": concat_text(week_heading, " - Custos da Semana"),
        "receipt": concat_text(week_heading, " - Recebimentos da Semana"),
        "closing": "Fechamento do Período",
    }
    return _with_document_columns(
        date_range.statement(ledger, span),
        period=span.period,
        title=sentences.format_range_title(
            timestamp_ntz_literal(span.start), timestamp_ntz_literal(span.end)
        ),
        bucket=F.col("week_start"),
        heading=F.coalesce(
            _map_value("section", headings), concat_text(week_heading, " - Compras")
        ),
        text=F.coalesce(
            _map_value(
                "section",
                {
                    "closing": format_amount_line(
                        _map_value("label", CLOSING_CAPTIONS), "amount"
                    )
                },
            ),
            _format_captioned_line(brl, week_total="Total da Semana"),
        ),
    )


def _dashboard_lines(ledger: DataFrame) -> DataFrame:
    return _with_document_columns(
        dashboard.select_year_series(dashboard.selectable_series(ledger)),
        period=F.format_string("%04d", "year"),
        title="Dashboard Financeiro",
        section=F.col("series"),
        heading=concat_text(_map_value("series", CLOSING_CAPTIONS), " por Mês"),
        seq=F.col("month"),
        label=labels.month_name("month"),
        text=format_amount_line(labels.month_name("month"), "amount"),
    )


def _profit_highlight_lines(ledger: DataFrame) -> DataFrame:
    month = F.nullif("period", F.lit(ALL_TIME))
    section = F.when(month.isNull(), "closing").otherwise("month")
    line_records = []
    for seq, (name, caption) in enumerate(MONTHLY_SERIES.items(), 1):
        text = format_amount_line(
            F.when(month.isNull(), PROFIT_CAPTIONS[name]).otherwise(caption), name
        )
        line_records.append((section, month, seq, name, F.col(name), None, text))
    share_text = sentences.format_share_line(
        labels.month_label(month), "outflow", "outflow_pct"
    )
    text = F.coalesce(
        share_text, format_amount_line(labels.month_label(month), "outflow")
    )
    line_records.append(
        ("outflow", month, 1, "outflow", F.col("outflow"), F.col("outflow_pct"), text)
    )
    for seq, (name, peak_label) in enumerate(PEAK_LABELS.items(), 1):
        text = F.when(
            F.col(f"peak_{name}"),
            sentences.format_peak_comment(F.lit(peak_label), month, name),
        )
        line_records.append(("peak", None, seq, name, F.col(name), None, text))
    line_columns = explode_records(
        ["section", "bucket", "seq", "label", "amount", "pct", "text"], line_records
    )
    headings = {
        "outflow": "Resumo",
        "peak": "Observações e Apontamentos",
        "closing": "Fechamento Anual",
    }
    return _with_document_columns(
        profit.highlights(ledger)
        .select("shop_id", line_columns)
        .filter(F.isnotnull("text")),
        period=ALL_TIME,
        title="Relatório Anual",
        heading=_map_value(
            "section", {**headings, "month": labels.month_label("bucket")}
        ),
    )


def _profit_lines(ledger: DataFrame) -> DataFrame:
    month = F.nullif("period", F.lit(ALL_TIME))
    is_profit = F.col("label") == "profit"
    lines = _unpivot_measures(
        profit.plain(profit.months_checked_for_sales(ledger)), MONTHLY_SERIES
    )
    return _with_document_columns(
        lines.filter(month.isNotNull() | is_profit),
        title="Relatório Anual",
        section=F.when(month.isNull(), "closing").otherwise("month"),
        bucket=month,
        period=ALL_TIME,
        heading=F.coalesce(labels.month_label(month), F.lit("Fechamento Anual")),
        text=F.when(is_profit, F.col("profit_text")).otherwise(
            format_amount_line("caption", "amount", brl_plain)
        ),
    )


def _sales_vs_expenses_lines(ledger: DataFrame) -> DataFrame:
    captions = {
        "sales": "Vendas (R$)",
        "expenses": "Gastos (R$)",
        "profit": "Lucro (R$)",
    }
    return _with_document_columns(
        _unpivot_measures(profit.sales_vs_expenses(ledger), captions),
        title="Relatório Financeiro",
        section=F.col("grain"),
        bucket=F.col("period"),
        period=ALL_TIME,
        heading=concat_text(
            _map_value(
                "grain", {"week": "Resumo Semanal - ", "month": "Resumo Mensal - "}
            ),
            F.col("period"),
        ),
        text=format_amount_line("caption", "amount", labels.grouped),
    )


def _weekly_spend_lines(
    ledger: DataFrame, prior_sunday: bool, months_fit: bool
) -> DataFrame:
    section_heading = _map_value(
        "section", {"category": "Resumo por Tipo", "item": "Totais por Item"}
    )
    weekly_df = spend.weekly(ledger, prior_sunday, months_fit).withColumnRenamed(
        "week_key", "week_start"
    )
    return _with_document_columns(
        weekly_df.withColumn("week_start", F.col("week_start").cast("string")),
        period=ALL_TIME,
        title="Relatório de Gastos Semanais",
        bucket=F.col("week_start"),
        heading=F.concat_ws(
            " - ", concat_text("Semana de: ", F.col("week_start")), section_heading
        ),
        text=_format_captioned_line(brl_grouped, total="Total da Semana"),
    )


def _overall_spend_lines(ledger: DataFrame) -> DataFrame:
    return _with_document_columns(
        spend.overall(ledger).withColumnRenamed("pct_of_all", "pct"),
        period=ALL_TIME,
        title="Relatório de Gastos por Tipo",
        heading=_map_value(
            "section", {"category": "Resumo por Tipo", "item": "Totais por Item"}
        ),
        text=_format_captioned_line(brl_grouped, total="Total Geral de Gastos"),
    )


@dataclass(frozen=True)
class Document:
    """A report definition: its name, the function that builds its lines, and its ordered parts and sections.

    `grain` is 'year' or 'month' if the report produces one document per year or month. `from_subtotals` means it
    gives the same result on a ledger's `monthly_subtotals` as on the individual entries.
    """

    name: str
    draft: Callable[[DataFrame], DataFrame]
    outline: Sequence[Sequence[str]]
    grain: str | None = None
    from_subtotals: bool = False

    def lines(self, ledger: DataFrame, by: Sequence[str] = SHOP_KEY) -> DataFrame:
        """Return the report lines for every book and period, with the `by` columns followed by `LINE_SCHEMA`."""
        return per_book(self._lines_per_shop)(ledger, by=by)

    def _lines_per_shop(self, ledger: DataFrame) -> DataFrame:
        part_by_section = {
            section: part
            for part, sections in enumerate(self.outline, 1)
            for section in sections
        }
        section_no = F.array_position(F.lit(list(part_by_section)), F.col("section"))
        numbered_df = _with_document_columns(
            self.draft(ledger),
            report=self.name,
            part=_map_value("section", part_by_section),
            section_no=section_no,
        )
        return conform_to_schema(numbered_df, LINE_SCHEMA, *SHOP_KEY)


def all_documents(
    span: DateRange, prior_sunday: bool = False, months_fit: bool = False
) -> list[Document]:
    """Return the twelve report definitions, most expensive to compute first.

    `span` applies to the range report and `prior_sunday` to the weekly report. Set `months_fit` if each month of
    every book fits in a single task; this is an optimization and does not affect the output.
    """
    weekly_spend = partial(
        _weekly_spend_lines, prior_sunday=prior_sunday, months_fit=months_fit
    )
    item_outline = [
        ["total", "top_item", "top_category"],
        ["week_total", "week_item"],
        ["category"],
    ]
    range_outline = [["purchase", "week_total", "cost", "receipt"], ["closing"]]
    subtotal_document = partial(Document, from_subtotals=True)
    return [
        Document(
            "monthly_items",
            partial(_monthly_item_lines, months_fit=months_fit),
            item_outline,
            "month",
        ),
        Document("weekly_spend", weekly_spend, [["total", "category", "item"]]),
        Document(
            "overall_spend", _overall_spend_lines, [["total", "category", "item"]]
        ),
        Document(
            "monthly",
            _monthly_lines,
            [["week"], ["cost", "receipt", "closing"]],
            "month",
        ),
        Document(
            "monthly_outflow",
            _monthly_outflow_lines,
            [["week"], ["cost", "closing"]],
            "month",
        ),
        Document(
            "monthly_categories",
            _monthly_category_lines,
            [["total", "category"]],
            "month",
        ),
        subtotal_document(
            "annual",
            _annual_lines,
            [["month", "comment"], ["summary", "growth"], ["closing"]],
            "year",
        ),
        Document("range", partial(_date_range_lines, span=span), range_outline),
        subtotal_document(
            "dashboard", _dashboard_lines, [["purchases", "costs", "receipts"]], "year"
        ),
        subtotal_document(
            "profit_highlights",
            _profit_highlight_lines,
            [["month"], ["outflow"], ["peak", "closing"]],
        ),
        subtotal_document("profit", _profit_lines, [["month"], ["closing"]]),
        Document("sales_vs_expenses", _sales_vs_expenses_lines, [["week"], ["month"]]),
    ]
