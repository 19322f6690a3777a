"""Definitions of the six sheet types in a shop's workbook, and header matching to locate their columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.text import trimmed

FIELDS = ("date", "category", "item", "quantity", "amount")


@dataclass(frozen=True)
class Sheet:
    """A sheet type. The type, not the sign of the amount, determines whether an entry is an inflow or an outflow."""

    name: str
    table: str
    kind: str
    headers: Mapping[str, str]

    @property
    def measure(self) -> str:
        """The name of the sheet's total in a statement."""
        return f"{self.kind}s"

    def column(self, field: str) -> str | None:
        """Return the table column name for a field, or None if the sheet lacks that field."""
        if field not in self.headers:
            return None
        return "data_mov" if field == "date" else self.headers[field].lower()

    def only(self, *fields: str) -> "Sheet":
        """Return a copy of the sheet restricted to the given fields."""
        return replace(self, headers={field: self.headers[field] for field in fields})


# Tab names and headers as entered by the shops. Tab names must match exactly, including trailing spaces.
PURCHASES = Sheet(
    "compras da semana",
    "compras",
    "purchase",
    {
        "date": "Data",
        "category": "tipo",
        "item": "Itens",
        "quantity": "QUANTIDADE",
        "amount": "TOTAL",
    },
)
COSTS = Sheet(
    "CUSTOS ", "custos", "cost", {"date": "DATA", "category": "TIPO", "amount": "VALOR"}
)
RECEIPTS = Sheet(
    "Recebimentos",
    "recebimentos",
    "receipt",
    {"date": "Data", "category": "Fonte", "amount": "VALOR"},
)
SALES = Sheet("VENDAS ", "vendas", "sale", {"date": "Data", "amount": "TOTAL"})
EXPENSES = Sheet("Gastos", "gastos", "expense", {"date": "data", "amount": "valor"})
SIMPLE_SALES = Sheet(
    "Vendas", "vendas_simples", "sale", {"date": "data", "amount": "valor"}
)

FULL_BOOK = (PURCHASES, COSTS, RECEIPTS, SALES)
SIMPLE_BOOK = (EXPENSES, SIMPLE_SALES)
ALL_SHEETS = FULL_BOOK + SIMPLE_BOOK
CASH_SHEETS = (PURCHASES, COSTS, RECEIPTS)
OUTFLOW_SHEETS = (PURCHASES, COSTS)
PROFIT_SHEETS = (PURCHASES, COSTS, SALES)


def _layout_struct(sheet: Sheet) -> Column:
    required = [F.lit(sheet.headers.get(field)).cast("string") for field in FIELDS]
    return F.struct(
        F.lit(sheet.table).alias("source"),
        F.lit(sheet.kind).alias("kind"),
        F.array(*required).alias("needed"),
    )


def match_headers(
    df: DataFrame, sheets: Sequence[Sheet], sheet_name_col: str
) -> DataFrame:
    """Match each row's `headers` array against the sheet named in `sheet_name_col`, then drop the array.

    Adds `source` and `kind` (null for an unknown sheet), the sorted arrays `missing_headers` and
    `repeated_headers`, the flag `bad_header`, and each field's 1-based position `<field>_at` (null
    or 0 if absent). Headers are trimmed before matching, which is case-sensitive.
    """
    layouts = F.create_map(
        *(
            part
            for sheet in sheets
            for part in (F.lit(sheet.name), _layout_struct(sheet))
        )
    )
    headers = F.col("headers")
    layout = F.col("layout")
    required = F.array_sort(F.array_compact(layout.needed))
    missing = F.array_except(required, headers)
    duplicates = F.filter(
        required,
        lambda header: F.size(headers) - F.size(F.array_remove(headers, header)) > 1,
    )
    positions = {
        f"{field}_at": F.array_position(headers, layout.needed[index]).cast("int")
        for index, field in enumerate(FIELDS)
    }
    return (
        df.withColumns(
            {
                "layout": F.try_element_at(layouts, F.col(sheet_name_col)),
                "headers": F.transform(headers, trimmed),
            }
        )
        .withColumns({"source": layout.source, "kind": layout.kind, **positions})
        .withColumns({"missing_headers": missing, "repeated_headers": duplicates})
        .withColumn(
            "bad_header", F.size("missing_headers") + F.size("repeated_headers") > 0
        )
        .drop("layout", "headers")
    )
