"""Test parsing of sheets supplied as CSV files or DataFrames with their original column headers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from balancete.jobs.loading import load_ledger
from balancete.plans import annual
from balancete.sources.headed import parse_sheet_rows
from balancete.sources.sheets import ALL_SHEETS, COSTS, PURCHASES, SALES
from balancete.sources.tables import SourceError
from tests.books import append_rows
from tests.compare import collect_sorted_rows


def test_builds_report_from_csv_export(spark, tmp_path):
    lines = [
        "TOTAL ;obs;\tData;tipo;Itens;QUANTIDADE;total",
        "7.005;x;3/4/2025;Frios;Queijo;1;0",
        "1,50;;;;;;",
    ]
    (tmp_path / "compras.csv").write_text("\n".join(lines))
    raw_df = spark.read.csv(str(tmp_path), sep=";", header=True).withColumn(
        "shop_id", F.lit(4)
    )
    ledger_df = parse_sheet_rows(raw_df, PURCHASES, "shop_id", day_first=True)
    assert collect_sorted_rows(ledger_df, "ts", "item", "cents") == [
        (None, None, None),
        (datetime(2025, 4, 3), "Queijo", 701),
    ]
    assert (4, "Abril: Saldo negativo de R$ -7,01.") in collect_sorted_rows(
        annual.statement(ledger_df), "shop_id", "comment"
    )


def test_load_ledger_accepts_csv_in_place_of_table(spark, tmp_path):
    for sheet in ALL_SHEETS:
        if sheet != COSTS:
            append_rows(tmp_path, sheet.table, [])
    (tmp_path / "custos.csv").write_text(
        'shop_id;DATA ;TIPO;VALOR\n4;3/4/2025;"Luz;\n""extra""";7.5\n'
    )
    ledger_df = load_ledger(spark, tmp_path, day_first=True)
    assert collect_sorted_rows(ledger_df, "shop_id", "ts", "category", "amount") == [
        (4, datetime(2025, 4, 3), 'Luz;\n"extra"', 7.5)
    ]


def test_accepts_already_typed_columns(spark):
    raw_df = spark.createDataFrame([(date(2025, 4, 3), 12)], "Data date, TOTAL int")
    assert collect_sorted_rows(
        parse_sheet_rows(raw_df, SALES), "kind", "ts", "cents"
    ) == [("sale", datetime(2025, 4, 3), 1200)]


def test_error_lists_missing_and_ambiguous_headers(spark):
    raw_df = spark.createDataFrame([("", "", "")], ["DATA", "VALOR", "VALOR "])
    with pytest.raises(SourceError, match="TIPO, VALOR"):
        parse_sheet_rows(raw_df, COSTS)


def test_error_includes_invalid_date_value(spark):
    raw_df = spark.createDataFrame([("13/04/2025", "1")], ["Data", "TOTAL"])
    with pytest.raises(Exception, match="Bad date '13/04/2025'"):
        parse_sheet_rows(raw_df, SALES).collect()
