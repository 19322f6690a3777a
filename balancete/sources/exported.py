"""Parse sheets exported as rows of text cells, with the headers in row 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.dates import parse_date, is_ambiguous_date
from balancete.functions.labels import concat_text
from balancete.functions.text import trimmed, trim_to_null, null_if_blank
from balancete.sources.sheets import ALL_SHEETS, FIELDS, match_headers

ORIGIN_COLUMNS = ("sheet_id", "row_no", "shop_id")


def _header_rows(exported_df: DataFrame) -> DataFrame:
    headers_df = exported_df.filter(F.col("row_no") == 1)
    return headers_df.select("sheet_id", F.col("cells").alias("headers")).distinct()


def _body_rows(exported_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the data rows below the header row, deduplicating any that were delivered more than once."""
    body_df = exported_df.filter(F.col("row_no") > 1)
    return body_df.select(
        "sheet_id", "row_no", "day_first", "cells", *extra_cols
    ).distinct()


def _cell(position_col: str) -> Column:
    return F.get("cells", F.col(position_col) - 1)


def clean_headers(exported_df: DataFrame) -> DataFrame:
    """Trim every header cell and flag those that then duplicate another header in the same sheet."""
    header_count = F.count("header").over(Window.partitionBy("sheet_id", "header"))
    return (
        _header_rows(exported_df)
        .select("sheet_id", F.posexplode("headers").alias("col_no", "raw_header"))
        .withColumns(
            {"col_no": F.col("col_no") + 1, "header": trim_to_null("raw_header")}
        )
        .withColumn("collides", header_count > 1)
    )


def parse_date_cells(
    exported_df: DataFrame, strict: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse each sheet's leftmost date column, giving every row the status 'ok', 'blank' or 'bad'.

    With `strict`, an invalid date fails the query with an error that includes the value.
    """
    date_headers = sorted({sheet.headers["date"] for sheet in ALL_SHEETS})
    is_date_header = F.transform(
        "headers", lambda header: trimmed(header).isin(date_headers)
    )
    date_positions_df = (
        _header_rows(exported_df)
        .select(
            "sheet_id",
            F.array_position(is_date_header, True).cast("int").alias("date_at"),
        )
        .filter(F.col("date_at") > 0)
    )
    status = (
        F.when(F.isnull("text"), "blank").when(F.isnull("ts"), "bad").otherwise("ok")
    )
    parsed_df = (
        _body_rows(exported_df)
        .join(date_positions_df, "sheet_id")
        .withColumn("raw_text", _cell("date_at"))
        .withColumn("text", trim_to_null("raw_text"))
        .withColumn("ts", parse_date("text", F.col("day_first"), date_formats))
        .withColumns({"status": status, "ambiguous": is_ambiguous_date("text")})
        .select("sheet_id", "row_no", "raw_text", "status", "ts", "ambiguous")
    )
    if not strict:
        return parsed_df
    error_message = concat_text(
        "Bad date '",
        F.col("raw_text"),
        "' in sheet ",
        F.col("sheet_id"),
        ", row ",
        F.col("row_no"),
    )
    return parsed_df.filter(
        F.assert_true(F.col("status") != "bad", error_message).isNull()
    )


def parse_exported_fields(
    exported_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return every data row with its `status`, its non-blank cells by field, and their parsed values.

    The status is 'unknown_sheet', 'bad_header', 'empty', 'bad_date' or 'loaded'. Headers are matched once per sheet,
    and only the column positions are joined to the rows.
    """
    known_names = [sheet.name for sheet in ALL_SHEETS]
    sheets_df = (
        exported_df.select("sheet_id", "sheet_name")
        .distinct()
        .join(_header_rows(exported_df), "sheet_id")
    )
    layouts_df = (
        match_headers(sheets_df, ALL_SHEETS, "sheet_name")
        .filter(~F.col("bad_header"))
        .select("sheet_id", "sheet_name", "kind", *(f"{field}_at" for field in FIELDS))
    )
    status = (
        F.when(~F.col("sheet_name").isin(known_names), "unknown_sheet")
        .when(F.isnull("kind"), "bad_header")
        .when(F.coalesce(*FIELDS).isNull(), "empty")
        .when(F.isnotnull("date") & F.isnull("ts"), "bad_date")
        .otherwise("loaded")
    )
    parsed_cols = {
        "ts": parse_date("date_text", F.col("day_first"), date_formats),
        "millis": money.scaled_text("quantity", money.QUANTITY_SCALE),
        "cents": money.scaled_text("amount", money.MONEY_SCALE),
    }
    return (
        _body_rows(exported_df, "shop_id", "sheet_name")
        .join(layouts_df, ["sheet_id", "sheet_name"], "left")
        .withColumns({field: null_if_blank(_cell(f"{field}_at")) for field in FIELDS})
        .withColumn("date_text", trimmed("date"))
        .withColumns(parsed_cols)
        .select(
            *ORIGIN_COLUMNS,
            "sheet_name",
            "day_first",
            "cells",
            status.alias("status"),
            "kind",
            *FIELDS,
            *parsed_cols,
        )
    )


def parse_exported_entries(
    exported_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return every data row with its raw `cells`, its `status` and, if 'loaded', its ledger fields."""
    fields = ("kind", "ts", "category", "item", "millis", "cents")
    ledger_cols = [
        F.when(F.col("status") == "loaded", F.col(name)).alias(name) for name in fields
    ]
    return parse_exported_fields(exported_df, date_formats).select(
        *ORIGIN_COLUMNS, "sheet_name", "cells", "status", *ledger_cols
    )
