"""Reparse the date and amount cells of exported sheets with more lenient rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import explode_records
from balancete.functions.dates import parse_date_lenient
from balancete.functions.text import trimmed
from balancete.operators.joins import look_up
from balancete.sources.exported import parse_exported_fields
from balancete.storage import materialize


def reparse_entries_leniently(
    exported_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with status 'loaded' or 'bad_date', with `ts` and `cents` parsed leniently.

    The strict values are kept as `strict_ts` and `strict_cents`. Regardless of its flag, a sheet is day-first if
    more of its dates parse only day-first than only month-first. Amounts may be padded or in Brazilian format.
    """
    parsed_df = materialize(
        parse_exported_fields(exported_df)
        .filter(F.col("status").isin("loaded", "bad_date"))
        .withColumnsRenamed({"ts": "strict_ts", "cents": "strict_cents"})
        .withColumns({"date_text": trimmed("date"), "amount_text": trimmed("amount")})
        .withColumns(
            {
                "if_day_first": parse_date_lenient("date_text", True, date_formats),
                "if_month_first": parse_date_lenient("date_text", False, date_formats),
                "cents": F.coalesce(
                    "strict_cents", money.parse_cents_lenient("amount_text")
                ),
            }
        )
        .drop("date_text", "amount_text")
    )
    date_order_df = parsed_df.groupBy("sheet_id").agg(
        (F.count("if_day_first") > F.count("if_month_first")).alias("seems_day_first")
    )
    ts = F.when(
        F.col("day_first") | F.col("seems_day_first"), F.col("if_day_first")
    ).otherwise(F.col("if_month_first"))
    return look_up(parsed_df, materialize(date_order_df), ["sheet_id"]).withColumn(
        "ts", ts
    )


def repaired_cells(reparsed_df: DataFrame) -> DataFrame:
    """Return the cells where strict parsing fails or differs, marked 'recovered', 'corrected' or 'unresolved'."""

    def build_record(
        field: str, strict_col: str, lenient_col: str, *values: object
    ) -> tuple:
        outcome = (
            F.when(F.isnull(lenient_col), "unresolved")
            .when(F.isnull(strict_col), "recovered")
            .when(F.col(strict_col) != F.col(lenient_col), "corrected")
        )
        return field, F.col("shop_id"), F.col(field), outcome, *values

    cells = explode_records(
        ["field", "shop_id", "raw_text", "outcome", "ts", "amount"],
        [
            build_record("date", "strict_ts", "ts", F.col("ts"), None),
            build_record("amount", "strict_cents", "cents", None, money.reais("cents")),
        ],
    )
    return reparsed_df.select("sheet_id", "row_no", cells).dropna(
        subset=["raw_text", "outcome"]
    )
