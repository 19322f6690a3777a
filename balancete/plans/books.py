"""Reports built directly from uploaded Excel workbooks. Invalid workbooks are handled without failing the job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import money
from balancete.functions.columns import union_by_name
from balancete.operators.filters import is_from_sheets
from balancete.operators.statements import CASH_MEASURES, profit_months
from balancete.plans import annual, spend
from balancete.sources import workbooks
from balancete.sources.sheets import (
    ALL_SHEETS,
    FULL_BOOK,
    PURCHASES,
    SALES,
    SIMPLE_BOOK,
    match_headers,
)
from balancete.storage import materialize


def audit_uploads(shops: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return a validation `status` and any invalid `headers` per shop, upload and sheet expected by the layout."""
    simple_sheets, full_sheets = (
        F.lit([sheet.name for sheet in layout]) for layout in (SIMPLE_BOOK, FULL_BOOK)
    )
    expected_sheet = F.explode(
        F.when(F.col("layout") == "simple", simple_sheets).otherwise(full_sheets)
    )
    expected = shops.select("shop_id", expected_sheet.alias("sheet_name"))

    missing, duplicated = (
        F.nullif(F.array_join(f"{n}_headers", ","), F.lit(""))
        for n in ("missing", "repeated")
    )
    header_error = F.when(missing.isNotNull(), "missing_header").when(
        duplicated.isNotNull(), "repeated_header"
    )
    sheet_headers = workbooks.unpack_sheets(
        uploads, [sheet.name for sheet in ALL_SHEETS], headers_only=True
    )
    validated = match_headers(sheet_headers, ALL_SHEETS, "wanted").select(
        "shop_id",
        "workbook_id",
        F.col("wanted").alias("sheet_name"),
        F.coalesce("fault", header_error, F.lit("ok")).alias("status"),
        F.when(F.isnull("fault"), F.coalesce(missing, duplicated)).alias("headers"),
    )
    # Use an inner join plus an anti join: an outer join could not split a skewed shop's uploads across tasks.
    results = [
        validated.join(expected, ["shop_id", "sheet_name"]),
        expected.join(uploads.select("shop_id").distinct(), "shop_id", "left_anti"),
    ]
    return union_by_name(results).select(
        "shop_id",
        "workbook_id",
        "sheet_name",
        (F.col("sheet_name") != SALES.name).alias("required"),
        F.coalesce("status", F.lit("no_file")).alias("status"),
        "headers",
    )


def annual_closings(months: DataFrame) -> DataFrame:
    """Return each workbook's closings, or its error as year 0, from monthly cash totals with `fault` propagated."""
    workbook_key = ["shop_id", "workbook_id"]
    results = [
        annual.closings(months.filter(F.isnull("fault")), workbook_key).withColumn(
            "status", F.lit("ok")
        ),
        months.filter(F.isnotnull("fault"))
        .select(*workbook_key, F.col("fault").alias("status"))
        .distinct(),
    ]
    report = union_by_name(results).fillna(0, ["year", "month"])
    return report.select(
        "shop_id",
        "year",
        "month",
        "workbook_id",
        "status",
        *money.cent_columns_to_reais(*CASH_MEASURES),
    )


def monthly_profit(months: DataFrame) -> DataFrame:
    """Compute profit from the profit sheets' monthly totals, for workbooks with valid purchases and costs."""
    workbook_window = Window.partitionBy("workbook_id")
    is_valid = F.isnull("fault")
    is_sale = is_from_sheets(SALES)
    validity_flags = {
        "is_accepted": F.bool_and(is_valid | is_sale).over(workbook_window),
        "sales_available": F.bool_and(is_valid | ~is_sale).over(workbook_window),
    }
    valid_df = months.withColumns(validity_flags).filter(
        F.col("is_accepted") & (F.col("sales_available") | ~is_sale)
    )
    return profit_months(
        valid_df, ["workbook_id", "shop_id", "sales_available"]
    ).select(
        "workbook_id",
        "period",
        "shop_id",
        "sales_available",
        *money.cent_columns_to_reais("purchases", "costs", "sales", "profit"),
    )


def first_sheet_spend(uploads: DataFrame) -> DataFrame:
    """Return the spend breakdown of each upload's first sheet, or a single 'rejected' row. Dates are not read."""
    sheet = workbooks.as_first_sheet(PURCHASES.only("category", "item", "amount"))
    entries = workbooks.parse_sheet_entries(uploads, [sheet])
    entries = materialize(
        entries.select(
            "workbook_id", "sheet_name", "fault", "category", "item", "cents"
        )
    )
    is_valid = F.isnull("fault")
    rejected = entries.filter(F.isnotnull("fault"))
    validated = union_by_name(
        [rejected, entries.join(rejected, "workbook_id", "left_anti")]
    )
    return spend.breakdown(validated, ["workbook_id", "sheet_name", "fault"]).select(
        "workbook_id",
        F.when(is_valid, F.col("section")).otherwise("rejected").alias("section"),
        "seq",
        "sheet_name",
        "label",
        F.when(is_valid, money.reais("cents")).alias("amount"),
    )
