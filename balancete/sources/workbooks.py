"""Parse uploaded Excel workbooks into ledger entries.

Python tasks extract each file's raw cells; header matching, type conversion and validation use Spark expressions.
Files are not splittable, so the work is parallelized across files.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from balancete import storage
from balancete.functions import money
from balancete.functions.dates import parse_excel_serial_date, parse_date
from balancete.functions.labels import concat_text
from balancete.functions.periods import month_start
from balancete.functions.text import is_blank, trim_to_null, null_if_blank
from balancete.sources import xlsx
from balancete.sources.sheets import FIELDS, Sheet, match_headers
from balancete.sources.tables import SourceError, has_table, read_table
from balancete.sources.xlsx import FIRST_SHEET

cloudpickle.register_pickle_by_value(xlsx)

UPLOAD_COLUMNS = ("workbook_id", "shop_id", "file_path", "uploaded_at")
UPLOAD_ORDER = ("uploaded_at", "workbook_id")

# Sheet error kinds in priority order. If several apply, the first one is reported.
ERROR_KINDS = ("unreadable", "missing_sheet", "bad_header", "bad_date")
REJECTION_SCHEMA = (
    "workbook_id bigint, shop_id bigint, file_path string, uploaded_at timestamp_ntz, sheet_name string, "
    "fault string, detail string"
)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `workbooks` table, falling back to the .xlsx files under `data_dir` with the same schema."""
    if has_table(spark, data_dir, "workbooks"):
        return read_table(spark, data_dir, "workbooks")
    return read_xlsx_folder(spark, data_dir)


def read_xlsx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every .xlsx file under a folder as an upload, using its modification time as `uploaded_at`.

    The shop id comes from the parent folder's name, as in `17/caixa.xlsx`. Any other file is treated as a
    separate shop. Ids that cannot be extracted from the path are hashes of the path.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    files_df = reader.load(str(folder)) if storage.exists(spark, str(folder)) else None
    if files_df is None or files_df.isEmpty():
        raise SourceError(
            f"Found neither a table 'workbooks' nor .xlsx files in {folder}"
        )
    shop_id = F.regexp_extract("path", r"/([0-9]+)/[^/]+$", 1).try_cast("bigint")
    return files_df.select(
        F.xxhash64("path").alias("workbook_id"),
        F.coalesce(shop_id, F.xxhash64("path")).alias("shop_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each shop's latest upload. It is selected by metadata alone, so older files are never unpacked."""
    latest_df = uploads_df.groupBy("shop_id").agg(
        F.max(F.struct(*UPLOAD_ORDER)).workbook_id.alias("workbook_id")
    )
    return uploads_df.join(latest_df.select("workbook_id"), "workbook_id", "left_semi")


def as_first_sheet(sheet: Sheet) -> Sheet:
    """Return a copy of the sheet that is read from a workbook's first tab instead of looked up by name."""
    return replace(sheet, name=FIRST_SHEET)


def unpack_sheets(
    uploads_df: DataFrame, sheet_names: Sequence[str], headers_only: bool = False
) -> DataFrame:
    """Extract the named sheets of every upload as blocks of raw rows (see `xlsx.BLOCK_SCHEMA`).

    Each upload and sheet name has exactly one block with null `rows`, even if the file or sheet is
    unreadable or the sheet is missing; `fault` then identifies the error.
    """
    files_df = storage.repartition_if_small(
        uploads_df.select(*UPLOAD_COLUMNS, "file_bytes"), "workbook_id"
    )
    schema = StructType(
        [files_df.schema[name] for name in UPLOAD_COLUMNS]
        + from_arrow_schema(xlsx.BLOCK_SCHEMA).fields
    )
    unpack = partial(
        xlsx.unpack_batches, wanted=list(sheet_names), headers_only=headers_only
    )
    error_kind = F.when(F.isnotnull("error"), "unreadable").when(
        F.isnull("sheet_name"), "missing_sheet"
    )
    return files_df.mapInArrow(unpack, schema).withColumn("fault", error_kind)


def parse_typed_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with exactly one of its three value columns set."""
    cell = F.col("cell")
    ts = F.when(cell.date_styled, parse_excel_serial_date(cell.number, "date1904"))
    return (
        blocks_df.select("*", F.inline("rows"))
        .select("*", F.explode("cells").alias("col_no", "cell"))
        .where(cell.text != "")
        .select(
            "workbook_id",
            "sheet_name",
            "row_no",
            "col_no",
            "file_path",
            F.nullif(F.get("headers", F.col("col_no") - 1), F.lit("")).alias("header"),
            F.when(cell.number.isNull(), cell.text).alias("text_value"),
            F.when(ts.isNull(), cell.number).alias("number_value"),
            ts.alias("time_value"),
        )
    )


def _cell(field: str) -> Column:
    return F.try_element_at("cells", F.col(f"{field}_at"))


def parse_sheet_entries(uploads_df: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Parse the given sheets of every upload into entries with both upload and ledger columns.

    Each upload and sheet also gets one marker row, with a null `row_no`, so that empty, missing and
    rejected sheets stay visible. `fault` and `detail` describe row-level errors; `get_rejected_sheets`
    rolls them up to the sheet, and `propagate_errors` to the workbook.
    """
    blocks_df = match_headers(
        unpack_sheets(uploads_df, [sheet.name for sheet in sheets]), sheets, "wanted"
    )
    bad_header = F.col("bad_header")
    bad_date = F.isnotnull("date") & F.isnull("ts")
    header_detail = F.array_join(F.concat("missing_headers", "repeated_headers"), ",")
    validated_df = blocks_df.withColumns(
        {
            "sheet_name": F.coalesce(
                "sheet_name", F.nullif("wanted", F.lit(FIRST_SHEET))
            ),
            "fault": F.coalesce("fault", F.when(bad_header, "bad_header")),
            "detail": F.coalesce("error", F.when(bad_header, header_detail)),
        }
    )
    date_detail = concat_text("row ", F.col("row_no"), ": ", F.col("date"))
    serial = _cell("date").number
    ts = F.when(serial.isNull(), parse_date("date")).otherwise(
        parse_excel_serial_date(serial, "date1904")
    )
    return (
        validated_df.select("*", F.inline_outer(F.when(~bad_header, F.col("rows"))))
        .withColumns({field: _cell(field).text for field in FIELDS})
        .where(F.isnull("row_no") | ~is_blank(F.concat_ws("", *FIELDS)))
        .withColumn("date", trim_to_null("date"))
        .withColumn("ts", ts)
        .select(
            *UPLOAD_COLUMNS,
            "sheet_name",
            "source",
            "kind",
            F.when(bad_date, "bad_date").otherwise(F.col("fault")).alias("fault"),
            F.when(bad_date, date_detail).otherwise(F.col("detail")).alias("detail"),
            "row_no",
            "ts",
            null_if_blank("category").alias("category"),
            null_if_blank("item").alias("item"),
            money.scaled_text("quantity", money.QUANTITY_SCALE).alias("millis"),
            money.scaled_text("amount", money.MONEY_SCALE).alias("cents"),
        )
    )


def aggregate_sheet_months(uploads_df: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Run `parse_sheet_entries` on dates and amounts only, and sum by month before any shuffle.

    `ts` is the first day of the month and `entries` is its row count. Each upload and sheet has a row
    with a null `ts`.
    """
    entries_df = parse_sheet_entries(
        uploads_df, [sheet.only("date", "amount") for sheet in sheets]
    )
    by_month = entries_df.groupBy(
        *UPLOAD_COLUMNS,
        "sheet_name",
        "source",
        "fault",
        "detail",
        month_start().alias("ts"),
    )
    return by_month.agg(
        F.count("ts").alias("entries"), F.zeroifnull(F.sum("cents")).alias("cents")
    )


def _first_error() -> Column:
    severity = F.array_position(F.lit(list(ERROR_KINDS)), F.col("fault")).alias(
        "severity"
    )
    return F.min(
        F.when(
            F.isnotnull("fault"), F.struct(severity, "fault", "sheet_name", "detail")
        )
    )


def propagate_errors(df: DataFrame) -> DataFrame:
    """Propagate each workbook's highest-priority error to all of its rows, including the sheet name in `detail`."""
    error = F.col("first")
    detail = F.when(
        error.isNotNull(),
        F.concat_ws(" ", concat_text("'", error.sheet_name, "'"), error.detail),
    )
    return (
        df.withColumn("first", _first_error().over(Window.partitionBy("workbook_id")))
        .withColumns({"fault": error.fault, "detail": detail})
        .drop("first")
    )


def filter_accepted_sheets(df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the rows of the sheets in `rejected_df` (see `get_rejected_sheets`)."""
    return df.join(rejected_df, ["workbook_id", "sheet_name"], "left_anti")


def get_rejected_sheets(df: DataFrame) -> DataFrame:
    """Return one row per upload and sheet that has errors, with its highest-priority error."""
    errors_df = (
        df.where(F.isnotnull("fault"))
        .groupBy(*UPLOAD_COLUMNS, "sheet_name")
        .agg(_first_error().alias("first"))
    )
    return errors_df.select(
        *UPLOAD_COLUMNS, "sheet_name", "first.fault", "first.detail"
    )
