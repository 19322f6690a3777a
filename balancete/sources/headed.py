"""Parse tables that use a sheet's original headers as column names, such as CSV exports of a workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from balancete.functions.dates import parse_date
from balancete.functions.labels import concat_text
from balancete.functions.text import WHITESPACE_CHARS, trim_to_null
from balancete.sources.ledger import entry_fields
from balancete.sources.sheets import Sheet
from balancete.sources.tables import SourceError


def parse_sheet_rows(
    df: DataFrame, sheet: Sheet, *extra_cols: str, day_first: bool = False
) -> DataFrame:
    """Convert sheet rows to ledger entries, passing through `extra_cols` such as `shop_id`.

    Headers are trimmed before matching, and each required header must appear exactly once. Dates may be typed or
    strings; an invalid date fails the query with an error that includes the value.
    """
    names = [name.strip(WHITESPACE_CHARS) for name in df.columns]
    invalid_headers = [
        header
        for header in [*sheet.headers.values(), *extra_cols]
        if names.count(header) != 1
    ]
    if invalid_headers:
        raise SourceError(
            f"Sheet '{sheet.name}' must have each of these exactly once: {', '.join(invalid_headers)}"
        )
    renames = {name: name for name in extra_cols} | {
        header: sheet.column(field) for field, header in sheet.headers.items()
    }
    renamed_df = df.toDF(
        *(
            renames.get(name, f"_unused_{position}")
            for position, name in enumerate(names)
        )
    )

    date_col = sheet.column("date")
    if isinstance(renamed_df.schema[date_col].dataType, StringType):
        date_text = trim_to_null(date_col)
        parse_error = F.raise_error(
            concat_text("Bad date '", date_text, f"' in sheet '{sheet.name}'")
        )
        ts = F.when(
            date_text.isNotNull(),
            F.coalesce(parse_date(date_text, day_first), parse_error),
        )
    else:
        ts = F.col(date_col).cast("timestamp_ntz")
    source_cols = [F.lit(sheet.table).alias("source"), F.lit(sheet.kind).alias("kind")]
    return renamed_df.withColumn(date_col, ts).select(
        *source_cols, *extra_cols, *entry_fields(renamed_df, sheet)
    )


def read_csv_sheet(
    spark: SparkSession, path: str, sheet: Sheet, day_first: bool = False
) -> DataFrame:
    """Read ledger entries from a semicolon-delimited CSV that has the sheet's headers plus a `shop_id` column.

    `entry_id` is null, and `saved_at` is the file's modification time.
    """
    raw_df = spark.read.csv(path, sep=";", header=True, multiLine=True, escape='"')
    timestamped_df = raw_df.withColumn(
        "saved_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    entries_df = parse_sheet_rows(
        timestamped_df, sheet, "shop_id", "saved_at", day_first=day_first
    )
    return entries_df.withColumns(
        {
            "shop_id": F.col("shop_id").cast("bigint"),
            "entry_id": F.lit(None).cast("bigint"),
        }
    )
