"""Date parsing for spreadsheet cells, using explicit formats and independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column

# Accepted formats: yyyy-MM-dd with an optional HH:mm:ss, and slash-separated dates with a four-digit year.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
SLASH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
# Lenient parsing also accepts yyyy/MM/dd, and HH:mm or HH:mm:ss after any date.
YEAR_FIRST_DATE_PATTERN = r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z"
TIME_OF_DAY_PATTERN = r"[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"

# Serial numbers in Excel's 1900 date system: the nonexistent 1900-02-29, 1904-01-01, and the day after 9999-12-31.
EXCEL_1900_LEAP_DAY_SERIAL = 60
EXCEL_1904_EPOCH_OFFSET = 1462
EXCEL_SERIAL_UPPER_BOUND = 2958466


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a timestamp_ntz literal that supports Parquet filter pushdown."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _try_parse_formats(text: Column, formats: Sequence[str]) -> list[Column]:
    """Parse the text with each Spark datetime pattern. `to_timestamp_ntz` has no try variant, so it needs a guard."""
    patterns = map(F.lit, formats)
    return [
        F.when(
            F.isnotnull(F.try_to_timestamp(text, fmt)), F.to_timestamp_ntz(text, fmt)
        )
        for fmt in patterns
    ]


def parse_date(
    text: ColumnLike, day_first: Column | bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse trimmed date text as timestamp_ntz, returning null for unrecognized text and invalid dates.

    Slash-separated dates are month-first unless `day_first` is true, with no fallback to the other order. Text that
    is still unparsed is tried against `formats` in order. These are Spark datetime patterns, such as 'dd.MM.yyyy'.
    """
    text = as_column(text)
    replacement = F.when(F.lit(day_first), "$3-$2-$1").otherwise("$3-$1-$2")
    iso_text = F.when(text.rlike(ISO_DATE_PATTERN), text).when(
        text.rlike(SLASH_DATE_PATTERN),
        F.regexp_replace(text, F.lit(SLASH_DATE_PATTERN), replacement),
    )
    return F.coalesce(
        iso_text.try_cast("timestamp_ntz"), *_try_parse_formats(text, formats)
    )


def parse_date_lenient(
    text: ColumnLike, day_first: Column | bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse like `parse_date`, also accepting yyyy/MM/dd, and HH:mm or HH:mm:ss after a date in any format."""
    text = as_column(text)
    date_text = F.regexp_replace(text, TIME_OF_DAY_PATTERN, "")
    midnight = parse_date(
        F.regexp_replace(date_text, YEAR_FIRST_DATE_PATTERN, "$1-$2-$3"),
        day_first,
        formats,
    )
    time_parts = (
        F.zeroifnull(
            F.nullif(
                F.regexp_extract(text, TIME_OF_DAY_PATTERN, group), F.lit("")
            ).cast("int")
        )
        for group in (1, 2, 3)
    )
    timestamp = F.when(
        ~date_text.contains(":"), midnight + F.make_dt_interval(F.lit(0), *time_parts)
    )
    return F.coalesce(timestamp, *_try_parse_formats(text, formats))


def is_ambiguous_date(text: ColumnLike) -> Column:
    """Return true if trimmed date text parses to different valid dates day-first and month-first."""
    first, second = (
        F.nullif(F.regexp_extract(text, SLASH_DATE_PATTERN, group), F.lit("")).cast(
            "int"
        )
        for group in (1, 2)
    )
    return F.coalesce(
        (first != second) & first.between(1, 12) & second.between(1, 12), F.lit(False)
    )


def parse_excel_serial_date(serial: ColumnLike, date1904: ColumnLike) -> Column:
    """Convert an Excel serial date to timestamp_ntz, rounded to the second; null outside Excel's date range."""
    serial = as_column(serial)
    days = serial + F.when(as_column(date1904), EXCEL_1904_EPOCH_OFFSET).when(
        serial < EXCEL_1900_LEAP_DAY_SERIAL, 1
    ).otherwise(0)
    elapsed = F.floor(days * 86400 + 0.5) * F.expr("INTERVAL '1' SECOND")
    return F.when(
        (serial >= 0) & (days < EXCEL_SERIAL_UPPER_BOUND),
        timestamp_ntz_literal(date(1899, 12, 30)) + elapsed,
    )
