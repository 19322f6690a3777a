"""Ledger entry filters. Date predicates compare `ts` directly, so they are pushed down to the Parquet scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import timestamp_ntz_literal
from balancete.functions.text import trimmed
from balancete.sources.sheets import Sheet


def is_from_sheets(*sheets: Sheet) -> Column:
    """True for entries from the given sheets."""
    return F.col("source").isin([sheet.table for sheet in sheets])


def filter_dated(ledger: DataFrame, sheets: Sequence[Sheet] | None = None) -> DataFrame:
    """Return entries that have a date, optionally restricted to the given sheets."""
    has_date = F.isnotnull("ts")
    return ledger.filter(
        has_date if sheets is None else has_date & is_from_sheets(*sheets)
    )


def filter_named_items(purchases: DataFrame) -> DataFrame:
    """Trim `item` and drop entries where it is blank."""
    return purchases.withColumn("item", trimmed("item")).filter(F.col("item") != "")


def in_interval(start: Column, duration: str) -> Column:
    """True from `start` for a duration such as '7 days'. The end is computed in Spark, as it may exceed year 9999."""
    return (F.col("ts") >= start) & (
        F.col("ts") < start + F.expr(f"INTERVAL {duration}")
    )


def in_years(start_year: int, end_year: int) -> Column:
    """True for entries from `start_year` to `end_year`, inclusive."""
    return in_interval(
        F.make_timestamp_ntz(*map(F.lit, (start_year, 1, 1, 0, 0, 0))),
        f"{end_year - start_year + 1} years",
    )


def in_year(year: int) -> Column:
    """True for entries in the given calendar year."""
    return in_years(year, year)


def in_month(year: int, month: int) -> Column:
    """True for entries in the given calendar month."""
    return in_interval(timestamp_ntz_literal(date(year, month, 1)), "1 month")


def in_week(first_day: date) -> Column:
    """True for entries in the seven days from `first_day`, which can be any day of the week."""
    return in_interval(timestamp_ntz_literal(first_day), "7 days")


@dataclass(frozen=True)
class PeriodFilter:
    """A reporting period: all time, one year, or one month of a year."""

    year: int | None = None
    month: int | None = None

    def __post_init__(self) -> None:
        if self.month is not None and (self.year is None or not 1 <= self.month <= 12):
            raise ValueError("A month is a number from 1 to 12, and needs a year")

    def entries(self, ledger: DataFrame) -> DataFrame:
        """Return the ledger entries in this period."""
        if self.year is None:
            return ledger
        return ledger.filter(
            in_month(self.year, self.month) if self.month else in_year(self.year)
        )

    @property
    def years(self) -> list[int] | None:
        """The years covered, or None for all."""
        return None if self.year is None else [self.year]

    @property
    def months(self) -> list[str] | None:
        """The months covered, formatted like '2025-04', or None for all."""
        if self.year is None:
            return None
        return [
            f"{self.year:04d}-{month:02d}"
            for month in range(1, 13)
            if self.month in (None, month)
        ]


@dataclass(frozen=True)
class DateRange:
    """An inclusive timestamp range. An `end` at midnight excludes the rest of that day."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The range starts at {self.start}, after its end at {self.end}"
            )

    @property
    def period(self) -> str:
        """The range's name, '2025-04-24_2025-05-17', with the time of day where a bound has one."""
        bounds = (self.start, self.end)
        return "_".join(
            f"{ts:%Y-%m-%d}" if ts.time() == time.min else f"{ts:%Y-%m-%dT%H%M%S}"
            for ts in bounds
        )

    def covers(self) -> Column:
        """True for entries within the range."""
        return F.col("ts").between(
            timestamp_ntz_literal(self.start), timestamp_ntz_literal(self.end)
        )

    def covers_week(self) -> Column:
        """True for entries in any Monday-to-Sunday week that overlaps the range."""
        monday = self.start.date() - timedelta(days=self.start.weekday())
        return in_interval(
            timestamp_ntz_literal(monday),
            f"{(self.end.date() - monday).days // 7 + 1} weeks",
        )


# Default bounds for the date-range report.
DEFAULT_START = datetime(2025, 4, 24)
DEFAULT_END = datetime(2025, 5, 17)
