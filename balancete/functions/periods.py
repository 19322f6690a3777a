"""Calendar period keys. All are derived from the date, so they are independent of time of day and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column


def day(ts: ColumnLike = "ts") -> Column:
    """Cast the timestamp to a date."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnLike = "ts") -> Column:
    """Return the first day of the month."""
    return F.trunc(day(ts), "month")


def monday_week(ts: ColumnLike = "ts") -> Column:
    """Return the Monday on or before the date, the key of its Monday-to-Sunday week."""
    return F.trunc(day(ts), "week")


def week_end(ts: ColumnLike = "ts") -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return F.date_add(monday_week(ts), 6)


def sunday_week(ts: ColumnLike = "ts") -> Column:
    """Return the Sunday on or before the date, the key of its Sunday-to-Saturday week."""
    return F.date_sub(day(ts), F.dayofweek(day(ts)) - 1)


def prior_sunday_week(ts: ColumnLike = "ts") -> Column:
    """Return the last Sunday strictly before the date, an alternative key for its Monday-to-Sunday week."""
    return F.date_sub(monday_week(ts), 1)


def iso_week(ts: ColumnLike = "ts") -> Column:
    """Return the ISO week number without its year. 30 December can be in week 1 and 1 January in week 52."""
    return F.weekofyear(day(ts))


def month_index(ts: ColumnLike = "ts") -> Column:
    """Return the number of months since the start of year 0, for month differences and window frames."""
    return F.year(day(ts)) * 12 + F.month(day(ts)) - 1


def has_four_digit_year(ts: ColumnLike = "ts") -> Column:
    """Return true if the year needs no sign or padding, so formatting can skip Spark's slow `date_format`."""
    return F.year(day(ts)).between(1000, 9999)


def year_period(ts: ColumnLike = "ts") -> Column:
    """Format the year as a period key, e.g. '2025'."""
    return F.when(has_four_digit_year(ts), F.year(day(ts)).cast("string")).otherwise(
        F.date_format(day(ts), "yyyy")
    )


def month_period(ts: ColumnLike = "ts") -> Column:
    """Format the month as a period key, e.g. '2025-04'."""
    month_suffix = F.get(
        F.lit([f"-{month:02d}" for month in range(1, 13)]), F.month(day(ts)) - 1
    )
    period = F.concat(F.year(day(ts)).cast("string"), month_suffix)
    return F.when(has_four_digit_year(ts), period).otherwise(
        F.date_format(day(ts), "yyyy-MM")
    )


def format_day_period(ts: ColumnLike = "ts") -> Column:
    """Format the date as a period key, e.g. '2025-04-27'."""
    return day(ts).cast("string")
