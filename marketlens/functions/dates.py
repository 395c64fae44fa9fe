"""Date and time helpers. All results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    datediff,
    lit,
    month,
    rint,
    trunc,
    when,
    year,
)

from marketlens.functions.conditions import validate_range
from marketlens.functions.numbers import ratio


def validate_year_range(first_year: int, last_year: int) -> None:
    """Raise `ValueError` if the range is reversed or outside the supported calendar years."""
    validate_range("years", first_year, last_year)
    if first_year < date.min.year or last_year > date.max.year:
        raise ValueError(f"Years must lie between {date.min.year} and {date.max.year}")


def in_years(col: Column, first_year: int, last_year: int) -> Column:
    """Check whether a date or timestamp falls within an inclusive range of years.

    Uses a range predicate so that scans can skip data.
    """
    validate_year_range(first_year, last_year)
    return (col >= date(first_year, 1, 1)) & (
        col < date_add(lit(date(last_year, 12, 31)), 1)
    )


def add_days(day: Column, days: Column) -> Column:
    """Add a fractional number of `days` to `day`, rounding half to even to whole days."""
    return date_add(day, rint(days).cast("int"))


def month_name(day: Column) -> Column:
    """Return the full English name of the month."""
    return date_format(day, "MMMM")


def month_start(col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return a sequential month index that is continuous across years."""
    return year(day) * 12 + month(day)


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    since_year_one = timestamp - lit(date.min.isoformat()).cast("timestamp_ntz")
    return call_function("div", since_year_one, lit(bucket_width))


def mean_gap_days(first_day: Column, last_day: Column, events: Column) -> Column:
    """Return the rounded mean days between consecutive events, or null for fewer than two events.

    The gaps sum to the span from `first_day` to `last_day`, so no sort is needed.
    """
    return when(events > 1, ratio(datediff(last_day, first_day), events - 1)).cast(
        "bigint"
    )
