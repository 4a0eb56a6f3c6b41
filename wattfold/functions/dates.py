"""Date helpers for bill months, capability years and hour labels.

A bill month is represented by its first day. Hours are labels from 1 to 24 and are never converted
to timestamps, so neither the session time zone nor daylight saving time can shift a reading.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattfold.rules import CAPABILITY_YEAR_FIRST_MONTH

HOURS_PER_DAY = 24
CLOCK_HOURS = range(1, HOURS_PER_DAY + 1)


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``. The offset may be negative."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to its bill month."""
    return F.trunc(date_col, "month")


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in a date's calendar month."""
    return F.dayofmonth(F.last_day(date_col))


def in_months(date_col: str, months: Iterable[date]) -> Column:
    """Check whether a date is in any of the months, using ranges to allow Parquet predicate pushdown."""
    predicates = [
        (F.col(date_col) >= month) & (F.col(date_col) < shift_month(month, 1))
        for month in months
    ]
    return reduce(or_, predicates, F.lit(False))


def capability_year_start(date_col: Column | str) -> Column:
    """Return the start of the capability year: 1 May on or before the date."""
    year = F.year(F.add_months(date_col, 1 - CAPABILITY_YEAR_FIRST_MONTH))
    return F.make_date(year, F.lit(CAPABILITY_YEAR_FIRST_MONTH), F.lit(1))


def capability_year_end(date_col: Column | str) -> Column:
    """Return the end of the capability year: 30 April on or after the date."""
    return F.date_sub(F.add_months(capability_year_start(date_col), 12), 1)


def is_weekend(date_col: Column | str = "reading_date") -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def is_clock_hour(hour_col: str = "reading_hour") -> Column:
    """Check whether an hour label is between 1 and 24, inclusive."""
    return F.col(hour_col).between(1, HOURS_PER_DAY)


def hour_index(
    date_col: str = "reading_date", hour_col: str = "reading_hour"
) -> Column:
    """Return a consecutive hour index, so that hour 24 is followed by hour 1 of the next date."""
    return F.unix_date(date_col) * HOURS_PER_DAY + F.col(hour_col) - 1


def date_from_hour_index(index: Column) -> Column:
    """Extract the date from an :func:`hour_index`."""
    return F.date_from_unix_date(F.floor(index / HOURS_PER_DAY).cast("int"))


def hour_from_hour_index(index: Column) -> Column:
    """Extract the hour label from an :func:`hour_index`."""
    return F.pmod(index, F.lit(HOURS_PER_DAY)) + 1
