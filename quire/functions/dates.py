"""Calendar expressions: ages, month arithmetic, report formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def completed_years(born: Column, as_of: Column) -> Column:
    """Whole years from ``born`` to ``as_of``: a 29 February birthday is reached on 1 March."""
    before = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born))
    )
    return (F.year(as_of) - F.year(born) - F.when(before, 1).otherwise(0)).cast("int")


def calendar_age(born: Column, as_of: Column) -> tuple[Column, Column, Column]:
    """Age as (years, months, days), field by field.

    Days borrow the length of the birth month (in the birth year) when
    negative, and months borrow 12 from years likewise.
    """
    d0 = F.dayofmonth(as_of) - F.dayofmonth(born)
    borrow_days = d0 < 0
    days = F.when(borrow_days, d0 + F.dayofmonth(F.last_day(born))).otherwise(d0)
    m0 = F.month(as_of) - F.month(born) - F.when(borrow_days, 1).otherwise(0)
    borrow_months = m0 < 0
    months = F.when(borrow_months, m0 + 12).otherwise(m0)
    years = F.year(as_of) - F.year(born) - F.when(borrow_months, 1).otherwise(0)
    return years.cast("int"), months.cast("int"), days.cast("int")


def months_later_midnight(ts: Column, months: int) -> Column:
    """Midnight of the date of ``ts`` plus ``months`` calendar months, clamped to
    the month's last day when the day does not exist there."""
    return F.add_months(F.to_date(ts), months).cast("timestamp_ntz")


def ordinal_day(d: Column) -> Column:
    """Day of month with its English suffix: 1st, 2nd, 3rd, 4th, 11th, 12th, 13th, 21st."""
    day = F.dayofmonth(d)
    suffix = (
        F.when(day.isin(11, 12, 13), "th")
        .when(day % 10 == 1, "st")
        .when(day % 10 == 2, "nd")
        .when(day % 10 == 3, "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def weekday_number(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time (a date means its midnight).

    Built from text, so neither the Python process's time zone nor the
    session's affects it (a Python ``datetime`` literal passes through both).
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
