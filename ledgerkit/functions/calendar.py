"""Business calendar: days, months and the reporting period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DayLike = "dt.date | str"


def as_day(value) -> dt.date:
    """Accept a ``date`` or ISO ``yyyy-mm-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_lit(value) -> Column:
    return F.lit(as_day(value))


def report_period(on_date) -> tuple[dt.date, dt.date]:
    """The calendar month before ``on_date``'s month, as (first day, last day)."""
    d = as_day(on_date)
    last = d.replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=1), last


def month_end(day) -> dt.date:
    d = as_day(day)
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def months_between(first, last) -> list[tuple[dt.date, dt.date]]:
    """Every calendar month touching [first, last], as (first day, last day)."""
    a, b = as_day(first).replace(day=1), as_day(last)
    out = []
    while a <= b:
        out.append((a, month_end(a)))
        a = month_end(a) + dt.timedelta(days=1)
    return out


def days_between(first, last) -> list[dt.date]:
    a, b = as_day(first), as_day(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def period_start(c: Column) -> Column:
    """First day of the month before the month of ``c``."""
    return F.trunc(F.add_months(c, -1), "MM")


def period_end(c: Column) -> Column:
    """Last day of the month before the month of ``c``."""
    return F.date_sub(F.trunc(c, "MM"), 1)
