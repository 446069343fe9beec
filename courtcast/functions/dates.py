"""Calendar helpers for ``yyyymmdd`` integer dates as the sources deliver them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def yyyymmdd_to_date(value: Column | str) -> Column:
    """Calendar date an integer such as 20161209 spells; invalid gives null.

    Worked out from year, month and day alone, as parsing a text for each row
    takes many times longer.  Values such as 20160230 or 123 give null.
    """
    v = _as_column(value).cast("int")
    year, month, day = F.floor(v / 10000).cast("int"), F.floor(v / 100).cast("int") % 100, v % 100
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last = F.when(month.isin(4, 6, 9, 11), 30).when(month == 2, F.when(leap, 29).otherwise(28)).otherwise(31)
    valid = v.between(10000101, 99991231) & month.between(1, 12) & day.between(1, last)
    return F.when(valid, F.make_date(year, month, day))


def season_of_date(value: Column | str) -> Column:
    """Season named by its starting year: July onwards belongs to that year."""
    d = _as_column(value)
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)


def iso_weekday(value: Column | str) -> Column:
    """ISO day number, Monday 1 to Sunday 7."""
    return ((F.dayofweek(_as_column(value)) + 5) % 7 + 1).cast("int")


def parse_run_date(value: str | int | dt.date) -> dt.date:
    """Accept 2016-12-09, 20161209 or a date object."""
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if "-" in text:
        return dt.date.fromisoformat(text)
    return dt.datetime.strptime(text, "%Y%m%d").date()
