"""Date keys: month starts, ``yyyyMM`` text and month windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def yyyymm(d: Column | str) -> Column:
    """The date's month as ``yyyyMM`` text."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyyMM")


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def _month_end(first: dt.date) -> dt.date:
    return _add_months(first, 1) - dt.timedelta(days=1)


def month_window_bounds(as_of: dt.date, lo: int, hi: int) -> tuple[dt.date, dt.date]:
    """Inclusive day bounds of months ``lo`` to ``hi`` counted from ``as_of``'s month.

    Offsets are whole months (0 is the report date's own month), so
    ``(-23, 0)`` from 2022-12-31 is 2021-01-01..2022-12-31. Computing the
    bounds on the driver keeps the filter a plain range on the raw date,
    which Spark pushes to the Parquet scan.
    """
    first = dt.date(as_of.year, as_of.month, 1)
    return _add_months(first, lo), _month_end(_add_months(first, hi))


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar year."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)
