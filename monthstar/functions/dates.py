"""Date expressions used by the calendar, staging and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels: a missing date, and the end of a version that is still open.
MISSING_DATE = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

# Range the calendar covers; dates outside it have no date key.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Day of the month on which a month's load runs.
RUN_DAY = 28


def date_key(d: Column) -> Column:
    """The ``yyyymmdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sunday_week(d: Column) -> Column:
    """Week of the year, 0 to 53, weeks starting on Sunday.

    Days before the first Sunday of the year are in week 0 (``%U`` in
    ``strftime``), which is not the ISO week that ``weekofyear`` returns.
    """
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def run_date_of_month(month: Column) -> Column:
    """The run date of a month: its 28th."""
    return F.date_add(month_start(month), RUN_DAY - 1)


def birth_band(birth_year: Column) -> Column:
    """Five-year band label such as ``1985-1989``.

    The band sits one year low on purpose: with ``lo = floor((y - 1) / 5) * 5``
    the label is ``lo-(lo+4)``, so 1986 to 1990 fall in ``1985-1989``.
    """
    lo = (F.floor((birth_year - F.lit(1)) / F.lit(5)) * F.lit(5)).cast("bigint")
    return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(4)).cast("string"))


def whole_months_between(later: Column, earlier: Column) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``."""
    return ((F.year(later) - F.year(earlier)) * 12
            + F.month(later) - F.month(earlier)).cast("int")


def iso_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
