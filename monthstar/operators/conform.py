"""Conforming: replace dates and labels by the integer keys of the star schema.

Dates take the calendar's key (inner: a date outside it drops the row);
labels join their lookup (left: a label with no member gets key 0 and the
row is kept).  The calendar holds every day of a fixed range keyed
``yyyymmdd``, so its join is a range check and a computed key.  Lookups carry no hint: Spark's adaptive execution
measures them at run time and broadcasts them when under the broadcast
threshold, with a shuffle join beyond it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthstar.functions.dates import (CALENDAR_END, CALENDAR_START, OPEN_END,
                                       date_key, sunday_week)


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: ``date_key`` (yyyymmdd), ``date``, ``year``, ``quarter``,
    ``month_name`` and ``day_name`` (English, full), ``week`` (Sunday-first,
    0 to 53) and ``day_of_month``.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"), sunday_week(d).alias("week"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofmonth(d).alias("day_of_month"))


@dataclass(frozen=True)
class CalendarRange:
    """The days the calendar holds; its key is a function of the date (``yyyymmdd``)."""

    start: dt.date = CALENDAR_START
    end: dt.date = CALENDAR_END


def attach_date_key(df: DataFrame, calendar: CalendarRange, date_col: str,
                    key_col: str) -> DataFrame:
    """Keep rows whose ``date_col`` the calendar holds and add its key as ``key_col``.

    Equal to an inner join with ``build_calendar(start, end)``: the
    calendar has every day of its range and keys each by ``yyyymmdd``, so the
    inner join is a range check plus the computed key, with no join at all.
    """
    inside = in_calendar(date_col, calendar.start, calendar.end)
    return df.where(inside).withColumn(key_col, date_key(F.col(date_col)))


def in_calendar(d: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """True when a date column lies inside the calendar range.

    That is, not further from the middle than half its length (both doubled here).  Two comparisons
    would name the date twice, and Spark then parses it from its text for each.
    """
    days = (end - start).days
    return F.abs(F.datediff(d, F.lit(start)) * 2 - days) <= days


def attach_lookup_key(df: DataFrame, lookup: DataFrame, label_col: str,
                      key_col: str) -> DataFrame:
    """Left join of a label to its lookup as it stood in the row's month; 0 when absent.

    A label is matched only to members added in or before the row's record
    month, so a bulk derivation gives the key the monthly run would have given.
    """
    lk = (lookup.select(
        F.col(label_col).alias("_lk_label"), F.col(key_col).alias("_lk_key"),
        F.col("first_month").alias("_lk_month")))
    cond = ((F.col(label_col) == F.col("_lk_label"))
            & (F.col("_lk_month") <= F.trunc(F.col("record_date"), "month")))
    return (df.join(lk, cond, "left")
            .withColumn(key_col, F.coalesce(F.col("_lk_key"), F.lit(0)).cast("int"))
            .drop("_lk_label", "_lk_key", "_lk_month"))


CUSTOMER_COLUMNS = ("customer_id", "country", "gender", "birth_year", "join_date",
                    "join_date_key", "record_date", "record_date_key", "valid_from",
                    "valid_to")
SUBSCRIPTION_COLUMNS = ("customer_id", "plan_duration", "subscription_type", "plan_key",
                        "device", "device_key", "join_date", "join_date_key",
                        "record_date", "record_date_key", "valid_from", "valid_to")
USAGE_COLUMNS = ("customer_id", "monthly_revenue", "active_profiles",
                 "household_profile_ind", "movies_watched", "series_watched",
                 "last_payment_date", "last_payment_date_key", "record_date",
                 "record_date_key")


def conform_versions(versions: DataFrame, calendar: CalendarRange,
                     columns: tuple[str, ...],
                     plan: DataFrame | None = None,
                     device: DataFrame | None = None) -> DataFrame:
    """Conform history versions as created: open-ended, with date and label keys.

    ``versions`` are the versions each run created (record date = run date).
    ``valid_to`` is set to 9999-12-31 because later closing does not reach
    the conformed layer.  The surrogate key and the current flag are dropped.
    """
    rows = versions.withColumn("valid_to", F.lit(OPEN_END))
    rows = attach_date_key(rows, calendar, "join_date", "join_date_key")
    rows = attach_date_key(rows, calendar, "record_date", "record_date_key")
    if plan is not None:
        rows = attach_lookup_key(rows, plan, "subscription_type", "plan_key")
    if device is not None:
        rows = attach_lookup_key(rows, device, "device", "device_key")
    return rows.select(*columns)


def conform_usage(usage: DataFrame, calendar: CalendarRange) -> DataFrame:
    """Staged facts with payment and record date keys; facts dated outside are dropped."""
    rows = attach_date_key(usage, calendar, "last_payment_date", "last_payment_date_key")
    rows = attach_date_key(rows, calendar, "record_date", "record_date_key")
    return rows.select(*USAGE_COLUMNS)
