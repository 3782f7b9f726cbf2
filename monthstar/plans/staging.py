"""Staging: a month's landing rows split into two dimensions and a fact, with defaults.

Missing labels become ``N/D``, missing measures 0 and missing dates
1900-01-01.  Birth year is the record year minus age, a missing age counting
as 0.  Labels are kept verbatim; rows are not deduplicated.  Each function is
a single projection, so staging adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthstar.functions.dates import MISSING_DATE

MISSING_LABEL = "N/D"


def _label(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(MISSING_LABEL)).alias(c)


def _date(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(MISSING_DATE)).alias(c)


def _zero(c: str, data_type: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast(data_type)).cast(data_type).alias(c)


def stage_customer(landing: DataFrame) -> DataFrame:
    """Customer rows: id, country, gender, birth year, join date, record date."""
    birth_year = (F.year("record_date") - F.coalesce(F.col("age"), F.lit(0))).cast("int")
    return landing.select(
        F.col("user_id").alias("customer_id"), _label("country"), _label("gender"),
        birth_year.alias("birth_year"), _date("join_date"), "record_date")


def stage_subscription(landing: DataFrame) -> DataFrame:
    """Subscription rows: id, billing period, plan, join date, device, record date."""
    return landing.select(
        F.col("user_id").alias("customer_id"), _label("plan_duration"),
        _label("subscription_type"), _date("join_date"), _label("device"), "record_date")


def stage_usage(landing: DataFrame) -> DataFrame:
    """Usage facts: id, five measures, last payment date, record date."""
    return landing.select(
        F.col("user_id").alias("customer_id"), _zero("monthly_revenue", "decimal(10,2)"),
        _zero("active_profiles", "int"), _zero("household_profile_ind", "int"),
        _zero("movies_watched", "int"), _zero("series_watched", "int"),
        _date("last_payment_date"), "record_date")
