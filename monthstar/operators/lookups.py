"""Label lookups (plans, devices) that grow month by month with stable keys.

Each month's distinct non-null labels that are not yet members are added.
Labels compare exactly (binary): ``Basic``, ``basic`` and ``Premium `` are
three members.  New labels of a month get keys in ascending binary order of
the label, after the largest key so far; keys start at 1 and never change.
No member has key 0, which conforming uses for "no member".

A lookup holds one row per distinct label ever seen, a table that is already
reduced by aggregation, so its keys come from one ordered window over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_lookup(landing: DataFrame, label_col: str, key_name: str) -> DataFrame:
    """The lookup after every month of ``landing`` has been applied in order.

    A label's key follows the month it first arrived in, then the label, which
    is exactly the order month-by-month growth hands keys out in.
    """
    firsts = (landing.where(F.col(label_col).isNotNull())
              .groupBy(label_col)
              .agg(F.min(F.trunc("record_date", "month")).alias("first_month")))
    order = Window.orderBy("first_month", label_col)
    return firsts.select(F.row_number().over(order).cast("int").alias(key_name),
                         label_col, "first_month")


def new_members(lookup: DataFrame, month_rows: DataFrame, label_col: str, key_name: str,
                month: dt.date, members: int) -> DataFrame:
    """A month's labels that ``lookup`` lacks, with keys after those of its ``members``."""
    labels = month_rows.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    new = labels.join(lookup.select(label_col), label_col, "left_anti")
    return new.select((F.lit(members) + F.row_number().over(Window.orderBy(label_col))).cast("int").alias(key_name),
                      label_col, F.lit(month).alias("first_month"))
