"""Who stays, who leaves, and what that does to revenue.

Each report shuffles the customers' rows once, on the customer, and reduces them to a few
rows per pair of months.  Everything after that works on this small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthstar.functions.dates import OPEN_END, whole_months_between
from monthstar.operators.conform import CalendarRange
from monthstar.session import write_to_scratch

#: What can happen to a delivered line's revenue, in the order it is decided.
FATES = ("rejected", "no_user_id", "outside_calendar", "no_customer", "reported")


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(20,2)")


def cohort_retention(landing: DataFrame) -> DataFrame:
    """Per month of first appearance and later month: customers still present, and their revenue.

    Months in which none of a cohort is present have a row too.  Customers who return
    after a gap count again.
    """
    cohort = F.min("record_date").over(Window.partitionBy("user_id"))
    months = (landing.select(cohort.alias("cohort"), "record_date", "monthly_revenue")
              .groupBy("cohort", "record_date")
              .agg(F.count("*").alias("present"), F.sum("monthly_revenue").alias("revenue")))
    cohorts = months.groupBy("cohort").agg(F.map_from_entries(F.collect_list(
        F.struct("record_date", F.struct("present", "revenue")))).alias("months"))
    # One row per cohort, so a window over all of them stays small.
    dates = F.array_distinct(F.flatten(F.collect_list(F.map_keys("months")).over(Window.partitionBy())))
    size = F.try_element_at("months", F.col("cohort"))["present"]
    rows = (cohorts.select("cohort", "months", size.alias("cohort_customers"), dates.alias("dates"))
            .select("cohort", "months", "cohort_customers", F.explode("dates").alias("record_date"))
            .where("record_date >= cohort"))
    month = F.try_element_at("months", F.col("record_date"))
    present = F.coalesce(month["present"], F.lit(0))
    return rows.select("cohort", "record_date", "cohort_customers", present.alias("present"),
                       (present / F.col("cohort_customers")).alias("retention"),
                       _money(month["revenue"]).alias("revenue"))


def customer_tenure_by_country(current_customer: DataFrame, landing: DataFrame) -> DataFrame:
    """Whole months from joining to the last record, per country of the current customers."""
    last = landing.groupBy(F.col("user_id").alias("customer_id")).agg(F.max("record_date").alias("last_record"))
    unfinished = F.when(F.dayofmonth("join_date") > F.dayofmonth("last_record"), 1).otherwise(0)
    months = F.greatest(whole_months_between(F.col("last_record"), F.col("join_date")) - unfinished, F.lit(0))
    return (current_customer.join(last, "customer_id").select("country", months.alias("months"))
            .groupBy("country")
            .agg(F.count("*").alias("customers"), F.avg("months").alias("avg_months"),
                 F.median("months").alias("median_months"), F.max("months").alias("max_months")))


def revenue_movement_by_month(usage: DataFrame) -> DataFrame:
    """What moved revenue from one loaded month to the next.

    ``closing`` = ``opening`` + new and returning customers + rises - falls - departed customers.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("record_date")
    change = F.col("monthly_revenue") - F.lag("monthly_revenue").over(by_customer)
    moves = write_to_scratch(
        usage.select("record_date", "monthly_revenue", change.alias("change"),
                     F.lag("record_date").over(by_customer).alias("seen_before"),
                     F.lead("record_date").over(by_customer).alias("seen_next"))
        .groupBy("record_date", "seen_before", "seen_next")
        .agg(F.sum("monthly_revenue").alias("revenue"), F.sum(F.greatest("change", F.lit(0))).alias("rises"),
             F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("falls")), "revenue-moves")
    in_order = Window.orderBy("record_date")
    dates = moves.select("record_date").distinct().select(
        "record_date", F.lag("record_date").over(in_order).alias("previous"), F.lead("record_date").over(in_order).alias("following"))
    placed = moves.join(dates, "record_date")
    stayed = F.col("seen_before") == F.col("previous")

    def total(amount: str, when: Column) -> Column:
        return _money(F.sum(F.when(when, F.col(amount))))

    arrived = placed.groupBy("record_date").agg(
        total("revenue", F.col("seen_before").isNull()).alias("new_revenue"),
        total("revenue", F.col("seen_before") < F.col("previous")).alias("returning_revenue"),
        total("rises", stayed).alias("increase"), total("falls", stayed).alias("decrease"),
        _money(F.sum("revenue")).alias("closing"))
    left = placed.where("following is not null").groupBy(F.col("following").alias("record_date")).agg(
        _money(F.sum("revenue")).alias("opening"),
        total("revenue", F.col("seen_next").isNull() | (F.col("seen_next") > F.col("following"))).alias("departed_revenue"))
    return arrived.join(left, "record_date", "left").select(
        "record_date", _money(F.col("opening")).alias("opening"), "new_revenue", "returning_revenue", "increase", "decrease",
        _money(F.col("departed_revenue")).alias("departed_revenue"), "closing")


def revenue_reconciliation(run_dates: DataFrame, typed: DataFrame, keyless: DataFrame, rejected: DataFrame,
                           mart_customer: DataFrame, calendar: CalendarRange) -> DataFrame:
    """Lines and revenue of every run by what became of them (see ``FATES``).

    ``typed`` are the delivered lines with a user id and ``keyless`` those without, both
    typed; lines are counted per customer before they meet the customers.
    """
    refused = rejected.select(F.col("path").alias("source_path"), F.lit(True).alias("refused"))
    lines = (typed.select("source_path", "run_date", "monthly_revenue", "last_payment_date", "user_id", F.lit(False).alias("keyless"))
             .unionByName(keyless.select("source_path", "run_date", "monthly_revenue", "last_payment_date", "user_id",
                                         F.lit(True).alias("keyless")))
             .join(refused, "source_path", "left"))
    inside = (F.coalesce(F.col("last_payment_date").between(calendar.start, calendar.end), F.lit(False))
              & F.col("run_date").between(calendar.start, calendar.end))
    fate = (F.when(F.col("refused"), "rejected").when(F.col("keyless"), "no_user_id")
            .when(~inside, "outside_calendar"))
    counted = (lines.select("run_date", fate.alias("fate"), "monthly_revenue", F.when(fate.isNull(), F.col("user_id")).alias("customer_id"))
               .groupBy("run_date", "fate", "customer_id")
               .agg(F.count("*").alias("lines"), F.sum("monthly_revenue").alias("revenue")))
    current = (mart_customer.where(F.col("valid_to") == F.lit(OPEN_END)).select("customer_id").distinct()
               .withColumn("known", F.lit(True)))
    found = (counted.join(current, "customer_id", "left")
             .withColumn("fate", F.coalesce("fate", F.when(F.col("known"), "reported").otherwise("no_customer")))
             .groupBy("run_date", "fate").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    grid = run_dates.select("run_date", F.explode(F.array(*map(F.lit, FATES))).alias("fate"))
    return grid.join(found, ["run_date", "fate"], "left").select(
        "run_date", "fate", F.coalesce("lines", F.lit(0)).alias("lines"), _money(F.col("revenue")).alias("revenue"))
