"""Reports over the published star.

Unless a report says otherwise, a fact takes its customer's *current*
published version (``valid_to = 9999-12-31``), joined on ``customer_id``, so
past facts follow a customer's present attributes; facts without one are
skipped.  Labels are grouped verbatim (``N/D`` and case variants are groups of
their own) and ties go to the lowest label in binary order.

All joins are on ``customer_id`` between tables that grow with the data, so
they are left to Spark's size-checked join selection; aggregations use
map-side partial aggregation, which keeps the heavy country (a tenth of all
rows) from landing in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthstar.functions.dates import birth_band, whole_months_between
from monthstar.operators.asof import as_of_join
from monthstar.operators.ranking import top_per_group, top_rows


def facts_with_current_customer(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """Facts joined to their customer's current published version."""
    cust = current_customer.select("customer_id", "country", "birth_year")
    return usage.join(cust, "customer_id", "inner")


def top_revenue_country(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """The country whose customers brought the most revenue (exact decimal sum)."""
    totals = (facts_with_current_customer(usage, current_customer)
              .groupBy("country").agg(F.sum("monthly_revenue").alias("total_revenue")))
    return top_rows(totals, [F.desc("total_revenue"), F.asc("country")], 1)


def country_revenue_ranking(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """Every country by revenue, with customers, facts and a distinct rank.

    The rank window runs over the per-country totals (one row per country).
    """
    totals = (facts_with_current_customer(usage, current_customer)
              .groupBy("country")
              .agg(F.sum("monthly_revenue").alias("total_revenue"),
                   F.countDistinct("customer_id").alias("customers"),
                   F.count("*").alias("facts")))
    order = Window.orderBy(F.desc("total_revenue"), F.asc("country"))
    return totals.withColumn("revenue_rank", F.row_number().over(order).cast("int"))


def popular_plan_by_country(current_subscription: DataFrame,
                            current_customer: DataFrame) -> DataFrame:
    """The most common current plan in each country, from the dimensions only."""
    pairs = (current_subscription.select("customer_id", "subscription_type")
             .join(current_customer.select("customer_id", "country"), "customer_id", "inner"))
    counts = pairs.groupBy("country", "subscription_type").agg(F.count("*").alias("subscribers"))
    return top_per_group(counts, ["country"],
                         [F.desc("subscribers"), F.asc("subscription_type")]).select(
        "country", "subscription_type", "subscribers")


def sharing_facts(usage: DataFrame) -> DataFrame:
    """Facts where more profiles were active than the household declared."""
    return usage.where(F.col("active_profiles") > F.col("household_profile_ind"))


def top_sharing_country_by_count(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """The country with the most sharing facts (a customer counts once per fact)."""
    counts = (facts_with_current_customer(sharing_facts(usage), current_customer)
              .groupBy("country").agg(F.count("*").alias("sharing_rows")))
    return top_rows(counts, [F.desc("sharing_rows"), F.asc("country")], 1)


def top_sharing_country_by_excess(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """The country with the largest total of active minus declared profiles."""
    excess = (F.col("active_profiles") - F.col("household_profile_ind")).cast("bigint")
    totals = (facts_with_current_customer(usage, current_customer)
              .groupBy("country").agg(F.sum(excess).alias("total_excess")))
    return top_rows(totals, [F.desc("total_excess"), F.asc("country")], 1)


def sharing_customers_by_country(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """Per country, distinct customers and facts with more profiles than declared."""
    return (facts_with_current_customer(sharing_facts(usage), current_customer)
            .groupBy("country")
            .agg(F.countDistinct("customer_id").alias("sharing_customers"),
                 F.count("*").alias("sharing_rows")))


def _star(usage: DataFrame, current_customer: DataFrame,
          current_subscription: DataFrame) -> DataFrame:
    sub = current_subscription.select("customer_id", "subscription_type", "device")
    return facts_with_current_customer(usage, current_customer).join(sub, "customer_id", "inner")


def _viewing(star: DataFrame, segment) -> DataFrame:
    keys = ["country", segment, "subscription_type", "device"]
    return (star.groupBy(*keys)
            .agg(F.sum("movies_watched").cast("bigint").alias("total_movies"),
                 F.sum("series_watched").cast("bigint").alias("total_series"))
            .orderBy(*keys))


def viewing_by_birth_year(usage: DataFrame, current_customer: DataFrame,
                          current_subscription: DataFrame) -> DataFrame:
    """Movies and series per country, birth year, plan and device, sorted on those keys."""
    return _viewing(_star(usage, current_customer, current_subscription), "birth_year")


def viewing_by_birth_band(usage: DataFrame, current_customer: DataFrame,
                          current_subscription: DataFrame) -> DataFrame:
    """As ``viewing_by_birth_year`` with a five-year band (one year low, as labelled)."""
    star = _star(usage, current_customer, current_subscription).withColumn(
        "birth_band", birth_band(F.col("birth_year")))
    return _viewing(star, "birth_band")


def business_reports(totals: DataFrame, current_customer: DataFrame, current_subscription: DataFrame) -> DataFrame:
    """Six reports as one table: ``report``, the labels it has, ``measure`` and ``value``.

    ``totals`` holds each customer's figures over all facts.  Sums of these give what sums of
    the facts would, at the cost of a row for each customer.
    """
    sharing = (totals.where("sharing_rows > 0").join(current_customer.select("customer_id", "country"), "customer_id")
               .groupBy("country").agg(F.sum("sharing_rows").alias("sharing_rows")))
    found = {
        "top_revenue_country": top_revenue_country(totals, current_customer),
        "popular_plan_by_country": popular_plan_by_country(current_subscription, current_customer),
        "top_sharing_country_by_count": top_rows(sharing, [F.desc("sharing_rows"), F.asc("country")], 1),
        "top_sharing_country_by_excess": top_sharing_country_by_excess(totals, current_customer),
        "viewing_by_birth_year": viewing_by_birth_year(totals, current_customer, current_subscription),
        "viewing_by_birth_band": viewing_by_birth_band(totals, current_customer, current_subscription)}
    labels = {"country": "country", "birth_year": "birth", "birth_band": "birth", "subscription_type": "subscription_type", "device": "device"}

    def rows(name: str, report: DataFrame) -> DataFrame:
        own = {labels[c]: F.col(c).cast("string") for c in report.columns if c in labels}
        figures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(20,2)").alias("value"))
                            for c in report.columns if c not in labels))
        return report.select(F.lit(name).alias("report"), *(own.get(c, F.lit(None).cast("string")).alias(c)
                                                            for c in ("country", "birth", "subscription_type", "device")), F.inline(figures))
    return reduce(DataFrame.unionByName, (rows(name, report) for name, report in found.items()))


def revenue_by_country_month(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """Revenue and facts per record month and current country."""
    return (facts_with_current_customer(usage, current_customer)
            .groupBy("record_date", "country")
            .agg(F.sum("monthly_revenue").alias("total_revenue"),
                 F.count("*").alias("facts")))


def viewing_by_country_month(usage: DataFrame, current_customer: DataFrame) -> DataFrame:
    """Average and total viewing per record month and current country."""
    totals = (facts_with_current_customer(usage, current_customer)
              .groupBy("record_date", "country")
              .agg(F.count("*").alias("facts"),
                   F.sum("movies_watched").cast("bigint").alias("total_movies"),
                   F.sum("series_watched").cast("bigint").alias("total_series")))
    return totals.select(
        "record_date", "country", "facts", "total_movies", "total_series",
        (F.col("total_movies") / F.col("facts")).cast("double").alias("avg_movies"),
        (F.col("total_series") / F.col("facts")).cast("double").alias("avg_series"))


def customer_revenue_totals(usage: DataFrame) -> DataFrame:
    """Per customer: facts, exact revenue, viewing, first and last record month."""
    return usage.groupBy("customer_id").agg(
        F.count("*").alias("months"),
        F.sum("monthly_revenue").alias("total_revenue"),
        F.sum("movies_watched").cast("bigint").alias("total_movies"),
        F.sum("series_watched").cast("bigint").alias("total_series"),
        F.min("record_date").alias("first_record"),
        F.max("record_date").alias("last_record"))


def current_customers(current_customer: DataFrame, current_subscription: DataFrame) -> DataFrame:
    """One row per current customer with the current subscription beside it."""
    cust = current_customer.select("customer_id", "country", "gender", "birth_year",
                                   F.col("valid_from").alias("customer_since"))
    sub = current_subscription.select("customer_id", "subscription_type", "plan_key",
                                      "device", "device_key", "plan_duration")
    return cust.join(sub, "customer_id", "left")


def changed_records(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``change`` is ``insert``) or has otherwise (``update``)."""
    others = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*others).alias("_old"))
    return (after.join(old, key, "left").where(~F.struct(*others).eqNullSafe(F.col("_old")))
            .withColumn("change", F.when(F.col("_old").isNull(), "insert").otherwise("update")).drop("_old"))


def usage_point_in_time(usage: DataFrame, mart_customer: DataFrame,
                        mart_subscription: DataFrame) -> DataFrame:
    """Each fact with the customer and subscription versions valid on its record date."""
    facts = usage.select("customer_id", "record_date", "last_payment_date",
                         "monthly_revenue", "movies_watched", "series_watched")
    return as_of_join(facts, "record_date", {
        "customer": (mart_customer, ["country", "birth_year"]),
        "subscription": (mart_subscription, ["subscription_type", "device"]),
    })


def revenue_by_plan_month(usage: DataFrame, mart_subscription: DataFrame) -> DataFrame:
    """Revenue per record month and the plan valid on each fact's record date."""
    facts = usage.select("customer_id", "record_date", "monthly_revenue")
    dated = as_of_join(facts, "record_date",
                       {"subscription": (mart_subscription, ["subscription_type"])})
    return (dated.groupBy("record_date", "subscription_type")
            .agg(F.count("*").alias("facts"),
                 F.sum("monthly_revenue").alias("total_revenue")))


def customers_as_of(mart_customer: DataFrame, mart_subscription: DataFrame,
                    day: dt.date) -> DataFrame:
    """Customer and subscription attributes valid on ``day``, from version history."""
    d = F.lit(day)

    def valid_on(df: DataFrame, cols: list[str]) -> DataFrame:
        rows = df.where((F.col("valid_from") <= d) & (d <= F.col("valid_to")))
        latest = F.max_by(F.struct(*cols), "valid_from")
        return rows.groupBy("customer_id").agg(latest.alias("v")).select(
            "customer_id", *[F.col(f"v.{c}").alias(c) for c in cols])

    cust = valid_on(mart_customer, ["country", "gender", "birth_year"])
    sub = valid_on(mart_subscription, ["subscription_type", "device", "plan_duration"])
    return cust.join(sub, "customer_id", "left")


def late_payments_by_month(usage: DataFrame) -> DataFrame:
    """Per record month: facts, facts paid before the month began, worst lateness."""
    late = F.col("last_payment_date") < F.trunc("record_date", "month")
    months = whole_months_between(F.col("record_date"), F.col("last_payment_date"))
    return usage.groupBy("record_date").agg(
        F.count("*").alias("facts"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, months)).cast("int").alias("months_late_max"))


def subscribers_by_plan_month(landing: DataFrame) -> DataFrame:
    """Staged subscribers and revenue per record month and plan label.

    Staged subscriptions and usage are projections of the same landing rows
    (one per customer and month), so the pairing of the two needs no join.
    """
    rows = landing.select(
        "record_date",
        F.coalesce("subscription_type", F.lit("N/D")).alias("subscription_type"),
        F.coalesce("monthly_revenue", F.lit(0).cast("decimal(10,2)")).alias("monthly_revenue"))
    return rows.groupBy("record_date", "subscription_type").agg(
        F.count("*").alias("subscribers"),
        F.sum("monthly_revenue").alias("revenue"))


def approx_distinct_subscribers_by_country(staged_customer: DataFrame) -> DataFrame:
    """Estimate of distinct customers per country, with exact row counts.

    Sketches of 2**14 places count small groups exactly and are within 2% beyond.
    """
    return staged_customer.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(14))).cast("double").alias("customers_estimate"),
        F.count("*").alias("row_count"))


def churned_customers_by_plan(landing: DataFrame, last_run: dt.date) -> DataFrame:
    """Customers whose last landed month is before ``last_run``, by their last plan and country.

    Each customer's latest landing row (one aggregation per customer, with
    map-side partial aggregation) gives the month they were last seen and the
    plan and country they had then; labels as staged (``N/D`` for missing).
    """
    last = (landing.groupBy("user_id")
            .agg(F.max_by(F.struct(
                F.col("record_date").alias("last_record_date"),
                F.coalesce("subscription_type", F.lit("N/D")).alias("subscription_type"),
                F.coalesce("country", F.lit("N/D")).alias("country")), "record_date").alias("l"))
            .select("l.*"))
    return (last.where(F.col("last_record_date") < F.lit(last_run))
            .groupBy("last_record_date", "subscription_type", "country")
            .agg(F.count("*").alias("churned")))


def plan_price_points(landing: DataFrame) -> DataFrame:
    """Monthly revenue values per plan label and month, with the lines paying each."""
    rows = landing.select(
        "record_date",
        F.coalesce("subscription_type", F.lit("N/D")).alias("subscription_type"),
        F.coalesce("monthly_revenue", F.lit(0).cast("decimal(10,2)")).alias("monthly_revenue"))
    return rows.groupBy("record_date", "subscription_type", "monthly_revenue").agg(
        F.count("*").alias("lines"))
