"""Data-quality checks and profiles of the extract, the histories and the mart.

Checks return their findings as rows (no rows: nothing wrong), so the same
queries serve as gates before a write (``monthstar.operators.gates``) and as
reports.  Each is one or two aggregations with map-side partial aggregation,
or one window per customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthstar.functions.cleaning import (LABEL_WIDTHS, TYPED_COLUMNS, VALUE_COLUMNS,
                                          null_if_token, over_width, untypable)
from monthstar.functions.dates import OPEN_END, iso_text


def extract_column_profile(extract: DataFrame) -> DataFrame:
    """Per raw value column: rows, missing cells, untypable cells, over-wide labels.

    One pass with a single global aggregate; the fourteen results are then
    unpivoted into rows.
    """
    aggs = []
    for c in VALUE_COLUMNS:
        v = null_if_token(F.col(c))
        aggs.append(F.count_if(v.isNull()).alias(f"{c}__nulls"))
        aggs.append((F.count_if(untypable(c, v)) if c in TYPED_COLUMNS else F.lit(0))
                    .cast("bigint").alias(f"{c}__bad"))
        aggs.append((F.count_if(over_width(c, v)) if c in LABEL_WIDTHS else F.lit(0))
                    .cast("bigint").alias(f"{c}__over"))
    totals = extract.agg(F.count("*").alias("row_count"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__bad").alias("bad"), F.col(f"{c}__over").alias("over_width"))
        for c in VALUE_COLUMNS]))
    return totals.select("row_count", stacked.alias("p")).select(
        "p.column_name", "row_count", F.col("p.nulls").cast("bigint").alias("nulls"),
        "p.bad", "p.over_width")


def repeated_user_lines(extract: DataFrame) -> DataFrame:
    """User ids on more than one line of the same file, verbatim repeats told apart.

    Lines are told apart by two hashes of all their cells, 96 bits together, which only different
    lines of one file and user id must not share.  So a line is few bytes where it is shuffled.
    """
    uid = F.trim(null_if_token(F.col("user_id")))
    cells = [F.col(c) for c in VALUE_COLUMNS]
    empty = [c.isNull() for c in cells]  # a hash passes over nulls
    line = F.struct(F.xxhash64(*cells, *empty), F.hash(*cells, *empty))
    return (extract.select("source_path", uid.alias("user_id"), line.alias("_line")).where(F.col("user_id").isNotNull())
            .groupBy("source_path", "user_id")
            .agg(F.count("*").alias("lines"), F.count_distinct("_line").alias("distinct_lines"))
            .where("lines > 1"))


LABEL_COLUMNS = ("subscription_type", "device", "plan_duration", "country", "gender")


def label_case_variants(landing: DataFrame) -> DataFrame:
    """Labels that differ only in case or surrounding spaces.

    Per (column, folded form) with at least two distinct labels: the number of
    variants, their rows, and the most common label (ties: lowest binary).
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in LABEL_COLUMNS]))
    labels = (landing.select(pairs.alias("p")).select("p.column_name", "p.label")
              .where(F.col("label").isNotNull())
              .groupBy("column_name", "label").agg(F.count("*").alias("n")))
    folded = labels.withColumn("folded", F.lower(F.trim(F.col("label"))))
    ranked = folded.withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", "folded")
                                  .orderBy(F.desc("n"), F.asc("label"))))
    summary = folded.groupBy("column_name", "folded").agg(
        F.count("*").cast("int").alias("variants"), F.sum("n").cast("bigint").alias("row_count"))
    top = ranked.where("_r = 1").select("column_name", "folded",
                                         F.col("label").alias("most_common"))
    return (summary.where("variants >= 2").join(top, ["column_name", "folded"], "inner")
            .select("column_name", "folded", "variants", "row_count", "most_common"))


def _previous_version(history: DataFrame, cols: list[str]) -> DataFrame:
    """Versions with the customer's previous version (by valid_from) beside them."""
    w = Window.partitionBy("customer_id").orderBy("valid_from", "record_date")
    return history.select(
        "customer_id", "record_date", "valid_from", *cols,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        F.lag("record_date").over(w).alias("prev_record_date"))


def subscription_transitions(subscription_history: DataFrame) -> DataFrame:
    """Plan, device and billing-period changes per month, from old value to new."""
    attrs = ["subscription_type", "device", "plan_duration"]
    versions = _previous_version(subscription_history, attrs).where(
        F.col("prev_record_date").isNotNull())
    moves = F.explode(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"prev_{a}")),
               F.struct(F.lit(a).alias("attribute"), F.col(f"prev_{a}").alias("from_value"),
                        F.col(a).alias("to_value")))
        for a in attrs]))
    return (versions.select("record_date", moves.alias("m")).where(F.col("m").isNotNull())
            .groupBy("record_date", "m.attribute", "m.from_value", "m.to_value")
            .agg(F.count("*").alias("changes")))


def country_moves(customer_history: DataFrame) -> DataFrame:
    """Customers whose country changed between consecutive versions, by origin and destination."""
    versions = _previous_version(customer_history, ["country"]).where(
        F.col("prev_record_date").isNotNull()
        & ~F.col("country").eqNullSafe(F.col("prev_country")))
    return (versions.groupBy(F.col("prev_country").alias("from_country"),
                             F.col("country").alias("to_country"))
            .agg(F.count("*").alias("moves"),
                 F.countDistinct("customer_id").alias("customers")))


def birth_year_only_changes(customer_history: DataFrame) -> DataFrame:
    """Versions opened only because the derived birth year moved."""
    cols = ["country", "gender", "join_date", "birth_year"]
    v = _previous_version(customer_history, cols).where(
        F.col("prev_record_date").isNotNull())
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in ["country", "gender", "join_date"]])
    return v.where(same & ~F.col("birth_year").eqNullSafe(F.col("prev_birth_year"))).select(
        "customer_id", "record_date", F.col("prev_birth_year").alias("old_birth_year"),
        F.col("birth_year").alias("new_birth_year"))


def history_interval_violations(history: DataFrame, table_name: str) -> DataFrame:
    """Broken validity intervals: several open versions, inverted, overlapping, gaps."""
    w = Window.partitionBy("customer_id").orderBy("valid_from", "record_date")
    is_open = F.col("is_current") | (F.col("valid_to") == F.lit(OPEN_END))
    marked = history.select(
        "customer_id", "valid_from", "valid_to",
        is_open.alias("_open"),
        F.sum(is_open.cast("int")).over(w.rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow)).alias("_open_seq"),
        F.lag("valid_to").over(w).alias("_prev_to"))
    findings = F.array(
        F.when(F.col("_open") & (F.col("_open_seq") == 2), F.lit("open")),
        F.when(F.col("valid_to") < F.col("valid_from"), F.lit("inverted")),
        F.when(F.col("valid_from") <= F.col("_prev_to"), F.lit("overlap")),
        F.when(F.col("valid_from") > F.date_add("_prev_to", 1), F.lit("gap")))
    return (marked.select("customer_id", "valid_from", F.explode(findings).alias("check_name"))
            .where(F.col("check_name").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "customer_id", "check_name",
                    "valid_from"))


def _key_text(cols: list[str]) -> F.Column:
    parts = []
    for c in cols:
        v = F.col(c)
        parts.append(F.coalesce(iso_text(v) if c.startswith("valid_") else v.cast("string"),
                                F.lit("")))
    return F.concat_ws("|", *parts)


def mart_constraint_violations(mart_customer: DataFrame, mart_subscription: DataFrame,
                               mart_usage: DataFrame) -> DataFrame:
    """Repeated keys, nulls in required columns and several open versions per customer."""
    def dup(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        return (df.groupBy(*keys).agg(F.count("*").alias("occurrences")).where("occurrences > 1")
                .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                        _key_text(keys).alias("key_text"), "occurrences"))

    def nulls(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
        return (df.where(any_null).select(_key_text(keys).alias("key_text"))
                .groupBy("key_text").agg(F.count("*").alias("occurrences"))
                .select(F.lit(name).alias("table_name"), F.lit("null").alias("check_name"),
                        "key_text", "occurrences"))

    def opens(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("valid_to") == F.lit(OPEN_END)).groupBy("customer_id")
                .agg(F.count("*").alias("occurrences")).where("occurrences > 1")
                .select(F.lit(name).alias("table_name"), F.lit("open_versions").alias("check_name"),
                        F.col("customer_id").cast("string").alias("key_text"), "occurrences"))

    dim_key = ["customer_id", "valid_from"]
    fact_key = ["customer_id", "last_payment_date_key", "record_date_key"]
    parts = [dup(mart_customer, "mart_customer", dim_key),
             nulls(mart_customer, "mart_customer", dim_key),
             opens(mart_customer, "mart_customer"),
             dup(mart_subscription, "mart_subscription", dim_key),
             nulls(mart_subscription, "mart_subscription", dim_key),
             opens(mart_subscription, "mart_subscription"),
             dup(mart_usage, "mart_usage", fact_key),
             nulls(mart_usage, "mart_usage", fact_key)]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "check_name", "key_text", F.col("occurrences").cast("bigint"))
