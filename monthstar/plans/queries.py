"""Named jobs over a folder of raw tables: ``job(spark, folder) -> DataFrame``.

``folder`` holds ``subscription_extract``, ``drop_files`` and ``load_runs`` as
Parquet.  Each job derives what it needs through ``Warehouse`` (all months,
same rules as the monthly load) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthstar.plans import quality, reports, retention
from monthstar.plans.catalog import check_extract_columns, declare_tables
from monthstar.plans.ingest import LANDING_COLUMNS, typed_lines
from monthstar.plans.warehouse import Warehouse
from monthstar.session import new_scratch_folder
from monthstar.sources import drop_area
from monthstar.sources.tables import read_drop_files, read_extract, read_load_runs

# Day of the default customer snapshot.
SNAPSHOT_DAY = dt.date(2024, 6, 30)

# Rows shown by the landing preview.
PREVIEW_ROWS = 10_000


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# drop area and landing -------------------------------------------------------

def latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery each month and feed loads, with its line count."""
    return drop_area.latest_deliveries(read_drop_files(spark, folder), read_extract(spark, folder))


def ignored_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the drop area that the load does not read, and why."""
    return drop_area.ignored_drop_files(read_drop_files(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Selected deliveries that arrived after their month's run date."""
    return drop_area.late_deliveries(read_drop_files(spark, folder))


def ingest_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The typed landing rows of every accepted delivery."""
    return _wh(spark, folder).landing.select(*LANDING_COLUMNS)


def reject_bad_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Selected deliveries the landing load rejects, with defect counts."""
    return _wh(spark, folder).rejected


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every rejected delivery."""
    return _wh(spark, folder).ingest.quarantined_lines()


def delivery_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines arrived, lines without user id and lines loaded per selected delivery."""
    return _wh(spark, folder).ingest.delivery_load_summary()


def preview_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The first 10,000 landing rows by record date and user id."""
    return (_wh(spark, folder).landing.select(*LANDING_COLUMNS)
            .orderBy("record_date", "user_id").limit(PREVIEW_ROWS))


def extract_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, untypable and over-wide cells per raw extract column."""
    return quality.extract_column_profile(read_extract(spark, folder))


def repeated_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """User ids on several lines of one file, verbatim repeats told apart."""
    return quality.repeated_user_lines(read_extract(spark, folder))


def label_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Landing labels that differ only in case or surrounding spaces."""
    return quality.label_case_variants(_wh(spark, folder).landing)


# lookups, staging, history -------------------------------------------------

def grow_plan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The plan lookup grown over all months."""
    return _wh(spark, folder).plan_lookup


def grow_device_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The device lookup grown over all months."""
    return _wh(spark, folder).device_lookup


def stage_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer rows of every month."""
    return _wh(spark, folder).staged_customer


def stage_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Staged subscription rows of every month."""
    return _wh(spark, folder).staged_subscription


def stage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged usage facts of every month."""
    return _wh(spark, folder).staged_usage


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 customer history after every month."""
    return _wh(spark, folder).customer_history


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 subscription history after every month."""
    return _wh(spark, folder).subscription_history


def subscribers_by_plan_month(spark: SparkSession, folder: str) -> DataFrame:
    """Staged subscribers and revenue per month and plan label."""
    return reports.subscribers_by_plan_month(_wh(spark, folder).landing)


def approx_distinct_subscribers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per staged country label."""
    return reports.approx_distinct_subscribers_by_country(_wh(spark, folder).staged_customer)


def subscription_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Plan, device and billing-period changes per month."""
    return quality.subscription_transitions(_wh(spark, folder).subscription_versions)


def country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Country changes between consecutive customer versions."""
    return quality.country_moves(_wh(spark, folder).customer_versions)


def birth_year_only_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions opened only by a moved birth year."""
    return quality.birth_year_only_changes(_wh(spark, folder).customer_versions)


def history_interval_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Broken validity intervals in both histories."""
    wh = _wh(spark, folder)
    return quality.history_interval_violations(wh.customer_versions, "customer_history") \
        .unionByName(quality.history_interval_violations(wh.subscription_versions,
                                                         "subscription_history"))


# conformed and mart ---------------------------------------------------------

def conform_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed customer versions of every run."""
    return _wh(spark, folder).conformed_customer


def conform_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed subscription versions of every run."""
    return _wh(spark, folder).conformed_subscription


def conform_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed usage facts of every run."""
    return _wh(spark, folder).conformed_usage


def publish_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The published customer dimension."""
    return _wh(spark, folder).mart_customer


def publish_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """The published subscription dimension."""
    return _wh(spark, folder).mart_subscription


def publish_usage(spark: SparkSession, folder: str) -> DataFrame:
    """The published usage facts."""
    return _wh(spark, folder).mart_usage


def mart_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys, nulls and several open versions in the published star."""
    wh = _wh(spark, folder)
    return quality.mart_constraint_violations(wh.mart_customer, wh.mart_subscription,
                                              wh.mart_usage)


# reports --------------------------------------------------------------------

def top_revenue_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the most published revenue."""
    wh = _wh(spark, folder)
    return reports.top_revenue_country(wh.mart_usage, wh.current_customer)


def country_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every country ranked by published revenue."""
    wh = _wh(spark, folder)
    return reports.country_revenue_ranking(wh.mart_usage, wh.current_customer)


def popular_plan_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The most common current plan per country."""
    wh = _wh(spark, folder)
    return reports.popular_plan_by_country(wh.current_subscription, wh.current_customer)


def top_sharing_country_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the most facts over the declared household profiles."""
    wh = _wh(spark, folder)
    return reports.top_sharing_country_by_count(wh.mart_usage, wh.current_customer)


def top_sharing_country_by_excess(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the largest total of profiles over the declared figure."""
    wh = _wh(spark, folder)
    return reports.top_sharing_country_by_excess(wh.mart_usage, wh.current_customer)


def sharing_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per country who ever exceeded their household profiles."""
    wh = _wh(spark, folder)
    return reports.sharing_customers_by_country(wh.mart_usage, wh.current_customer)


def viewing_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing per country, birth year, plan and device."""
    wh = _wh(spark, folder)
    return reports.viewing_by_birth_year(wh.mart_usage, wh.current_customer,
                                         wh.current_subscription)


def viewing_by_birth_band(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing per country, five-year birth band, plan and device."""
    wh = _wh(spark, folder)
    return reports.viewing_by_birth_band(wh.mart_usage, wh.current_customer,
                                         wh.current_subscription)


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Published revenue per month and current country."""
    wh = _wh(spark, folder)
    return reports.revenue_by_country_month(wh.mart_usage, wh.current_customer)


def viewing_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average and total viewing per month and current country."""
    wh = _wh(spark, folder)
    return reports.viewing_by_country_month(wh.mart_usage, wh.current_customer)


def customer_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Published revenue and viewing per customer."""
    return reports.customer_revenue_totals(_wh(spark, folder).mart_usage)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer and subscription attributes side by side."""
    wh = _wh(spark, folder)
    return reports.current_customers(wh.current_customer, wh.current_subscription)


def usage_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with the versions valid on their record date."""
    wh = _wh(spark, folder)
    return reports.usage_point_in_time(wh.mart_usage, wh.mart_customer, wh.mart_subscription)


def revenue_by_plan_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and the plan valid on each fact's record date."""
    wh = _wh(spark, folder)
    return reports.revenue_by_plan_month(wh.mart_usage, wh.mart_subscription)


def customers_as_of(spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Customer and subscription attributes valid on ``day``."""
    wh = _wh(spark, folder)
    return reports.customers_as_of(wh.mart_customer, wh.mart_subscription, day)


def late_payments_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per month whose last payment was made before the month began."""
    return reports.late_payments_by_month(_wh(spark, folder).mart_usage)


# run log ---------------------------------------------------------------------



# warehouse declaration -------------------------------------------------------

def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the fifteen tables under a fresh warehouse root, after checking the extract.

    The raw extract in ``folder`` must provide every column landing types;
    the result lists each declared table with its location and columns.
    """
    missing = check_extract_columns(read_extract(spark, folder))
    if missing:
        raise ValueError(f"extract lacks columns {missing}")
    return declare_tables(spark, new_scratch_folder(spark, "warehouse"))


# relational database export and import -------------------------------------


# added reports ---------------------------------------------------------------

def churned_customers_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Customers not seen in the last month that landed, by the month, plan and country they were last seen with."""
    wh = _wh(spark, folder)
    last_run = wh.landing.agg(F.max("record_date")).first()[0]  # a month without accepted lines tells nothing
    return reports.churned_customers_by_plan(wh.landing, last_run)


def plan_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue values per plan label and month with the lines paying each."""
    return reports.plan_price_points(_wh(spark, folder).landing)


# retention and revenue --------------------------------------------------------

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue left of each month's newcomers, in every later month."""
    return retention.cohort_retention(_wh(spark, folder).landing)


def customer_tenure_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How long current customers of each country have stayed."""
    wh = _wh(spark, folder)
    return retention.customer_tenure_by_country(wh.current_customer, wh.landing)


def revenue_movement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in revenue by its causes."""
    return retention.revenue_movement_by_month(_wh(spark, folder).staged_usage)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the revenue of each run's delivered lines ended up."""
    wh = _wh(spark, folder)
    return retention.revenue_reconciliation(
        wh.scheduled_runs, wh.ingest.typed, typed_lines(wh.ingest.lines, keyed=False), wh.rejected,
        wh.mart_customer, wh.calendar_range)
