"""Every warehouse layer for all months at once, derived from the raw tables.

``Warehouse`` is the backfill form of the monthly load: the same rules as
running each month in order (``monthstar.plans.monthly_load``), expressed as
one DataFrame plan per table.  Layers are built lazily and memoised, so a
report only pays for the layers it reads.

Scale notes: validation finds the rejected deliveries and stores little else;
each table then types only the extract columns it needs.  The layers shuffle on ``customer_id``
(history, publish) or aggregate with map-side partial aggregation (defects,
lookups, reports); calendar keys are computed from the date (no join) and
lookups join with a run-time size check.  The keyed histories go through
``sequence_keys``, which writes them once to the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthstar.functions.dates import (CALENDAR_END, CALENDAR_START, OPEN_END)
from monthstar.operators import conform as C
from monthstar.operators.lookups import build_lookup
from monthstar.operators.publish import publish_all, refused_runs
from monthstar.operators.scd2 import (CUSTOMER, SUBSCRIPTION, HistorySpec, history_from_batches,
                                      versions_from_batches)
from monthstar.plans import staging
from monthstar.plans.ingest import Ingest
from monthstar.session import write_to_scratch
from monthstar.sources.tables import read_drop_files, read_extract


class Warehouse:
    """Lazy, memoised DataFrames for each table of the warehouse."""

    def __init__(self, spark: SparkSession, extract: DataFrame, listing: DataFrame,
                 calendar_start=CALENDAR_START, calendar_end=CALENDAR_END):
        self.spark = spark
        self.extract = extract
        self.listing = listing
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """A warehouse over ``subscription_extract`` and ``drop_files`` in ``folder``."""
        return cls(spark, read_extract(spark, folder), read_drop_files(spark, folder))

    # landing -------------------------------------------------------------
    @cached_property
    def ingest(self) -> Ingest:
        return Ingest(self.extract, self.listing)

    @property
    def landing(self) -> DataFrame:
        """Typed landing rows of the accepted deliveries."""
        return self.ingest.landing

    @property
    def rejected(self) -> DataFrame:
        return self.ingest.rejected

    @cached_property
    def run_dates(self) -> DataFrame:
        """One row per run: the run date of each month that has a selected delivery."""
        return self.ingest.chosen.select("run_date").distinct()

    @cached_property
    def scheduled_runs(self) -> DataFrame:
        """The run date of every month in the years that the drop area covers, loaded or not."""
        years = self.ingest.chosen.select(F.year("month").alias("year")).distinct()
        return years.select(F.explode(F.expr(
            "sequence(make_date(year, 1, 28), make_date(year, 12, 28), interval 1 month)")).alias("run_date"))

    # lookups -------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return C.build_calendar(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def calendar_range(self) -> C.CalendarRange:
        return C.CalendarRange(self.calendar_start, self.calendar_end)

    @cached_property
    def plan_lookup(self) -> DataFrame:
        return build_lookup(self.landing, "subscription_type", "plan_key")

    @cached_property
    def device_lookup(self) -> DataFrame:
        return build_lookup(self.landing, "device", "device_key")

    # staging -------------------------------------------------------------
    @property
    def staged_customer(self) -> DataFrame:
        return staging.stage_customer(self.landing)

    @property
    def staged_subscription(self) -> DataFrame:
        return staging.stage_subscription(self.landing)

    @property
    def staged_usage(self) -> DataFrame:
        return staging.stage_usage(self.landing)

    # history -------------------------------------------------------------
    @cached_property
    def customer_versions(self) -> DataFrame:
        """Customer history without surrogate keys (what conforming reads)."""
        return versions_from_batches(self.staged_customer, CUSTOMER)

    @cached_property
    def subscription_versions(self) -> DataFrame:
        """Subscription history without surrogate keys."""
        return versions_from_batches(self.staged_subscription, SUBSCRIPTION)

    @cached_property
    def customer_history(self) -> DataFrame:
        return history_from_batches(self.staged_customer, CUSTOMER)

    @cached_property
    def subscription_history(self) -> DataFrame:
        return history_from_batches(self.staged_subscription, SUBSCRIPTION)

    # conformed -----------------------------------------------------------
    def _conform_customer(self, versions: DataFrame) -> DataFrame:
        return C.conform_versions(versions, self.calendar_range, C.CUSTOMER_COLUMNS)

    @cached_property
    def conformed_customer(self) -> DataFrame:
        return self._conform_customer(self.customer_versions)

    @cached_property
    def conformed_subscription(self) -> DataFrame:
        return C.conform_versions(self.subscription_versions, self.calendar_range,
                                  C.SUBSCRIPTION_COLUMNS, plan=self.plan_lookup,
                                  device=self.device_lookup)

    @cached_property
    def conformed_usage(self) -> DataFrame:
        return C.conform_usage(self.staged_usage, self.calendar_range)

    # mart ----------------------------------------------------------------
    @cached_property
    def _early_customers(self) -> DataFrame:
        """Customers with a join date after the date of the record that states it.

        A version starts on its record date, or on the join date if it is the customer's
        first.  So only these customers can have two versions that start on one day.
        """
        early = self.landing.where("join_date > record_date").select(F.col("user_id").alias("customer_id"))
        return write_to_scratch(early.distinct(), "early-customers")

    def _refused_runs(self, staged: DataFrame, spec: HistorySpec,
                      conform: Callable[[DataFrame], DataFrame]) -> list[dt.date]:
        """Runs that would repeat a mart key, from the few customers who can repeat one."""
        if not self.ingest.has_early_rows():
            return []
        versions = versions_from_batches(staged.join(self._early_customers, "customer_id", "left_semi"), spec)
        return refused_runs(conform(versions), ["customer_id", "valid_from"])

    @cached_property
    def mart_customer(self) -> DataFrame:
        refused = self._refused_runs(self.staged_customer, CUSTOMER, self._conform_customer)
        return publish_all(self.conformed_customer, refused=refused).select(*C.CUSTOMER_COLUMNS)

    @cached_property
    def mart_subscription(self) -> DataFrame:
        # Lookup keys don't matter for clashes, so they are left out here.
        plain = lambda versions: C.conform_versions(versions, self.calendar_range, ("customer_id", "valid_from", "record_date"))
        refused = self._refused_runs(self.staged_subscription, SUBSCRIPTION, plain)
        return publish_all(self.conformed_subscription, refused=refused).select(*C.SUBSCRIPTION_COLUMNS)

    @cached_property
    def mart_usage(self) -> DataFrame:
        """All conformed facts.

        A run's facts all carry its record date key, and landing refuses any
        delivery whose user id repeats within the month, so no run can repeat
        a fact key and the refusal check of the monthly load never fires here.
        """
        return self.conformed_usage

    # views the reports share ---------------------------------------------
    @property
    def current_customer(self) -> DataFrame:
        """Published customer versions still open."""
        return self.mart_customer.where(F.col("valid_to") == F.lit(OPEN_END))

    @property
    def current_subscription(self) -> DataFrame:
        """Published subscription versions still open."""
        return self.mart_subscription.where(F.col("valid_to") == F.lit(OPEN_END))
