"""The monthly load: one run date through every layer, each step written before the next.

A run takes its month's deliveries through ingest, lookups, staging, history, conforming and
publishing.  Rows are checked while they are written and count only once the whole run is
committed (``plans.store``), so a stopped run is simply started again, and repeating the latest
run date gives the same tables and keys.  Any other date that is not in a later month is
refused.

The tables of a warehouse, each read with ``WarehouseStore.table``:

* ``landing``, ``quarantine`` (raw lines of rejected deliveries), ``staged/...``,
  ``conformed/...`` and ``mart/usage``: one part per month;
* ``lookup/...``: each run adds its new labels;
* ``history/...``: closed versions are added to, current ones written anew, so a run reads
  and writes as much as there are customers, however long the history grows;
* ``mart/customer`` and ``mart/subscription``: likewise, with versions that no run will change
  any more kept apart from the latest ones;
* ``mart/totals``: each customer's figures over all published facts, for reports;
* ``reports`` and ``changes``: the business reports after each run, and the customers whose
  current record it changed, if they are wanted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthstar import schemas
from monthstar.functions.dates import CALENDAR_END, CALENDAR_START, OPEN_END, utc_date
from monthstar.operators import conform as C
from monthstar.operators.gates import BatchRefused, gate
from monthstar.operators.keys import sequence_keys
from monthstar.operators.lookups import new_members
from monthstar.operators.publish import publish_batch
from monthstar.operators.scd2 import CUSTOMER, SUBSCRIPTION, HistorySpec, merge_batch
from monthstar.plans import runs, staging
from monthstar.plans.ingest import LANDING_COLUMNS, Ingest, delivery_fingerprints, kept_by_month
from monthstar.plans.reports import business_reports, changed_records, current_customers
from monthstar.plans.store import Load, Part, RunRefused, WarehouseDamaged, WarehouseStore
from monthstar.session import new_scratch_folder
from monthstar.sources.csv_extract import list_drop_folder, read_deliveries
from monthstar.sources.drop_area import scheduled_run_dates, select_deliveries
from monthstar.sources.tables import read_drop_files, read_extract, read_load_runs

ITEMS = ("landing", "plan_lookup", "device_lookup", "customer_history",
         "subscription_history", "mart_customer", "mart_subscription", "mart_usage",
         "rejected_deliveries")
STEPS = ("ingest", "lookups", "stage", "history", "conform", "publish")

RUN_LOG_SCHEMA = "run_date date, item string, added bigint"

#: New versions that one task numbers, about.
_NUMBERED_AT_ONCE = 1_000_000


def concurrently(steps: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs; results by name.

    The customer, subscription and usage branches of a step read and write
    different tables, so their jobs can share the cluster instead of queueing.
    The first failure is raised after all steps finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def _columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


class MonthLoad:
    """The steps of one run.  Each writes its tables and leaves what the next one reads."""

    def __init__(self, store: WarehouseStore, ingest: Ingest, run_date: dt.date, reports: bool = False,
                 changes: bool = False) -> None:
        self.store, self.source, self.run_date = store, ingest, run_date
        self.load = Load(store, run_date)
        self.month = run_date.replace(day=1)
        self.added = dict.fromkeys(ITEMS, 0)
        #: Rows that the calendar kept from being conformed, and the revenue of published facts.
        self.figures: dict[str, object] = {"revenue": "0"}
        self.steps = STEPS + ("report",) * reports + ("hand_on",) * changes
        self._fresh: dict[str, Part] = {}
        self._conformed: dict[str, Part] = {}

    def _write(self, df: DataFrame, table: str, schema: StructType, **options) -> tuple[Part, dict]:
        parts, found = self.load.write(df.select(*_columns(schema)), table, _columns(schema), **options)
        return parts[""], found

    def ingest(self) -> None:
        rejected = self.source.rejected.count()
        if rejected:
            lines = self.source.quarantined_lines()
            self.load.add("quarantine", *self.load.write(lines, "quarantine", ["source_path"])[0].values())
        batch = self.source.landing.withColumn("record_date", F.lit(self.run_date)).select(*LANDING_COLUMNS)
        parts, _ = self.load.write(batch, "landing", ["user_id", "record_date"])
        # All later tables hold a row or less for each of these, so their keys can't repeat either.
        gate(self.store.read(schemas.LANDING, list(parts.values())), "landing", ["user_id"])
        self.load.add("landing", *parts.values())
        self._landed = [p for p in parts.values() if p.rows]
        self.added |= {"landing": parts[""].rows, "rejected_deliveries": rejected}

    def _landing(self) -> DataFrame:
        return self.store.read(schemas.LANDING, self._landed)

    def lookups(self) -> None:
        def grow(table: str, label: str, schema: StructType) -> None:
            members = self.load.rows(f"lookup/{table}")
            new = new_members(self.load.table(f"lookup/{table}", schema), self._landing(), label, f"{table}_key", self.month, members)
            part, _ = self._write(new, f"lookup/{table}", schema)
            self.load.add(f"lookup/{table}", part)
            self.added[f"{table}_lookup"] = part.rows
        concurrently({"plan": lambda: grow("plan", "subscription_type", schemas.PLAN_LOOKUP),
                      "device": lambda: grow("device", "device", schemas.DEVICE_LOOKUP)})

    def stage(self) -> None:
        def write(table: str, rows: DataFrame, schema: StructType) -> Part:
            part, _ = self._write(rows, f"staged/{table}", schema)
            self.load.add(f"staged/{table}", part)
            return part
        self._staged = concurrently({
            "customer": lambda: write("customer", staging.stage_customer(self._landing()), schemas.STAGED_CUSTOMER),
            "subscription": lambda: write("subscription", staging.stage_subscription(self._landing()), schemas.STAGED_SUBSCRIPTION),
            "usage": lambda: write("usage", staging.stage_usage(self._landing()), schemas.STAGED_USAGE)})

    def history(self) -> None:
        def merge(table: str, spec: HistorySpec, staged: StructType, schema: StructType) -> None:
            name = f"history/{table}"
            merged = merge_batch(self.load.table(f"{name}/current", schema), self.store.read(staged, [self._staged[table]]), self.run_date, spec)
            parts, _ = self.load.write(merged, name, [c for c in _columns(schema) if c != "version_key"],
                                       split={"state": ["current", "closed", "new"]})
            new = self.store.read(schema, [parts["new"]]).drop("version_key")
            keyed = sequence_keys(new, [spec.key], "version_key", offset=self.load.rows(name),
                                  partitions=1 + parts["new"].rows // _NUMBERED_AT_ONCE)
            self._fresh[table], _ = self._write(keyed, f"{name}/numbered", schema)
            self.load.add(f"{name}/closed", parts["closed"])
            self.load.add(f"{name}/current", parts["current"], self._fresh[table], replace=True)
            self.added[f"{table}_history"] = parts["new"].rows
        concurrently({
            "customer": lambda: merge("customer", CUSTOMER, schemas.STAGED_CUSTOMER, schemas.CUSTOMER_HISTORY),
            "subscription": lambda: merge("subscription", SUBSCRIPTION, schemas.STAGED_SUBSCRIPTION, schemas.SUBSCRIPTION_HISTORY)})

    def conform(self) -> None:
        days = C.CalendarRange(CALENDAR_START, CALENDAR_END)
        fresh = lambda table, schema: self.store.read(schema, [self._fresh[table]])

        def write(table: str, rows: DataFrame, schema: StructType, source: Part, **options) -> None:
            self._conformed[table], found = self._write(rows, f"conformed/{table}", schema, **options)
            self.load.add(f"conformed/{table}", self._conformed[table])
            self.figures[f"{table}_dropped"] = source.rows - self._conformed[table].rows
            if found.get("revenue") is not None:
                self.figures["revenue"] = str(found["revenue"])
        concurrently({
            "customer": lambda: write("customer", C.conform_versions(
                fresh("customer", schemas.CUSTOMER_HISTORY), days, C.CUSTOMER_COLUMNS), schemas.CONFORMED_CUSTOMER, self._fresh["customer"]),
            "subscription": lambda: write("subscription", C.conform_versions(
                fresh("subscription", schemas.SUBSCRIPTION_HISTORY), days, C.SUBSCRIPTION_COLUMNS,
                plan=self.load.table("lookup/plan", schemas.PLAN_LOOKUP), device=self.load.table("lookup/device", schemas.DEVICE_LOOKUP)),
                schemas.CONFORMED_SUBSCRIPTION, self._fresh["subscription"]),
            "usage": lambda: write("usage", C.conform_usage(self.store.read(schemas.STAGED_USAGE, [self._staged["usage"]]), days),
                                   schemas.CONFORMED_USAGE, self._staged["usage"], measures={"revenue": F.sum("monthly_revenue")})})

    def publish(self) -> None:
        def dimension(table: str, schema: StructType) -> None:
            name, batch = f"mart/{table}", self._conformed[table]
            if not batch.rows:
                return
            merged = publish_batch(self.load.table(f"{name}/latest", latest_rows(schema)), self.store.read(schema, [batch]))
            parts, found = self.load.write(merged, name, _columns(schema), split={"state": ["latest", "settled"]},
                                           measures={"repeats": F.count_if("repeats")}, unstored=("repeats",))
            if not found["repeats"]:  # else the run is refused whole, and the table stays as it was
                self.load.add(f"{name}/latest", parts["latest"], replace=True)
                self.load.add(f"{name}/settled", parts["settled"])
                self.added[f"mart_{table}"] = batch.rows

        def facts() -> None:
            batch = self._conformed["usage"]
            self.load.add("mart/usage", batch)  # the conformed rows as they are
            self.added["mart_usage"] = batch.rows
            if batch.rows:
                totals = add_totals(self.load.table("mart/totals", schemas.CUSTOMER_TOTALS), self.store.read(schemas.CONFORMED_USAGE, [batch]))
                self.load.add("mart/totals", self._write(totals, "mart/totals", schemas.CUSTOMER_TOTALS)[0], replace=True)
        concurrently({"customer": lambda: dimension("customer", schemas.CONFORMED_CUSTOMER),
                      "subscription": lambda: dimension("subscription", schemas.CONFORMED_SUBSCRIPTION), "usage": facts})

    def report(self) -> None:
        """Six reports on what is stored now, whether or not the run has added to it."""
        rows = business_reports(self.load.table("mart/totals", schemas.CUSTOMER_TOTALS), *self._current(self.load.tables))
        parts, _ = self.load.write(rows.withColumn("run_date", F.lit(self.run_date)).select(*_columns(schemas.REPORTS)),
                                   "reports", ["report", "measure", "value"])
        self.load.add("reports", *parts.values())

    def _current(self, tables: dict[str, list[Part]]) -> list[DataFrame]:
        """Current published versions of customers and of subscriptions."""
        return [self.store.read(schema, tables.get(f"mart/{table}/latest", [])).where(F.col("valid_to") == F.lit(OPEN_END))
                for table, schema in (("customer", schemas.CONFORMED_CUSTOMER), ("subscription", schemas.CONFORMED_SUBSCRIPTION))]

    def hand_on(self) -> None:
        """The customers whose current record is new or changed by this run, for systems that keep a copy."""
        before, after = (current_customers(*self._current(tables)) for tables in (self.load.base.tables, self.load.tables))
        rows = changed_records(before, after, "customer_id").withColumn("run_date", F.lit(self.run_date))
        parts, _ = self.load.write(rows.select(*_columns(schemas.CUSTOMER_CHANGES)), "changes", ["customer_id", "change"])
        self.load.add("changes", *parts.values())

    def run(self, stop_after: str | None = None) -> dict[str, int]:
        """All steps, then the commit; ``stop_after`` ends the run early, as an interruption would."""
        for step in self.steps:
            if step in ("ingest", "report") or self._landed:  # without lines nothing changes
                getattr(self, step)()
            if step == stop_after:
                return self.added
        self.load.commit(added=self.added, figures=self.figures, deliveries=self.source.fingerprint())
        return self.added


def latest_rows(schema: StructType) -> StructType:
    """Schema of the latest versions of a published dimension."""
    return StructType([*schema.fields]).add("is_latest", "boolean")


def add_totals(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Each customer's totals with another month's facts added."""
    sharing = (F.col("active_profiles") > F.col("household_profile_ind")).cast("long")
    month = facts.withColumns({"facts": F.lit(1), "sharing_rows": sharing}).select(*_columns(schemas.CUSTOMER_TOTALS))
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schemas.CUSTOMER_TOTALS.fields[1:]]
    return totals.unionByName(month).groupBy("customer_id").agg(*sums)


def run_month(spark: SparkSession, store: WarehouseStore, extract: DataFrame,
              listing: DataFrame, run_date: dt.date,
              stop_after: str | None = None, reports: bool = False, changes: bool = False) -> dict[str, int]:
    """Load one run date through every step; returns rows added per item.

    ``stop_after`` (a step name) ends the run early, as an interrupted run would.  With
    ``reports`` the business reports are stored too, with ``changes`` the changed customers.
    """
    return MonthLoad(store, Ingest(extract, listing, month=run_date.replace(day=1)), run_date, reports, changes).run(stop_after)


def load_drop_folder(spark: SparkSession, root: str, drop_root: str, run_date: dt.date) -> dict[str, int]:
    """Take a folder of CSV deliveries through every layer for one run date; accounts for every line.

    Loads the month's newest delivery of each feed into the warehouse at ``root``.  Of the
    ``files`` and ``lines`` that arrived, lines were ``rejected`` with their whole delivery,
    ``keyless`` or ``landed``; ``..._dropped`` rows have a date outside the calendar.
    """
    listing, month = list_drop_folder(spark, drop_root), run_date.replace(day=1)
    paths = [r.path for r in select_deliveries(listing).where(F.col("month") == F.lit(month)).select("path").collect()]  # one a feed
    source = Ingest(kept_by_month(read_deliveries(spark, drop_root, paths), listing), listing, month)
    sums = {"files": F.count("*"), "lines": F.sum("lines"), "rejected": F.sum(F.when(~F.col("accepted"), F.col("lines"))),
            "keyless": F.sum(F.when(F.col("accepted"), F.col("keyless"))), "landed": F.sum("loaded")}
    account = source.delivery_load_summary().agg(*(total.alias(name) for name, total in sums.items())).first().asDict()
    run = MonthLoad(WarehouseStore(spark, root), source, run_date)
    added = run.run()
    dropped = {f"{item}_dropped": run.figures.get(f"{table}_dropped", 0)
               for item, table in (("customers", "customer"), ("subscriptions", "subscription"), ("facts", "usage"))}
    return {name: n or 0 for name, n in account.items()} | dropped | {"facts_published": added["mart_usage"]}


def restate_late_months(spark: SparkSession, store: WarehouseStore, extract: DataFrame, listing: DataFrame) -> list[dt.date]:
    """Load months again whose chosen deliveries have changed since their run, and all later ones.

    The warehouse first returns to its state before the earliest of them; runs before that
    keep their rows and keys.  Returns the run dates loaded again, in order.
    """
    now = delivery_fingerprints(select_deliveries(listing))
    month = lambda run: f"{run['run_date'][:7]}-01"
    changed = [run["run_date"] for run in store.state().runs if run["deliveries"].get(month(run)) != now.get(month(run))]
    again = store.restore(dt.date.fromisoformat(min(changed))) if changed else []
    lines = kept_by_month(extract, listing) if again else extract
    for run_date in again:
        run_month(spark, store, lines, listing, run_date)
    return again


def run_log(store: WarehouseStore) -> DataFrame:
    """What each completed run added: nine rows a run date."""
    rows = [(dt.date.fromisoformat(r["run_date"]), item, r["added"][item]) for r in store.state().runs for item in ITEMS]
    return store.spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def monthly_load(spark: SparkSession, root: str, extract: DataFrame, listing: DataFrame,
                 run_dates: list[dt.date] | None = None, reports: bool = False, changes: bool = False) -> DataFrame:
    """Run every month of the years in the drop area (or ``run_dates``) in order; returns the run log."""
    store, lines = WarehouseStore(spark, root), kept_by_month(extract, listing)
    for run_date in run_dates or scheduled_run_dates(listing):
        run_month(spark, store, lines, listing, run_date, reports=reports, changes=changes)
    return run_log(store)


def resume(spark: SparkSession, store: WarehouseStore, extract: DataFrame, listing: DataFrame,
           load_runs: DataFrame) -> dt.date | None:
    """Start the run that the log of requests shows as stopped or failed again, from its first step."""
    stopped = runs.restart_after_stop(load_runs).first()
    if stopped:
        run_month(spark, store, extract, listing, stopped.run_date)
    return stopped.run_date if stopped else None


REPLAY_SCHEMA = ("run_id long, action string, run_date date, landed long, customer_versions long, subscription_versions long, "
                 "facts long, revenue decimal(20,2)")


def replay_load_requests(spark: SparkSession, store: WarehouseStore, extract: DataFrame, listing: DataFrame,
                         load_runs: DataFrame) -> DataFrame:
    """Carry out logged load requests in order, each with the files that had arrived by then.

    Requests that did not succeed stop after the step they had finished, and so leave nothing.
    Last, the run left incomplete is done again with all files.  Returns a row per request (and
    one for the last) with what the warehouse then holds for its run date.
    """
    def stored(run_id: int, action: str, run_date: dt.date) -> tuple:
        run = next((r for r in store.state().runs if r["run_date"] == run_date.isoformat()), None)
        added = run["added"] if run else dict.fromkeys(ITEMS, 0)
        return (run_id, action, run_date, added["landing"], added["customer_history"], added["subscription_history"], added["mart_usage"],
                Decimal(run["figures"]["revenue"] if run else 0))

    outcomes = load_runs.select("run_id", "status", "finished_step")
    extract = kept_by_month(extract, listing)
    rows = []
    for request in runs.plan_load_requests(load_runs).join(outcomes, "run_id").orderBy("requested_at", "run_id").collect():  # a small log
        succeeded = request.status == "succeeded"
        if request.action != "refuse" and (succeeded or request.finished_step):
            arrived = listing.where(F.col("modified_at") <= F.lit(request.requested_at))
            run_month(spark, store, extract, arrived, request.run_date, stop_after=None if succeeded else request.finished_step)
        rows.append(stored(request.run_id, request.action, request.run_date))
    if resume(spark, store, extract, listing, load_runs):
        stopped = runs.restart_after_stop(load_runs).first()
        rows.append(stored(stopped.run_id, "restart", stopped.run_date))
    return spark.createDataFrame(rows, REPLAY_SCHEMA)


def monthly_load_over_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly load of every month in ``folder``, into a fresh warehouse root.

    The root is a new folder under the session's checkpoint directory.
    """
    root = new_scratch_folder(spark, "warehouse")
    return monthly_load(spark, root, read_extract(spark, folder), read_drop_files(spark, folder))


def reports_over_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The business reports as they stood after each month's load of ``folder``."""
    root = new_scratch_folder(spark, "warehouse")
    monthly_load(spark, root, read_extract(spark, folder), read_drop_files(spark, folder), reports=True)
    return WarehouseStore(spark, root).table("reports", schemas.REPORTS)


def customer_changes_over_folder(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed current customers after each month's load of ``folder``."""
    root = new_scratch_folder(spark, "warehouse")
    monthly_load(spark, root, read_extract(spark, folder), read_drop_files(spark, folder), changes=True)
    return WarehouseStore(spark, root).table("changes", schemas.CUSTOMER_CHANGES)


def requests_over_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The logged load requests of ``folder``, carried out in a fresh warehouse."""
    store = WarehouseStore(spark, new_scratch_folder(spark, "warehouse"))
    return replay_load_requests(spark, store, read_extract(spark, folder), read_drop_files(spark, folder), read_load_runs(spark, folder))


RESTATED_SCHEMA = "run_date date, rebuilt boolean, " + ", ".join(
    f"{figure}_{when} {'decimal(20,2)' if figure == 'revenue' else 'long'}"
    for figure in ("customer_versions", "subscription_versions", "facts", "revenue") for when in ("before", "after"))


def late_months_over_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's figures before and after late deliveries of ``folder`` were taken in.

    Every run first sees only the files that had arrived by the end of its run date.
    """
    store = WarehouseStore(spark, new_scratch_folder(spark, "warehouse"))
    listing = read_drop_files(spark, folder)
    extract = kept_by_month(read_extract(spark, folder), listing)
    for run_date in scheduled_run_dates(listing):
        run_month(spark, store, extract, listing.where(utc_date(F.col("modified_at")) <= F.lit(run_date)), run_date)
    before = store.state().runs
    again = restate_late_months(spark, store, extract, listing)

    def figures(run: dict) -> list:
        return [run["added"]["customer_history"], run["added"]["subscription_history"], run["added"]["mart_usage"], Decimal(run["figures"]["revenue"])]
    rows = [(day := dt.date.fromisoformat(old["run_date"]), day in again, *(x for pair in zip(figures(old), figures(new)) for x in pair))
            for old, new in zip(before, store.state().runs)]
    return spark.createDataFrame(rows, RESTATED_SCHEMA)


__all__ = ["BatchRefused", "MonthLoad", "RunRefused", "WarehouseDamaged", "WarehouseStore",
           "customer_changes_over_folder", "late_months_over_folder", "replay_load_requests", "requests_over_folder",
           "load_drop_folder", "monthly_load", "monthly_load_over_folder", "reports_over_folder", "restate_late_months",
           "resume", "run_log", "run_month"]
