"""Type-2 history: versions with validity intervals, a current flag and stable keys.

Rule per staged row of run date R, compared with the customer's current
version on the tracked columns (exactly, null-safe):

* no version yet: a new version valid from the row's first-valid date
  (the join date);
* a tracked column differs: the current version closes on R - 1 and a new
  version opens on R;
* all equal: nothing changes and the old version keeps its record date.

Customers absent from a batch are untouched; nothing is deleted.  New versions
are open (valid to 9999-12-31) and carry the staged values with record date R.
Version keys number versions in order of record date, then customer.

``history_from_batches`` derives the whole history from all staged months at
once: because the current version always holds the values of the customer's
latest staged row, a row opens a version exactly when it differs from the
customer's previous staged row, which one window partitioned by customer
finds.  ``apply_batch`` applies one run to a stored history; ``merge_batch`` needs only
its current versions, so closed ones are written once and never read again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthstar.functions.dates import OPEN_END
from monthstar.operators.keys import sequence_keys


@dataclass(frozen=True)
class HistorySpec:
    """What a history tracks: business key, compared columns, first-valid date."""

    key: str
    tracked: tuple[str, ...]
    first_valid_from: str
    columns: tuple[str, ...]


CUSTOMER = HistorySpec(
    key="customer_id",
    tracked=("country", "gender", "birth_year", "join_date"),
    first_valid_from="join_date",
    columns=("customer_id", "country", "gender", "birth_year", "join_date", "record_date"),
)

SUBSCRIPTION = HistorySpec(
    key="customer_id",
    tracked=("plan_duration", "subscription_type", "join_date", "device"),
    first_valid_from="join_date",
    columns=("customer_id", "plan_duration", "subscription_type", "join_date", "device",
             "record_date"),
)


def _differs(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def _output(df: DataFrame, spec: HistorySpec) -> DataFrame:
    return df.select("version_key", *spec.columns, "valid_from", "valid_to", "is_current")


def versions_from_batches(staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """The versions after applying every staged month in order, without surrogate keys.

    ``staged`` holds at most one row per (key, record date).  One shuffle on the
    key serves both windows.
    """
    by_key = Window.partitionBy(spec.key).orderBy("record_date")
    prev = [F.lag(c).over(by_key) for c in spec.tracked]
    first = F.row_number().over(by_key) == 1
    marked = staged.select(*spec.columns, first.alias("_first"),
                           *[p.alias(f"_prev_{c}") for p, c in zip(prev, spec.tracked)])
    opens = F.col("_first") | _differs([F.col(c) for c in spec.tracked],
                                       [F.col(f"_prev_{c}") for c in spec.tracked])
    versions = marked.where(opens)
    next_start = F.lead("record_date").over(by_key)
    shaped = versions.select(
        *spec.columns,
        F.when(F.col("_first"), F.col(spec.first_valid_from))
         .otherwise(F.col("record_date")).alias("valid_from"),
        F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END)).alias("valid_to"),
        next_start.isNull().alias("is_current"))
    return shaped


def history_from_batches(staged: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history after every staged month, keyed in (record date, key) order."""
    versions = versions_from_batches(staged, spec)
    return _output(sequence_keys(versions, ["record_date", spec.key], "version_key"), spec)


def changes_of_batch(history: DataFrame, batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Classify each staged row against the current version: new, changed or same."""
    current = history.where("is_current").select(
        spec.key, *[F.col(c).alias(f"_cur_{c}") for c in spec.tracked], F.lit(True).alias("_known"))
    joined = batch.join(current, spec.key, "left")
    differs = _differs([F.col(c) for c in spec.tracked],
                       [F.col(f"_cur_{c}") for c in spec.tracked])
    status = (F.when(F.col("_known").isNull(), F.lit("new"))
              .when(differs, F.lit("changed")).otherwise(F.lit("same")))
    return joined.withColumn("change", status).drop(
        "_known", *[f"_cur_{c}" for c in spec.tracked])


def apply_batch(history: DataFrame, batch: DataFrame, run_date: dt.date,
                spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """Apply one run's staged rows; returns (next history, versions it added).

    ``history`` is the previous run's stored table; the caller writes the
    result as a new table version, so the previous one stays readable.
    """
    classified = changes_of_batch(history, batch, spec)
    changed = classified.where("change = 'changed'").select(spec.key, F.lit(True).alias("_close"))
    closing = F.col("_close").isNotNull() & F.col("is_current")
    closed = (history.join(changed, spec.key, "left")
              .withColumn("valid_to", F.when(closing, F.date_sub(F.lit(run_date), 1))
                          .otherwise(F.col("valid_to")))
              .withColumn("is_current", F.when(closing, F.lit(False))
                          .otherwise(F.col("is_current")))
              .drop("_close"))
    fresh = classified.where("change <> 'same'").select(
        *[F.col(c) for c in spec.columns if c != "record_date"],
        F.lit(run_date).alias("record_date"),
        F.when(F.col("change") == "new", F.col(spec.first_valid_from))
         .otherwise(F.lit(run_date)).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"))
    top = history.agg(F.max("version_key")).first()[0] or 0
    added = _output(sequence_keys(fresh, [spec.key], "version_key", offset=int(top)), spec)
    return _output(closed, spec).unionByName(added), added


def merge_batch(current: DataFrame, batch: DataFrame, run_date: dt.date, spec: HistorySpec) -> DataFrame:
    """One run's staged rows merged into the current versions, with a ``state`` for each row.

    ``current``: the version stays as it was; ``closed``: it ends on the day before the run;
    ``new``: the run opens it, and its ``version_key`` is still null.  One join on the key,
    and every version is written once.
    """
    old = current.select(F.col(spec.key).alias("_key"), F.struct(*current.columns).alias("_old"))
    new = batch.select(F.col(spec.key).alias("_key"), F.struct(*batch.columns).alias("_new"))
    known, present = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    opens = present & (~known | _differs([F.col(f"_old.{c}") for c in spec.tracked], [F.col(f"_new.{c}") for c in spec.tracked]))
    closes = known & opens

    def version(source: str, state: Column, **values: Column) -> Column:
        names = ["version_key", *spec.columns, "valid_from", "valid_to", "is_current"]
        return F.struct(state.alias("state"), *(values.get(n, F.col(f"{source}.{n}")).alias(n) for n in names))

    kept = version("_old", F.when(closes, "closed").otherwise("current"), is_current=~closes,
                   valid_to=F.when(closes, F.date_sub(F.lit(run_date), 1)).otherwise(F.col("_old.valid_to")))
    opened = version("_new", F.lit("new"), version_key=F.lit(None).cast("bigint"), record_date=F.lit(run_date),
                     valid_from=F.when(known, F.lit(run_date)).otherwise(F.col(f"_new.{spec.first_valid_from}")),
                     valid_to=F.lit(OPEN_END), is_current=F.lit(True))
    rows = F.array_compact(F.array(F.when(known, kept), F.when(opens, opened)))
    return old.join(new, "_key", "full").select(F.inline(rows))
