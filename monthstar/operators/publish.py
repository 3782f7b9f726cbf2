"""Publishing into the mart: close the previous version, append the new one.

Per run, in ascending order, for every conformed row of a customer: the
customer's published version with the latest ``valid_from`` gets
``valid_to = new valid_from - 1`` and the new row is appended open-ended.
Attributes are not compared and nothing is deleted.  A run whose rows would
repeat a mart key is refused whole and leaves the mart as it was.

``refused_runs`` decides refusals for many runs at once: rows that share a key
across runs are reduced to pairs of run dates (at most runs squared rows),
which are resolved in run order on the driver.  ``publish_all`` then derives
every version's final ``valid_to`` with one window per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthstar.functions.dates import OPEN_END

# Run date standing for rows published before the runs being checked.
_PUBLISHED = dt.date(1000, 1, 1)


def refused_runs(rows: DataFrame, key_cols: list[str], run_col: str = "record_date",
                 published: DataFrame | None = None) -> list[dt.date]:
    """Run dates whose rows would repeat a key, in run order.

    A run is refused when two of its own rows share a key, or when one of its
    keys is already in ``published`` or in an earlier run that was accepted.
    Keys are first reduced to (earlier run, later run) pairs on the executors
    (a run paired with itself marks a repeat inside the run), so at most
    runs squared rows reach the driver, where the pairs are resolved in run
    order.
    """
    per_run = rows.groupBy(*key_cols, run_col).agg(F.count("*").alias("_n"))
    if published is not None:
        before = F.lit(_PUBLISHED)
        old = published.select(*key_cols).distinct().select(
            *key_cols, before.alias(run_col), F.lit(1).cast("bigint").alias("_n"))
        per_run = per_run.unionByName(old)
    runs = (per_run.groupBy(*key_cols)
            .agg(F.collect_list(F.struct(F.col(run_col).alias("r"), F.col("_n").alias("n")))
                 .alias("runs"))
            .where("size(runs) > 1 OR exists(runs, x -> x.n > 1)"))
    pairs = (runs.select(F.explode(F.expr(
                "filter(flatten(transform(runs, a -> transform(runs, b -> "
                "named_struct('earlier', a.r, 'later', b.r, 'n', b.n)))), "
                "p -> p.earlier < p.later OR (p.earlier = p.later AND p.n > 1))")).alias("p"))
             .select("p.earlier", "p.later").distinct())
    edges = [(r.earlier, r.later) for r in pairs.collect()]
    refused = {b for a, b in edges if a == b}
    accepted: set = {_PUBLISHED}
    involved = ({a for a, _ in edges} | {b for _, b in edges}) - {_PUBLISHED}
    for run in sorted(involved):
        if run in refused:
            continue
        if any(a in accepted for a, b in edges if b == run and a != b):
            refused.add(run)
        else:
            accepted.add(run)
    return sorted(refused)


def publish_all(conformed: DataFrame, key: str = "customer_id", run_col: str = "record_date",
                refused: list[dt.date] | None = None) -> DataFrame:
    """The mart dimension after publishing every run's conformed rows in order.

    Take a customer's accepted rows in run order.  A row closes the version
    with the greatest ``valid_from`` published before it.  So only a row whose
    ``valid_from`` exceeds every earlier one (a running maximum) is ever
    closed, and it stays the latest until the next running maximum arrives:
    its final ``valid_to`` is that row's ``valid_from`` minus one day, or, if
    none comes, the customer's last row's ``valid_from`` minus one day.  Rows
    that are not running maxima, and a customer's last row, stay open.  One
    window per customer computes this; no row is paired with another.

    ``refused`` names the refused runs when the caller knows them; without it
    they are found by a pass over all of ``conformed``.
    """
    if refused is None:
        refused = refused_runs(conformed, [key, "valid_from"], run_col)
    rows = conformed.where(~F.col(run_col).isin(refused)) if refused else conformed
    order = Window.partitionBy(key).orderBy(run_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    peak = F.max("valid_from").over(before)
    marked = rows.withColumn("_is_peak", peak.isNull() | (F.col("valid_from") > peak))
    next_peak = F.first(F.when(F.col("_is_peak"), F.col("valid_from")), ignorenulls=True).over(after)
    last_from = F.last("valid_from").over(after)
    closed_by = F.when(F.col("_is_peak"), F.coalesce(next_peak, last_from))
    return (marked.withColumn("valid_to", F.coalesce(F.date_sub(closed_by, 1), F.lit(OPEN_END)))
            .drop("_is_peak"))


def publish_batch(latest: DataFrame, batch: DataFrame, key: str = "customer_id") -> DataFrame:
    """One run's publish, from the rows that it may still change.

    ``latest`` holds, with the flag ``is_latest``, each customer's version with the greatest
    ``valid_from``, and beside these any others still open.  Returns all of them and the
    batch as they are after the run, with ``state`` ``latest`` or, for rows that no run will
    change or report as current again, ``settled``.  ``repeats`` marks batch rows whose key is
    published already: if there are any, the run must be refused.  (A version never starts on
    the day of an older one that is not the latest: it starts on its run date or, if it is the
    customer's first, on the join date.)
    """
    columns = batch.columns
    tips = latest.where("is_latest").select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    new = batch.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    known, present = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    later = F.col("_new.valid_from") > F.col("_old.valid_from")

    def row(source: str, valid_to: Column, is_latest: Column, repeats: Column) -> Column:
        return F.struct(*((valid_to if c == "valid_to" else F.col(f"{source}.{c}")).alias(c) for c in columns),
                        is_latest.alias("is_latest"), repeats.alias("repeats"))

    closed_to = F.when(present, F.date_sub("_new.valid_from", 1)).otherwise(F.col("_old.valid_to"))
    rows = F.array_compact(F.array(
        F.when(known, row("_old", closed_to, ~present | ~later, F.lit(False))),
        F.when(present, row("_new", F.lit(OPEN_END), ~known | later, known & F.col("_new.valid_from").eqNullSafe(F.col("_old.valid_from"))))))
    merged = tips.join(new, "_key", "full").select(F.inline(rows))
    others = latest.where("not is_latest").select(*columns, "is_latest", F.lit(False).alias("repeats"))
    open_or_latest = F.col("is_latest") | (F.col("valid_to") == F.lit(OPEN_END))
    return merged.unionByName(others).withColumn("state", F.when(open_or_latest, "latest").otherwise("settled"))
