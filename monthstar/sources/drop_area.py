"""Which files of the drop area a monthly load reads.

The drop area holds ``incoming/YYYY-MM/<feed>/<name>`` objects.  A delivery is
a file whose name ends exactly in ``.csv``; ``.csv.partial`` uploads and
``_READY`` markers are not.  Per month folder and feed the newest delivery by
modification time wins (ties: greatest path in binary order); it replaces the
feed's earlier deliveries of that month.

Only the listing (path, modification time, size) is read here, never file
contents, so selecting deliveries costs one pass over a small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthstar.functions.dates import RUN_DAY, utc_date

_PATH_PATTERN = r"^incoming/([0-9]{4})-([0-9]{2})/([^/]+)/([^/]+)$"


def classify_drop_files(listing: DataFrame) -> DataFrame:
    """Parse each listed path into month folder and feed, and flag deliveries.

    Adds ``month`` (first day of the month folder, null when the path does not
    follow the layout), ``feed``, ``run_date`` (the 28th of that month) and
    ``is_delivery``.
    """
    p = F.col("path")
    month = F.try_to_date(
        F.concat(F.regexp_extract(p, _PATH_PATTERN, 1), F.lit("-"),
                 F.regexp_extract(p, _PATH_PATTERN, 2), F.lit("-01")),
        "yyyy-MM-dd")
    well_formed = p.rlike(_PATH_PATTERN) & month.isNotNull()
    return listing.select(
        "path", "modified_at", "size_bytes",
        F.when(well_formed, month).alias("month"),
        F.when(well_formed, F.regexp_extract(p, _PATH_PATTERN, 3)).alias("feed"),
        F.when(well_formed, F.date_add(month, RUN_DAY - 1)).alias("run_date"),
        (well_formed & p.endswith(".csv")).alias("is_delivery"),
    )


def select_deliveries(listing: DataFrame) -> DataFrame:
    """One row per (month, feed): the delivery to load and how many it replaces.

    Columns: ``month, feed, path, modified_at, run_date, superseded``.  One
    aggregation over the listing; the winner is the max of
    ``(modified_at, path)``.
    """
    files = classify_drop_files(listing).where("is_delivery")
    return (files.groupBy("month", "feed")
            .agg(F.max(F.struct("modified_at", "path")).alias("win"),
                 (F.count("*") - 1).cast("int").alias("superseded"))
            .select("month", "feed", F.col("win.path").alias("path"),
                    F.col("win.modified_at").alias("modified_at"),
                    F.date_add("month", RUN_DAY - 1).alias("run_date"),
                    "superseded"))


def scheduled_run_dates(listing: DataFrame) -> list[dt.date]:
    """The 28th of every month in the years for which the drop area holds deliveries, in order."""
    years = select_deliveries(listing).select(F.year("month").alias("year")).distinct().collect()
    return [dt.date(year, month, RUN_DAY) for year in sorted(r.year for r in years) for month in range(1, 13)]


def line_counts(extract: DataFrame) -> DataFrame:
    """Number of extract lines per ``source_path`` (partial aggregation, one small result)."""
    return extract.groupBy("source_path").agg(F.count("*").alias("lines"))


def latest_deliveries(listing: DataFrame, extract: DataFrame) -> DataFrame:
    """The selected delivery of each month and feed, with its line count.

    ``lines`` counts every extract row of the file (repeats and rows without a
    user id included; 0 for a header-only file).  ``superseded`` is the number
    of other deliveries of the same month and feed.
    """
    chosen = select_deliveries(listing)
    counts = line_counts(extract)
    return (chosen.join(counts, chosen.path == counts.source_path, "left")
            .select("month", "feed", "path", "modified_at",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "superseded"))


def ignored_drop_files(listing: DataFrame) -> DataFrame:
    """Every listed file that the load does not read, with the reason.

    ``superseded`` for a delivery that lost to a newer one of its month and
    feed (``replaced_by`` names the winner); ``not_delivery`` for everything
    else: partial uploads, markers and paths outside the layout.
    """
    files = classify_drop_files(listing)
    chosen = select_deliveries(listing).select(
        "month", "feed", F.col("path").alias("replaced_by"))
    deliveries = files.where("is_delivery").join(chosen, ["month", "feed"], "inner")
    superseded = (deliveries.where(F.col("path") != F.col("replaced_by"))
                  .select("path", F.lit("superseded").alias("reason"), "replaced_by"))
    others = (files.where(~F.col("is_delivery"))
              .select("path", F.lit("not_delivery").alias("reason"),
                      F.lit(None).cast("string").alias("replaced_by")))
    return superseded.unionByName(others)


def late_deliveries(listing: DataFrame) -> DataFrame:
    """Selected deliveries modified after the end of their month's run date (UTC).

    ``days_late`` counts whole days from the run date to the date part of the
    modification time, so a file from the 29th is one day late.
    """
    chosen = select_deliveries(listing)
    arrived = utc_date(F.col("modified_at"))
    return (chosen.where(arrived > F.col("run_date"))
            .select("path", "month", "modified_at",
                    F.datediff(arrived, F.col("run_date")).cast("int").alias("days_late")))
