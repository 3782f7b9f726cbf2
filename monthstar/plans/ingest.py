"""Landing: typed, validated extract lines of the selected deliveries.

Rules, applied per selected delivery (``sources.drop_area``):

* a cell that is empty or a missing-value token is null;
* lines whose user id is then null are dropped before anything is typed;
* numbers and dates ignore surrounding spaces; whole numbers may carry a zero
  fraction (``123.0``); revenue has at most two decimals; dates are
  ``d.M.yyyy`` and must exist; labels stay verbatim;
* a delivery loads nothing when any kept line has a value that cannot be
  typed, a label longer than its column allows, or a user id that occurs on
  another line of the delivery or in another selected delivery of the month.

Validation is aggregated per delivery (a small result) and the landing rows
are the typed lines minus rejected deliveries, so nothing about a delivery is
ever gathered into one task.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthstar.functions.cleaning import (LABEL_WIDTHS, TYPED_COLUMNS,
                                          VALUE_COLUMNS, null_if_token,
                                          over_width, typed_value)
from monthstar.session import write_to_scratch
from monthstar.sources.drop_area import classify_drop_files, select_deliveries

LANDING_COLUMNS = VALUE_COLUMNS + ("record_date",)


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags)


def with_null_tokens(extract: DataFrame) -> DataFrame:
    """Extract lines with missing-value tokens turned into nulls."""
    others = [c for c in extract.columns if c not in VALUE_COLUMNS]
    return extract.select(*others, *[null_if_token(F.col(c)).alias(c) for c in VALUE_COLUMNS])


def delivery_lines(extract: DataFrame, chosen: DataFrame) -> DataFrame:
    """Raw lines of the chosen deliveries, tagged with month, feed and run date."""
    sel = chosen.select(F.col("path").alias("source_path"), "month", "feed", "run_date")
    return extract.join(sel, "source_path", "inner")


def _with_typed_values(lines: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept``, the fourteen typed values, ``bad_value`` and ``over_width`` of each line."""
    # Type each cell once; the defect flags then compare typed and raw columns,
    # so no parsing expression is evaluated twice.
    typed = lines.select(*kept, *[typed_value(c, F.col(c)).alias(c) for c in VALUE_COLUMNS],
                         *[F.col(c).alias(f"_raw_{c}") for c in TYPED_COLUMNS])
    bad = _any([F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c in TYPED_COLUMNS])
    wide = _any([over_width(c, F.col(c)) for c in LABEL_WIDTHS])
    return typed.select(*kept, *VALUE_COLUMNS, bad.alias("bad_value"), wide.alias("over_width"))


def typed_lines(lines: DataFrame, keyed: bool = True) -> DataFrame:
    """Keyed lines (or, if asked, those without a user id) with typed values and defect flags.

    Input: raw lines with null tokens already applied.  Output columns:
    ``source_path, month, feed, run_date``, the fourteen typed values,
    ``bad_value`` and ``over_width``.
    """
    has_id = F.col("user_id").isNotNull()
    return _with_typed_values(lines.where(has_id if keyed else ~has_id), ["source_path", "month", "feed", "run_date"])


def repeated_user_ids(typed: DataFrame) -> DataFrame:
    """``month`` and ``user_id`` of every user id on more than one line of the month's selected deliveries."""
    return (typed.where(F.col("user_id").isNotNull()).groupBy("month", "user_id").agg(F.count("*").alias("lines"))
            .where("lines > 1").select("month", "user_id"))


def delivery_checks(typed: DataFrame) -> DataFrame:
    """What validation found in each delivery.

    ``bad_value_rows`` and ``over_width_rows`` count lines.  ``duplicate_user_ids``
    counts distinct typed user ids of the delivery that occur on more than one line
    among the month's selected deliveries (a verbatim repeat counts).  Lines whose user
    id cannot be typed only count as bad values.  ``early_rows`` counts lines with a join
    date after the run date, which are no defect.

    Defects are summed before anything is shuffled.  Only user ids and months are shuffled line
    by line; the repeated ones are written, so that Spark knows how few they are before it
    looks for their deliveries.
    """
    defects = typed.groupBy("source_path", "month").agg(
        F.count_if("bad_value").alias("bad_value_rows"), F.count_if("over_width").alias("over_width_rows"),
        F.count_if(F.col("join_date") > F.col("run_date")).alias("early_rows"))
    repeated = write_to_scratch(repeated_user_ids(typed), "repeated-ids")
    duplicates = (typed.select("source_path", "month", "user_id").join(repeated, ["month", "user_id"], "left_semi")
                  .groupBy("source_path").agg(F.countDistinct("user_id").alias("duplicates")))
    return defects.join(duplicates, "source_path", "left").select(
        F.col("source_path").alias("path"), "month", "bad_value_rows", "over_width_rows",
        F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicate_user_ids"), "early_rows")


def delivery_defects(checks: DataFrame) -> DataFrame:
    """The deliveries of ``delivery_checks`` that must be rejected, with their defect counts."""
    return (checks.drop("early_rows")
            .where("bad_value_rows > 0 OR over_width_rows > 0 OR duplicate_user_ids > 0"))


def landing_rows(typed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Typed lines of accepted deliveries, stamped with their run date.

    ``rejected`` names the refused deliveries in its column ``path``.
    """
    refused = rejected.select(F.col("path").alias("source_path"))
    return typed.join(refused, "source_path", "left_anti").select(
        *[F.col(c) for c in VALUE_COLUMNS], F.col("run_date").alias("record_date"))


def delivery_fingerprints(chosen: DataFrame) -> dict[str, list]:
    """For each month, how many deliveries are selected, and a hash of their paths and times."""
    found = chosen.groupBy("month").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "modified_at")).alias("of")).collect()
    return {r.month.isoformat(): [r.n, r.of] for r in found}


def kept_by_month(extract: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of all deliveries, typed and as they came (``raw``), stored apart by month folder (``delivery_month``).

    For loads of several months: each run then reads its own month's lines, not the whole extract,
    and no cell is typed again, neither by the steps of a run nor when a month is loaded once more.
    """
    if "delivery_month" in extract.columns:
        return extract
    files = classify_drop_files(listing).where("is_delivery")
    months = files.select(F.col("path").alias("source_path"), F.col("month").alias("delivery_month")).distinct()
    lines = with_null_tokens(extract.withColumn("raw", F.struct(*VALUE_COLUMNS)).join(months, "source_path"))
    typed = _with_typed_values(lines.withColumn("keyed", F.col("user_id").isNotNull()), ["source_path", "raw", "keyed", "delivery_month"])
    return write_to_scratch(typed, "lines", by=("delivery_month",))


class Ingest:
    """The landing load of the selected deliveries, as lazy DataFrames.

    With ``month`` (a first-of-month date) only that month's deliveries are
    loaded, as the monthly run does; without it, every month at once.  Lines may be
    ``kept_by_month``.
    """

    def __init__(self, extract: DataFrame, listing: DataFrame, month=None):
        self._kept = None
        if "delivery_month" in extract.columns:
            self._kept = extract if month is None else extract.where(F.col("delivery_month") == F.lit(month))
            extract = self._kept.select("source_path", "raw.*")
        self.extract = extract
        self.listing = listing
        chosen = select_deliveries(listing)
        if month is not None:
            chosen = chosen.where(F.col("month") == F.lit(month))
        self.chosen = chosen
        self.lines = with_null_tokens(delivery_lines(extract, self.chosen))

    @cached_property
    def typed(self) -> DataFrame:
        """Typed lines with defect flags.

        Not stored here: validation only aggregates over them, and whatever reads
        the landing rows afterwards types only the columns it uses.  Lines ``kept_by_month``
        are typed already.
        """
        if self._kept is None:
            return typed_lines(self.lines)
        return delivery_lines(self._kept.where("keyed").drop("keyed", "raw", "delivery_month"), self.chosen)

    @cached_property
    def checks(self) -> DataFrame:
        """Validation results of every selected delivery with lines.

        Written once (a row per delivery), so that landing, quarantine and the summary share
        one validation pass, and Spark knows the table's real size when it joins it.
        """
        return write_to_scratch(delivery_checks(self.typed), "delivery-checks")

    @cached_property
    def rejected(self) -> DataFrame:
        """Rejected deliveries with their defect counts."""
        return delivery_defects(self.checks)

    def fingerprint(self) -> dict[str, list]:
        """For each month, how many deliveries were selected, and a hash of which ones."""
        return delivery_fingerprints(self.chosen)

    def has_early_rows(self) -> bool:
        """Whether an accepted delivery holds a join date after its run date."""
        return not self.checks.where("early_rows > 0").join(self.rejected, "path", "left_anti").isEmpty()

    @cached_property
    def landing(self) -> DataFrame:
        return landing_rows(self.typed, self.rejected)

    def quarantined_lines(self) -> DataFrame:
        """Raw lines of every rejected delivery, unchanged, with the month folder."""
        refused = self.rejected.select(F.col("path").alias("source_path"), "month")
        return self.extract.join(refused, "source_path").select("source_path", "month", *VALUE_COLUMNS)

    def delivery_load_summary(self) -> DataFrame:
        """Per selected delivery: lines, lines without user id, accepted, loaded."""
        counts = (self.lines.groupBy("source_path")
                  .agg(F.count("*").alias("lines"),
                       F.count_if(F.col("user_id").isNull()).alias("keyless")))
        refused = self.rejected.select(F.col("path").alias("source_path"),
                                       F.lit(True).alias("refused"))
        chosen = self.chosen.select(F.col("path").alias("source_path"), "month", "feed")
        rows = chosen.join(counts, "source_path", "left").join(refused, "source_path", "left")
        lines = F.coalesce("lines", F.lit(0)).cast("bigint")
        keyless = F.coalesce("keyless", F.lit(0)).cast("bigint")
        accepted = F.col("refused").isNull()
        return rows.select(
            F.col("source_path").alias("path"), "month", "feed",
            lines.alias("lines"), keyless.alias("keyless"), accepted.alias("accepted"),
            F.when(accepted, lines - keyless).otherwise(F.lit(0)).cast("bigint").alias("loaded"))
