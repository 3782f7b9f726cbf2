"""Quality rules whose cutoffs keep a promised share of good documents.

Fixed base rules come first.  Further rules compare a signal with a cutoff, chosen for
each stratum (a language, for example) on labelled documents: of all cutoffs tried, only
those count for which an exact binomial test shows that fewer than the allowed share of
good documents lies above them.  The tests share one error level (Bonferroni), so all
promises hold together.  Strata with too few labelled documents get the base rules only.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthstar.session import write_to_scratch

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Signals and the cutoffs tried for each, in ascending order.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.5, 1.0),
    "repeated_words": (0.1, 0.2, 0.3, 0.4),
    "repeated_lines": (0.1, 0.2, 0.3, 0.5, 0.7),
    "letters_per_word": (7.0, 8.0, 10.0, 12.0, 15.0),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Words in three-word windows at these ascending starts, each counted once."""
    begin = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(starts, begin, lambda seen, start: F.struct(
        start.alias("last"), (seen["words"] + F.least(F.lit(3), start - seen["last"])).alias("words")), lambda seen: seen["words"])


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more."""
    def starts(ranked: Column) -> Column:
        same = lambda row, other: F.coalesce(F.get(ranked, other)["window"] == row["window"], F.lit(False))
        marked = F.transform(ranked, lambda row, i: F.when(same(row, i - 1) | same(row, i + 1), row["start"]))
        return F.sort_array(F.filter(marked, lambda start: start.isNotNull()))

    def count(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_covered(_with(ranked, starts)))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(_with(windows, count))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts of every whole text, its stratum and whether it fails the base rules.

    Returns a row for each row: ``doc_id``, ``stratum``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and the signals
    that ``CUTOFFS`` names.  Only ASCII white space parts words.  A null text has no
    words and fails; a null stratum is a stratum of its own.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    blank = "[\\x20\\x09-\\x0D]+"

    def lines(parts: Column) -> Column:
        own = F.filter(parts, lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        return _with(own, lambda own: F.struct(F.size(own).alias("all"), F.size(F.array_distinct(own)).alias("distinct")))

    counted = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.length(F.translate(value, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _with(F.split(value, "\n"), lines).alias("lines"),
        _with(F.array_remove(F.split(value, blank), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("all"), _repeat_words(words).cast("long").alias("repeat"))).alias("words"))
    n, share = F.greatest(F.col("words.all"), F.lit(1)), lambda part, whole: part / whole
    return counted.select(
        "doc_id", "stratum", F.col("words.all").alias("n_words"), "word_chars", "n_symbols",
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeat").alias("n_repeat_words"),
        ((F.col("words.all") < 50) | (100 * F.col("words.repeat") > 50 * F.col("words.all"))).alias("base_failed"),
        share(F.col("n_symbols"), n).alias("symbols_per_word"), share(F.col("words.repeat"), n).alias("repeated_words"),
        share(F.col("lines.all") - F.col("lines.distinct"), F.greatest(F.col("lines.all"), F.lit(1))).alias("repeated_lines"),
        share(F.col("word_chars"), n).alias("letters_per_word"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of ``k`` or fewer hits in ``n`` tries of chance ``p``, exactly; 1 where ``k >= n * p``.

    The largest term is computed by logarithms, the smaller ones by their ratios to it.
    """
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    ways = F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.log((n - k + i) / i))
    top = F.exp(ways + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    begin = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def lower(seen: Column, i: Column) -> Column:
        hits = k - i + 1
        return _with(seen["term"] * hits / (n - hits + 1) * ((1 - p) / p),
                     lambda term: F.struct(term.alias("term"), (seen["total"] + term).alias("total")))
    return F.when(k >= n * p, 1.0).otherwise(top * F.aggregate(steps, begin, lower, lambda seen: seen["total"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs that reject few good documents: ``stratum``, ``signal``, ``cutoff``.

    ``labels`` has ``doc_id`` and ``good`` (boolean; null rows are left out).  With a chance
    of ``1 - error`` all rules together reject at most ``risk`` of the good documents of
    each stratum that pass the base rules.  Of the cutoffs that hold this, the highest
    that still catches as many bad documents as any is taken, to leave room for good ones
    unlike those seen; signals that catch no more bad than good documents get none.
    """
    tried = F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), F.lit(cutoff).alias("cutoff"), (F.col(name) > cutoff).alias("over"))
        for name, cutoffs in CUTOFFS.items() for cutoff in cutoffs]))
    counts = (measured.where("not base_failed").join(labels.where("good is not null").select("doc_id", "good"), "doc_id")
              .select("stratum", "good", tried.alias("t")).groupBy("stratum", "t.signal", "t.cutoff")
              .agg(F.count_if("good").alias("n_good"), F.count_if(F.col("good") & F.col("t.over")).alias("good_over"),
                   F.count_if(~F.col("good")).alias("n_bad"), F.count_if(~F.col("good") & F.col("t.over")).alias("bad_over")))
    strata = counts.agg(F.count_distinct("stratum").alias("n")).first()["n"]
    level = error / max(strata * sum(map(len, CUTOFFS.values())), 1)
    held = counts.where(binomial_tail(F.col("good_over"), F.col("n_good"), risk / len(CUTOFFS)) <= level)
    return (held.where("bad_over * n_good > good_over * n_bad and bad_over > 0").groupBy("stratum", "signal")
            .agg(F.max(F.struct("bad_over", "cutoff"))["cutoff"].alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  stratum: str = "lang", risk: float = 0.02) -> DataFrame:
    """The rows of ``measure`` with ``kept``: true if neither a base rule nor a cutoff rejects.

    See ``certified_cutoffs`` for ``labels`` and ``risk``.  Without labels only the base
    rules apply.
    """
    measured = write_to_scratch(measure(docs, doc_id, text, stratum), "quality")
    cutoffs = write_to_scratch(certified_cutoffs(measured, labels, risk).groupBy("stratum").pivot("signal", list(CUTOFFS))
                               .agg(F.first("cutoff")).withColumnsRenamed({name: f"most_{name}" for name in CUTOFFS}), "cutoffs")
    over = F.lit(False)
    for name in CUTOFFS:
        over |= F.coalesce(F.col(name) > F.col(f"most_{name}"), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~over)


def labelled_quality(spark, sf_dir: str) -> DataFrame:
    """The corpus' quality labels as ``doc_id`` and ``good``."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))


def quality_verdicts(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labelled_quality(spark, sf_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
