"""Point-in-time (as-of) join of facts to versioned dimensions.

Each fact takes, per dimension, the customer's version with
``valid_from <= fact date <= valid_to``, the latest ``valid_from`` when several
match.  Instead of joining every fact to every version of its customer (all
pairs within a key), facts and versions are unioned, sorted once per customer
by date (versions before facts on the same day) and each fact carries forward
the last version seen.  A version whose ``valid_to`` lies before its
``valid_from`` covers no day and is skipped.  In a mart built by the publish
rule, the latest-starting proper version at or before a date is the one that
covers it when any does, so the carried version is checked against
``valid_to`` and otherwise dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(facts: DataFrame, fact_date: str, dimensions: dict[str, tuple[DataFrame, list[str]]],
               key: str = "customer_id") -> DataFrame:
    """Add, for each named dimension, the attributes valid on ``fact_date``.

    ``dimensions`` maps a name to (versions, attribute columns); the versions
    carry ``key``, ``valid_from`` and ``valid_to``.  Output: the fact columns
    plus each attribute column (null when no version covers the date).
    """
    fact_cols = facts.columns
    names = list(dimensions)
    fact_struct = F.struct(*[F.col(c) for c in fact_cols])

    def side(df: DataFrame, date_col: str, order: int, fact: bool, which: str | None) -> DataFrame:
        cols = [F.col(key).alias("_k"), F.col(date_col).alias("_d"), F.lit(order).alias("_o"),
                (fact_struct if fact else F.lit(None).cast(facts.select(fact_struct).schema[0].dataType))
                .alias("_fact")]
        for n in names:
            vdf, attrs = dimensions[n]
            vstruct = F.struct(F.col("valid_to").alias("_to"), *[F.col(a) for a in attrs])
            vtype = vdf.select(vstruct).schema[0].dataType
            cols.append((vstruct if which == n else F.lit(None).cast(vtype)).alias(f"_v_{n}"))
        return df.select(*cols)

    parts = [side(facts, fact_date, 1, True, None)]
    for n in names:
        vdf, _ = dimensions[n]
        proper = vdf.where(F.col("valid_to") >= F.col("valid_from"))
        parts.append(side(proper, "valid_from", 0, False, n))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    upto = (Window.partitionBy("_k").orderBy("_d", "_o")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stacked.select(
        "_d", "_fact",
        *[F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_v_{n}") for n in names])
    out = carried.where(F.col("_fact").isNotNull())
    cols = [F.col(f"_fact.{c}").alias(c) for c in fact_cols]
    for n in names:
        _, attrs = dimensions[n]
        covers = F.col(f"_v_{n}._to") >= F.col("_d")
        cols += [F.when(covers, F.col(f"_v_{n}.{a}")).alias(a) for a in attrs]
    return out.select(*cols)
