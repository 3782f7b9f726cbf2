"""Connected components of a large graph, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthstar.session import write_to_scratch


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked nodes: one row ``node``, ``component`` (its smallest node) for each.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self links don't
    matter.  Distributed union-find: nodes hang themselves under the smallest node that
    a neighbour knows, first those above, then those below, until every tree is flat.
    The number of passes grows with the logarithm of the longest chain.  Roots are
    found by partial aggregation, so a node with very many links is no hot spot.
    """
    links = write_to_scratch(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        hung = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = _least_neighbour(hung)
        links = write_to_scratch(
            hung.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(lowest.withColumnRenamed("least", "b")).distinct(), "links")
    children = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return children.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
