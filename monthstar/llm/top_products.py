"""Exact top-k search: the highest inner products of integer vectors, by score histograms.

Every query is scored against every vector, in blocks.  A histogram of all its scores shows
in which bin its k-th highest lies.  The next pass scores everything again and splits only
that bin, until it holds a single value.  A last pass then returns what reaches that value.
So no pass keeps or ships more than a few rows a query and block, and none of them guesses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthstar.session import write_to_scratch

BINS = 1_024
#: Vectors and queries that a task scores at a time, on average.
VECTORS, QUERIES = 4_096, 4_096
#: Scores beyond this (or its negative) count as this.  Differences of two scores fit 64 bits.
HIGHEST = 2 ** 62 - 2 ** 50


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1 if rows.num_rows else 0)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exact; as floating point where no sum can reach 2**53."""
    most = lambda x: float(np.abs(x.astype(float)).max(initial=0))
    if most(queries) * most(vectors) * queries.shape[1] < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return np.clip(queries.astype(object) @ vectors.T.astype(object), -HIGHEST, HIGHEST).astype(np.int64)


def _scored(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Some queries at a time: their rows, the vectors' ids in order, all scores, and which are no query's own."""
    ids, order = np.unique(vectors.column("vec_id").to_numpy(), return_index=True)
    own = _matrix(vectors)[order]
    for first in range(0, queries.num_rows if len(ids) else 0, 256):
        part = queries.slice(first, 256)
        yield part, ids, _products(_matrix(part), own), ids != part.column("vec_id").to_numpy()[:, None]


def _histogram(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts per query and bin, from the highest bin to the one with the block's own k-th score.

    No lower bin can hold the k-th score of all blocks.  Scores above the range share one bin more.
    """
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        for part, ids, scores, others in _scored(queries, vectors):
            low, step = (part.column(c).to_numpy()[:, None] for c in ("low", "step"))
            bins = np.where(others & (scores >= low), np.minimum((scores - low) // step, BINS), -1)
            least = np.partition(bins, -k, axis=1)[:, -k] if len(ids) >= k else np.zeros(len(bins), np.int64)
            row, place = np.nonzero(bins >= np.maximum(least, 0)[:, None])
            cells, n = np.unique(row * (BINS + 1) + bins[row, place], return_counts=True)
            found.append((part.column("vec_id").to_numpy()[cells // (BINS + 1)], cells % (BINS + 1), n))
        return pa.table(dict(zip(("query_id", "bin", "n"), map(np.concatenate, zip(*found)))))
    return run


def _reaching(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Vectors whose score reaches the query's k-th, the first ``k`` by score and id in each block."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        for part, ids, scores, others in _scored(queries, vectors):
            fits = others & (scores >= part.column("low").to_numpy()[:, None])
            for row in np.flatnonzero(fits.any(axis=1)):
                place = np.flatnonzero(fits[row])
                place = place[np.argsort(-scores[row, place], kind="stable")[:k]]
                found.append((np.full(len(place), part.column("vec_id")[int(row)].as_py()), ids[place], scores[row, place]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return run


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each row that ``is_query`` selects, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, highest first and ties to
    the smaller id; fewer rows if there are fewer vectors.  Components are whole numbers.
    Vectors that are null or hold nulls take no part, and each is compared with those of its
    own length.  Repeated rows of an id count once, with the least of their vectors.
    """
    spark = vectors.sparkSession
    rows = write_to_scratch(
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .withColumn("size", F.size("vector")), "vectors")
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    asked = write_to_scratch(rows.where("is_query"), "queries")
    n, queries, most = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(largest), F.lit(0.0))).first()
    slices, groups = (max(1, -(-total // size)) for total, size in ((n, VECTORS), (queries, QUERIES)))
    tasks = min(3 * slices * groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = ["size", "slice", "group"]
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    right = rows.select("vec_id", "vector", "size", dealt(slices).alias("slice"), every(groups).alias("group"))

    def over_all(bounds: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        left = (asked.join(bounds, "vec_id")
                .select("vec_id", "vector", "low", "step", "size", dealt(groups).alias("group"), every(slices).alias("slice")))
        return (left.repartition(tasks, *key).groupBy(*key).cogroup(right.repartition(tasks, *key).groupBy(*key))
                .applyInArrow(compare, schema))

    # No score lies farther from zero than this.
    reach = F.least(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x.cast("double"))) * most * 1.001 + 1, F.lit(float(HIGHEST))).cast("long")
    finer = lambda width: F.ceil(width / BINS).cast("long")
    bounds = write_to_scratch(asked.select("vec_id", (-reach).alias("low"), (finer(reach) * 2 + 2).alias("step")), "bounds")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while True:
        counts = over_all(bounds, _histogram(k), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        at = (counts.withColumn("so far", F.sum("n").over(by_score)).groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.coalesce(F.max(F.when(F.col("so far") >= k, F.col("bin"))), F.min("bin")).alias("bin")))
        bounds = write_to_scratch(bounds.join(at, "vec_id").select(
            "vec_id", (F.col("low") + F.col("bin") * F.col("step")).alias("low"), finer(F.col("step")).alias("step"),
            (F.col("step") > 1).alias("open")), "bounds")
        if not bounds.agg(F.max("open")).first()[0]:
            break
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (over_all(bounds, _reaching(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five highest inner products of every fiftieth embedding, in steps of 1/256 a component."""
    component = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256))
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.transform("embedding", component).alias("vector"))
    return highest_products(rows, F.col("vec_id") % 50 == 0)
