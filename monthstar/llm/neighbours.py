"""Nearest neighbours by cosine over balanced posting lists.

Centroids are trained on a bounded sample and linked into a graph that every task holds in
memory.  A walk over it finds the lists nearest to a vector.  Every vector is filed in its
nearest list, and also in others that are nearly as close, so that neighbours on either
side of a boundary meet.  A query reads the lists whose centroids are not much farther than
the nearest one.  Long lists are cut into blocks of bounded size, each searched by a task of
its own with exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthstar.session import write_to_scratch

#: Vectors that centroids are trained on, at most; those with the least hash.
SAMPLE = 30_000
#: Vectors of the sample for each list, and lists at most.
LIST_SIZE, LISTS = 60, 8_192
#: Lists that hold a vector at most, and how much farther than the nearest they may be.
COPIES, COPY_RATIO = 4, 1.1
#: Candidates that a walk keeps at least; with fewer it often misses the nearest list.
WALK = 32
#: Lists that a query reads at most, and how much farther than the nearest they may be.
PROBES, PROBE_RATIO = 128, 1.5
#: Vectors and queries that one task compares at a time.
BLOCK = 4_096


class CentroidGraph:
    """Unit centroids, each linked to its nearest ones."""

    def __init__(self, centroids: np.ndarray, links: int = 16) -> None:
        self.centroids = centroids
        near = centroids @ centroids.T
        np.fill_diagonal(near, 2)
        self.links = np.argsort(-near, axis=1, kind="stable")[:, :links + 1]
        self.entries = np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5) // 2))

    def search(self, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``n`` nearest centroids of each unit vector.

        Starts from spread entry points and follows links from the best ``n`` found so far
        until none of them changes.
        """
        n = min(n, len(self.centroids))
        best, scores = self._best(np.broadcast_to(self.entries, (len(vectors), len(self.entries))), vectors, n)
        while True:
            open_to = self.links[best[:, :max(8, n // 4)]].reshape(len(vectors), -1)
            found, new = self._best(np.concatenate([best, open_to], axis=1), vectors, n)
            if found.shape == best.shape and (found == best).all():
                return best, np.sqrt(np.maximum(2 - 2 * scores, 0))
            best, scores = found, new

    def _best(self, candidates: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.sort(candidates, axis=1)
        scores = np.einsum("qcd,qd->qc", self.centroids[candidates], vectors)
        scores[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        scores = np.take_along_axis(scores, order, axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        # Fewer different candidates than asked for: repeat the nearest one.
        return np.where(np.isinf(scores), candidates[:, :1], candidates), np.where(np.isinf(scores), scores[:, :1], scores)


def train_centroids(sample: np.ndarray, seed: int = 1) -> np.ndarray:
    """Spherical k-means on unit vectors; empty clusters restart at the largest one's members."""
    distinct = np.unique(sample, axis=0)
    k = max(1, min(LISTS, len(distinct) // LIST_SIZE))
    rng = np.random.default_rng(seed)
    centroids = distinct[rng.choice(len(distinct), k, replace=False)]
    for _ in range(8):
        nearest = np.concatenate([np.argmax(part @ centroids.T, axis=1) for part in np.array_split(distinct, 1 + len(distinct) // 4096)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, distinct)
        sizes = np.bincount(nearest, minlength=k)
        crowd = np.flatnonzero(nearest == sizes.argmax())
        empty = np.flatnonzero(np.linalg.norm(sums, axis=1) == 0)
        sums[empty] = distinct[rng.choice(crowd, len(empty))]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _file_under(graph: CentroidGraph, most: int, ratio: float):
    """Rows of a vector for each list within ``ratio`` of its nearest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                lists, distances = (found[:, :most] for found in graph.search(_units(batch.column("vector")), max(most, WALK)))
                fits = distances <= distances[:, :1] * ratio + 1e-9
                fits[:, 1:] &= lists[:, 1:] != lists[:, :1]
                row, place = np.nonzero(fits)
                filed = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*filed.columns, pa.array(lists[row, place].astype(np.int32))],
                                                 names=[*filed.schema.names, "list"])
    return run


def _compare(k: int):
    def run(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            ids, order = np.unique(ids, return_index=True)  # all rows of an id that share a list are in one block
            own = np.stack(vectors["vector"].to_numpy())[order]
            lengths = np.sqrt((own * own).sum(axis=1))
            for query, vector in zip(queries["vec_id"], queries["vector"]):
                # Summed row by row, so that equal vectors get equal scores.
                scores = (own * vector).sum(axis=1) / (lengths * np.sqrt((vector * vector).sum()))
                scores[ids == query] = -np.inf
                best = np.argsort(-scores, kind="stable")[:k]
                found += [(query, ids[i], scores[i]) for i in best if scores[i] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` selects, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine in double
    precision), ties to the smaller id.  The search is approximate; scores are exact.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor
    do those of another length than most.  Repeated rows of an id count once.
    """
    cleaned = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"),
                              F.coalesce(is_query, F.lit(False)).alias("is_query"))
               .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("vector", lambda x: x != 0)))
    size = cleaned.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    cleaned = cleaned.where(F.size("vector") == (size["size"] if size else 0))
    sample = cleaned.select("vector", F.xxhash64("vec_id").alias("h")).orderBy("h").limit(SAMPLE).toPandas()["vector"]
    points = np.stack(sample.to_numpy()) if len(sample) else np.ones((1, 1))
    graph = CentroidGraph(train_centroids(points / np.linalg.norm(points, axis=1, keepdims=True)))

    kind = "vec_id long, vector array<double>, list int"
    filed = write_to_scratch(cleaned.select("vec_id", "vector").mapInArrow(_file_under(graph, COPIES, COPY_RATIO), kind), "lists")
    asked = write_to_scratch(cleaned.where("is_query").select("vec_id", "vector").dropDuplicates(["vec_id"])
                             .mapInArrow(_file_under(graph, PROBES, PROBE_RATIO), kind), "queries")
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(filed, "vector_blocks").join(blocks(asked, "query_blocks"), "list")
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    key = ["list", "vector_block", "query_block"]
    left = asked.join(sizes, "list").withColumn("query_block", own("query_blocks")).withColumn("vector_block", every("vector_blocks"))
    right = filed.join(sizes, "list").withColumn("vector_block", own("vector_blocks")).withColumn("query_block", every("query_blocks"))
    found = (left.select(*key, "vec_id", "vector").groupBy(*key).cogroup(right.select(*key, "vec_id", "vector").groupBy(*key))
             .applyInPandas(_compare(k), "query_id long, vec_id long, score double"))
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
