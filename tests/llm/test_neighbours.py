"""Nearest neighbours against brute force (vectors are made up)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from monthstar.llm import neighbours


def exact(rows, query, k=5):
    vector = dict(rows)[query]
    cosine = lambda v: (v * vector).sum() / np.sqrt((v * v).sum()) / np.sqrt((vector * vector).sum())
    return sorted((-cosine(v), i) for i, v in rows if i != query)[:k]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 3) for i, v in rows],
                                 "vec_id long, embedding array<float>, list int")


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 200)  # so that lists are cut
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    rows = [(i, (centres[i % 30] + rng.normal(size=24) * 0.7).astype(np.float32).astype(float)) for i in range(4000)]
    rows += [(i, rows[7][1]) for i in range(4000, 4600)]  # one very common vector
    found = {}
    for r in neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queries = [i for i, _ in rows if i % 50 == 0]
    assert sorted(found) == queries
    hits = 0
    for q in queries:
        ranks, ids, scores = zip(*sorted(found[q]))
        best = exact(rows, q)
        assert ranks == (1, 2, 3, 4, 5) and q not in ids
        hits += len(set(ids) & {i for _, i in best})
    assert hits >= 0.9 * 5 * len(queries)
    assert [i for _, i, _ in sorted(found[4000])] == [7, 4001, 4002, 4003, 4004]


def test_recall_without_clusters():
    """Evenly spread vectors, with several times more lists than a query reads."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbours.CentroidGraph(neighbours.train_centroids(vectors))
    queries = np.arange(0, 30_000, 300)
    scores = vectors[queries] @ vectors.T
    scores[np.arange(100), queries] = -1
    best = np.argsort(-scores, axis=1)[:, :5]

    def lists(ids, *limits):
        rows = pa.RecordBatch.from_pydict({"vec_id": ids, "vector": vectors[ids].tolist()})
        found = {i: set() for i in ids.tolist()}
        for part in neighbours._file_under(graph, *limits)([rows]):
            for i, number in zip(part.column("vec_id").to_pylist(), part.column("list").to_pylist()):
                found[i].add(number)
        return found

    filed = lists(np.unique(best), neighbours.COPIES, neighbours.COPY_RATIO)
    read = lists(queries, neighbours.PROBES, neighbours.PROBE_RATIO)
    met = [bool(filed[i] & read[q]) for q, near in zip(queries.tolist(), best.tolist()) for i in near]
    assert np.mean(met) >= 0.95


def test_repeated_rows_take_one_place(spark):
    rows = [(i, [10, i]) for i in range(8)] + [(1, [10, 1])] * 6
    found = neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (1, [1, 1]), (2, [0, 0]), (3, None), (4, [1, None]), (5, [nan, 1]), (6, [inf, 1]), (7, [1, 2, 3]),
            (8, []), (9, [2, 0]), (9, [2, 0]), (10, [1, 0])]
    found = neighbours.nearest_neighbours(table(spark, rows), F.lit(True)).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == {0, 1, 9, 10}
    assert [(r.vec_id, round(r.score, 6)) for r in found if r.query_id == 0] == [(9, 1), (10, 1), (1, 0.707107)]
    assert neighbours.nearest_neighbours(table(spark, rows).limit(0), F.lit(True)).collect() == []
    assert neighbours.nearest_neighbours(table(spark, rows[:1]), F.lit(True)).collect() == []
