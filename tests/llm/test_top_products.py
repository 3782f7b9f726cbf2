"""Exact top-k search against all pairs (vectors are made up)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthstar.llm import top_products


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<long>, low int")


def wanted(rows, query, k):
    own = dict(rows)[query]
    products = [(-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != query and len(v) == len(own)]
    return [(i, -s) for s, i in sorted(products)[:k]]


@pytest.mark.parametrize("spread, k", [(3, 5), (200, 5), (10 ** 7, 3), (10 ** 9, 5)])
def test_same_as_all_pairs(spark, monkeypatch, spread, k):
    monkeypatch.setattr(top_products, "VECTORS", 300)
    monkeypatch.setattr(top_products, "QUERIES", 20)
    rng = np.random.default_rng(spread)
    rows = [(i, v) for i, v in enumerate(rng.integers(-spread, spread + 1, (900, 8)).tolist())]
    rows += [(i, rows[20][1]) for i in range(900, 1300)]  # one very common vector
    found = {}
    for r in top_products.highest_products(table(spark, rows), F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == {i: wanted(rows, i, k) for i, _ in rows if i % 20 == 0}


def test_odd_vectors(spark):
    rows = [(0, [1, 0]), (1, [0, 0]), (2, None), (3, [1, None]), (4, [3, 1]), (4, [2, 9]), (4, [3, 1]), (5, [7, 7, 7]), (6, []),
            (7, [-5, 2]), (8, [1 << 40, 1]), (9, [1 << 40, 0])]
    found = top_products.highest_products(table(spark, rows), F.lit(True)).orderBy("query_id", "rank").collect()
    of = lambda q: [(r.vec_id, r.score) for r in found if r.query_id == q]
    assert of(0) == [(8, 1 << 40), (9, 1 << 40), (4, 2), (1, 0), (7, -5)]
    assert of(8)[0] == (9, top_products.HIGHEST)
    assert {r.query_id for r in found} == {0, 1, 4, 7, 8, 9}
    assert top_products.highest_products(table(spark, rows).limit(0), F.lit(True)).collect() == []
    assert top_products.highest_products(table(spark, rows), F.lit(False)).collect() == []
