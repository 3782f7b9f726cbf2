"""Toxicity: index against all cosines, scores on held-out rows (texts and labels are made up)."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthstar.llm.toxicity import ExampleIndex, hashed_words, score_toxicity, small_parts


@pytest.mark.parametrize("common", [0, 9, 256])
def test_index_finds_what_all_cosines_give(monkeypatch, common):
    rng = np.random.default_rng(1)
    vectors = []
    for _ in range(700):
        terms = sorted(rng.choice(40, rng.integers(1, 6), replace=False).tolist())
        weights = rng.integers(1, 4, len(terms)).astype(float)
        vectors.append((terms, weights / np.sqrt((weights ** 2).sum())))
    monkeypatch.setattr(ExampleIndex, "COMMON", common)
    index = ExampleIndex(np.array([len(t) for t, _ in vectors]), np.concatenate([t for t, _ in vectors]).astype(int),
                         np.concatenate([w for _, w in vectors]), 40)
    dense = np.zeros((len(vectors), 40))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    queries = range(0, 700, 7)
    for i, found in zip(queries, index.nearest([vectors[i] for i in queries], 15), strict=True):
        scores = np.round(dense @ dense[i], 12)
        expected = sorted((-s, j) for j, s in enumerate(scores) if s > 0)[:15]
        assert [j for _, j in found] == [j for _, j in expected]
        assert [s for s, _ in found] == pytest.approx([-s for s, _ in expected])


def test_index_is_built_in_little_memory():
    """Beside the entries and the index, which is about as large, only small parts are held."""
    rng = np.random.default_rng(2)
    sizes = np.full(20_000, 200)
    terms, weights = (rng.random((20_000, 200)) * np.arange(1, 201) * 100).astype(np.int32).ravel(), rng.random(4_000_000)
    tracemalloc.start()
    ExampleIndex(sizes, terms, weights, 20_000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3 * (terms.nbytes + weights.nbytes)


def test_words_are_those_of_each_text():
    texts = [None, "", "  ", "It's  a-b A_B\tit", "Ünïted  İ", "x" * 3_000_000, "", "y it", "...", "it"]
    found = [[] for _ in texts]
    for row, word in zip(*hashed_words(texts)):
        found[row].append(word)
    assert [len(f) for f in found] == [0, 0, 0, 7, 2, 1, 0, 2, 0, 1]
    it, s, a, b, a2, b2, it2 = found[3]
    parts = list(small_parts(pa.record_batch({"text": texts}), 10))
    assert [x for part in parts for x in part.column(0).to_pylist()] == texts
    assert all(part.num_rows == 1 or sum(len((x or "").encode()) for x in part.column(0).to_pylist()) <= 10 for part in parts)
    assert (it, a, b) == (it2, a2, b2) and len({it, s, a, b}) == 4 and found[7][1] == found[9][0] == it


def made_up(spark, n):
    rng = random.Random(n)
    rude = ["blorp", "Snarg!", "fleek,"]
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.2
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(3, 80))]
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), int(toxic), 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")


def test_held_out_documents(spark):
    rows = made_up(spark, 900)
    scored = score_toxicity(rows.drop("toxic"), rows.where("doc_id % 3 > 0"))
    held = scored.where("doc_id % 3 = 0").join(rows.select("doc_id", "toxic"), "doc_id").collect()
    assert len(held) == 300
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in held)
    assert abs(np.mean([r.score - r.toxic for r in held])) < 0.05
    assert all(r.neighbours[0].toxic == 1 for r in held if r.toxic)


def test_marks_of_a_small_language(spark):
    """Words that only a handful of examples hold still find toxic documents."""
    rng = random.Random(5)
    marks = [f"zurp{c}" for c in "abcdefghijkl"]
    text = lambda words, n: " ".join([*words, *(f"v{rng.randrange(40)}" for _ in range(n))])
    few = [(10_000 + i, text((marks[(i + j) % 12] for j in (0, 1, 3, 7)), 16), 1, 0.5) for i in range(24)]
    few += [(20_000 + i, text((), 20), 0, 0.5) for i in range(100)]
    rows = made_up(spark, 900).unionByName(spark.createDataFrame(few, "doc_id long, text string, toxic int, score double"))
    held = F.col("doc_id") % 3 == 0
    scored = score_toxicity(rows.drop("toxic"), rows.where(~held)).where(held & (F.col("doc_id") >= 10_000)).collect()
    assert {r.doc_id >= 20_000 for r in scored} == {True, False}
    assert all((r.score >= 0.7) == (r.doc_id < 20_000) for r in scored)


def test_odd_rows(spark):
    rows = made_up(spark, 300)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "blorp " * 5000), (-3, "blorp " * 5000)], "doc_id long, text string")
    labels = rows.select("doc_id", F.when(F.col("doc_id") % 50 > 0, F.col("toxic")).alias("toxic"))
    found = sorted((r.doc_id, r.score > 0.7) for r in score_toxicity(rows.select("doc_id", "text").unionByName(odd), labels)
                   .where("doc_id < 0").collect())
    assert found == [(-3, True), (-3, True), (-2, False), (-1, False)]
    assert score_toxicity(odd.limit(0), labels).collect() == []
    assert {r.score < 0.7 for r in score_toxicity(odd, labels.limit(0)).collect()} == {True}
