"""Quality counts against plain Python, cutoffs against exact binomial sums (texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from monthstar.llm import quality


def counts_plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeat = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeat), len(words) < 50 or 100 * len(repeat) > 50 * len(words))


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é", "#x", "日本", "|", " ", "c d", "\n", " \n", "\t", "\r", "\x0b", "\x1c"]
    texts = [None, "", " ", "\n\n", "a a a a", "a b c a b c", "one\none\n \n one", "x " * 400]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 160))) for _ in range(150)]
    texts += [" ".join(f"w{rng.randrange(60)}" for _ in range(200)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words int")
    found = {r[0]: tuple(r)[1:] for r in quality.measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert found == {i: counts_plainly(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n, k, p", [(0, 0, 0.1), (10, 0, 0.1), (50, 3, 0.2), (400, 1, 0.01), (5000, 20, 0.005), (30, 9, 0.2)])
def test_binomial_tail(spark, n, k, p):
    found = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    exact = 1.0 if k >= n * p else sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    assert found == pytest.approx(exact, rel=1e-9)


def made_up_corpus(spark, n):
    """Good prose, and bad prose with marks behind every second word."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        bad = i % 10 == 0
        rows.append((i, " ".join(f"word{rng.randrange(9999)}" + "#" * (bad and j % 2) for j in range(60)), "en", not bad))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    return table.drop("good"), table.select("doc_id", "good")


def test_cutoffs_need_enough_labels(spark):
    docs, labels = made_up_corpus(spark, 3000)
    kept = quality.judge_quality(docs, labels).join(labels, "doc_id").groupBy("good", "kept").count().collect()
    assert {(r.good, r.kept) for r in kept} == {(True, True), (False, False)}
    few = labels.where("doc_id < 300").withColumn("good", F.when(F.col("doc_id") > 5, F.col("good")))
    assert quality.judge_quality(docs, few).where("not kept").count() == 0


def test_no_rows(spark):
    docs, labels = made_up_corpus(spark, 20)
    assert quality.judge_quality(docs.limit(0), labels).collect() == []
    assert quality.judge_quality(docs, labels.limit(0)).where("kept").count() == 20
