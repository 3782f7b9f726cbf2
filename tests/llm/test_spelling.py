"""Spelling variants against all pairs of words (words are made up)."""

from __future__ import annotations

import random

from monthstar.llm.spelling import count_words, near_words, spelling_variants
from monthstar.session import write_to_scratch


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def wanted(counts, letters, least):
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [o for o in words if one_apart(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_same_as_all_pairs(spark):
    rng = random.Random(3)
    for alphabet, letters in (("ab", 1), ("abcé", 3), ("eniß", 5)):
        counts = {"".join(rng.choices(alphabet, k=rng.randrange(1, 9))): rng.choice([1, 2, 3, 4, 8, 16, 50, 300]) for _ in range(500)}
        found = spelling_variants(spark.createDataFrame(list(counts.items()) + [(None, 9)], "word string, n long"), letters).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == wanted(counts, letters, 3)


def test_words_of_texts(spark):
    texts = [None, "", "Señor SEÑOR señor x", "naïve-naïve 12a×b", "İstanbul ſo", "É é " * 5000]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in count_words(rows).collect()} == {
        "señor": 2, "seÑor": 1, "x": 1, "naïve": 2, "a×b": 1, "stanbul": 1, "o": 1, "É": 5000, "é": 5000}
    assert spelling_variants(count_words(rows.limit(0))).collect() == []


def test_keys_are_never_broadcast(spark):
    """The stored words are few bytes; their keys, which the join reads, are many times as many."""
    words = write_to_scratch(spark.createDataFrame([("letter", 4), ("leter", 3)], "word string, n long"), "words")
    plan = near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
