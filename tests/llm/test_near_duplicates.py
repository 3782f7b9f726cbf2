"""Near-duplicate groups against all pairs compared one by one (texts are made up)."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from monthstar.llm.near_duplicates import PLACES, near_duplicate_groups, shingle_sets, signatures


def shingles_plainly(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def groups_plainly(rows, words, percent):
    sets = {d: shingles_plainly(t, words) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


def made_up_rows():
    rng = random.Random(3)
    word = lambda: rng.choice(["Ä", "b", "Éa", "x"]) + "".join(rng.choice("aeiostr") for _ in range(4))
    texts = [None, "", " \t\n", "One", "one", "one TWO", "one  two", "ÉCOLE é", "école é", "a b c d", "a b c d"]
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 40, 90, 900]))]
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 12)):
            if rng.random() < 0.3:
                text = text.copy()  # chains of edits: neighbours are alike, ends are not
            changed = text if rng.random() < 0.5 else text.copy()
            for _ in range(max(1, len(text) // 60)):
                changed[rng.randrange(len(changed))] = word()
            texts.append("\n".join(changed))
    rng.shuffle(texts)
    return [(5 * i - 30, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_same_groups_as_all_pairs(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, component string, a int")
    found = near_duplicate_groups(docs.repartition(4), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_plainly(rows, words, percent)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c d")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicate_groups(docs).collect()) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 2, True)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_signatures_estimate_the_overlap(size):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(60):
        pool = rng.integers(0, 1 << 63, size * 3, dtype=np.uint64)
        a, b = np.unique(pool[:2 * size]), np.unique(pool[size:])
        left, right = signatures([a, b])
        errors.append((left == right).mean() - 1 / 3)
    assert abs(np.mean(errors)) < 4 / (3 * PLACES * 60) ** 0.5
    assert np.std(errors) < 1.2 * (2 / 9 / PLACES) ** 0.5


def test_shingle_sets_match_plain_sets():
    rows = made_up_rows()
    assert [len(s) for s in shingle_sets([(t or "").encode() for _, t in rows], 3)] == [
        len(shingles_plainly(t, 3)) for _, t in rows]
