"""Repeated passages against a plain scan of every window (texts are made up)."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from monthstar.llm import repeats


def test_runs_of_a_long_text_after_an_empty_one():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 123, 2_300_000, dtype=np.uint8).tobytes()
    text += text[:5000]  # repeats beyond the reach of one piece
    alone, after = repeats.find_runs([text], 100), repeats.find_runs([b"", text], 100)
    assert set(after[0]) == {1}
    assert all((a == b).all() for a, b in zip(alone[1:], after[1:], strict=True))


def removed_plainly(rows, length):
    first, result = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            window = data[s:s + length]
            if first.setdefault(window, (doc, s)) != (doc, s):
                gone[s:s + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        result[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return result


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(6)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 340, "ab" * 400, "xyz" * 50 + "ab" * 60]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(30))
                 for _ in range(rng.randint(1, 6))]
        text = list(" ".join(parts))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = "#"
        texts.append("".join(text))
    texts += [texts[-1], texts[-2], texts[-2] + "tail"]
    rng.shuffle(texts)
    return [(3 * i - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowded", [1000, 2])
def test_same_as_a_scan_of_every_window(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = made_up_rows(crowded)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, spans string, start int")
    found = repeats.remove_repeats(docs.repartition(5)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == removed_plainly(rows, 100)


def test_repeated_rows_and_no_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(90))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect()) == [
        (1, 0), (1, 0), (2, len(text))]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_long_text_is_cut_into_overlapping_pieces():
    rng = random.Random(5)
    unit = bytes(rng.randrange(97, 123) for _ in range(3_000))
    text = bytes(rng.randrange(256) for _ in range(2_096_000)) + unit + unit
    text_no, start, windows, _, _ = repeats.find_runs([b"short", text], 100)
    assert set(text_no) == {1}
    covered = sorted(zip(start.tolist(), windows.tolist()))
    at = 0
    for s, n in covered:
        assert s <= at
        at = max(at, s + n)
    assert at == len(text) - 99


def test_crowded_windows_travel_without_their_bytes():
    rng = np.random.default_rng(6)
    texts = [rng.integers(97, 123, 3_000, dtype=np.uint8).tobytes() for _ in range(600)]
    runs = [[{"start": s, "windows": 50, "sample": 1, "crowded": True} for s in range(0, 2_900, 50)]] * len(texts)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "bytes": texts, "runs": runs})
    cut = list(repeats._cut_runs(100)([batch]))
    assert sum(b.num_rows for b in cut) == 600 * 2_900
    assert sum(b.nbytes for b in cut) < 50 * 600 * 2_900
    assert max(b.num_rows for b in cut) <= 50 * repeats.PIECES
