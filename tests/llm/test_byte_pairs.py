"""Byte-level BPE against tiktoken, and back again (texts are made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from monthstar.llm import byte_pairs

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "  ", "a  b", "a   b", "a \n b", "a \n \n b ", " lead", "tail \n", "x \t y", "don't we'll", "a\x1c b \x1fc",
         "Überraschung, naïve façade!", "日本語 テキスト　全角", "👩‍👩‍👧 ok", "<|endoftext|>", "\x00\x01\x7f", "3.14 42", "x" * 3000, "\u0085   z"]


@pytest.fixture(scope="module")
def reference():
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_tiktoken_and_back(spark, reference):
    rng = random.Random(4)
    alphabet = list("aeinrst  \n.,'é–ß日0") + [" the", "\t", "  "]
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == reference.encode_ordinary(text or ""), text
        assert bytes(found[i].decoded) == (text or "").encode()


def test_forgotten_parts_are_encoded_anew(monkeypatch, reference):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    pairs = byte_pairs.BytePairs(byte_pairs.default_ranks())
    for text in ["one two three four five", "five six seven", "one two three four five"]:
        assert np.frombuffer(pairs.encode(text), "<i4").tolist() == reference.encode_ordinary(text)


def test_no_rows_and_gaps_in_ranks(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect() == []
    with pytest.raises(ValueError):
        byte_pairs.sentencepiece_model({b"a": 0, b"b": 2})
