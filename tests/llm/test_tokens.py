"""Word-wise encoding, packing and token files against the tokenizer itself (texts are made up)."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from monthstar.llm import word_tokens
from monthstar.llm.elias_fano import EliasFano
from monthstar.llm.packing import pack_documents
from monthstar.llm.token_files import TokenFile, read_token_files, to_file, write_token_files

TEXTS = [None, "", "   ", "Hello, World!", "don't we'll I'M", "a\x1cb \x1f c", "é ́x Å ﬁ", "İstanbul ΣΑΣ",
         "3.14 and 2024-01-28", "<|endoftext|> <|startoftext|>x", "日本語 text　wide\u0085next", "naïve (façade)... ÀÉ!? ×÷",
         "x" * 5000, "word " * 3000, "👩‍👩‍👧 ok​z", "%%%###&&& #tag* a_b _"]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(word_tokens.default_vocabulary())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_words_encode_as_whole_texts_do(reference, monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED", 10)
    encoder = word_tokens.WordEncoder(word_tokens.default_vocabulary())
    for text in TEXTS * 2:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == reference(text)[:-1]


def corpus(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice(["lorem", "ipsum", "Dolor,", "sit."]) for _ in range(rng.randint(0, 2500))) for _ in range(50)]
    rows = [(7 * i - 40, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return dict(rows), spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, start int, ids string").repartition(3)


def test_every_id_lies_in_one_piece_of_a_full_window(spark, reference):
    texts, docs = corpus(spark)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.window))
    for doc, text in texts.items():
        found = sorted(pieces[doc])
        assert [i for _, ids, _ in found for i in ids] == reference(text)
        assert {n for *_, n in found} == {len(reference(text))}
    padded = 0
    for parts in sequences.values():
        at = 0
        for offset, length, window in sorted(parts):
            assert offset == at
            at += length
        assert at <= window <= 2048
        padded += at < window
    assert padded <= 3  # one for each task


def test_token_files_give_back_every_document(spark, reference, scratch):
    texts, docs = corpus(spark)
    write_token_files(docs, scratch)
    found, at = {r.doc_id: r for r in read_token_files(spark, scratch).collect()}, 0
    for doc in sorted(texts):
        ids = reference(texts[doc])
        assert (found[doc].start, found[doc].n_tokens) == (at, len(ids))
        assert found[doc].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert len(found) == len(texts)


def test_no_rows_and_repeated_rows(spark, scratch):
    docs = spark.createDataFrame([(4, "same"), (4, "same")], "doc_id long, text string")
    assert pack_documents(docs.limit(0)).collect() == []
    assert sum(r.length for r in pack_documents(docs).collect()) == 4
    write_token_files(docs, scratch)
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in read_token_files(spark, scratch).collect()) == [(4, 0, 2), (4, 2, 2)]
    write_token_files(docs.limit(0), f"{scratch}-none")
    assert read_token_files(spark, f"{scratch}-none").collect() == []


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [1, 1, 2, 900_000], list(range(0, 9000, 3)), [2**40, 2**40 + 1]])
def test_elias_fano_round_trip(values):
    coded = EliasFano.from_bytes(EliasFano.of(np.array(values, dtype=np.int64)).to_bytes())
    assert coded.values().tolist() == values == [coded[i] for i in range(len(values))]
    with pytest.raises(IndexError):
        coded[len(values)]


def test_single_documents_of_a_file():
    file = TokenFile(to_file([-3, 9], [np.array([7, 1], "<u4").tobytes(), np.array([70_000], "<u4").tobytes()]))
    assert [(n, s, i.tolist()) for n, s, i in map(file.document, range(len(file)))] == [(-3, 0, [7, 1]), (9, 2, [70_000])]
