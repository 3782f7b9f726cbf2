"""Token alignment against whole texts encoded at once and compared byte by byte (texts are made up)."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthstar.llm import token_alignment
from monthstar.llm.word_tokens import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain():
    """Groups of a text (or None), found from the decoded bytes of all its tokens alone."""
    a = Tokenizer.from_file(f"{FOLDER}/{token_alignment.BYTE_VOCABULARY}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{token_alignment.PIECE_VOCABULARY}")
    byte = {letter: n for n, letter in byte_letters().items()}

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return None
        sides = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                 [(i, piece_bytes(i)) for i in b.encode(text)]]
        ends = []
        for side in sides:
            if b"".join(x for _, x in side) != (" " + text).encode():
                return None
            at = 0
            ends.append([at := at + len(x) for _, x in side])
        found, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            found.append(tuple(tuple(i for (i, _), e in zip(side, own) if start < e <= end) for side, own in zip(sides, ends)))
            start = end
        return found
    return groups


ODD = [None, "", " ", "a", "\n", "  two  spaces ", "line\n  indented\r\n\ttab \r\n\r\n", "trailing \n ", "\r\r x\r", "日本語 🙂🙂 naïve Ｗide",
       "a▁b", "<s> <|endoftext|> <0x0A> </s>", "it's 1234,56%; don't!", "x\x1c\x1fy \x00z", "é" * 300, " no break  em", "ab" * 3000]


def made_up(n):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\r\n", "\t", "the", "Wort", "é", "日", "🙂", "'s", "42", "—", ").", " ", "\x85", "\x1d", "ing", "́", "{", "\r"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(n)]


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups or [])


def test_groups_are_those_of_whole_texts(plain):
    aligner = token_alignment.Aligner(f"{FOLDER}/{token_alignment.BYTE_VOCABULARY}", f"{FOLDER}/{token_alignment.PIECE_VOCABULARY}")
    texts = [t or "" for t in ODD] + made_up(3000)
    for text, (groups, links, a, b) in zip(texts, aligner.align(texts)):
        wanted = plain(text)
        assert groups == as_text(wanted), repr(text)
        assert (a, b) == tuple(sum(len(g[side]) for g in wanted or []) for side in (0, 1))
        assert links.tolist() == [x[-1] << 32 | y[-1] for x, y in wanted or []]


def test_counts_over_the_corpus(spark, plain):
    texts = ODD + made_up(300)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(3, "a", 2)], "doc_id long, text string, links int")
    aligned = token_alignment.align_tokens(docs)
    found = token_alignment.with_link_counts(aligned, token_alignment.count_links(aligned)).collect()
    links = {i: [(x[-1], y[-1]) for x, y in plain(text) or []] for i, text in enumerate(texts)}
    counts = Counter(pair for own in links.values() for pair in own) + Counter(links[3])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    assert len(found) == len(texts) + 1
    for r in found:
        own = links[r.doc_id]
        assert (r.n_groups, r.count_sum, r.n_best) == (len(own), sum(counts[p] for p in own), sum(counts[p] == top[p[1]] for p in own))
    assert token_alignment.with_link_counts(aligned.where(F.lit(False)), token_alignment.count_links(aligned.limit(0))).collect() == []
