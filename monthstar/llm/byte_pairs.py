"""Byte-level BPE by a sentencepiece model made from a rank file.

The model is written directly from the vocabulary: each token's bytes become printable
letters, and its score is its negative rank, so sentencepiece joins the pairs that a
rank-based encoder would, in the same order.  Its normaliser changes nothing.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from monthstar.llm.word_tokens import PACK, as_letters, byte_letters, forget_half, in_groups, new_ones

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Splits a text into the parts that are encoded separately: contractions, words, numbers,
#: other marks, each with a space before it, and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space that belongs to a longer stretch of white space, so that no part begins there.
_INNER_SPACE = regex.compile(r"\s (?:\s|$)")
REMEMBERED = 600_000


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose n-th piece is the token of rank n.

    Field numbers are those of sentencepiece's public model format.
    """
    letters = byte_letters()
    pieces = []
    for rank, token in enumerate(sorted(ranks, key=ranks.__getitem__)):
        if ranks[token] != rank:
            raise ValueError(f"ranks must run from 0 without gaps; {rank} is missing")
        text = "".join(map(letters.__getitem__, token)).encode()
        pieces.append(_field(1, _field(1, text) + _field(2, float(-rank))))
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(4, len(pieces))  # model type BPE, vocabulary size
    # No rules, no space put before the text, none removed, none replaced.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class BytePairs:
    """Encodes texts to ids and back."""

    def __init__(self, path: str) -> None:
        self._ranks = read_ranks(path)
        self._model = SentencePieceProcessor(model_proto=sentencepiece_model(self._ranks))
        self._pattern = regex.compile(PATTERN)
        bytes_of = {letter: b for b, letter in byte_letters().items()}
        self._tokens = [bytes(map(bytes_of.__getitem__, self._model.id_to_piece(i))) for i in range(len(self._ranks))]
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text.  New parts of all texts are learned together."""
        known = self._known
        if len(known) > REMEMBERED:
            forget_half(known)
        parts = list(map(self._parts, texts))
        self._learn(new_ones(set().union(*parts), known))
        return [b"".join(map(known.__getitem__, own)) for own in parts]

    def _parts(self, text: str) -> list[str]:
        """Stretches that begin at a space or at the start; no pair to encode crosses them."""
        if _INNER_SPACE.search(text):
            return self._pattern.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def _learn(self, parts: list[str]) -> None:
        """Most parts are one word with a space before it; only others need the pattern."""
        words = [part for part in parts if part[1:].isalpha() and (part[0] == " " or part[0].isalpha())]
        self._known.update(zip(words, self._merge(words)))
        others = list(set(parts).difference(words))
        tokens = list(map(self._pattern.findall, others))
        marks = new_ones(set().union(*tokens), self._known)
        merged = dict(zip(marks, self._merge(marks)))
        for part, found in zip(others, tokens):
            self._known[part] = b"".join([merged.get(t) or self._known[t] for t in found])

    def _merge(self, tokens: list[str]) -> list[bytes]:
        """Packed ids of parts that are encoded as one; a part in the vocabulary is its own token."""
        ranks = map(self._ranks.get, map(str.encode, tokens))
        return [PACK[len(ids)](*ids) if rank is None else PACK[1](rank)
                for rank, ids in zip(ranks, self._model.encode(list(map(as_letters, tokens)), num_threads=1))]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens, joined."""
        return b"".join(map(self._tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder for each Python process."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (array of int), a row for each row.

    A null text counts as empty and gives no ids.  Strings of special tokens are ordinary
    text.  Other columns are ignored.
    """
    path = ranks or default_ranks()
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(path)
        for names, texts in in_groups(batches):
            found = encoder.encode_all(texts)
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], schema=schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded`` (binary), the bytes that the ids stand for."""
    path = ranks or default_ranks()
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = byte_pairs(path)
        for batch in batches:
            decoded = [decoder.decode(ids.values.tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(schema.field(1).type), pa.array(decoded, pa.binary())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def byte_pair_round_trip(spark, sf_dir: str) -> DataFrame:
    """Encode every document and decode its ids: their number and digests of both."""
    both = decode_ids(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
