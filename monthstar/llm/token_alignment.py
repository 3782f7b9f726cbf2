"""Aligns the tokens of a byte-level vocabulary (A) with those of a sentencepiece one (B).

Both tokenizers report where a token lies in the text.  These spans give most cuts.  Inside
a character that several tokens share (a multi-byte letter, or byte-fallback pieces), the
cut is counted on from the token before by the bytes that the token decodes to.  Offsets at
which a token of either side ends cut a text into groups, and the two tokens that end there
are linked.

No token of either side reaches across white space into the next word.  So each distinct
word is aligned once, and a text's alignment is put together from those of its words.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from monthstar.llm.word_tokens import byte_letters, forget_half, in_groups, new_ones
from monthstar.session import write_to_scratch

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Aligned words kept at once in each Python process; the older half goes when they are more.
REMEMBERED = 500_000
#: Longer words are aligned, but not remembered.
LONGEST = 64
#: White space and the word after it, without the marks that follow its letters: these count
#: as the next word.  Pieces may join a carriage return to what precedes it.
_WORDS = re.compile(r"\s*(?:[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@])|\S+(?:\r\s*\S+)*(?:\r\s*)?)|\s+")
#: Python counts these as white space, the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE, _FALLBACK = "▁", re.compile("<0x([0-9A-F]{2})>")


def _spans_words(piece: str) -> bool:
    """Whether a piece crosses a place where ``_WORDS`` parts a text."""
    return re.search(r"[^\s▁](?!\r)[\s▁]|[A-Za-zÀ-ÖØ-öø-ÿ][!-/:-@]", piece) is not None


class Aligner:
    """Aligns words and texts; remembers the words."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_file(byte_vocabulary)
        self._a.encode_special_tokens = True
        letters = {letter: b for b, letter in byte_letters().items()}
        entries = json.loads(self._a.to_str())["model"]["vocab"]
        self._a_bytes = {i: bytes(letters[c] for c in entry) for entry, i in entries.items() if letters.keys() >= set(entry)}
        model = sentencepiece_model_pb2.ModelProto()
        with open(piece_vocabulary, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # texts get their leading space here
        self._b = SentencePieceProcessor(model_proto=model.SerializeToString())
        pieces = [p.piece for p in model.pieces]
        self._b_bytes = [bytes.fromhex(found[1]) if (found := _FALLBACK.fullmatch(p)) else p.replace(_SPACE, " ").encode()
                         for p in pieces]
        self._by_word = not any(_spans_words(p.piece) for p in model.pieces if p.type == p.NORMAL)
        self._names = [str(i) for i in range(max(len(pieces), *entries.values()) + 1)]
        #: Per word: its groups as text, its links, and both token counts; None if bytes get lost.
        self._known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def _a_ends(self, word: str, ids: list[int], spans: list[tuple[int, int]]) -> list[int]:
        if word.isascii():
            return [end for _, end in spans]
        at = np.cumsum([0, *(len(c.encode()) for c in word)]).tolist()
        ends, last = [], 0
        for i, (token, (_, end)) in enumerate(zip(ids, spans)):
            shared = i + 1 < len(spans) and spans[i + 1][0] < end
            last = last + len(self._a_bytes[token]) if shared else at[end]
            ends.append(last)
        return ends

    def _b_ends(self, pieces: list[tuple[int, int, int]]) -> list[int]:
        ends, last = [], 0
        for token, begin, end in pieces:
            last = end if end > begin else last + len(self._b_bytes[token])
            ends.append(last)
        return ends

    def _align(self, words: list[str]) -> Iterator[tuple[str, bytes, int, int] | None]:
        a_bytes, b_bytes, names = self._a_bytes.__getitem__, self._b_bytes, self._names
        for word, a, b in zip(words, self._a.encode_batch(words, add_special_tokens=False),
                              self._b.encode(words, return_type="proto", num_threads=1)):
            a_ids, pieces = a.ids, [(p.id, p.begin, p.end) for p in b.pieces]
            own = word.encode()
            if b"".join(map(a_bytes, a_ids)) != own or b"".join([b_bytes[i] for i, _, _ in pieces]) != own:
                yield None
                continue
            b_at = {end: n for n, end in enumerate(self._b_ends(pieces))}
            groups, links, a_side, b_from = [], array("q"), "", 0
            for i, end in zip(a_ids, self._a_ends(word, a_ids, a.offsets)):
                a_side += names[i]
                if end in b_at:
                    b_to = b_at[end]
                    b_side = names[pieces[b_to][0]] if b_from == b_to else ",".join([names[p[0]] for p in pieces[b_from:b_to + 1]])
                    groups.append(f"{a_side}|{b_side}")
                    links.append(i << 32 | pieces[b_to][0])
                    a_side, b_from = "", b_to + 1
                else:
                    a_side += ","
            yield ";".join(groups), links.tobytes(), len(a_ids), len(pieces)

    def align(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, int, int]]:
        """Groups, links (A's id in the upper 32 bits, B's below) and both token counts of each text.

        A text gets a leading space.  If it is empty or a side's tokens lose bytes of it, it
        has no tokens.
        """
        known = self._known
        if len(known) > REMEMBERED:
            forget_half(known)
        texts = [" " + text if text else "" for text in texts]
        split = [_WORDS.findall(text) if self._by_word and not _SEPARATORS.search(text) else [text] * bool(text) for text in texts]
        fresh = new_ones(set().union(*split), known)
        known.update(zip(fresh, self._align(fresh)))
        for words in split:
            found = list(map(known.__getitem__, words))
            if not found or None in found:
                yield "", np.empty(0, np.int64), 0, 0
                continue
            groups, links, a, b = zip(*found)
            yield ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(a), sum(b)
        for word in fresh:
            if len(word) > LONGEST:
                del known[word]


@functools.lru_cache(maxsize=2)
def _aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """One for each Python process, so that it keeps its words between tasks."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``, from its whole text with a leading space.

    ``groups`` holds the aligned groups as ``a1,a2|b1;a3|b2,b3`` (ids in order), ``n_a`` and
    ``n_b`` count tokens, ``n_groups`` groups.  ``links`` are the distinct linked id pairs
    (A's id times 2**32, plus B's) and ``times`` how often each occurs.  Null and empty
    texts, and those that either vocabulary can't give back, have no tokens.  Vocabularies
    default to those in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for ids, texts in in_groups(batches):
            groups, links, a, b = zip(*aligner.align(texts))
            pairs, times = zip(*(np.unique(own, return_counts=True) for own in links))
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n_a": pa.array(a, pa.int64()), "n_b": pa.array(b, pa.int64()),
                "n_groups": pa.array(map(len, links), pa.int64()), "groups": groups,
                "links": pa.ListArray.from_arrays(ends, np.concatenate(pairs)),
                "times": pa.ListArray.from_arrays(ends, np.concatenate(times).astype(np.int32))})
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"))


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked: ``link``, ``n``, and whether ``n`` is its B id's highest (``best``)."""
    counts = (aligned.select(F.explode(F.arrays_zip("links", "times")).alias("x"))
              .groupBy(F.col("x.links").alias("link")).agg(F.sum("x.times").alias("n")))
    b = F.col("link").bitwiseAND(0xFFFFFFFF)
    top = counts.groupBy(b.alias("b")).agg(F.max("n").alias("top"))
    return counts.withColumn("b", b).join(top, "b").select("link", "n", (F.col("n") == F.col("top")).alias("best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``n_best``, links that are their B id's most frequent, and ``count_sum`` over all links.

    The counts go to every executor.  Two tokens that end together are one the end of the
    other, so a vocabulary's tokens have no more partners than letters: the vocabularies
    alone bound the table (to a few hundred thousand pairs), however large the corpus.
    """
    table = counts.orderBy("link").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("link", "n", "best")])
    kept = [f for f in aligned.schema if f.name not in ("links", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for batch in batches:
            lists = batch.column("links")
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            place = np.searchsorted(link, lists.flatten().to_numpy())
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[place] * times)])[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array(s, pa.int64()) for s in sums)],
                                             names=[*(f.name for f in kept), "n_best", "count_sum"])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(run, f"{schema}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    aligned = write_to_scratch(
        align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
        .withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).withColumnRenamed("groups", "groups_sha256"),
        "alignment")
    return with_link_counts(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
