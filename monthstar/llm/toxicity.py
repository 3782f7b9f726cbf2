"""Toxicity scores by the nearest labelled examples.

Documents are compared by the cosine of their TF-IDF vectors over all words of the
examples, with document frequencies of the whole corpus.  Each word also counts by how much
it tells toxic examples from clean ones, so that a few insults outweigh a long text about
the same subject.  The nearest examples are exact.  They vote by how similar they are,
compared with the nearest one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthstar.llm.hashing import SubstringHashes
from monthstar.session import write_to_scratch

NEIGHBOURS = 15
#: Votes for the general share of toxic documents; the nearest example has one.
PRIOR_VOTE = 1.0

_MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
_CLEAN = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def small_parts(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batch with about ``most`` bytes of text, a longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts in order: the number of each word's text, and the word's 64-bit hash.

    Words are lower-cased; ASCII marks and white space part them.  Hashes of two words are
    never alike in practice.
    """
    cleaned = [(text or "").lower().encode().translate(_CLEAN) for text in texts]
    data = np.frombuffer(b" " + b" ".join(cleaned) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(data != 32)) + 1
    ends = np.cumsum([len(text) + 1 for text in cleaned])
    return np.searchsorted(ends, edges[::2], "left"), SubstringHashes(data).between(edges[::2], edges[1::2]).view(np.int64)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples of either class that hold each word, summed over some texts at a time."""
    for batch in (part for whole in batches for part in small_parts(whole)):
        rows, words = hashed_words(batch.column("text").to_pylist())
        held = np.unique(np.rec.fromarrays([words, rows], names="term,row"))
        terms, places = np.unique(held.term, return_inverse=True)
        a = np.bincount(places, batch.column("toxic").to_numpy()[held.row] == 1, minlength=len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"term": terms, "a": a, "b": np.bincount(places, minlength=len(terms)) - a})


def word_gains(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of the examples, in order, and how much each tells the classes apart.

    The gain is the log-likelihood ratio between a share of toxic examples of the word's own
    and the general one.
    """
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return np.empty(0, np.int64), np.empty(0)
    counts = (examples.select("text", "toxic").mapInArrow(_class_counts, "term long, a long, b long")
              .groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow())
    terms, a, b = (counts.column(c).to_numpy() for c in ("term", "a", "b"))
    part = lambda n, share: n * np.log(np.maximum(n, 1) / ((a + b) * share))
    gains = part(a, toxic / (toxic + clean)) + part(b, clean / (toxic + clean))
    order = np.argsort(terms)
    return terms[order], np.maximum(gains[order], 0)


def _term_counts(known: Broadcast):
    """Each document's terms, as places in the sorted hashes ``known``, and how often it holds each."""
    schema = pa.schema([("doc_id", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = known.value
        for batch in (part for whole in batches for part in small_parts(whole)):
            rows, words = hashed_words(batch.column("text").to_pylist() if len(hashes) else [])
            places = np.searchsorted(hashes[:-1], words)
            held = hashes[places] == words if len(hashes) else places
            held, counts = np.unique(rows[held] * len(hashes) + places[held], return_counts=True)
            rows, terms = np.divmod(held, max(len(hashes), 1))
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (terms, counts))], schema=schema)
    return run


def unit_vector(terms: np.ndarray, counts: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Weights of length 1; frequencies count by their logarithm."""
    weights = (1 + np.log(counts)) * worth[terms]
    return weights / max(np.sqrt((weights ** 2).sum()), 1e-300)


def unit_vectors(sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, worth: np.ndarray, at_once: int = 1_000) -> np.ndarray:
    """The weights of many vectors, one after the other; ``at_once`` of them are worked out together."""
    weights, ends = np.empty(len(terms)), np.concatenate([[0], np.cumsum(sizes)])
    for first in range(0, len(sizes), at_once):
        own = sizes[first:first + at_once]
        part = slice(ends[first], ends[first + len(own)])
        raw, owners = (1 + np.log(counts[part])) * worth[terms[part]], np.repeat(np.arange(len(own)), own)
        weights[part] = raw / np.maximum(np.sqrt(np.bincount(owners, raw ** 2, minlength=len(own))), 1e-300)[owners]
    return weights


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors.

    The commonest terms are rows of a dense matrix, all others have postings.  The index
    consists of a few flat arrays: built once, small to send and to keep.
    """

    #: Terms in the dense matrix.
    COMMON = 256
    #: Entries that are sorted together while the index is built.
    AT_ONCE = 1 << 19

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> None:
        """``terms`` and ``weights`` of all vectors, one after the other, and the number of terms of each."""
        self.size = len(sizes)
        places = np.repeat(np.arange(self.size, dtype=np.min_scalar_type(self.size)), sizes)
        # Some entries at a time: beside the index itself, only a part of them is ever held again.
        parts = [slice(first, first + self.AT_ONCE) for first in range(0, len(terms), self.AT_ONCE)]
        held = np.zeros(n_terms, np.int64)
        for part in parts:
            held += np.bincount(terms[part], minlength=n_terms)
        common = np.argsort(-held, kind="stable")[:self.COMMON]
        self._row = np.full(n_terms, -1, np.int16)
        self._row[common] = np.arange(len(common))
        self._dense = np.zeros((len(common), self.size))
        held[common] = 0
        self._starts = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)
        self._places, self._weights = np.empty(self._starts[-1], places.dtype), np.empty(self._starts[-1])
        free = self._starts[:-1].copy()  # where the next posting of each term goes
        for part in parts:
            own, rows = terms[part], self._row[terms[part]]
            dense = rows >= 0
            self._dense[rows[dense], places[part][dense]] = weights[part][dense]
            order = np.flatnonzero(~dense)
            order = order[np.argsort(own[order], kind="stable")]
            own = own[order]
            at = free[own] + np.arange(len(own)) - np.searchsorted(own, own, "left")
            self._places[at], self._weights[at] = places[part][order], weights[part][order]
            free += np.bincount(own, minlength=n_terms).astype(np.int32)

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[list[tuple[float, int]]]:
        """For each query up to ``k`` vectors that share a term: similarity and number, ties to the smaller number."""
        for first in range(0, len(queries), 64):
            group = [(np.asarray(t, dtype=np.int64), w) for t, w in queries[first:first + 64]]
            common = np.zeros((len(group), len(self._dense)))
            for own, (terms, weights) in zip(common, group):
                at = self._row[terms]
                own[at[at >= 0]] = weights[at >= 0]
            for (terms, weights), scores in zip(group, common @ self._dense):
                starts, ends = self._starts[terms], self._starts[terms + 1]
                at = _ranges(starts, ends)
                scores += np.bincount(self._places[at], self._weights[at] * np.repeat(weights, ends - starts), minlength=self.size)
                least = np.partition(scores, -k)[-k] - 1e-11 if self.size > k else 0
                near = np.flatnonzero((scores > 0) & (scores >= least))
                yield [(-s, i) for s, i in sorted(zip((-scores[near].round(12)).tolist(), near.tolist()))[:k]]


def _lists(column: pa.Array) -> list[np.ndarray]:
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []


@dataclass
class Examples:
    """Labelled documents, indexed: id and class of each, and what every term is worth."""

    labels: list[tuple[int, int]]
    worth: np.ndarray
    index: ExampleIndex | None


def _vote(sent: Broadcast, votes: tuple[float, float], prior: float):
    neighbour = pa.struct([("example", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("neighbours", pa.list_(neighbour))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, examples, worth = sent.value.index, sent.value.labels, sent.value.worth
        for batch in (whole.slice(first, 1_000) for whole in batches for first in range(0, whole.num_rows, 1_000)):
            scores, evidence = [], []
            queries = [(t, unit_vector(t, c, worth)) for t, c in zip(_lists(batch.column("terms")), _lists(batch.column("counts")))]
            for near in known.nearest(queries, NEIGHBOURS) if known else repeat([], len(queries)):
                total, toxic = PRIOR_VOTE, PRIOR_VOTE * prior
                for similarity, i in near:
                    vote = similarity / near[0][0] * votes[examples[i][1]]
                    total, toxic = total + vote, toxic + vote * examples[i][1]
                scores.append(toxic / total)
                evidence.append([{"example": examples[i][0], "similarity": s, "toxic": examples[i][1]} for s, i in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, schema.field(2).type)], schema=schema)
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   most_examples: int = 10_000) -> DataFrame:
    """How likely each document is toxic, with the labelled examples that say so.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out); their texts are
    taken from ``docs``.  Returns a row for each row of ``docs``: ``doc_id``, ``score`` from 0
    to 1 and ``neighbours`` (``example``, ``similarity``, ``toxic``), nearest first.  Documents
    without a word of the examples, null and empty texts among them, get the share of toxic
    ones among all labels.  Without examples of both classes that is all that any gets.

    ``most_examples`` bounds the labelled rows of each class that serve as examples (those
    with the least hash of their id), and so the index that every executor holds.  Votes make
    up for classes of which a part was taken.  All documents are scored, whatever the bound.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    usable = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    picked = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples) for c in (0, 1)]
    chosen = write_to_scratch(picked[0].unionByName(picked[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "examples")
    few = F.broadcast(chosen)  # twice most_examples rows of two numbers at most

    known, gains = word_gains(texts.join(few, "doc_id"))
    context = docs.sparkSession.sparkContext
    found = write_to_scratch(texts.mapInArrow(_term_counts(context.broadcast(known)), "doc_id long, terms array<int>, counts array<int>"),
                             "terms")
    n_docs = found.count()
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    worth = np.full(len(gains), 1 + np.log(1 + n_docs))
    worth[holding.column("term").to_numpy()] = 1 + np.log((1 + n_docs) / (1 + holding.column("count").to_numpy()))
    worth *= gains ** 2

    rows = found.join(few, "doc_id").orderBy("doc_id").toArrow()
    examples = list(zip(rows.column("doc_id").to_pylist(), rows.column("toxic").to_pylist()))
    sampled = Counter(toxic for _, toxic in examples)
    votes = tuple(totals.get(c, 0) / max(sampled[c], 1) for c in (0, 1))
    prior = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    sizes = np.concatenate([np.empty(0, np.int64), *(c.value_lengths().to_numpy() for c in rows.column("terms").chunks)])
    terms, counts = (np.concatenate([np.empty(0, np.int32), *(c.flatten().to_numpy() for c in rows.column(name).chunks)]) for name in ("terms", "counts"))
    del rows, holding
    weights = unit_vectors(sizes, terms, counts, worth)
    sent = Examples(examples, worth, ExampleIndex(sizes, terms, weights, len(worth)) if len(worth) and examples else None)
    del terms, counts, weights
    return found.mapInArrow(
        _vote(context.broadcast(sent), votes, prior),
        "doc_id long, score double, neighbours array<struct<example: long, similarity: double, toxic: int>>")


#: Scores from which a document counts as toxic.
TOXIC_FROM = 0.7


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the third of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
