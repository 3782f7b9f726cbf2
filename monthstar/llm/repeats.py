"""Removal of long passages that occur earlier in the corpus.

A byte goes when some string of ``length`` bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.  The job sorts the
suffixes of the corpus in buckets, each only as deep as needed:

1. *Cover samples.*  Each window of ``length`` bytes is filed under its smallest
   ``GRAM``-byte substring.  Equal windows choose the same one at the same offset, so
   about 3% of all positions are enough to bring every pair of equal windows together.
   Neighbouring windows with one sample form a run, whose bytes get one rank.
2. *Buckets.*  Runs are sorted by sample and rank.  Of equal runs the earliest stays and
   all others are repeats, which settles copies of any length without comparing bytes.
3. *Ties.*  Different runs under one sample may still share some windows.  Only their
   bytes are fetched, and the windows of one bucket at a time are compared.

Copies found within one task are settled there, so a passage that a third of all
documents share sends one row a task.  Samples with many different surroundings are
dealt out by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthstar.llm.hashing import SubstringHashes, by_size
from monthstar.session import write_to_scratch

GRAM = 32
#: Different runs under one sample from which on its windows are dealt out singly.
CROWDED = 1000
#: Documents, and runs of crowded samples, that a task works on at once.
ROWS = 500
PIECES = 4096
_PLACE = np.uint64((1 << 21) - 1)
_RUN = "doc_id long, start long, windows long, sample long, rank long, settled boolean"
_SPAN = "doc_id long, start long, windows long, sample long, nth long"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of windows, sample and rank of every run."""
    found = []
    for first, last in by_size(texts):
        for lo, part in _parts(texts[first:last], length):
            data = np.frombuffer(b"".join(part), dtype=np.uint8)
            if len(data) < length:
                continue
            ends = np.cumsum([len(t) for t in part])
            hashes = SubstringHashes(data)
            grams = hashes.of_length(GRAM)
            placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            at = (sliding_min(placed, length - GRAM + 1) & _PLACE).astype(np.int64)
            text = np.repeat(np.arange(len(part)), [len(t) for t in part])[:len(at)]
            whole = np.arange(len(at)) + length <= ends[text]
            new = np.ones(len(at) + 1, dtype=bool)
            new[1:-1] = (at[1:] != at[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
            starts = np.flatnonzero(new[:-1] & whole)
            lasts = np.flatnonzero(new[1:] & whole)
            if len(starts):
                offset = starts - (ends[text[starts]] - np.array([len(t) for t in part])[text[starts]])
                found.append((text[starts] + first if lo is None else np.full(len(starts), first),
                              offset + (lo or 0), lasts - starts + 1,
                              grams[at[starts]].view(np.int64),
                              hashes.between(starts, lasts + length).view(np.int64)))
    if not found:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*found))


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[int | None, list[bytes]]]:
    """The texts together, or pieces of a long one that overlap by a window less a byte."""
    size = int(_PLACE) - length
    if len(texts) > 1 or len(texts[0]) <= size:
        yield None, texts
        return
    for lo in range(0, len(texts[0]) - length + 1, size):
        yield lo, [texts[0][lo:lo + size + length - 1]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, for work that turns them into Python objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def _later(groups: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rows that lie after the first row of their group; ``groups`` marks first rows."""
    head = np.maximum.accumulate(np.where(groups, np.arange(len(groups)), 0))
    return (doc != doc[head]) | (start != start[head])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before; the first row counts."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new) > 1:
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _merge(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join runs that follow each other without a gap in one document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + windows)[order]
    if not len(doc):
        return doc, start, end
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    firsts = np.flatnonzero(new)
    return doc[firsts], start[firsts], np.maximum.reduceat(end, firsts) - start[firsts]


def _table(schema: pa.Schema, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


_RUN_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()),
                        ("sample", pa.int64()), ("rank", pa.int64()), ("settled", pa.bool_())])
_SPAN_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()),
                         ("sample", pa.int64()), ("nth", pa.int64())])


def _sample_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            texts = [t or b"" for t in batch.column("bytes").to_pylist()]
            text, start, windows, sample, rank = find_runs(texts, length)
            doc = ids[text] if len(text) else text
            order = np.lexsort((start, doc, rank, sample))
            doc, start, windows, sample, rank = (c[order] for c in (doc, start, windows, sample, rank))
            if not len(doc):
                continue
            repeat = _later(_changes(sample, rank), doc, start)
            settled = _merge(doc[repeat], start[repeat], windows[repeat])
            none = np.zeros(len(settled[0]), dtype=np.int64)
            yield _table(_RUN_ARROW, *settled, settled[0] * 1_000_003 + settled[1], none, none == 0)
            keep = ~repeat
            yield _table(_RUN_ARROW, doc[keep], start[keep], windows[keep], sample[keep], rank[keep],
                         np.zeros(keep.sum(), dtype=bool))
    return run


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by sample, rank and place: repeats, and the runs that need a closer look.

    ``nth`` counts the different runs of a sample from 0; repeats have -1.  Only the
    first run of the last sample is held back between batches.
    """
    held = None  # first run of the current sample while it is the only one
    last = (None, None, None, None)  # sample, rank and place of the current run's first row
    seen = 0  # different runs of the current sample so far
    for batch in batches:
        settled = np.asarray(batch.column("settled").to_numpy(zero_copy_only=False))
        cols = [np.asarray(batch.column(i)) for i in range(5)]
        if settled.any():
            doc, start, windows = (c[settled] for c in cols[:3])
            yield _table(_SPAN_ARROW, doc, start, windows, np.zeros(len(doc), np.int64), np.full(len(doc), -1))
        doc, start, windows, sample, rank = (c[~settled] for c in cols)
        if not len(doc):
            continue
        new_sample, new_run = _changes(sample), _changes(sample, rank)
        carried = sample[0] == last[0]
        new_sample[0] = not carried
        same_run = carried and rank[0] == last[1]
        new_run[0] = not same_run
        head = np.maximum.accumulate(np.where(new_run, np.arange(len(doc)), -1))
        first_doc = np.where(head < 0, last[2] if same_run else 0, doc[head])
        first_start = np.where(head < 0, last[3] if same_run else 0, start[head])
        repeat = (doc != first_doc) | (start != first_start)
        runs = np.cumsum(new_run)
        before = np.maximum.accumulate(np.where(new_sample, runs - 1, 0))
        nth = runs - before - 1
        opening = np.maximum.accumulate(np.where(new_sample, np.arange(len(doc)), -1)) < 0
        nth[opening] += seen
        yield _table(_SPAN_ARROW, *_merge(doc[repeat], start[repeat], windows[repeat]),
                     *(lambda n: (np.zeros(n, np.int64), np.full(n, -1)))(len(_merge(doc[repeat], start[repeat], windows[repeat])[0])))
        at = np.flatnonzero(new_run)
        if len(at):
            follows = np.append(nth[at][1:] > 0, False)  # another run of the sample comes next
            close = (nth[at] > 0) | follows
            pick = at[close]
            if held is not None and nth[at[0]] > 0:
                yield _table(_SPAN_ARROW, *([x] for x in held))
            yield _table(_SPAN_ARROW, doc[pick], start[pick], windows[pick], sample[pick], nth[pick])
            i = at[-1]
            held = None if nth[i] > 0 else (doc[i], start[i], windows[i], sample[i], 0)
            last = (sample[i], rank[i], doc[i], start[i])
            seen = int(nth[i]) + 1


def _every_window(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Piece number, offset and hash of every window in the pieces."""
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    n = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), n)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(sizes) - sizes)[piece] + offset
    hashes = SubstringHashes(np.frombuffer(b"".join(pieces), dtype=np.uint8))
    return piece, offset, hashes.between(at, at + length)


_CUT = "sample long, doc_id long, start long, settled long, bytes binary"


def _cut_runs(length: int):
    """Bytes of the runs that need a closer look, single windows for crowded samples.

    A single window has its hash for a sample and needs no bytes.  ``settled`` counts the
    windows of a row that are known to be repeats; it is 0 for rows still to be compared.
    """
    schema = pa.schema([("sample", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("settled", pa.int64()), ("bytes", pa.binary())])

    def without_bytes(sample: np.ndarray, doc: np.ndarray, start: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
        return _table(schema, sample, doc, start, settled, pa.nulls(len(doc), pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts, runs = part.column("bytes").to_pylist(), part.column("runs")
            text = np.repeat(np.arange(len(texts)), np.asarray(pa.compute.list_value_length(runs)))
            start, windows, sample = (np.asarray(runs.flatten().field(c)) for c in ("start", "windows", "sample"))
            doc, crowded = np.asarray(part.column("doc_id"))[text], np.asarray(runs.flatten().field("crowded").is_valid())
            pieces = [texts[t][lo:lo + n + length - 1] for t, lo, n in zip(text.tolist(), start.tolist(), windows.tolist())]
            alone = ~crowded
            yield _table(schema, sample[alone], doc[alone], start[alone], np.zeros(alone.sum(), np.int64),
                         [p for p, c in zip(pieces, crowded) if not c])
            at = np.flatnonzero(crowded)
            for lo in range(0, len(at), PIECES):
                some = at[lo:lo + PIECES]
                piece, offset, window = _every_window([pieces[i] for i in some], length)
                place = doc[some][piece], start[some][piece] + offset
                order = np.lexsort((place[1], place[0], window))
                window, of, first = window[order], place[0][order], place[1][order]
                repeat = _later(_changes(window), of, first)
                found = _merge(of[repeat], first[repeat], np.ones(repeat.sum(), np.int64))
                yield without_bytes(found[0] * 1_000_003 + found[1], *found)
                yield without_bytes(window[~repeat].view(np.int64), of[~repeat], first[~repeat], np.zeros((~repeat).sum(), np.int64))
    return run


def _compare_windows(length: int):
    """Rows sorted by sample: windows that also start earlier in the same bucket."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])

    def settle(rows: pa.Table) -> pa.RecordBatch:
        doc, first, sample = (np.asarray(rows.column(c).combine_chunks()) for c in ("doc_id", "start", "sample"))
        whole = np.asarray(rows.column("bytes").is_valid())
        piece, offset, window = _every_window(rows.column("bytes").drop_null().to_pylist(), length)
        row = np.concatenate([np.flatnonzero(whole)[piece], np.flatnonzero(~whole)])
        window = np.concatenate([window, sample[~whole].view(np.uint64)])
        start, doc, sample = first[row], doc[row], sample[row]
        start[:len(offset)] += offset
        order = np.lexsort((start, doc, window, sample))
        start, doc, sample, window = (c[order] for c in (start, doc, sample, window))
        repeat = _later(_changes(sample, window), doc, start)
        return _table(schema, *_merge(doc[repeat], start[repeat], np.ones(repeat.sum(), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            done = rows.filter(pa.compute.greater(rows["settled"], 0))
            if len(done):
                yield _table(schema, *(np.asarray(done.column(c).combine_chunks()) for c in ("doc_id", "start", "settled")))
            rows = rows.filter(pa.compute.equal(rows["settled"], 0))
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not len(rows):
                continue
            sample = np.asarray(rows.column("sample").combine_chunks())
            cut = int(np.searchsorted(sample, sample[-1]))
            for lo in _bucket_starts(sample[:cut]):
                yield settle(rows.slice(*lo))
            held = rows.slice(cut)
        if held is not None and len(held):
            yield settle(held)
    return run


def _bucket_starts(sample: np.ndarray, most: int = 8192) -> Iterator[tuple[int, int]]:
    """Offset and length of slices of about ``most`` rows that hold whole buckets."""
    lo = 0
    while lo < len(sample):
        hi = int(np.searchsorted(sample, sample[min(lo + most, len(sample)) - 1], side="right"))
        yield lo, hi - lo
        lo = hi


def _keep_rest(length: int, as_text: bool):
    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "others"]
    kept_type = pa.string() if as_text else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rest: list[list] = [[], [], [], []]
            for text, spans in zip(*(batch.column(c).to_pylist() for c in ("bytes", "spans"))):
                text, pieces, at, n_spans = text or b"", [], 0, 0
                reach = -1
                for span in sorted((s["start"], s["start"] + s["windows"] + length - 1) for s in spans or ()):
                    if span[0] > reach:
                        pieces.append(text[max(reach, 0):span[0]])
                        n_spans += 1
                    reach = max(reach, span[1])
                pieces.append(text[max(reach, 0):])
                kept = b"".join(pieces)
                for column, value in zip(rest, (kept.decode(errors="ignore") if as_text else kept, len(text), len(text) - len(kept), n_spans)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rest[0], kept_type), *(pa.array(c, pa.int64()) for c in rest[1:]),
                                              batch.column("others")], names=names)
    return run


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                   as_text: bool = False, others: Column | None = None) -> DataFrame:
    """What is left of each document without the bytes that occur earlier.

    Returns one row for each row of ``docs``: ``doc_id`` long, ``kept`` binary (the
    remaining UTF-8 bytes, joined; with ``as_text`` a string, without characters that a cut
    went through), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).  A null text counts as empty.  Texts shorter than ``length`` bytes stay
    as they are.  Rows that repeat an id with the same text get the same result each and
    don't count as copies of each other.  Other columns are ignored, whatever their names;
    ``others``, perhaps a struct of some, is returned under that name if it is given.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM} bytes")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("bytes"))
    runs = (texts.where("doc_id is not null").mapInArrow(_sample_runs(length), _RUN)
            .repartition("sample").sortWithinPartitions("sample", "rank", "doc_id", "start"))
    found = write_to_scratch(runs.mapInArrow(_settle_runs, _SPAN), "repeats")
    close = found.where("nth >= 0")
    crowded = found.where(F.col("nth") == CROWDED).select("sample", F.lit(True).alias("crowded"))
    wanted = (close.join(crowded, "sample", "left").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "windows", "sample", "crowded")).alias("runs")))
    cut = texts.join(wanted, "doc_id").mapInArrow(
        _cut_runs(length), _CUT)
    shared = (cut.repartition("sample").sortWithinPartitions("sample")
              .mapInArrow(_compare_windows(length), "doc_id long, start long, windows long"))
    spans = (found.where("nth < 0").select("doc_id", "start", "windows").unionByName(shared)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    whole = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("bytes"),
                        (F.lit(0) if others is None else others).alias("others"))
    schema = (StructType().add("doc_id", "long").add("kept", "string" if as_text else "binary").add("n_bytes", "long")
              .add("n_removed", "long").add("n_spans", "long").add(whole.schema["others"]))
    left = whole.join(spans, "doc_id", "left").mapInArrow(_keep_rest(length, as_text), schema)
    return left.drop("others") if others is None else left


def repeats_removed(spark, sf_dir: str) -> DataFrame:
    """Digest of every document after its repeated passages of 100 bytes are removed."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
