"""Packing of tokenised documents into training windows of several lengths.

Each task packs the documents it reads, so nothing is shuffled.  Long documents fill
whole windows of the largest size.  What is left of them, and shorter documents, are
routed to the smallest window that holds them.  Gaps are filled with the largest shorter
remainders that fit, and the last bit by cutting one.  Windows of one size are dealt to
steps of equally many tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthstar.llm.word_tokens import END_ID, default_vocabulary, in_groups, word_encoder

#: Window sizes, smallest first; the largest is the context size.
WINDOWS = (256, 512, 1024, 2048)
#: Tokens in each training step, a multiple of every window size.
STEP_TOKENS = 1 << 19

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("window", pa.int64()), ("step", pa.int64())])


class Packer:
    """Fills windows with pieces ``(length, number, start, ids, doc_id, doc_tokens)``."""

    def __init__(self, first_sequence: int, windows: tuple[int, ...] = WINDOWS) -> None:
        self.windows, self.next_sequence = windows, first_sequence
        self.waiting: list[tuple] = []  # shorter than the largest window, sorted by length
        self.filled = dict.fromkeys(windows, 0)
        self.seen = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Take a document's ids; return rows of the windows that it fills alone."""
        total, most = len(ids) // 4, self.windows[-1]
        whole = total // most * most
        for start in range(0, whole, most):
            yield from self._close(most, [(most, 0, start, ids[4 * start:4 * (start + most)], doc_id, total)])
        if total > whole:
            self.seen += 1
            self.waiting.append((total - whole, self.seen, whole, ids[4 * whole:], doc_id, total))

    def pack(self, last: bool) -> Iterator[tuple]:
        """Rows of all windows that the waiting pieces fill; the last one may stay open."""
        self.waiting.sort()
        while self.waiting:
            pieces = [self.waiting.pop()]
            size = next(w for w in self.windows if w >= pieces[0][0])
            gap = size - pieces[0][0]
            while gap and self.waiting:
                fits = bisect_right(self.waiting, gap, key=lambda p: p[0]) - 1
                piece = self.waiting.pop(max(fits, 0))
                if fits < 0:
                    length, number, start, ids, doc_id, total = piece
                    insort(self.waiting, (length - gap, number, start + gap, ids[4 * gap:], doc_id, total))
                    piece = (gap, number, start, ids[:4 * gap], doc_id, total)
                pieces.append(piece)
                gap -= piece[0]
            if gap and not last:
                self.waiting = sorted(pieces)
                return
            yield from self._close(size if not gap else self.windows[-1], pieces)

    def _close(self, window: int, pieces: list[tuple]) -> Iterator[tuple]:
        step = self.filled[window] * window // STEP_TOKENS
        self.filled[window] += 1
        offset = 0
        for length, _, start, ids, doc_id, total in pieces:
            yield doc_id, start, length, ids, total, self.next_sequence, offset, window, step
            offset += length
        self.next_sequence += 1


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   vocabulary: str | None = None) -> DataFrame:
    """Cut tokenised documents into pieces and place each in a training window.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens`` (with the
    end id), ``sequence_id``, ``offset`` in that sequence, ``window`` (its padded size) and
    ``step`` (of those the task's windows of that size are dealt to).  Only the last
    window of each task is padded.  A null text counts as empty and gives the end id
    alone.  Repeated rows are packed each.  Other columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), END_ID.to_bytes(4, "little")
        packer = Packer(TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []
        for names, texts in in_groups(batches):
            for doc, ids in zip(names, encoder.encode_all(texts)):
                rows.extend(packer.add(doc, ids + end))
            if len(packer.waiting) > 5_000:
                rows.extend(packer.pack(last=False))
                yield _rows(rows)
                rows = []
        yield _rows(rows)
        yield _rows(list(packer.pack(last=True)))

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long, window long, step long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(_SCHEMA), _SCHEMA)], schema=_SCHEMA)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step")
