"""Corpora as files of token ids, with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents in one array, 2 bytes each where the
vocabulary allows it.  Two ascending lists say where each document ends and what its id
is.  Both are Elias-Fano coded, so they take a few bits a document and still give any
document's place directly.

Files are rows of a Parquet table, one binary value each: tasks then write and read them
in any store that Spark reaches, and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthstar.llm.elias_fano import EliasFano
from monthstar.llm.word_tokens import END_ID, default_vocabulary, in_groups, word_encoder
from monthstar.session import new_scratch_folder

MAGIC = b"IDS1"
_HEAD = struct.Struct("<4sBqQQ")
#: Ids in one file, beyond which the next document starts another.
FILE_IDS = 1 << 22


def to_file(doc_ids: list[int], ids: list[bytes]) -> bytes:
    """File of documents in ascending order; ``ids`` are little-endian unsigned 32-bit."""
    ends = EliasFano.of(np.cumsum([len(x) // 4 for x in ids])).to_bytes()
    names = EliasFano.of(np.array([d - doc_ids[0] for d in doc_ids])).to_bytes()
    array = np.frombuffer(b"".join(ids), dtype="<u4")
    width = 2 if array.max(initial=0) < 1 << 16 else 4
    return _HEAD.pack(MAGIC, width, doc_ids[0], len(ends), len(names)) + ends + names + array.astype(f"<u{width}").tobytes()


class TokenFile:
    """Reads one file: ``len()`` documents, each with its id, place and token ids."""

    def __init__(self, data: bytes) -> None:
        magic, width, self._first, n_ends, n_names = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        at = _HEAD.size
        self.ends = EliasFano.from_bytes(data[at:at + n_ends])
        self.names = EliasFano.from_bytes(data[at + n_ends:at + n_ends + n_names])
        self.ids = np.frombuffer(data, dtype=f"<u{width}", offset=at + n_ends + n_names)

    def __len__(self) -> int:
        return self.ends.count

    def document(self, i: int) -> tuple[int, int, np.ndarray]:
        """Id, start in this file and token ids of the i-th document."""
        start = self.ends[i - 1] if i else 0
        return self._first + self.names[i], start, self.ids[start:self.ends[i]]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """The same for every document in turn."""
        start = 0
        for name, end in zip((self.names.values() + self._first).tolist(), self.ends.values().tolist()):
            yield name, start, self.ids[start:end]
            start = end


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      vocabulary: str | None = None) -> None:
    """Encode whole texts and write them as token files in ascending order of ``doc_id``.

    Each document ends with the end id; a null text counts as empty.  Repeated ids stand
    next to each other, rows without an id are left out.  The table at ``path`` has the
    columns ``first_id``, ``shard`` (ascending with the ids), ``n_tokens`` and ``file``.
    """
    vocabulary = vocabulary or default_vocabulary()
    schema = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("file", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), END_ID.to_bytes(4, "little")
        shard = TaskContext.get().partitionId() << 32
        names, parts, size = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([size]), pa.array([to_file(names, parts)], pa.binary())], schema=schema)
        for own, texts in in_groups(batches):
            for name, ids in zip(own, encoder.encode_all(texts)):
                names.append(name)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= FILE_IDS:
                    yield file()
                    shard, names, parts, size = shard + 1, [], [], 0
        if names:
            yield file()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "shard long, n_tokens long, file binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(shard, name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for name, start, ids in TokenFile(data.as_py()).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    files = spark.read.schema("shard long, n_tokens long, file binary").parquet(path)
    # One small row for each file of some four million ids.
    starts = files.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("before"))
    found = files.select("shard", "file").mapInArrow(
        run, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_documents(spark, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then list every document as the files have it."""
    path = new_scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_files(spark, path)
