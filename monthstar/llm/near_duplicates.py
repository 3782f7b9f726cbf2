"""Groups of near-duplicate documents by SuperMinHash signatures and exact confirmation.

Every distinct word shingle of a document draws a random order of the signature's places
and offers each a value that grows with its turn.  Places keep the least offer.  Once no
place can still improve, the remaining turns are skipped; for all but short texts that is
after the first one or two.

Signatures are cut into bands.  Documents that agree on a band are candidates; they are
confirmed on their full shingle sets, and confirmed links are grouped by union-find.
Documents with one shingle set count as one throughout.

Members of a band are not compared pair by pair.  All are compared with one of them first.
Of those that stay apart, most hold so many shingles that no other candidate has that they
can't be linked with any.  The rest are compared with the most typical of them.  Two that
could still be linked, though one is not linked with it, must deviate from it alike: they
both hold a shingle that it lacks, or lack one that it holds, and more so the more they
deviate.  Only those that share one of their rarest deviations are compared as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthstar.llm.components import connected_components
from monthstar.llm.hashing import SubstringHashes, by_size, mix
from monthstar.session import write_to_scratch

#: At a similarity of 0.8 a pair shares no band with a chance of 5 in a million.
ROWS, BANDS = 6, 40
PLACES = ROWS * BANDS
#: A place holds the turn of its offer in the top 8 bits, so there are 256 places at most.
_TURN = np.uint64(56)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` lower-cased words.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text with fewer
    words gives its whole sequence; one without words an empty set.
    """
    sets = []
    for first, last in by_size(texts):
        data = np.frombuffer(b" ".join([b"", *(t.lower() for t in texts[first:last]), b""]), dtype=np.uint8)
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts[first:last]]) + 1
        space = _SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        word = SubstringHashes(data).between(starts, ends)
        bounds = np.searchsorted(starts, ends_of_texts).tolist()
        runs = word[:max(len(word) - words + 1, 0)].copy()
        for i in range(1, words):
            runs = mix(runs + np.uint64(i)) + word[i:i + len(runs)]
        lo = 0
        for hi in bounds:
            if hi - lo >= words:
                found = np.sort(runs[lo:hi - words + 1])
                sets.append(found[np.append(True, found[1:] != found[:-1])])
            else:
                whole = np.full(min(hi - lo, 1), hi - lo, dtype=np.uint64)
                for i in range(lo, hi):
                    whole = mix(whole) + word[i]
                sets.append(whole)
            lo = hi
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of every set, one row each; empty sets keep the top value."""
    least = np.full(len(sets) * PLACES, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * PLACES
    element = np.concatenate([*sets, np.empty(0, np.uint64)]).astype(np.uint64)

    def draw(turn: int) -> np.ndarray:
        bits = mix(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(32)
        return (turn + (bits * np.uint64(PLACES - turn) >> np.uint64(32))).astype(np.int64)

    # Elements of a set are sorted, so written backwards the least value of a place stays.
    place = draw(0)
    least[(owner + place)[::-1]] = (element >> np.uint64(8))[::-1]
    order = None
    for turn in range(1, PLACES):
        open_sets = (least.reshape(-1, PLACES).max(axis=1) >> _TURN) >= turn
        going = open_sets[owner // PLACES]
        if not going.any():
            break
        if order is None:
            element, owner, place = element[going], owner[going], place[going]
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(element), 1))
            row = np.arange(len(element))
            order[row, place], order[:, 0] = 0, place
        elif not going.all():
            element, owner, order = element[going], owner[going], order[going]
            row = np.arange(len(element))
        swap = draw(turn)
        place = order[row, swap]
        order[row, swap] = order[:, turn]
        offer = np.uint64(turn) << _TURN | mix(element ^ np.uint64(turn * 0xD6E8FEB86659FD93 % (1 << 64))) >> np.uint64(8)
        np.minimum.at(least, owner + place, offer)
    return least.reshape(-1, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band; equal keys mean equal places of the same band."""
    parts = signature.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mix(keys + parts[:, :, i])
    return keys.view(np.int64)


def _sketch(words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.int64()),
                        ("content2", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            for first, last in by_size(texts):
                sets = shingle_sets(texts[first:last], words)
                bands = band_keys(signatures(sets))
                sums = [(int(s.sum()) if len(s) else 0, int(mix(s).sum()) if len(s) else 0) for s in sets]
                content = np.array(sums, dtype=np.uint64).view(np.int64)
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(content[:, 0]), pa.array(content[:, 1]),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))], schema=schema)
    return run


def _shingle_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            for first, last in by_size(texts):
                sets = shingle_sets(texts[first:last], words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[first:last], [len(s) for s in sets])), pa.array(np.concatenate(sets).view(np.int64))],
                    names=["doc_id", "shingle"])
    return run


def _confirm(words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            sets = shingle_sets([(t or "").encode() for t in batch.column("text_b").to_pylist()], words)
            links = []
            for i, own in enumerate(sets):
                if a[i] != hub:
                    hub, hub_set = a[i], shingle_sets([(batch.column("text_a")[i].as_py() or "").encode()], words)[0]
                both = np.concatenate([hub_set, own])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    links.append(i)
            yield batch.select(["a", "b"]).take(pa.array(links, pa.int64())).cast(schema)
    return run


_DEVIATION = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("linked", pa.bool_()), ("strong", pa.int64()),
                        ("weak", pa.int64()), ("shingle", pa.int64())])


def _deviations(words: int, percent: int):
    """Shingles that only one of ``a`` and ``b`` holds, a row each, and one without a shingle for links.

    Say x and y are linked, x is not linked with the hub, and they deviate from it in dx and
    dy shingles.  Then they share more than (dy - k * (ny - nh)) / 2 deviations, with the
    set sizes n and k = (100 - percent) / (100 + percent), and at least dx - k * (nx + ny).
    Two sets that share t members also share one of the first d - t + 1 of each in any
    common order: ``strong`` and ``weak`` are these numbers for the two bounds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            rows = []
            for i, own in enumerate(shingle_sets([(t or "").encode() for t in batch.column("text_b").to_pylist()], words)):
                if a[i] != hub:
                    hub, hub_set = a[i], shingle_sets([(batch.column("text_a")[i].as_py() or "").encode()], words)[0]
                differ = np.setxor1d(hub_set, own, assume_unique=True).view(np.int64).tolist()
                n, d, n_hub = len(own), len(differ), len(hub_set)
                linked = (100 + percent) * d <= (100 - percent) * (n + n_hub)
                shared = max(((100 + percent) * d - (100 - percent) * (n - n_hub)) // (2 * (100 + percent)) + 1, 1)
                least = max(d - n * (100 - percent) // percent, 1)
                head = (a[i], b[i], linked, d - shared + 1, d - least + 1)
                rows += [(*head, shingle) for shingle in ([None] if linked else []) + differ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 6, _DEVIATION)],
                                             schema=_DEVIATION)
    return run


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` or more.

    Returns one row for each row of ``docs``: ``doc_id`` long, ``n_shingles`` long,
    ``component_id`` (the smallest id that links reach, the document's own included) and
    ``kept`` (true for that document).  Null texts and texts without words are linked
    with nothing.  Repeated rows of an id get the same result.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = write_to_scratch(texts.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, content long, content2 long, bands array<long>"), "sketches")
    same = ["content", "content2", "n_shingles"]
    firsts = write_to_scratch(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select(*same, "first.*"), "distinct-sets")
    entries = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = (entries.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1"))
    shared = write_to_scratch(entries.join(hubs, "band").select("band", "doc_id", "n_shingles", "hub"), "shared-bands")
    candidates = write_to_scratch(texts.join(shared.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "candidates")

    def with_texts(pairs: DataFrame) -> DataFrame:
        side = lambda name: candidates.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
        return (pairs.select("a", "b").distinct().join(side("b"), "b").join(side("a"), "a").sortWithinPartitions("a")
                .select("a", "b", "text_a", "text_b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return write_to_scratch(with_texts(pairs).mapInArrow(_confirm(words, percent), "a long, b long"), "confirmed")

    enough = lambda common, union: 100 * common >= percent * union
    links = confirmed(shared.where("doc_id <> hub.doc_id")
                      .where(enough(F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")))
                      .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")))

    # Bands whose members are in several groups so far.
    placed = (shared.drop("hub").join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = write_to_scratch(placed.join(mixed.select("band"), "band"), "apart")
    own = (candidates.join(apart.select("doc_id").distinct(), "doc_id").mapInArrow(_shingle_rows(words), "doc_id long, shingle long")
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    apart = write_to_scratch(apart.join(own, "doc_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
                             .where(enough(F.col("n_shingles") - F.col("own"), F.col("n_shingles"))), "linkable")

    # The most typical member of a band shares the most bands with the most documents.
    reach = (apart.join(apart.groupBy("band").agg(F.count("*").alias("members")), "band")
             .groupBy("doc_id").agg(F.sum("members").alias("reach")))
    typical = apart.join(reach, "doc_id").groupBy("band").agg(F.max(F.struct("reach", "doc_id")).alias("hub"))
    deviations = write_to_scratch(
        with_texts(apart.join(typical, "band").where("doc_id <> hub.doc_id")
                   .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")))
        .mapInArrow(_deviations(words, percent), "a long, b long, linked boolean, strong long, weak long, shingle long"), "deviations")
    known = deviations.where("shingle is not null")
    placed = apart.select(F.col("doc_id").alias("b"), "component").distinct()
    common = known.groupBy("a", "shingle").agg(F.count("*").alias("holders"))
    ranked = write_to_scratch(
        known.join(common, ["a", "shingle"])
        .withColumn("rank", F.row_number().over(Window.partitionBy("a", "b").orderBy("holders", "shingle")))
        .where("holders > 1 and rank <= greatest(strong, if(linked, 0, weak))").join(placed, "b"), "rare-deviations")
    x, y = (ranked.select("a", "shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("b", "component", "linked", "rank", "strong", "weak"))) for name in "xy")
    pairs = x.join(y, ["a", "shingle"]).where(
        "rank_x <= strong_x and not linked_y and rank_y <= if(linked_x, weak_y, strong_y) "
        "and (linked_x or b_x < b_y) and component_x <> component_y")
    links = (links.unionByName(deviations.where("shingle is null").select("a", "b"))
             .unionByName(confirmed(pairs.select(F.col("b_x").alias("a"), F.col("b_y").alias("b")))))
    groups = connected_components(links)

    labels = (firsts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select(*same, F.coalesce("component", "doc_id").alias("component_id")))
    found = sketches.drop("bands").join(labels, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85% overlap."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
