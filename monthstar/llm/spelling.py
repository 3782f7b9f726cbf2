"""Groups spelling variants: words that are one letter apart, led by the most frequent.

One inserted, deleted or replaced letter changes the multiset of a word's letters in at most
two places.  With the alphabet dealt into four parts, at least two parts then stay as they
are.  So each word gets six signatures, its letters from two parts each, and near words
share one of them.  The edit also leaves the first or the last half of the word alone, which
becomes part of the key: words of the same letters are many, those that also start or end
alike are few.  An equi-join on the keys finds candidates, and their edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthstar.session import write_to_scratch

#: Letters of words, once A to Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Letters by how common they are in European languages; all others follow.
_COMMON = "enitarohsucldgbfmzwyqvxpkj"
#: Different words counted at once in a task before their counts are handed on.
_AT_ONCE = 300_000


def lower_ascii(text: str) -> str:
    """The text with A to Z lower-cased, and nothing else."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences ``n`` of every ``word`` in whole texts: runs of Latin letters, A to Z lower-cased.

    Null texts have none.
    """
    word = re.compile(f"[{LETTERS}]+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        handed_on = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for value in batch.column(0):
                counts.update(word.findall(lower_ascii(value.as_py() or "")))
                if len(counts) > _AT_ONCE:
                    yield handed_on()
                    counts.clear()
        yield handed_on()
    return (docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _parts() -> list[str]:
    """The alphabet in four parts that hold about equally many letters of a text."""
    others = "".join(chr(c) for c in range(0xC0, 0x100))
    return [(_COMMON + others)[i::8] + (_COMMON + others)[7 - i::8] for i in range(4)]


def _keys(word: Column) -> Column:
    """Hashes of what a near word must share at least one of."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    signatures = F.array(*(F.translate(letters, a + b, "") for a, b in combinations(_parts(), 2)))
    length = F.length(word)

    def halves(shorter: Column) -> list[Column]:
        """Keys for a partner with which the shorter word of the two has this length."""
        half = F.floor(shorter / 2).cast("int")
        return [F.struct(F.lit(0).alias("side"), shorter.alias("n"), F.substring(word, F.lit(1), half).alias("half")),
                F.struct(F.lit(1).alias("side"), shorter.alias("n"), F.right(word, shorter - half).alias("half"))]
    return F.flatten(F.transform(signatures, lambda s: F.transform(
        F.array(*halves(length), *halves(length - 1)), lambda half: F.xxhash64(s, half))))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``other`` that are exactly one edit apart, with the ``other_n`` of the latter.

    ``words`` has distinct ``word`` and ``n``.
    """
    keyed = words.select("word", "n", F.explode(F.array_distinct(_keys(F.col("word")))).alias("key"))
    # Each word has up to 24 keys, so the table of keys is far larger than Spark takes it for: never broadcast it.
    other = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge")
    near = (keyed.join(other, "key").where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n").distinct())
    return near.select("word", "other", "other_n").unionByName(
        near.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each by following ``form``.  Each pass doubles the steps taken.

    A form is at least twice as frequent as its word, so chains are short and never close.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        reached = write_to_scratch(reached.join(onward, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if not reached.agg(F.max("moved")).first()[0]:
            return reached.select("word", "root")


def spelling_variants(counts: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The likely correct form of each word, from the table of ``count_words``.

    Takes words with at least ``min_letters`` letters and ``min_count`` occurrences.  ``form``
    is the most frequent near word (ties: first in code-point order) if it is at least ``ratio``
    times as frequent, else null; ``root`` is the last word reached by following forms.  Also
    returns ``n``, ``n_near`` (near words) and ``form_n``.  Null words take no part.
    """
    words = write_to_scratch(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    is_form = -F.col("best.rank") >= F.col("n") * ratio
    formed = write_to_scratch(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
