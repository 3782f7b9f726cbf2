"""From raw documents to packed training windows, in five stages.

Each stage takes the session, the documents that its predecessor kept, and the folder of
tables (for labels).  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthstar.llm.near_duplicates import near_duplicate_groups
from monthstar.llm.packing import pack_documents
from monthstar.llm.quality import judge_quality, labelled_quality
from monthstar.llm.repeats import remove_repeats
from monthstar.llm.toxicity import TOXIC_FROM, score_toxicity
from monthstar.session import write_to_scratch


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Written first, so that no texts are read and dealt out while the documents are still being judged.
    ids = write_to_scratch(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    scores = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified on labelled ones."""
    return _without(docs, judge_quality(docs, labelled_quality(spark, sf_dir)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages that occur earlier in the corpus."""
    left = remove_repeats(docs, as_text=True, others=F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"),
                                                              F.isnull("text").alias("has no text")))
    columns = {c: F.col(f"others.`{c}`") for c in docs.columns if c != "text"} | {"text": F.when(~F.col("others.`has no text`"), F.col("kept"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*(columns[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents and their places in training windows."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_to_scratch(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
