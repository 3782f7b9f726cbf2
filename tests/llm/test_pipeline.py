"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from monthstar.session import write_to_scratch


def test_stages_keep_clean_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rng = random.Random(8)
    fresh = lambda n: " ".join("".join(rng.choice("bdgklmnprt") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))
    passage, base = fresh(40), fresh(200)
    rows = {  # made up
        1_000_001: fresh(120), 1_000_002: base, 1_000_003: base + " end", 1_000_004: "x y z " * 100, 1_000_005: "short",
        1_000_006: fresh(90) + " " + passage, 1_000_007: passage + " " + fresh(90), 1_000_008: None}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = spark.createDataFrame([(i, t, None, "made up", t and len(t)) for i, t in rows.items()], docs.schema)
    docs = write_to_scratch(docs.unionByName(own), "test")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = write_to_scratch(stage(spark, docs, folder), "test")
        assert after.schema.names == docs.schema.names and after.count() <= docs.count()
        docs = after
        kept[name] = {r.doc_id: r for r in docs.where("doc_id > 1000000").collect()}
    assert set(kept["toxicity"]) == set(rows)
    assert set(kept["quality rules"]) == {1_000_001, 1_000_002, 1_000_003, 1_000_006, 1_000_007}
    assert set(kept["near duplicates"]) == {1_000_001, 1_000_002, 1_000_006, 1_000_007} == set(kept["repeated passages"])
    last = kept["repeated passages"]
    assert last[1_000_001].text == rows[1_000_001] and last[1_000_006].text == rows[1_000_006]
    assert passage not in last[1_000_007].text and last[1_000_007].n_chars == len(last[1_000_007].text) < 700
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
