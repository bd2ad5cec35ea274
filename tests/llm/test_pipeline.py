"""The corpus pipeline, stage by stage, on made-up documents with known faults."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

from .conftest import passage

# Columns named like those that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, doc string"
INSULTS = "snarlwit gloomhead dungbeard rotface mudbrain slugheart".split()  # invented for the test


def write_tables(spark, at: str) -> None:
    draw = random.Random(3)
    texts = [passage(i, 60) + (" you " + " ".join(draw.sample(INSULTS, 2)) if i % 4 == 0 else "") for i in range(600)]
    leaked = passage(9999, 30)
    texts[101] += " " + leaked
    texts[103] = leaked + " " + texts[103]
    texts += [texts[1]] * 20 + [texts[1] + " more"] + [None, "", " "]
    rows = [(i, t, "en", "ab"[i % 2], None, "x", "y", "z") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([("item", leaked), ("none", None)], "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")


def test_each_stage_takes_out_its_own_faults(spark, scratch):
    write_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns + ["shard"] * (name == "sharding")
        kept[name] = Counter(r.doc_id for r in docs.collect())

    toxic, clean = set(range(0, 600, 4)), {i for i in range(624) if i >= 600 or i % 4}
    assert len(toxic & set(kept["toxicity"])) <= 8 and len(clean - set(kept["toxicity"])) <= 12
    assert set(kept["toxicity"]) >= {621, 622, 623}
    copies = {1, *range(600, 621)}
    assert len(copies & set(kept["near_duplicates"])) == 1 and set(kept["near_duplicates"].values()) == {1}
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) < copies
    assert set(kept["near_duplicates"]) - set(kept["benchmark_text"]) == {101, 103} & set(kept["near_duplicates"]) != set()
    assert set(kept["source_mix"]) <= set(kept["benchmark_text"]) and max(kept["source_mix"].values()) <= 2
    assert kept["sharding"] == kept["source_mix"]
    shards = {(r.doc_id, r.shard) for r in docs.collect()}
    assert len(shards) == len(kept["sharding"]) and {s for _, s in shards} == set(range(corpus_pipeline.SHARDS))


def test_no_documents_give_no_shards(spark, scratch):
    write_tables(spark, f"{scratch}/full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
