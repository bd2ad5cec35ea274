"""From raw documents to training shards.

Five stages clean a folder's `documents`: toxic documents go, one document of each group of
near-duplicates stays, documents that repeat benchmark text go, the sources are mixed to
their target weights, and the result is dealt to shards.

Null and empty texts are neither toxic nor copies nor leaks, and stay until the mix, which has no
words to take from them. Rows repeated in full are copies, of which one stays. All other columns are
carried along, whatever their names. Without documents every stage gives an empty table.

    run(spark, folder)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier_scorecard.llm.decontamination import find_benchmark_text
from courier_scorecard.llm.mixing import mix_sources
from courier_scorecard.llm.near_duplicates import drop_near_duplicates
from courier_scorecard.llm.sharding import shard_of
from courier_scorecard.llm.storage import store
from courier_scorecard.llm.toxicity import fit_toxicity

SHARDS = 8


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are likelier clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.score(docs).where("score < 0.5").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def reject_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that repeat no ten consecutive words of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("covered") == 0).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    mixed = mix_sources(docs).where("times > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the number of their shard, which takes the place of a column `shard`.

    Documents taken twice go to one shard, as do all without an id.
    """
    return docs.withColumn("shard", shard_of(F.col("doc_id"), dict.fromkeys(range(SHARDS), 1.0)))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_text", reject_benchmark_text),
    ("source_mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's `documents`, each to what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
