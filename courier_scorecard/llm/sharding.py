"""Sharding by rendezvous hashing.

Every record key draws a score for every shard and goes to the shard with the highest.
A further shard only takes the keys that it scores highest itself, so no record moves
between the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import store


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key; each shard takes keys in proportion to its positive weight.

    The score of a shard is -weight / ln(u) with u drawn from the hash of key and shard,
    which leaves the relative order of all other shards unchanged when one is added,
    removed or re-weighted. A null key counts as one key of its own.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give at least one shard, all with positive weights")

    def score(shard: int, weight: float) -> Column:
        drawn = F.xxhash64(F.lit(shard), key)
        uniform = (F.shiftrightunsigned(drawn, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(*x) for x in sorted(weights.items())]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... in `order`.

    The rows are range-sorted over many tasks, so a shard of any size is numbered in
    parallel: each task numbers its own rows, and the tasks' counts (one small row per task
    and shard) give the number at which each starts. Rows that are equal in `order` may take
    each other's numbers.
    """
    tie, part, place = "_tie", "_part", "_place"
    keys = [shard, *order, tie]
    ranked = store(rows.withColumn(tie, F.monotonically_increasing_id())
                   .repartitionByRange(*keys).sortWithinPartitions(*keys).drop(tie)
                   .withColumn(place, F.monotonically_increasing_id())
                   .withColumn(part, F.spark_partition_id()), "slots")
    runs = ranked.groupBy(shard, part).agg(F.count("*").alias("_rows"), F.min(place).alias("_first"))
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(shard, part, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_start"))
    return (ranked.join(starts, [shard, part]).withColumn(slot, F.col(place) + F.col("_start"))
            .drop(part, place, "_start"))


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every row of `docs`.

    Equal weights; `grown_shard` is the shard the document would have with one shard more:
    its own, or the new one. `size` is the text's bytes plus one for its end. A null text has
    no bytes and checksum 0. Rows with equal ids share a shard, null ids too.
    """
    text, key = F.col(text_column).cast("string"), F.col(id_column)
    rows = docs.select(
        key.alias("doc_id"),
        (text_bytes(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, dict.fromkeys(range(shards), 1.0)).alias("shard"),
        shard_of(key, dict.fromkeys(range(shards + 1), 1.0)).alias("grown_shard"))
    return with_slots(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
