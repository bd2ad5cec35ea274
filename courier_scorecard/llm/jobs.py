"""Ready-to-run jobs over a folder of training-data tables.

Each takes (spark, folder) and returns one row per document, line of a document or vector, with whole texts
replaced by counts, digests and decisions. The folder holds `documents` (doc_id, text, lang,
source, n_chars), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import find_benchmark_text
from .language_model import score_texts
from .line_duplicates import duplicate_lines_by_document
from .manifest import folded_root, merkle_witnesses, row_digest, witness_digest
from .mixing import mix_sources
from .near_duplicates import near_duplicate_components
from .near_vectors import near_vector_components
from .nearest_vectors import nearest_vectors
from .personal_data import KINDS, find_personal_data
from .repeated_text import find_repeated_text
from .sharding import shard_documents
from .token_alignment import TokenAlignment
from .toxicity import fit_toxicity

SHARDS = 8
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str = "doc_id") -> Column:
    """One of FOLDS folds, from the id alone."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(FOLDS))


def digest(parts: Column) -> Column:
    """Lower-case hex SHA-256 of the comma-joined strings."""
    return F.sha2(F.concat_ws(",", parts), 256)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    found = near_duplicate_components(table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document.

    The counts and `base_sha256` cover the strict matches, `spans` the accepted proposals too.
    """
    found = find_personal_data(table(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, digest(written("base")).alias("base_sha256"),
                        F.concat_ws(",", written("spans")).alias("spans"))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every distinct line of every document, and whether it is the one to keep.

    `first_doc_id` is the first document that holds the line.
    """
    found = duplicate_lines_by_document(table(spark, folder, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "least_id": "first_doc_id"})


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the labels of fold 0."""
    documents = table(spark, folder, "documents")
    model = fit_toxicity(documents, table(spark, folder, "labels").where(fold() != 0))
    scored = model.score(documents.select("doc_id", "text"))
    return scored.select("doc.doc_id", "score").select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 3, 1, 2, ... takes."""
    mixed = mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item."""
    found = find_benchmark_text(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    n_hit = F.size("covered").cast("long")
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        digest(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a language model that has not seen fold 1."""
    return score_texts(table(spark, folder, "documents"), fold() == 1).withColumnRenamed("id", "doc_id")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that occur earlier."""
    found = find_repeated_text(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every vector."""
    return near_vector_components(table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    return shard_documents(table(spark, folder, "documents"), SHARDS)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle root of all documents, and a check of every document against it.

    To show that the check works, the text of every fifth document (by its id's hash) is lower-cased first.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = row_digest([*map(F.col, fields), F.translate("text", capitals, capitals.lower())])
    leaves = table(spark, folder, "documents").select(
        "doc_id", "source", row_digest([*map(F.col, fields), F.col("text")]).alias("leaf"), F.when(fold() == 0, altered).alias("altered"))
    found = merkle_witnesses(leaves).withColumn("folded_root", folded_root(F.coalesce("row.altered", "row.leaf"), F.col("witness")))
    return found.select("row.doc_id", "row.leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document.

    `tokenizers` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    ranks, model = (files / name for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    found = TokenAlignment(table(spark, folder, "documents"), ranks.read_bytes(), model.read_bytes())
    return found.documents.withColumnRenamed("id", "doc_id")
