"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word beginnings is learned from labelled texts. The features are the densities
of lexicon words, their nearness to second-person words, and the rates of capitals,
punctuation and obfuscated words. The trees' raw scores are calibrated by isotonic
regression. Lexicon, trees and calibration each learn from their own part of the labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import store
from .text_arrays import SPACES, RollingHash, Words, word_blocks

# Labelled texts used for fitting, at most, half of them toxic if there are as many.
TRAINING_TEXTS = 24_000
LEXICON_SIZE = 2_000
# Bytes of a word that stand for it; shorter words stand for themselves.
BEGINNINGS = (4, 5, 7)

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours u du dich dir dein ihr euch tu te toi vous votre tú ti usted vosotros".split()

FEATURES = ("hit_rate", "hits", "weight_rate", "weight_most", "strong_hits", "near_second_person",
            "capitals", "punctuation", "exclamation", "obfuscated", "words", "word_length")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[*b"0123456789@$*#!"]] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*b".,;:!?\"'()-"]] = True


def _trim(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' byte ranges without one mark before and two behind them."""
    start, end = words.start.copy(), words.end.copy()
    start += _MARKS[words.data[start]] & (end - start > 1)
    for _ in range(2):
        end -= _MARKS[words.data[end - 1]] & (end - start > 1)
    return start, end


def _beginnings(words: Words) -> np.ndarray:
    """Hashes of each word's beginnings and of the whole word, one column each."""
    start, end = _trim(words)
    of = RollingHash(words.data).of
    return np.stack([*(of(start, np.minimum(end, start + n)) for n in BEGINNINGS), of(start, end)], axis=1)


def _evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, toxic, n): the texts of a batch that hold a word beginning, by label."""
    for batch in batches:
        toxic, found = batch["toxic"].to_numpy(), []
        for words in word_blocks(batch["text"]):
            row = np.searchsorted(words.offsets, np.arange(len(words.start)), side="right") - 1
            stems = _beginnings(words)
            pairs = np.stack([np.repeat(row, stems.shape[1]).astype(np.uint64), stems.ravel()], axis=1)
            order = np.lexsort([pairs[:, 0], pairs[:, 1]])
            pairs = pairs[order]
            new = np.ones(len(pairs), dtype=bool)
            new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
            found.append(np.stack([pairs[new, 1], toxic[words.first_row + pairs[new, 0].astype(np.int64)].astype(np.uint64)], axis=1))
        if found:
            found = np.concatenate(found)
            for label in (0, 1):
                stem, n = np.unique(found[found[:, 1] == label, 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), pa.array(np.full(len(stem), label)), pa.array(n)],
                                                 ["stem", "toxic", "n"])


def _features(words: Words, raw: np.ndarray, lexicon: np.ndarray, weights: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text of a block; `raw` is the text before lower-casing."""
    out = np.zeros((words.rows, len(FEATURES)))
    sizes = np.diff(words.offsets)

    def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
        return total[offsets[1:]] - total[offsets[:-1]]

    weight = np.zeros(len(words.start))
    person = np.zeros(len(words.start), dtype=bool)
    if len(words.start):
        stems = _beginnings(words)
        if len(lexicon):
            at = np.minimum(np.searchsorted(lexicon, stems), len(lexicon) - 1)
            weight = np.where(lexicon[at] == stems, weights[at], 0.0).max(axis=1)
        person = np.isin(stems[:, -1], persons)
    hit = weight > 0
    near = np.convolve(person, np.ones(9), "same") > 0 if len(person) >= 9 else np.full(len(person), person.any())
    start, end = _trim(words) if len(words.start) else (words.start, words.end)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
    mixed = (symbols[end] > symbols[start]) & (letters[end] > letters[start])
    per_word, per_byte = np.maximum(sizes, 1), np.maximum(np.diff(words.text_offsets), 1)
    out[:, 0] = per_text(hit, words.offsets) / per_word
    out[:, 1] = np.log1p(per_text(hit, words.offsets))
    out[:, 2] = per_text(weight, words.offsets) / per_word
    filled = sizes > 0
    if filled.any():
        out[filled, 3] = np.maximum.reduceat(weight, words.offsets[:-1][filled])
    out[:, 4] = np.log1p(per_text(weight >= 3, words.offsets))
    out[:, 5] = per_text(hit & near, words.offsets) / per_word
    out[:, 6] = per_text((raw >= 65) & (raw <= 90), words.text_offsets) / per_byte
    out[:, 7] = per_text(_MARKS[raw], words.text_offsets) / per_byte
    out[:, 8] = per_text(raw == 33, words.text_offsets) / per_byte
    out[:, 9] = per_text(mixed, words.offsets) / per_word
    out[:, 10] = np.log1p(sizes)
    out[:, 11] = per_text(words.end - words.start, words.offsets) / per_word
    return out


def _describe(batches: Iterable[pa.RecordBatch], text: str, lexicon: Broadcast) -> Iterator[pa.RecordBatch]:
    stems, weights = lexicon.value
    persons = np.concatenate([w.hashes for w in word_blocks(pa.array(SECOND_PERSON), SPACES)])
    for batch in batches:
        column = batch["text"] if text == "text" and "text" in batch.schema.names else pc.struct_field(batch["doc"], text)
        rows = [_features(words, words.raw, stems, weights, persons) for words in word_blocks(column)]
        rows = np.concatenate(rows) if rows else np.empty((0, len(FEATURES)))
        features = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, len(FEATURES)), pa.int32()), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, features], [*batch.schema.names, "features"])


def _described(rows: DataFrame, text_column: str, lexicon: Broadcast) -> DataFrame:
    schema = T.StructType([*rows.schema.fields, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(partial(_describe, text=text_column, lexicon=lexicon), schema)


def _part(column: Column, seed: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(parts))


@dataclass
class ToxicityModel:
    """A fitted lexicon, its trees and their calibration."""

    lexicon: Broadcast
    trees: PipelineModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Every row of `docs` as (doc, score): the whole row and its chance of being toxic, 0 to 1.

        Null texts are scored as empty ones. If the labels held one class only, every score is its rate.
        """
        rows = docs.withColumn(text_column, F.col(text_column).cast("string")).select(F.struct("*").alias("doc"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.base_rate))
        described = _described(rows, text_column, self.lexicon)
        raw = _raw(self.trees, described).select("doc", "raw")
        return self.calibration.transform(raw).select(
            "doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction") + F.tanh("raw") * 1e-4)).alias("score"))


def _raw(trees: PipelineModel, described: DataFrame) -> DataFrame:
    wide = described.select("*", *[F.col("features")[i].alias(f"_{name}") for i, name in enumerate(FEATURES)])
    return trees.transform(wide).withColumn("raw", vector_to_array("rawPrediction")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from the labelled rows of `docs`, at most `training_texts` of them.

    Rows of `labels` without an id or label are ignored; an id labelled twice counts as toxic if
    any of its labels says so. Which labels are used depends on their ids alone.
    """
    labels = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("label_id")).agg((F.max(label_column) > 0).cast("long").alias("toxic")))
    chosen = None
    for toxic in (1, 0):
        some = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("label_id"), "label_id").limit(training_texts // 2)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select(F.col(id_column).alias("label_id"), F.col(text_column).cast("string").alias("text"))
    # The sample's size is bounded by the parameter, so only its few ids travel to the texts.
    sample = store(texts.join(F.broadcast(chosen), "label_id"), "labelled")
    counts = dict(sample.groupBy("toxic").count().collect())
    spark = docs.sparkSession
    if len(counts) < 2:
        return ToxicityModel(spark.sparkContext.broadcast(None), None, None, float(1 in counts))

    part = _part(F.col("text"), 1, 5)  # copies of a text fall into one part
    lexicon = spark.sparkContext.broadcast(_lexicon(sample.where(part < 2)))
    described = store(_described(sample, "text", lexicon).select("toxic", "features", part.alias("part")).coalesce(4), "toxicity-features")
    wide = described.select("*", *[F.col("features")[i].alias(f"_{name}") for i, name in enumerate(FEATURES)])
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="dense"),
        GBTClassifier(featuresCol="dense", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1),
    ]).fit(wide.where("part in (2, 3)"))
    rate = labels.agg(F.avg("toxic")).first()[0]
    share = counts[1] / (counts[0] + counts[1])
    weight = F.when(F.col("toxic") == 1, rate / share).otherwise((1 - rate) / (1 - share))
    held = _raw(trees, described.where("part = 4")).select("raw", F.col("toxic").cast("double").alias("toxic"), weight.alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight").fit(held)
    return ToxicityModel(lexicon, trees, calibration, rate)


def _lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The word beginnings that speak most clearly for toxic texts, sorted, with their log-odds."""
    totals = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    odds = F.log((F.col("yes") + 0.5) / toxic) - F.log((F.col("no") + 0.5) / clean)
    surprise = odds / F.sqrt(1 / (F.col("yes") + 0.5) + 1 / (F.col("no") + 0.5))
    found = (sample.mapInArrow(_evidence, "stem long, toxic long, n long").groupBy("stem")
             .agg(F.sum(F.col("n") * F.col("toxic")).alias("yes"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("no"))
             .where("yes >= 3").select("stem", odds.alias("odds"), surprise.alias("surprise"))
             .where("odds > 1 and surprise > 3").orderBy(F.desc("surprise"), "stem").limit(LEXICON_SIZE).toArrow())
    stems, weights = found["stem"].to_numpy().view(np.uint64), found["odds"].to_numpy()
    order = np.argsort(stems)
    return stems[order], weights[order]
