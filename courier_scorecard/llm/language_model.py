"""Text probabilities from a log-bilinear language model.

The model predicts a word's class from the two words before it. The most frequent words are
classes of their own; all others share classes by how they begin, and inside a class their
counts decide. Word, vocabulary and context counts cover all training documents; the model's vectors
are trained on the counted contexts by noise-contrastive estimation, and one batched matrix
product then gives every context's normalised log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import store
from .text_arrays import RollingHash, word_blocks

OWN_CLASSES = 96        # most frequent words, the end of a text included
SHARED_CLASSES = 32     # for all other words; a power of two
CLASSES = OWN_CLASSES + SHARED_CLASSES
COMMON_WORDS = 100_000  # counts that are broadcast; rarer words are joined
WIDTH = 24              # of the word vectors
STEPS, NOISE = 500, 8

END = np.int64(-SHARED_CLASSES)  # stands for the end of a text; its low bits are those of class 0


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, words and text ends in order, row offsets) of each block.

    A word's low bits are replaced by its shared class, taken from its first bytes.
    """
    for words in word_blocks(texts):
        begin = RollingHash(words.data).of(words.start, np.minimum(words.start + 2, words.end))
        keys = (words.hashes & ~np.uint64(SHARED_CLASSES - 1)) | (begin & np.uint64(SHARED_CLASSES - 1))
        yield (words.first_row, np.insert(keys.view(np.int64), words.offsets[1:], END),
               words.offsets + np.arange(words.rows + 1))


@dataclass
class Vocabulary:
    """Counts of the commonest training words, and totals of all of them."""

    words: np.ndarray      # sorted
    counts: np.ndarray
    own: np.ndarray        # sorted keys of the words with a class of their own
    tokens: int
    distinct: int
    shared_tokens: np.ndarray
    shared_distinct: np.ndarray

    def classes(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, keys), len(self.own) - 1)
        return np.where(self.own[at] == keys, at, OWN_CLASSES + (keys & (SHARED_CLASSES - 1)))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, tokens, _ in _tokens(batch["text"]):
            key, n = np.unique(tokens, return_counts=True)
            keys.append(key)
            counts.append(n)
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["word", "n"])


def _contexts(keys: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """One number for the classes of each token and the two before it; texts begin after an end."""
    classes = vocabulary.classes(keys)
    end = vocabulary.classes(np.array([END]))[0]
    before = np.concatenate([[end], classes[:-1]])
    second = np.concatenate([[end, end], classes[:-2]])[:len(classes)]
    second[offsets[:-1]] = end
    return (second * CLASSES + before) * CLASSES + classes


def _count_contexts(batches: Iterable[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES ** 3, dtype=np.int64)
    for batch in batches:
        for _, keys, offsets in _tokens(batch["text"]):
            found, n = np.unique(_contexts(keys, offsets, vocabulary.value), return_counts=True)
            total[found] += n
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["context", "n"])


def train(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 P(class | two classes before), shaped (second before, before, class).

    Every step weighs each counted context by its count and tells it apart from NOISE classes in
    proportion to their overall frequency, so no context is left to chance; weights follow Adam.
    """
    draw = np.random.default_rng(3)
    overall = np.bincount(contexts % CLASSES, counts, CLASSES) + 0.5
    overall /= overall.sum()
    values = {"far": draw.normal(0, 0.1, (CLASSES, WIDTH)), "near": draw.normal(0, 0.1, (CLASSES, WIDTH)),
              "out": draw.normal(0, 0.1, (CLASSES, WIDTH)), "bias": np.log(overall)}
    values = {k: v.astype(np.float32) for k, v in values.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    pairs, row = np.unique(contexts // CLASSES, return_inverse=True)
    seen = np.zeros((len(pairs), CLASSES), dtype=np.float32)
    seen[row, contexts % CLASSES] = counts / max(counts.sum(), 1)
    noise = NOISE * seen.sum(axis=1, keepdims=True) * overall.astype(np.float32)
    both, offset = seen + noise, np.log(NOISE * overall).astype(np.float32)
    second, before = pairs // CLASSES, pairs % CLASSES
    of_second, of_before = (np.eye(CLASSES, dtype=np.float32)[:, x] for x in (second, before))
    for step in range(1, STEPS + 1 if len(counts) else 1):
        context = values["far"][second] + values["near"][before]
        error = context @ values["out"].T
        error += values["bias"] - offset
        # both / (1 + exp(-logit)) - seen, in place
        np.exp(np.negative(np.maximum(error, -80, out=error), out=error), out=error)
        error += 1
        np.divide(both, error, out=error)
        error -= seen
        to_context = error @ values["out"]
        slopes = {"far": of_second @ to_context, "near": of_before @ to_context,
                  "out": error.T @ context, "bias": error.sum(axis=0)}
        for k, (mean, square) in moments.items():
            mean += 0.1 * (slopes[k] - mean)
            square += 0.001 * (slopes[k] ** 2 - square)
            rate = 0.05 * (1 - step / (STEPS + 1))
            values[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    context = (values["far"][:, None] + values["near"][None]).reshape(-1, WIDTH)
    logits = (context @ values["out"].T + values["bias"]).astype(np.float64)
    logits -= logits.max(axis=1, keepdims=True)
    return ((logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32).ravel()


def _score(batches: Iterable[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per text: token count, what is known here of both scores, and the rarer words to look up."""
    vocabulary, chances = model.value
    floor = np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    shared_floor = np.log10(vocabulary.shared_tokens + 0.5 * (vocabulary.shared_distinct + 1))
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        rare_rows, rare_words, rare_counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, keys, offsets in _tokens(batch["text"]):
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            contexts = _contexts(keys, offsets, vocabulary)
            shared = contexts % CLASSES - OWN_CLASSES
            at = np.minimum(np.searchsorted(vocabulary.words, keys), max(len(vocabulary.words) - 1, 0))
            here = vocabulary.words[at] == keys if len(vocabulary.words) else np.zeros(len(keys), dtype=bool)
            inside = np.where(here, np.log10(vocabulary.counts[at] + 0.5), 0.0) if len(vocabulary.words) else np.zeros(len(keys))
            score = chances[contexts] + np.where(shared >= 0, inside - shared_floor[np.maximum(shared, 0)], 0.0)
            n = len(offsets) - 1
            for column, values in zip(columns, (np.diff(offsets), np.bincount(row, here, n).astype(np.int64),
                                                np.bincount(row, inside - floor, n), np.bincount(row, score, n))):
                column.append(values)
            if vocabulary.distinct > len(vocabulary.words):
                pairs, n = np.unique(np.stack([row[~here] + first, keys[~here]], axis=1), axis=0, return_counts=True)
                rare_rows.append(pairs[:, 0])
                rare_words.append(pairs[:, 1])
                rare_counts.append(n)
        offsets = np.searchsorted(np.concatenate(rare_rows), np.arange(len(batch) + 1))
        rare = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (rare_words, rare_counts)], ["word", "n"])
        kinds = (np.int64, np.int64, np.float64, np.float64)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["id"], batch["held_out"],
             *[pa.array(np.concatenate(c) if c else np.empty(0), pa.from_numpy_dtype(k)) for c, k in zip(columns, kinds)],
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare)],
            ["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    shared = F.col("word").bitwiseAND(F.lit(SHARED_CLASSES - 1))
    common = counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, n = common["word"].to_numpy(), common["n"].to_numpy()
    own = np.sort(words[:OWN_CLASSES]) if len(words) else np.array([END])
    order = np.argsort(words)
    totals = (counts.where(~F.col("word").isin(own.tolist())).groupBy(shared.alias("class"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect())
    shared_tokens, shared_distinct = np.zeros(SHARED_CLASSES), np.zeros(SHARED_CLASSES)
    for r in totals:
        shared_tokens[r["class"]], shared_distinct[r["class"]] = r["n"], r["words"]
    everything = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return Vocabulary(words[order], n[order], own, *everything, shared_tokens, shared_distinct)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of `docs`.

    The model learns from the rows where `held_out` is not true. Tokens are the words of a text, in
    lower case, and one end; null texts are empty. `n_known` counts the tokens seen in
    training. `base_score` is the log10 probability of the tokens by their smoothed counts
    alone, `score` that by the model. Without training rows every word is equally unknown.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("string").alias("text"))
    learned = rows.where("not held_out").select("text")
    counts = store(learned.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    vocabulary = _vocabulary(counts)
    send = docs.sparkSession.sparkContext.broadcast
    contexts = (learned.mapInArrow(partial(_count_contexts, vocabulary=send(vocabulary)), "context long, n long")
                .groupBy("context").agg(F.sum("n").alias("n")).orderBy("context").toArrow())
    model = send((vocabulary, train(contexts["context"].to_numpy(), contexts["n"].to_numpy())))

    id_type = rows.schema["id"].dataType.simpleString()
    scored = store(rows.mapInArrow(partial(_score, model=model), f"row long, id {id_type}, held_out boolean, n_tokens long, n_known long, "
                                   "base double, score double, rare array<struct<word:long,n:long>>"), "scored")
    looked_up = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
                 .join(counts, "word", "left").groupBy("row")
                 .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                      F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known")))
    if vocabulary.distinct <= len(vocabulary.words):  # every count was at hand; an unseen word has none
        unseen = F.log10(F.lit(0.5)) * (F.col("n_tokens") - F.col("n_known"))
        done = scored.withColumns({"more": unseen, "more_known": F.lit(0)})
    else:
        done = scored.join(looked_up, "row", "left").fillna(0, ["more", "more_known"])
    return done.select("id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).cast("long").alias("n_known"),
                       F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") + F.col("more")).alias("base_score"), (F.col("score") + F.col("more")).alias("score"))
