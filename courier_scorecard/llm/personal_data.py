"""Personal data in texts by weak supervision.

Strict patterns find emails, IP addresses, card and phone numbers. Looser patterns propose
further spans (spelled-out emails, phone and card numbers that run into other digits, mistyped ones).
On every proposal three kinds of labelers vote: the strict patterns, gazetteers of known
endings and prefixes, and the words around it. Expectation-maximisation estimates from the
counted votes of all documents how reliable each labeler is. The resulting probabilities label
all spans, and from these a naive Bayes classifier learns how the written form of a span and the
words around it speak for or against personal data. It decides on the proposals.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import store

KINDS = ("email", "ip", "card", "phone")
ACCEPTED = 0.9  # probability from which a proposed span is added
FEATURES = 1 << 16  # buckets of span features; the driver holds one weight for each
DOUBT = 20.0  # spans of average kind that each feature is thought to have been seen with beforehand

# Each pattern is entered only where a match can begin, so long runs cost linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")

_SPELLED = re.compile(r"[\[({]\x20?(?:at|AT|@)\x20?[\])}]\x20?[A-Za-z0-9-]{1,63}"
                      r"(?:\x20?(?:\.|[\[({]\x20?(?:dot|DOT|\.)\x20?[\])}])\x20?[A-Za-z0-9-]{1,63})+")
_PLAIN_PHONE = re.compile(r"(?<![0-9+.-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])(?:[0-9]{2,4}[\x20.-]){1,3}[0-9]{2,5}(?![0-9.-])")
_PLAIN_CARD = re.compile(r"(?<![0-9.-])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9.-])")

# Common top-level domains.
ENDINGS = frozenset("com org net edu gov info io co de fr es it uk us eu".split())
# Words that introduce contact data, by kind.
CUES = {
    "email": frozenset("email e-mail mail contact write correo courriel kontakt".split()),
    "ip": frozenset("ip host server address login from".split()),
    "card": frozenset("card visa mastercard credit payment tarjeta carte karte".split()),
    "phone": frozenset("phone tel telephone call mobile fax cell telefon telefono numero".split()),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def strict_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """((kind, start, end) of the valid matches, and of those that fail their kind's check)."""
    good, bad = [], []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                good.append((0, start, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        parts = m[0].split(".")
        (good if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts) else bad).append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19:
                (good if luhn(digits) else bad).append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                good.append((3, *m.span()))
    return good, bad


def proposals(text: str, good: list, bad: list) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, votes) of the strict spans and of looser ones that touch none of them."""
    spans = [(*s, 1) for s in good] + [(*s, 0) for s in bad]
    taken = bytearray(len(text))
    for _, a, b in good + bad:
        taken[a:b] = b"\1" * (b - a)

    def free(start: int, end: int) -> bool:
        return not any(taken[start:end])

    if "at" in text or "AT" in text or "@" in text:
        last = 0
        for m in _SPELLED.finditer(text):
            start = m.start() - (text[m.start() - 1:m.start()] == " ")
            end = start
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < end and free(start, m.end()):
                spans.append((0, start, m.end(), 0))
                last = m.end()
    for m in _PLAIN_PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15 and free(*m.span()):
            spans.append((3, *m.span(), 0))
    for m in _PLAIN_CARD.finditer(text):
        if luhn(re.sub("[^0-9]", "", m[0])) and free(*m.span()):
            spans.append((2, *m.span(), 0))
    return [(kind, start, end, strict + 2 * _known(kind, text[start:end]) + 4 * _cued(kind, text, start))
            for kind, start, end, strict in spans]


def _known(kind: int, span: str) -> int:
    """Gazetteer vote: a known domain ending, a usual prefix, a right check digit."""
    if kind == 0:
        return int(re.split(r"[^A-Za-z0-9]+", span.rstrip(")]} "))[-1].lower() in ENDINGS)
    if kind == 1:
        return int(not re.search(r"(?:^|\.)0[0-9]", span))
    if kind == 2:
        return int(span[0] in "3456" and luhn(re.sub("[^0-9]", "", span)))
    return int(span[0] in "+(")


def _cued(kind: int, text: str, start: int) -> int:
    """Context vote: one of the three words before the span announces its kind."""
    words = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*", text[max(0, start - 40):start].lower())
    return int(not CUES[KINDS[kind]].isdisjoint(words[-3:]))


def _features(kind: int, text: str, start: int, end: int) -> list[int]:
    """Buckets of the span's written form, and of the two words before and the one after it."""
    form = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", text[start:end]))
    before = re.findall(r"\w+", text[max(0, start - 40):start].lower())[-2:]
    after = re.findall(r"\w+", text[end:end + 40].lower())[:1]
    named = [f"form {form}", *(f"before {w}" for w in before), *(f"after {w}" for w in after)]
    return sorted({zlib.crc32(f"{kind} {name}".encode("utf-8", "replace")) % FEATURES for name in named})


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["kind", "start", "end", "votes", "features"]
    kind = pa.list_(pa.struct([*((n, pa.int32()) for n in names[:4]), (names[4], pa.list_(pa.int32()))]))
    for batch in batches:
        found = []
        for text in batch["text"]:
            text = text.as_py() or ""
            good, bad = strict_spans(text)
            found.append([dict(zip(names, (*s, _features(*s[:1], text, *s[1:3])))) for s in sorted(proposals(text, good, bad))])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, kind)], ["id", "found"])


def estimate(counts: dict[tuple[int, int], int], rounds: int = 50) -> dict[tuple[int, int], float]:
    """Probability that a span with these (kind, votes) is personal data.

    Expectation-maximisation over the counted votes gives every labeler a rate of voting for true
    and for false spans; the strict patterns are taken to be right when they accept.
    """
    if not counts:
        return {}
    keys = sorted(counts)
    n = np.array([counts[k] for k in keys], dtype=float)
    votes = np.array([[v >> i & 1 for i in range(3)] for _, v in keys], dtype=float)
    truth = np.where(votes[:, 0] == 1, 1.0, (votes[:, 1:].sum(axis=1) + 0.2) / 3)
    for _ in range(rounds):
        prior = (truth @ n + 1) / (n.sum() + 2)
        for_true = ((n * truth) @ votes + 1) / (n @ truth + 2)
        for_false = ((n * (1 - truth)) @ votes + 0.2) / (n @ (1 - truth) + 2)
        yes = prior * np.prod(np.where(votes == 1, for_true, 1 - for_true), axis=1)
        no = (1 - prior) * np.prod(np.where(votes == 1, for_false, 1 - for_false), axis=1)
        truth = np.where(votes[:, 0] == 1, 1.0, yes / (yes + no))
    return dict(zip(keys, truth.tolist()))


def _log_odds(yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    return np.log(yes) - np.log(no)


def _accept(batches: Iterable[pa.RecordBatch], chance: dict[tuple[int, int], float],
            weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keep the strict spans and the proposals that the classifier finds likely enough."""
    least = _log_odds(ACCEPTED, 1 - ACCEPTED)
    start = {k: _log_odds(p + 1e-9, 1 - p + 1e-9) for k, p in chance.items()}
    for batch in batches:
        spans = [[s for s in found if s["votes"] & 1 or start[s["kind"], s["votes"]] + weights[s["features"]].sum() >= least]
                 for found in batch["found"].to_pylist()]
        plain = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))
        base = [[s for s in found if s["votes"] & 1] for found in spans]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(base, plain), pa.array(spans, plain)], ["id", "base", "spans"])


def learn_weights(found: DataFrame, counts: dict[tuple[int, int], int],
                  chance: dict[tuple[int, int], float]) -> np.ndarray:
    """How much each feature raises the log-odds that a span is personal data, over all spans in `found`."""
    weights = np.zeros(FEATURES)
    if not counts:
        return weights
    share = {}
    for kind in {k for k, _ in counts}:
        of_kind = [(n, chance[k]) for k, n in counts.items() if k[0] == kind]
        share[kind] = (sum(n * p for n, p in of_kind) + 1) / (sum(n for n, _ in of_kind) + 2)
    known = found.sparkSession.createDataFrame([(*k, p, share[k[0]]) for k, p in chance.items()],
                                               "kind int, votes int, chance double, share double")
    seen = (found.select(F.explode("found").alias("s")).select("s.kind", "s.votes", F.explode("s.features").alias("feature"))
            .groupBy("feature", "kind", "votes").count().join(F.broadcast(known), ["kind", "votes"])
            .groupBy("feature").agg(F.sum(F.col("count") * F.col("chance")).alias("yes"), F.sum("count").alias("n"),
                                    (F.sum(F.col("count") * F.col("share")) / F.sum("count")).alias("share")).toArrow())
    feature, yes, n, usual = (seen[c].to_numpy() for c in ("feature", "yes", "n", "share"))
    weights[feature] = _log_odds(yes + DOUBT * usual, n - yes + DOUBT * (1 - usual)) - _log_odds(usual, 1 - usual)
    return weights


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, base, spans) of every row of `docs`.

    `base` holds the (kind, start, end) of all strict matches, `spans` these and the accepted
    proposals; `kind` indexes KINDS, positions count code points and `end` is exclusive. Both
    are sorted by kind, then start. Null and empty texts hold nothing. Votes and features are counted
    over all documents; the driver gets at most 8 rows per kind and one per feature bucket.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = "array<struct<kind:int,start:int,end:int,votes:int,features:array<int>>>"
    id_ = f"id {rows.schema['id'].dataType.simpleString()}"
    found = store(rows.mapInArrow(_spans, f"{id_}, found {kind}"), "spans")
    counted = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    counts = {(r["kind"], r["votes"]): r["count"] for r in counted}
    chance = estimate(counts)
    plain = "array<struct<kind:int,start:int,end:int>>"
    return found.mapInArrow(partial(_accept, chance=chance, weights=learn_weights(found, counts, chance)),
                            f"{id_}, base {plain}, spans {plain}")
