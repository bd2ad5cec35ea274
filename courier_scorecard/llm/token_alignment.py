"""Which tokens of two tokenizers stand for the same text.

Every text is encoded by a byte-level vocabulary (side A) and by a sentence-piece model (side
B). Wherever tokens of both end at the same byte, the text is cut; tokens between two cuts
are linked with each other. Corpus-wide, a pair of token ids counts the documents that link it.

Counting is external. Tasks cut their documents into blocks of at most `BLOCK_BYTES` of text and
write each block's sorted pair-document records as compressed runs, with the block's own count
of every pair. Only those counts are partitioned by pair, merged and summed by Spark's sorting
shuffle; taken by side A they give each id's highest count. The totals then stream back to the
blocks, where every document adds up those of its own links.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import sorted_groups
from .storage import store

BLOCK_BYTES = 4_000_000
# How byte-level vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "which binary, times binary, a array<int>, b array<int>, documents array<long>")


class Tokenizers:
    """Both encoders, with the bytes of each token and its number as text."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [self._bytes(i) for i in range(self.b.get_piece_size())]
        self.size_a = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        for token, rank in tokens.items():
            self.size_a[rank] = len(token)
        self.size_b = np.array([len(b) for b in self.bytes_b])
        # Row 0 for tokens with more of their side to come in the group, row 1 for the last.
        self.text_a, self.text_b = (np.array([[b"%d%s" % (i, end) for i in range(n)] for end in ends])
                                    for n, ends in ((len(self.size_a), (b",", b"|")), (len(self.size_b), (b",", b";"))))

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if a side does not give back a space and the text."""
        none = np.empty(0, dtype=np.int64)
        if not text:
            return none, none
        a, b = self.a.encode_to_numpy(" " + text, disallowed_special=()), self.b.encode(text, num_threads=1)
        whole = (" " + text).encode()
        # Side A only joins neighbouring bytes, so equal length means equal bytes.
        if self.size_a[a].sum() != len(whole) or b"".join([self.bytes_b[i] for i in b]) != whole:
            return none, none
        return a.astype(np.int64), np.array(b, dtype=np.int64)


tokenizers = lru_cache(maxsize=2)(Tokenizers)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    """Ids and texts of the rows, in blocks of at most BLOCK_BYTES of text or a single longer text."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        size = np.cumsum([len(t or "") + 1 for t in texts])
        start = 0
        while start < len(texts):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + BLOCK_BYTES, side="right")))
            yield batch["id"].slice(start, end - start), texts[start:end]
            start = end


def _align(batches: Iterable[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    """For each block one row with its pairs, and one row for each of its documents."""
    coders, schema = tokenizers(ranks, model), None
    task, pack = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1)
    for n, (ids, texts) in enumerate(_blocks(batches)):
        found = align(texts, coders)
        rows = len(texts)
        block = (task << 32) + n
        bounds = found["bounds"]
        which = [found["which"][a:b] for a, b in zip(bounds, bounds[1:])]
        # Ascending, so differences are small.
        which = [pack.compress(np.diff(w, prepend=0).astype(np.int32).tobytes()) for w in which]
        times = [pack.compress(found["times"][a:b].astype(np.int32).tobytes()) for a, b in zip(bounds, bounds[1:])]
        null = {"a": pa.int32(), "b": pa.int32(), "documents": pa.int64()}
        documents = [pa.array(np.full(rows, block)), ids, *(pa.array(found[c]) for c in COUNTS), pa.array(found["sha256"], pa.string()),
                     pa.array(which, pa.binary()), pa.array(times, pa.binary()), *(pa.nulls(rows, pa.list_(t)) for t in null.values())]
        names = ["block", "id", *COUNTS, "groups_sha256", "which", "times", *null]
        documents = pa.RecordBatch.from_arrays(documents, names)
        yield documents
        schema = schema or documents.schema
        yield pa.RecordBatch.from_pylist([{"block": block} | {c: found[c] for c in null}], schema)


def align(texts: list[str | None], coders: Tokenizers) -> dict:
    """Groups and links of a block of texts, which are encoded one by one and then cut together."""
    both = [coders.encode(t) for t in texts]
    n_a, n_b = (np.array([len(x[side]) for x in both], dtype=np.int64) for side in (0, 1))
    a, b = (np.concatenate([x[side] for x in both]) for side in (0, 1))
    end_a, end_b = np.cumsum(coders.size_a[a]), np.cumsum(coders.size_b[b])
    ends = np.zeros((end_a[-1] if len(a) else 0) + 1, dtype=np.int8)
    ends[end_a] += 1
    ends[end_b] += 1
    last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    groups = int(last_a.sum())
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b

    # Numbers and signs of both sides, group after group.
    text = np.empty(len(a) + len(b), dtype=max(coders.text_a.dtype, coders.text_b.dtype))
    text[np.arange(len(a)) + first_b[group_a]] = coders.text_a[last_a.astype(int), a]
    text[np.arange(len(b)) + (first_a + in_a)[group_b]] = coders.text_b[last_b.astype(int), b]
    cuts = np.cumsum([0, *(n_a + n_b)])
    sha256 = [hashlib.sha256(text[s:e].tobytes().translate(None, b"\0")[:-1]).hexdigest() if e > s else "" for s, e in zip(cuts, cuts[1:])]

    document = np.repeat(np.arange(len(texts)), n_a)
    links = in_b[group_a]
    offset = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    pair = np.repeat(a, links) * len(coders.size_b) + b[np.repeat(first_b[group_a], links) + offset]
    pairs = len(coders.size_a) * len(coders.size_b)
    records, times = np.unique(np.repeat(document, links) * pairs + pair, return_counts=True)
    distinct, which, documents = np.unique(records % pairs, return_inverse=True, return_counts=True)
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(document[last_a], minlength=len(texts)),
            "n_links": np.bincount(document, weights=links, minlength=len(texts)).astype(np.int64), "sha256": sha256,
            "bounds": np.searchsorted(records, np.arange(len(texts) + 1) * pairs), "which": which, "times": times,
            "a": distinct // len(coders.size_b), "b": distinct % len(coders.size_b), "documents": documents}


def _add_up(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Totals of each document's links; the totals of its block's pairs come first."""
    unpack = zstandard.ZstdDecompressor()
    for group in sorted_groups(batches, ["block"]):
        totals, group = group["totals"][0].values, group.slice(1).combine_chunks()
        count, best = (totals.field(c).to_numpy(zero_copy_only=False) for c in ("documents", "best"))
        sums = []
        for which, times in zip(group["which"].to_pylist(), group["times"].to_pylist()):
            which, times = (np.frombuffer(unpack.decompress(x), dtype=np.int32) for x in (which, times))
            which = np.cumsum(which)
            sums.append((int(times[best[which]].sum()), int((times * count[which]).sum())))
        new = {"n_best": pa.array([s[0] for s in sums], pa.int64()), "count_sum": pa.array([s[1] for s in sums], pa.int64())}
        yield from pa.table([new[n] if n in new else group[n] for n in names], names).to_batches()


class TokenAlignment:
    """The alignment of all texts of `documents`.

    `ranks` and `model` are the contents of a byte-level rank file and of a sentence-piece model
    with byte fallback. Special tokens are never used; their strings are plain text.

    `pairs` has (a, b, documents, best): how many documents link two ids, and whether no other id
    is linked with `a` in more. `documents` has one row for every row of the input: id, numbers
    of tokens, groups and links, links whose pair is `best` (`n_best`), the sum of `documents` over
    all links (`count_sum`), and the SHA-256 of its groups written as `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and those whose tokens do not give the text back, have no tokens:
    zeros and an empty digest. Repeated rows count as documents of their own; a null id stays.
    Other columns are ignored.
    """

    def __init__(self, documents: DataFrame, ranks: bytes, model: bytes, id_column: str = "doc_id", text_column: str = "text"):
        texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        self.aligned = store(texts.mapInArrow(partial(_align, ranks=ranks, model=model), ALIGNED), "token-alignment")

    @property
    def _block_pairs(self) -> DataFrame:
        runs = F.arrays_zip("a", "b", "documents")
        return self.aligned.where("a is not null").select("block", F.posexplode(runs).alias("place", "run")).select("block", "place", "run.*")

    @property
    def pairs(self) -> DataFrame:
        most = F.max("documents").over(Window.partitionBy("a"))
        return (self._block_pairs.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
                .withColumn("best", F.col("documents") == most))

    @property
    def documents(self) -> DataFrame:
        totals = (self._block_pairs.drop("documents").join(self.pairs, ["a", "b"]).groupBy("block")
                  .agg(F.sort_array(F.collect_list(F.struct("place", "documents", "best"))).alias("totals")))
        # Blocks without any link have no totals, but documents.
        totals = self.aligned.where("a is not null").select("block").join(totals, "block", "left").select(
            "block", F.coalesce("totals", F.array().cast(totals.schema["totals"].dataType)).alias("totals"))
        rows = self.aligned.where("a is null").drop("a", "b", "documents").unionByName(totals, allowMissingColumns=True)
        out = ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
        kinds = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in out)
        return (rows.repartition("block").sortWithinPartitions("block", F.col("totals").isNull())
                .mapInArrow(partial(_add_up, names=out), kinds))
