"""Nearest vectors by inner product, found through cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform rotate a direction; its hash is
the axis it then lies nearest to, with the sign. `TABLES` tables file every vector under a
bucket of such hashes. A query looks into every bucket whose axes it lies along far enough,
and the vectors it meets there are ranked by their true inner product.

How far is enough depends on the data, so it is measured: a bounded sample of the queries is
compared with all vectors, and `reach` is set so that the share `recall` of their true
neighbours lies in buckets that are looked into.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .near_vectors import hadamard
from .storage import store

TABLES = 2
SAMPLE = 256          # queries compared with all vectors to set the reach
BUCKET_ROWS = 8192    # one more hash is combined once buckets would hold more than this
BLOCK = 4096          # vectors that one group compares; fuller cells are split


def rotations(x: np.ndarray, hashes: int) -> Iterator[list[np.ndarray]]:
    """For each table, the unit rows of `x` as seen along the signed axes of each hash.

    Column 2 a is the negative direction of axis a, column 2 a + 1 the positive one.
    """
    width = 1 << max(2, (x.shape[1] - 1).bit_length())
    x = np.pad(x / np.linalg.norm(x, axis=1)[:, None], [(0, 0), (0, width - x.shape[1])])
    draw = np.random.default_rng(13)
    for _ in range(TABLES):
        along = []
        for _ in range(hashes):
            y = x
            for _ in range(3):
                y = hadamard(y * draw.choice([-1.0, 1.0], width)) / np.sqrt(width)
            along.append(np.stack([-y, y], axis=2).reshape(len(y), -1))
        yield along


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products; a pair's value does not depend on the rows around it."""
    return (a * b).sum(axis=1)


def _bar(scores: np.ndarray, k: int) -> np.ndarray:
    """Just below the k-th highest score of each row, so that ties and last digits stay in."""
    if scores.shape[1] <= k:
        return np.full(len(scores), -np.finfo(float).max)
    kth = np.partition(scores, -k, axis=1)[:, -k]
    return np.where(np.isfinite(kth), kth - 1e-9 * np.maximum(1, np.abs(kth)), -np.finfo(float).max)


def _measure(batches: Iterable[pa.RecordBatch], sample: np.ndarray, k: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """The k vectors of this partition nearest to each sampled query: query, score, and how far
    the query lies along the likeliest of the buckets that hold the vector."""
    seen = [sample[:0, 0].astype(int), sample[:0], sample[:0, 0]]
    for batch in batches:
        if not len(batch):
            continue
        x = matrix(batch["vector"])
        scores = sample @ x.T
        i, j = np.nonzero(scores >= _bar(scores, k)[:, None])
        seen = [np.concatenate(p) for p in zip(seen, (i, x[j], scores[i, j]))]
        order = np.lexsort((-seen[2], seen[0]))
        place = np.arange(len(order)) - np.searchsorted(seen[0][order], seen[0][order])
        seen = [p[order[place < k]] for p in seen]
    query, x, score = seen
    if not len(query):
        return
    best = np.full(len(query), -np.inf)
    for ours, theirs in zip(rotations(sample, hashes), rotations(x, hashes)):
        best = np.maximum(best, sum(a[query, b.argmax(axis=1)] for a, b in zip(ours, theirs)))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(best)], ["query", "score", "along"])


def _file(batches: Iterable[pa.RecordBatch], hashes: int, reach: float | None, parts: dict) -> Iterator[pa.RecordBatch]:
    """Vectors under the cell (first axis) of their bucket, or queries (with `reach`) under
    every cell that holds a bucket within reach; once for each part of a split cell."""
    for batch in batches:
        for rows in (batch.slice(a, 512) for a in range(0, len(batch), 512)):
            x = matrix(rows["vector"])
            for table, along in enumerate(rotations(x, hashes)):
                if reach is None:
                    row, cell = np.arange(len(x)), along[0].argmax(axis=1)
                    split = np.array([parts.get((table, c), 1) for c in cell.tolist()])
                    part = rows["node"].to_numpy() % split
                    limit = np.zeros(len(x))
                else:
                    rest = sum((a.max(axis=1) for a in along[1:]), np.zeros(len(x)))
                    limit = np.minimum(reach, along[0].max(axis=1) + rest) - 1e-12
                    row, cell = np.nonzero(along[0] + rest[:, None] >= limit[:, None])
                    # Cells without vectors need no query.
                    split = np.array([parts.get((table, c), 0) for c in cell.tolist()], dtype=int)
                    part = np.arange(split.sum()) - np.repeat(np.cumsum(split) - split, split)
                    row, cell, limit = np.repeat(row, split), np.repeat(cell, split), np.repeat(limit[row], split)
                for a in range(0, len(row), 10_000):
                    s = slice(a, a + 10_000)
                    taken = rows.select(["node", "ids", "vector"]).take(pa.array(row[s]))
                    n = len(taken)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, table)), pa.array(cell[s]), pa.array(part[s]),
                         pa.array(np.full(n, int(reach is not None))), pa.array(limit[s]), *taken.columns],
                        ["table", "cell", "part", "kind", "limit", "node", "ids", "vector"])


def _search(batches: Iterable[pa.RecordBatch], k: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """Compare the queries of each cell with the vectors of the buckets they reach.

    Vectors come before queries; only the vectors of one part of a cell are held.
    """
    at, held, ready = None, [], None
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch[c].to_numpy() for c in ("table", "cell", "part", "kind")], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            rows, group, kind = batch.slice(a, b - a), tuple(key[a][:3]), key[a][3]
            if group != at:
                at, held, ready = group, [], None
            if kind == 0:
                held.append(rows)
            elif held:
                ready = ready or _bucketed(pa.Table.from_batches(held).combine_chunks(), group, hashes)
                for c in range(0, len(rows), 512):
                    yield _nearest(rows.slice(c, 512), group, ready, k, hashes)


def _bucketed(vectors: pa.Table, group: tuple, hashes: int) -> tuple:
    """Vectors in order of their bucket, the buckets' limits and further axes, and the ids."""
    x = matrix(vectors["vector"].chunk(0))
    ids = vectors["ids"].to_pylist()
    if hashes == 1:
        return x, ids, [(0, len(x), ())]
    along = next(a for t, a in enumerate(rotations(x, hashes)) if t == group[0])
    axes = np.stack([a.argmax(axis=1) for a in along[1:]], axis=1)
    order = np.lexsort(axes.T)
    axes = axes[order]
    cuts = [0, *(np.flatnonzero((axes[1:] != axes[:-1]).any(axis=1)) + 1), len(x)]
    return x[order], [ids[i] for i in order], [(a, b, tuple(axes[a])) for a, b in zip(cuts, cuts[1:])]


def _nearest(queries: pa.RecordBatch, group: tuple, vectors: tuple, k: int, hashes: int) -> pa.RecordBatch:
    """(node, id, score): for each query, the k ids with the highest inner products met here."""
    x, ids, buckets = vectors
    q, limit, node = matrix(queries["vector"]), queries["limit"].to_numpy(), queries["node"].to_numpy()
    if hashes == 1:
        scores = q @ x.T
    else:
        along = next(a for t, a in enumerate(rotations(q, hashes)) if t == group[0])
        scores = np.full((len(q), len(x)), -np.inf)
        for a, b, axes in buckets:
            reached = np.flatnonzero(along[0][:, group[1]] + sum(y[:, c] for y, c in zip(along[1:], axes)) >= limit)
            scores[reached, a:b] = q[reached] @ x[a:b].T
    i, j = np.nonzero(scores >= _bar(scores, k)[:, None])
    copies = np.array([len(ids[c]) for c in j.tolist()], dtype=int)
    found = np.array([n for c in j.tolist() for n in ids[c]], dtype=np.int64)
    score = np.repeat(_products(q[i], x[j]), copies)
    i = np.repeat(i, copies)
    order = np.lexsort((found, -score, i))
    place = np.arange(len(order)) - np.searchsorted(i[order], i[order])
    order = order[place < k]
    return pa.RecordBatch.from_arrays([pa.array(node[i[order]]), pa.array(found[order]), pa.array(score[order])],
                                      ["node", "id", "score"])


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, node) of the rows that can be compared; equal vectors have one node."""
    column = rows.schema[vector_column].dataType
    kind = "array<float>" if column == T.ArrayType(T.FloatType(), column.containsNull) else "array<double>"
    vector = F.col(vector_column).cast(kind)
    usable = ((F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
              & F.exists(vector, lambda v: v != 0))
    # Adding 0 makes equal vectors equal in every bit: -0.0 becomes 0.0.
    return (rows.where(usable & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda v: v + F.lit(0).cast("float")).cast(kind).alias("vector"))
            .withColumn("node", F.xxhash64("vector")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the `k` rows of `vectors` with the largest inner product
    with each row of `queries`, itself (the same id) excepted.

    Scores are in double precision on the original values; the nearest comes first and ties go
    to the smaller id. A query gets all candidates if they are fewer than `k`. The search is
    approximate: about `recall` of the true neighbours are found, measured on a sample of at
    most `SAMPLE` queries. All vectors are filed and can be found.

    Rows with a null id, and vectors that are null, empty, zero or hold null or non-finite
    components take no part. Equal vectors are compared once and all listed. Rows repeated with
    id and vector count once; an id with several vectors is listed with its best score. Vectors
    of different lengths are never compared. Other columns are ignored.
    """
    rows = _usable(vectors, id_column, vector_column)
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    first = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    indexed = store(rows.dropDuplicates(["node", "id"]).withColumn("place", first).where(F.col("place") <= k + 1)
                    .groupBy("node").agg(F.collect_list("id").alias("ids"), F.first("vector").alias("vector")), "indexed-vectors")
    asked = store(_usable(queries, id_column, vector_column).dropDuplicates(["node", "id"]), "query-vectors")
    sought = asked.groupBy("node").agg(F.first("vector").alias("vector")).withColumn("ids", F.lit(None).cast("array<long>"))

    lists = None
    for length in [r[0] for r in sought.select(F.size("vector")).distinct().collect()]:
        like = F.size("vector") == length
        index, ours = VectorIndex(indexed.where(like), length), sought.where(like)
        near = store(_nearest_first(index.candidates(ours, k + 1, index.reach(ours, k + 1, recall)), k + 1), "nearest-vectors")
        # Queries that met too few vectors look into every bucket.
        short = ours.join(near.where(F.size("found") > k), "node", "left_anti")
        rest = _nearest_first(index.candidates(short, k + 1, -math.inf), k + 1) if not short.isEmpty() else near.limit(0)
        near = rest.unionByName(near.where(F.size("found") > k))
        lists = near if lists is None else lists.unionByName(near)
    if lists is None:
        return asked.selectExpr("id as query_id", "0 as rank", "id", "0D as score").limit(0)
    listed = asked.select("node", F.col("id").alias("query_id")).join(lists, "node")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (listed.select("query_id", F.posexplode(others).alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.id", "found.score"))


def _nearest_first(candidates: DataFrame, k: int) -> DataFrame:
    """(node, found): the k best ids of each query, met in whichever table, as one sorted array."""
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "id"))
    return (candidates.repartition("node").groupBy("node", "id").agg(F.max("score").alias("score"))
            .withColumn("place", best).where(F.col("place") <= k)
            .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found")))


class VectorIndex:
    """Buckets of `vectors` (node, ids, vector), all of one length."""

    def __init__(self, vectors: DataFrame, length: int):
        self.vectors, self.length = vectors, length
        width = 1 << max(2, (length - 1).bit_length())
        rows, self.hashes = vectors.count(), 1
        while (2 * width) ** self.hashes * BUCKET_ROWS < rows:
            self.hashes += 1
        self.filed = ("table long, cell long, part long, kind long, limit double, node long, ids array<long>, vector "
                      + vectors.schema["vector"].dataType.simpleString())
        # A number for each table and signed axis: at most TABLES x 2 x width values.
        sizes = self._file(vectors, None, {}).groupBy("table", "cell").count().collect()
        self.parts = {(r["table"], r["cell"]): -(-r["count"] // BLOCK) for r in sizes}

    def _file(self, rows: DataFrame, reach: float | None, parts: dict) -> DataFrame:
        return rows.mapInArrow(partial(_file, hashes=self.hashes, reach=reach, parts=parts), self.filed)

    def reach(self, queries: DataFrame, k: int, recall: float) -> float:
        """How far a query must lie along a bucket's axes for it to be looked into, so that the
        share `recall` of the k nearest vectors of sampled queries is met."""
        sample = queries.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        measure = partial(_measure, sample=matrix(sample), k=k, hashes=self.hashes)
        near = Window.partitionBy("query").orderBy(F.desc("score"))
        nearest = (self.vectors.select("vector").mapInArrow(measure, "query long, score double, along double")
                   .withColumn("place", F.row_number().over(near)).where(F.col("place") <= k))
        reach = nearest.agg(F.percentile("along", 1 - recall)).first()[0]
        return -math.inf if reach is None else reach

    def candidates(self, queries: DataFrame, k: int, reach: float) -> DataFrame:
        """(node, id, score): the k best of each cell that a query looks into."""
        keys = ["table", "cell", "part"]
        met = self._file(self.vectors, None, self.parts).unionByName(self._file(queries, reach, self.parts))
        return (met.repartition(*keys).sortWithinPartitions(*keys, "kind")
                .mapInArrow(partial(_search, k=k, hashes=self.hashes), "node long, id long, score double"))
