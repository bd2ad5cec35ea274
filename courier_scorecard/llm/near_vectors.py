"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard transform; its hash
is the axis it then lies nearest to, with the sign. A bucket of a table is a combination of
`HASHES` such axes. Vectors are also filed under their next likeliest buckets, so near pairs
meet in few tables. Every pair that meets is compared with the true cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import Forest, connected_components
from .groups import sorted_groups
from .storage import store

HASHES = 2    # axes in a bucket; one more for every 100-fold growth keeps buckets small
TABLES = 16
PROBES = 3    # buckets per table that a vector is filed under
BLOCK = 2048  # buckets of more vectors are split over several tasks, block against block


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x


def buckets(x: np.ndarray) -> np.ndarray:
    """Rows x TABLES x PROBES bucket numbers, the vector's own bucket first."""
    width = 1 << max(2, (x.shape[1] - 1).bit_length())
    x = np.pad(x, [(0, 0), (0, width - x.shape[1])])
    draw = np.random.default_rng(11)
    out = np.empty((len(x), TABLES, PROBES), dtype=np.int64)
    near = min(width, 4)
    for table in range(TABLES):
        codes, scores = np.zeros((len(x), 1), dtype=np.int64), np.zeros((len(x), 1))
        for _ in range(HASHES):
            y = x
            for _ in range(3):
                y = hadamard(y * draw.choice([-1.0, 1.0], width)) / np.sqrt(width)
            axes = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :near]
            along = np.take_along_axis(y, axes, axis=1)
            codes = (codes[:, :, None] * 2 * width + (2 * axes + (along > 0))[:, None]).reshape(len(x), -1)
            scores = (scores[:, :, None] + np.abs(along)[:, None]).reshape(len(x), -1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :PROBES]
        out[:, table] = np.take_along_axis(codes, best, axis=1)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector, table and probed bucket."""
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch["vector"])
        codes = buckets(x / np.linalg.norm(x, axis=1)[:, None])
        row = np.repeat(np.arange(len(x)), TABLES * PROBES)
        table = np.tile(np.repeat(np.arange(TABLES), PROBES), len(x))
        packed = pa.array([c.tobytes() for c in codes], pa.binary())
        for part in np.array_split(np.arange(len(row)), 1 + len(row) // 20_000):
            taken = batch.take(pa.array(row[part]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(table[part]), pa.array(codes.reshape(-1)[part]), *taken.columns, packed.take(pa.array(row[part]))],
                ["table", "bucket", *batch.schema.names, "codes"])


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where two vectors first share a bucket that is the own one of either: table, bucket."""
    out = np.full((len(a), 2), -1, dtype=np.int64)
    never = np.iinfo(np.int64).max
    open_ = np.arange(len(a))
    for table in range(TABLES):
        x, y = a[open_, table], b[open_, table]
        one = np.where((x[:, :1] == y).any(axis=1), x[:, 0], never)
        two = np.where((y[:, :1] == x).any(axis=1), y[:, 0], never)
        least = np.minimum(one, two)
        met = least < never
        out[open_[met], 0], out[open_[met], 1] = table, least[met]
        open_ = open_[~met]
    return out


def _link(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each bucket; give links counted per vector, and links that connect them.

    Each linked pair is counted in one bucket only: the first in which it meets.
    """
    counts: dict[int, int] = {}
    for group in sorted_groups(batches, ["table", "bucket", "low", "high"]):
        group = group.combine_chunks()
        x = _matrix(group["vector"].chunk(0))
        x /= np.linalg.norm(x, axis=1)[:, None]
        codes = np.frombuffer(b"".join(group["codes"].to_pylist()), dtype=np.int64).reshape(-1, TABLES, PROBES)
        node, copies, part = (group[c].to_numpy() for c in ("node", "copies", "part"))
        table, bucket, low, high = (group[c][0].as_py() for c in ("table", "bucket", "low", "high"))
        forest = Forest()
        ones = np.flatnonzero(part == low)
        for some in np.array_split(ones, 1 + len(ones) // 512):
            others = np.flatnonzero(part == high)
            i, j = np.nonzero(x[some] @ x[others].T >= cosine)
            i, j = some[i], others[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            mine = (_first_meeting(codes[i], codes[j]) == (table, bucket)).all(axis=1)
            i, j = i[mine], j[mine]
            for a, b in ((i, j), (j, i)):
                for n, c in zip(node[a].tolist(), copies[b].tolist()):
                    counts[n] = counts.get(n, 0) + c
            for a, b in zip(node[i].tolist(), node[j].tolist()):
                forest.join(a, b)
        links = [(a, forest.root(a)) for a in forest.parent if forest.root(a) != a]
        if links:
            yield _rows([a for a, _ in links], [b for _, b in links], [0] * len(links))
        if len(counts) > 100_000:
            yield _rows(list(counts), [None] * len(counts), list(counts.values()))
            counts.clear()
    yield _rows(list(counts), [None] * len(counts), list(counts.values()))


def _rows(a: list, b: list, n: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, n)], ["a", "b", "n"])


def near_vector_components(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) of every row of `vectors`.

    Vectors are linked if their cosine in double precision is at least `cosine`; `n_links`
    counts the other rows linked with a row, `component_id` is the smallest id that links lead
    to, its own included. Null, empty and zero vectors and those with null or non-finite
    components are linked with nothing. Equal vectors are compared once and counted in full.
    Vectors of another length than most are only compared with their like. A null id never
    becomes a component's id.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    rows = store(vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable, vector).alias("vector"))
                 .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    nodes = store(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector")), "vector-classes")

    lengths = [r[0] for r in nodes.select(F.size("vector")).distinct().collect()]
    found = None
    for length in lengths:
        alike = nodes.where(F.size("vector") == length).select("node", "copies", "vector")
        part = store(_compared(alike, cosine), "vector-links")
        found = part if found is None else found.union(part)
    if found is None:
        return rows.selectExpr("id", "0L as n_links", "id as component_id", "id is not null as kept")

    linked = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    place = connected_components(found.where("b is not null").select("a", "b"))
    placed = (nodes.select("node", "copies", "least").join(linked, "node", "left").join(place, "node", "left")
              .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "least",
                      F.coalesce("component", "node").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    members = store(placed.join(smallest, "component").select("node", "n_links", "component_id"), "vector-members")
    together = rows.where("node is not null").select("id", "node").join(members, "node").drop("node")
    alone = rows.where("node is null").selectExpr("id", "0L as n_links", "id as component_id")
    return together.unionByName(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))


def _compared(nodes: DataFrame, cosine: float) -> DataFrame:
    """(a, null, n): a's linked rows; (a, b, 0): links that connect all linked nodes."""
    filed = nodes.mapInArrow(_file, "table long, bucket long, node long, copies long, vector array<double>, codes binary")
    sizes = (nodes.select("node", "copies", "vector").mapInArrow(_file, filed.schema)
             .groupBy("table", "bucket").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK))
    # Few buckets are that full: at most rows x TABLES x PROBES / BLOCK of them.
    filed = filed.join(sizes, ["table", "bucket"], "left").withColumn("parts", F.ceil(F.coalesce("size", F.lit(1)) / BLOCK))
    filed = (filed.withColumn("part", F.pmod("node", "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .select("table", "bucket", "low", "high", "part", "node", "copies", "vector", "codes"))
    keys = ["table", "bucket", "low", "high"]
    return (filed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(partial(_link, cosine=cosine), "a long, b long, n long"))
