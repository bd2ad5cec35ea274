"""A Merkle manifest of a table: one root digest, and for every row a witness that it belongs.

Rows are the leaves of one tree per group; the roots of the groups are the leaves of the top
tree. Nodes are appended in order, aligned to runs of `ARITY`. A node waits in its open run
with the rows below it; when the run is complete, the witness of each of those rows grows by
the node's siblings, and the run's digest is appended one level up. Tasks do this for aligned
blocks of `BLOCK` nodes, and the blocks' roots are appended to further blocks in the same way,
so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import sorted_groups
from .sharding import with_slots
from .storage import store

ARITY = 16
HEIGHT = 3               # levels that one block closes
BLOCK = ARITY ** HEIGHT
WITNESS = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of a row. Each value is written with its length in bytes, so
    that no other row has the same text; a null is written as `-`."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with the siblings of its witness."""
    return F.aggregate(witness, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, level by level from left to right."""
    return F.sha2(F.concat_ws("", F.transform(witness, lambda step: F.concat(step["before"], step["after"]))), 256)


class OpenSubtrees:
    """Nodes appended in order, with the witnesses of the appended nodes as far as known."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, int, int]]] = []  # per level: digest, first and last + 1 appended node below
        self.added: list[int] = []

    def append(self, digest: str) -> None:
        n = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, n, n + 1)

    def _add(self, level: int, digest: str, first: int, end: int) -> None:
        if level == len(self.open):
            self.open.append([])
            self.added.append(0)
        self.added[level] += 1
        self.open[level].append((digest, first, end))
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def finish(self, whole: bool) -> str:
        """Complete the open runs and return the last digest: the root if this is the `whole`
        tree, else the node `HEIGHT` levels up."""
        level = 0
        while self.added[level] > 1 if whole else level < HEIGHT:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["tree", "block"], least=1):
        subtrees, size = OpenSubtrees(), group["size"][0].as_py()
        for digest in group["digest"].to_pylist():
            subtrees.append(digest)
        yield pa.RecordBatch.from_pydict({
            "tree": [group["tree"][0].as_py()], "slot": [group["block"][0].as_py()], "size": [-(-size // BLOCK)],
            "digest": [subtrees.finish(size <= BLOCK)]})


def _extend(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Witnesses of the nodes of each block, continued by that of the block's root, which comes first."""
    for group in sorted_groups(batches, ["tree", "block"]):
        group = group.combine_chunks()
        above = [(s["before"], s["after"]) for s in group["witness"][0].as_py()]
        nodes, subtrees = group.slice(1), OpenSubtrees()
        for digest in nodes["digest"].to_pylist():
            subtrees.append(digest)
        subtrees.finish(group["size"][1].as_py() <= BLOCK)
        for a in range(0, len(nodes), 512):
            some = nodes.slice(a, 512).combine_chunks()
            steps = [witness + above for witness in subtrees.witnesses[a:a + 512]]
            flat = [step for witness in steps for step in witness]
            ends = np.cumsum([0, *map(len, steps)])
            witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], ["before", "after"]))
            root = pa.array([group["subroot"][0].as_py()] * len(some), pa.string())
            new = {"witness": witness, "subroot": root}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else some[n].chunk(0) for n in names], names)


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("slot") / BLOCK))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """`nodes` (tree, slot, size, digest) and the block roots above them, up to one node per tree."""
    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        rows = _blocks(levels[-1].select("tree", "slot", "size", "digest"))
        levels.append(store(rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "slot")
                            .mapInArrow(_block_roots, "tree long, slot long, size long, digest string"), "block-roots"))
    return levels


def _witnessed(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the lowest level with witness and subroot; `above` (tree, slot, witness,
    subroot) has those of the trees' roots."""
    for nodes in reversed(levels[:-1]):
        heads = above.select("tree", F.col("slot").alias("block"), F.lit(-1).cast("long").alias("slot"), "witness", "subroot")
        rows = _blocks(nodes).unionByName(heads, allowMissingColumns=True)
        out = rows.drop("block").schema
        above = (rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "slot")
                 .mapInArrow(partial(_extend, names=out.names), out))
    return above


def merkle_witnesses(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """(row, witness, subroot, root) of every row of `leaves`, whose column `leaf` has its digest.

    Leaves of a group ascend by `order` (ties by digest), groups by their value, nulls first. While a tree
    has several nodes, every `ARITY` consecutive ones, at last maybe fewer, become the digest of
    their digests as hex text. `subroot` is what remains of a group, `root` what remains of the subroots.
    `witness` lists for each level the siblings `before` and `after`: `folded_root(leaf, witness)` is the
    root exactly if the leaf is unchanged.

    `row` holds all columns of `leaves`; drop what is not needed, as they are moved along. Rows
    repeated in full stand side by side, each with a witness of its own. No rows give no result.
    """
    rows = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                         F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("row"))
    rows = store(rows, "leaves")
    sizes = rows.groupBy("group").agg(F.count("*").alias("size")).withColumn("all", F.lit(0))
    groups = store(with_slots(sizes, "all", ["group"], "tree"), "groups").select("group", "size", "tree")
    placed = rows.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).drop("group", "of")
    nodes = store(with_slots(placed, "tree", ["order", "digest"]).drop("order"), "leaves")

    trees = _levels(nodes)
    subroots = trees[-1].select("tree", "digest")
    n = groups.count()
    top = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("slot"), F.lit(n).cast("long").alias("size"), "digest"))
    root = top[-1].first()  # one row
    if root is None:
        return nodes.selectExpr("row", f"cast(null as {WITNESS}) as witness", "digest as subroot", "digest as root")
    start = top[-1].select("tree", "slot", F.array().cast(WITNESS).alias("witness"), "digest", F.col("digest").alias("subroot"))
    places = _witnessed(top, start)
    above = places.select(F.col("slot").alias("tree"), F.lit(0).cast("long").alias("slot"), "witness", F.col("digest").alias("subroot"))
    if len(trees) == 1:
        found = nodes.select("tree", "row").join(above, "tree")
    else:
        found = _witnessed(trees, store(above, "subroot-witnesses"))
    return found.select("row", "witness", "subroot", F.lit(root["digest"]).alias("root"))
