"""Connected components of a distributed link table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import BROADCAST_ROW_LIMIT
from .storage import store

JUMPS = 3  # steps that links go on towards the smallest node in one round


class Forest:
    """Union-find over any hashable ids; the root of a tree is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, x):
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def join(self, a, b) -> bool:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by the fewest that connect the same nodes."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.join(a, b)
        links = [(x, forest.root(x)) for x in forest.parent if forest.root(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that `links` (a, b: long) connects to another.

    `component` is the smallest node that can be reached. Loops and links with a null end are
    ignored; an empty table gives an empty result.
    """
    found = smaller_reached(links)
    return found.union(found.selectExpr("component as node", "component").distinct())


def smaller_reached(links: DataFrame) -> DataFrame:
    """`connected_components` without the nodes that are the smallest of theirs.

    In each round, the smaller neighbours of a node are linked to the smallest of them, and all
    links go on from there to the smallest neighbour of that one, JUMPS times. This ends after
    about log(n) rounds whatever the shape of the graph, with never more links than before. A
    round deals them out once where they are few enough to broadcast. Its tables are written out,
    so a lost executor repeats one round at most.
    """
    links = links.where("a is not null and b is not null and a <> b")
    while True:
        # Dealt out by `a` once, for both the distinct links and the window.
        near = store(links.select("a", "b").mapInArrow(_contract, "a long, b long").repartition("a").distinct()
                     .withColumn("least", F.min("b").over(Window.partitionBy("a"))), "neighbours")
        onward = near.where("b = least").selectExpr("a as b", "least as next")
        onward = F.broadcast(onward) if near.count() <= BROADCAST_ROW_LIMIT else onward
        links = near.selectExpr("if(b = least, a, b) as a", "least as b", "b <> least as moved")
        for _ in range(JUMPS):
            links = links.join(onward, "b", "left").selectExpr(
                "a", "coalesce(next, b) as b", "moved or next is not null as moved")
        links = store(links, "links")
        if not links.agg(F.max("moved")).first()[0]:
            return links.selectExpr("a as node", "b as component")
