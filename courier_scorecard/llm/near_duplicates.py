"""Near-duplicate documents by a MinHash LSH forest.

A document is the set of its distinct runs of `width` words. The forest holds the
documents' MinHash signatures in several sorted orders, each starting at another place
of the signature. In a sorted order, the rows next to a document share the longest
signature prefixes with it: in crowded regions that prefix is long, in sparse ones short,
so the depth adapts to the region. These neighbours are the candidates; links are
confirmed on the full sets.

Where more documents share the start of an order than neighbours are looked at, and links do
not connect them all, the region is searched again by rare shingles. Two sets that are similar
enough must share one of the first shingles of each, in any fixed order of all shingles. With
the rarest ones first, documents that only have a template in common do not meet.

A large group of near copies has far more similar pairs than it takes to connect it. So crowded
regions are first connected by the likeliest neighbours, then by a few leading sets of each
shingle; all sets that share a rare shingle meet only where their components still differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import smaller_reached
from .storage import store
from .text_arrays import mix, shingle_sets, word_blocks

SIGNATURE = 128   # MinHash values per document, one byte of each
ORDERS = 16       # sorted orders of the signatures
NEIGHBOURS = 8    # rows after a document, in each order, that become candidates
DEPTH = 4         # values that candidates share at the start of an order, at least
SLACK = 0.14      # candidates may seem this much less similar than the threshold
SENT = 1_000_000  # sets with candidates, at most, whose 8-byte keys are broadcast to the texts
LEADERS = 256     # sets that lead each rare shingle, at most, and meet the others first
BUCKETS = 1 << 20  # counters of shingles in crowded regions; shingles of one bucket count as equally rare

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit number that stands for a whole shingle set."""
    total = np.add.reduce(mix(shingles ^ _FACTORS[0]), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def signature(shingles: np.ndarray) -> bytes:
    """The low byte of each of SIGNATURE MinHash values."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i:i + 512, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) & np.uint64(255)).astype(np.uint8).tobytes()


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for words in word_blocks(texts):
        yield from shingle_sets(words, width)


def _describe(batches: Iterable[pa.RecordBatch], width: int, signed: bool) -> Iterator[pa.RecordBatch]:
    """Replace the text column by set size and key, with the signature or with the text."""
    for batch in batches:
        sizes, keys, last = [], [], []
        for s in _sets(batch["text"], width):
            sizes.append(len(s))
            keys.append(set_key(s) if len(s) else None)
            if signed:
                last.append(signature(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(last, pa.binary()) if signed else batch["text"]],
            ["id", "n_shingles", "node", "signature" if signed else "text"])


def _keyed(batches: Iterable[pa.RecordBatch], text: str, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [set_key(s) if len(s) else None for s in _sets(pc.struct_field(batch["doc"], text), width)]
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(keys, pa.int64())], ["doc", "node"])


def _orders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint8).reshape(-1, SIGNATURE)
        for order in range(ORDERS):
            turned = np.roll(codes, -order * (SIGNATURE // ORDERS), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(codes), order, dtype=np.int32)),
                 pa.array([row.tobytes() for row in turned], pa.binary()), batch["node"]],
                ["order", "code", "node"])


def _neighbours(batches: Iterable[pa.RecordBatch], least_equal: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among the rows that follow each other in one sorted partition.

    Where more rows begin alike than each is compared with, only the likeliest pair of each row is given.
    """
    held_codes, held = np.empty((0, SIGNATURE), dtype=np.uint8), np.empty((0, 2), dtype=np.int64)
    for batch in batches:
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(-1, SIGNATURE)
        codes = np.concatenate([held_codes, codes])
        rows = np.concatenate([held, np.stack([batch["order"].to_numpy().astype(np.int64), batch["node"].to_numpy()], axis=1)])
        starts = np.ascontiguousarray(codes[:, :DEPTH])
        region = np.cumsum(np.r_[0, (starts[1:] != starts[:-1]).any(axis=1) | (rows[1:, 0] != rows[:-1, 0])])
        crowded = np.bincount(region)[region] > NEIGHBOURS + 1
        found = []
        for step in range(1, NEIGHBOURS + 1):
            near = np.flatnonzero((starts[:-step] == starts[step:]).all(axis=1) & (rows[:-step, 0] == rows[step:, 0]))
            near = near[near + step >= len(held)]
            equal = (codes[near] == codes[near + step]).sum(axis=1)
            near, equal = near[equal >= least_equal], equal[equal >= least_equal]
            found.append(np.stack([near, near + step, equal], axis=1))
        first, second, equal = np.concatenate(found).T
        keep = ~crowded[first] | _likeliest(first, second, equal)
        ends = rows[first[keep], 1], rows[second[keep], 1]
        pairs = np.unique(np.stack([np.minimum(*ends), np.maximum(*ends), equal[keep]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, i]) for i in range(3)], ["a", "b", "equal"])
        held_codes, held = codes[-NEIGHBOURS:], rows[-NEIGHBOURS:]


def _likeliest(first: np.ndarray, second: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Which pairs are the likeliest of one of their two rows."""
    row = np.concatenate([first, second])
    order = np.lexsort((np.tile(equal, 2), row))
    last = order[np.diff(row[order], append=-1) != 0]
    chosen = np.zeros(len(first), dtype=bool)
    chosen[last % max(len(first), 1)] = True
    return chosen


def _confirm(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets share `percent` of their union or more."""
    for batch in batches:
        keep = []
        for a, b in zip(_sets(batch["text_a"], width), _sets(batch["text_b"], width)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _count_shingles(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each bucket of shingles, in how many sets they occur and the components at both ends."""
    count = np.zeros(BUCKETS, dtype=np.int64)
    low, high = np.full(BUCKETS, np.iinfo(np.int64).max), np.full(BUCKETS, np.iinfo(np.int64).min)
    for batch in batches:
        for shingles, component in zip(_sets(batch["text"], width), batch["component"].to_pylist()):
            bucket = _bucket(shingles)
            count[bucket] += 1
            low[bucket] = np.minimum(low[bucket], component)
            high[bucket] = np.maximum(high[bucket], component)
    used = np.flatnonzero(count)
    for i in range(0, len(used), 1 << 16):
        some = used[i:i + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, count[some], low[some], high[some])],
                                         ["bucket", "n", "low", "high"])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BUCKETS)).astype(np.int64)


def _rare_shingles(batches: Iterable[pa.RecordBatch], width: int, percent: int,
                   count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of each set of which a similar set must share one, rarest first.

    `remaining` counts the set's shingles from this one on. A `count` of 0 means that no other
    component holds the shingle: it comes first, and need not be looked up.
    """
    for batch in batches:
        columns = [np.empty((5, 0), dtype=np.int64)]
        for shingles, node, component in zip(_sets(batch["text"], width), batch["node"].to_pylist(),
                                             batch["component"].to_pylist()):
            size = len(shingles)
            often = count[_bucket(shingles)]
            place = np.lexsort((shingles, often))[:size - -(-percent * size // 100) + 1]
            shared = np.flatnonzero(often[place])
            alike = [np.full(len(shared), x, dtype=np.int64) for x in (node, component, size)]
            columns.append(np.stack([shingles[place[shared]].view(np.int64), *alike, size - shared]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1)],
                                         ["shingle", "node", "component", "size", "remaining"])


def _compare_signatures(batches: Iterable[pa.RecordBatch], least_equal: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint8).reshape(-1, SIGNATURE)
                for c in ("signature_a", "signature_b"))
        equal = pa.array((a == b).sum(axis=1).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], equal], ["a", "b", "equal"]).filter(
            pc.greater_equal(equal, least_equal))


def _mapped(df: DataFrame, function: Callable, schema: str, **settings) -> DataFrame:
    return df.mapInArrow(partial(function, **settings), schema)


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              width: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of `docs`.

    Two documents are linked if the sets of their distinct runs of `width` words share at
    least `percent` % of their union; a document of fewer words is one run. `component_id`
    is the smallest id that links lead to, the document's own included, and `kept` marks
    the documents that carry it.

    Null and blank texts have an empty set and are linked with nothing. Rows with equal
    texts, repeated ids included, are always in one component. A null id never becomes a
    component's id, so a component of null ids alone has none and keeps nothing.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described, placed = _placed(source, width, percent)
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    members = store(placed.join(smallest, "component").select("node", "component_id"), "members")
    found = (described.where("node is not null").select("id", "n_shingles", "node").join(members, "node")
             .select("id", "n_shingles", "component_id"))
    alone = described.where("node is null").selectExpr("id", "n_shingles", "id as component_id")
    return found.union(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 5, percent: int = 75) -> DataFrame:
    """`docs` with one row of each near-duplicate component, the one with the smallest id.

    Rows without words are all kept. Null ids come last; one of several rows with the same id
    and text is kept.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    _, placed = _placed(source, width, percent)
    first = F.struct(F.col("least").isNull().alias("unknown"), "least", "node")
    kept = placed.groupBy("component").agg(F.min_by("node", first).alias("node")).select("node")
    rows = docs.withColumn(text_column, F.col(text_column).cast("string")).select(F.struct("*").alias("doc"))
    keyed = rows.mapInArrow(partial(_keyed, text=text_column, width=width),
                            T.StructType([*rows.schema.fields, T.StructField("node", T.LongType())]))
    id_ = F.col("doc")[id_column]
    one = (keyed.where("node is not null").groupBy("node")
           .agg(F.min_by("doc", F.struct(id_.isNull().alias("unknown"), id_.alias("id"))).alias("doc"))
           .join(kept, "node", "left_semi"))
    return one.select("doc.*").union(keyed.where("node is null").select("doc.*"))


def _placed(source: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(id, n_shingles, node, signature) of each row, and (node, least id, component) of each distinct set."""
    described = store(_mapped(source, _describe, "id long, n_shingles long, node long, signature binary",
                              width=width, signed=True), "signatures")
    nodes = store(described.where("node is not null").groupBy("node")
                  .agg(F.first("signature").alias("signature"), F.min("id").alias("least")), "nodes")
    links = _links(source, nodes.select("signature", "node"), width, percent)
    placed = nodes.join(links, "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component"))
    return described, placed


def _links(source: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of every set that is similar to one with a smaller key, directly or through others."""
    least_equal = int(SIGNATURE * (percent / 100 - SLACK))
    ordered = (_mapped(nodes, _orders, "order int, code binary, node long")
               .repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node"))
    pairs = store(_mapped(ordered, _neighbours, "a long, b long, equal long", least_equal=least_equal)
                  .groupBy("a", "b").agg(F.max("equal").alias("equal")), "pairs")
    ends = store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidates")
    components = _connected(pairs, _texts(source, ends, width), None, width, percent)

    crowded = store(_crowded(nodes, components), "crowded")
    if crowded.isEmpty():
        return components
    texts = _texts(source, crowded, width)
    rare = store(_shared_rare_shingles(texts.join(crowded, "node"), width, percent), "shingles")

    def likely(found: DataFrame) -> DataFrame:
        signed = (found.join(nodes.selectExpr("node as a", "signature as signature_a"), "a")
                  .join(nodes.selectExpr("node as b", "signature as signature_b"), "b"))
        return store(_mapped(signed, _compare_signatures, "a long, b long, equal long", least_equal=least_equal), "pairs")

    components = _connected(likely(_pairs_with_leaders(rare, percent)), texts, components, width, percent)
    rare = (rare.drop("component").join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    return _connected(likely(_pairs_by_rare_shingles(rare, percent)), texts, components, width, percent)


def _texts(source: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, text) of the sets in `wanted`."""
    wanted = wanted.select("node")
    # Where the keys are few enough to broadcast, other texts are dropped before the shuffle.
    wanted = F.broadcast(wanted) if wanted.count() <= SENT else wanted
    return store(_mapped(source, _describe, "id long, n_shingles long, node long, text string",
                         width=width, signed=False)
                 .where("node is not null").groupBy("node").agg(F.min("text").alias("text"))
                 .join(wanted, "node", "left_semi"), "texts")


def _connected(pairs: DataFrame, texts: DataFrame, known: DataFrame | None, width: int, percent: int) -> DataFrame:
    """(node, component) of the sets that the links among `pairs`, with the `known` components, connect to smaller keys."""
    def with_links(some: DataFrame, known: DataFrame | None) -> DataFrame:
        both = (some.join(texts.selectExpr("node as a", "text as text_a"), "a")
                .join(texts.selectExpr("node as b", "text as text_b"), "b"))
        links = _mapped(both.select("a", "b", "text_a", "text_b"), _confirm, "a long, b long",
                        width=width, percent=percent)
        return smaller_reached(
            links if known is None else links.union(known.selectExpr("node as a", "component as b")))

    # Most pairs lie inside groups that the likeliest pair of each document already connects.
    sided = pairs.union(pairs.select("b", "a", "equal"))
    likeliest = store(sided.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "likeliest")
    place = with_links(likeliest, known)
    crossing = (pairs.join(place.selectExpr("node as a", "component as of_a"), "a", "left")
                .join(place.selectExpr("node as b", "component as of_b"), "b", "left")
                .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
                .join(likeliest, ["a", "b"], "left_anti"))
    return with_links(crossing, place)


def _crowded(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """(node, component) of the sets in regions where neighbours may have missed a link.

    A region is all sets that begin alike in one order. It is searched in full already if it has no
    more sets than each is compared with, or if links connect them all.
    """
    starts = F.array(*(F.struct(F.lit(order).alias("order"),
                                F.substring("signature", order * (SIGNATURE // ORDERS) + 1, DEPTH).alias("start"))
                       for order in range(ORDERS)))
    placed = (nodes.join(components, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component"), F.explode(starts).alias("region")))
    open_ = (placed.groupBy("region")
             .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))))
    return placed.join(open_, "region", "left_semi").select("node", "component").distinct()


def _shared_rare_shingles(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(shingle, node, component, size, remaining) of the rare shingles by which `sets` (node, component, text) meet.

    The driver and each task hold one number for each of BUCKETS buckets, whatever the input's size.
    """
    counted = (_mapped(sets, _count_shingles, "bucket long, n long, low long, high long", width=width)
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
               .where("low < high").select("bucket", "n").toArrow())
    count = np.zeros(BUCKETS, dtype=np.int64)
    count[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return _mapped(sets, _rare_shingles, "shingle long, node long, component long, size long, remaining long",
                   width=width, percent=percent, count=count)


def _pairs_with_leaders(rare: DataFrame, percent: int) -> DataFrame:
    """(a, b) of the sets that may be similar enough to a leading set of another component.

    The sets with the fewest rarer shingles lead: they differ least from what a group has in common.
    """
    leaders = (rare.groupBy("shingle", F.pmod("node", F.lit(LEADERS)))
               .agg(F.max_by(F.struct("node", "component", "size", "remaining"), F.struct("remaining", "node")).alias("y"))
               .select("shingle", "y.*"))
    return _meeting(rare, leaders, percent)


def _pairs_by_rare_shingles(rare: DataFrame, percent: int) -> DataFrame:
    """(a, b) of all sets of two components that may be similar enough."""
    # A set shares at least this part of its shingles with a similar one that is no smaller.
    smaller = rare.where((100 + percent) * F.col("remaining") >= 2 * percent * F.col("size"))
    return _meeting(smaller, rare, percent, "(x.size < y.size or x.size = y.size and x.node < y.node)")


def _meeting(some: DataFrame, others: DataFrame, percent: int, condition: str = "true") -> DataFrame:
    return (some.alias("x").join(others.alias("y"), F.expr(f"""
                x.shingle = y.shingle and x.component <> y.component and {condition}
                and {100 + percent} * least(x.remaining, y.remaining) >= {percent} * (x.size + y.size)"""))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
