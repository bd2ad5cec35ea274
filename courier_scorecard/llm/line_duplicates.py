"""Near-duplicate lines by a segment-partition edit join.

Two lines within EDITS edits of each other share one of EDITS + 1 segments of the shorter
one, at nearly the same place. Every line is filed under its segments, with its length, and looks up
the substrings of its own that could be such a segment of a line as long or slightly shorter.
Lines that meet are compared by a banded bit-parallel edit distance, unless others already
connect them. A segment that very many lines share is compared block against block.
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
from .text_arrays import RollingHash, mix, text_blocks

EDITS = 2
SHORTEST = 24  # bytes; shorter lines are duplicates only if they are equal
BLOCK = 1024   # segments of more lines are split over several tasks, block against block
SENT = 1_000_000  # lines that share segments, at most, whose 8-byte keys are broadcast to the texts


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether `edits` insertions, deletions and replacements turn `a` into `b`.

    Bit i of `reach[e]` says that the place i steps off the diagonal can be reached with e edits, so
    a step along the texts updates the whole band of 2 * edits + 1 places at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    low = 0
    while low < min(len(a), len(b)) and a[low] == b[low]:
        low += 1
    a, b = a[low:], b[low:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    width = 2 * edits + 1
    full = (1 << width) - 1
    reach = [((1 << e + 1) - 1) << edits & full for e in range(edits + 1)]  # inserted from b before a begins
    for i, byte in enumerate(a):
        same = 0
        for off in range(width):
            j = i + off - edits
            if 0 <= j < len(b) and b[j] == byte:
                same |= 1 << off
        new = [reach[0] & same]
        for e in range(1, edits + 1):
            new.append((reach[e] & same | reach[e - 1] | reach[e - 1] >> 1 | new[e - 1] << 1) & full)
        reach = new
    return bool(reach[edits] >> (len(b) - len(a) + edits) & 1)


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(start, size) of each of the edits + 1 even segments of lines of these lengths."""
    size, longer = np.divmod(length, edits + 1)
    out, start = [], np.zeros_like(length)
    for i in range(edits + 1):
        own = size + (i > edits - longer)
        out.append((start, own))
        start = start + own
    return out


def _file(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """(key, node, own): each line under its own segments, and under those it looks up."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for first, data, offsets in text_blocks(batch["line"]):
            begin, length = offsets[:-1], np.diff(offsets)
            of, node = RollingHash(data).of, nodes[first:first + len(begin)]
            for shorter in range(edits + 1):
                for i, (start, size) in enumerate(_segments(length - shorter, edits)):
                    # The i edits before the segment, and those left for behind it, bound its shift.
                    low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
                    for shift in range(low, high + 1):
                        at = start + shift
                        fits = (at >= 0) & (at + size <= length)
                        text = of(begin[fits] + at[fits], begin[fits] + at[fits] + size[fits])
                        key = mix(text + ((length[fits] - shorter) * (edits + 1) + i).astype(np.uint64)).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key), pa.array(node[fits]), pa.array(np.full(len(key), shorter == shift == 0))],
                            ["key", "node", "own"])


def _met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of segments that one line holds and another holds or looks up, each once.

    Rows come sorted by key, holders first. Only the last one is kept from batch to batch, with
    whether its segment is held and whether it was given out.
    """
    last = held_before = given = None
    for batch in batches:
        if not len(batch):
            continue
        key, node = (batch[c].to_numpy() for c in ("key", "node"))
        own = batch["own"].to_numpy(zero_copy_only=False)
        if last is not None:
            key, node, own = (np.append(x, y) for x, y in zip(last, (key, node, own)))
        new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]) | (own[1:] != own[:-1]))
        key, node, own = key[new], node[new], own[new]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        held = own[start]
        if last is not None:
            held[0] = held_before
        size = np.diff(np.append(start, len(key)))
        shared = np.repeat(held & (size > 1), size)
        last, held_before, now = (key[-1:], node[-1:], own[-1:]), held[-1], shared[-1]
        if given:
            now = now or len(key) == 1
            shared[0] = False
        given = now
        yield pa.RecordBatch.from_arrays([pa.array(x[shared]) for x in (key, node, own)], ["key", "node", "own"])


def _link(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect all lines within `edits` of each other that share a segment."""
    forest = Forest()

    def links() -> pa.RecordBatch:
        found = [(x, forest.root(x)) for x in forest.parent if forest.root(x) != x]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for group in sorted_groups(batches, ["key", "low", "high"]):
        lines = group["line"].cast(pa.binary()).to_pylist()
        node, own, part = group["node"].to_pylist(), group["own"].to_numpy(), group["part"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        # An edit changes at most two of the counts of a line's bytes by one.
        counts = np.stack([np.bincount(np.frombuffer(line, dtype=np.uint8) & 31, minlength=32) for line in lines])
        others = np.flatnonzero(part == high)
        for i in np.flatnonzero(part == low).tolist():
            rest = others[others > i] if low == high else others
            if not own[i]:
                rest = rest[own[rest]]
            rest = rest[np.abs(counts[rest] - counts[i]).sum(axis=1) <= 2 * edits]
            for j in rest.tolist():
                if forest.root(node[i]) != forest.root(node[j]) and within(lines[i], lines[j], edits):
                    forest.join(node[i], node[j])
        if len(forest.parent) > 100_000:
            yield links()
            forest.parent.clear()
    yield links()


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, line, node) of every non-empty line."""
    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.explode(F.split(F.col(text_column).cast("string"), "\n")).alias("line")
                       ).where("line <> ''").withColumn("node", F.xxhash64("line"))


def _classes(lines: DataFrame, edits: int) -> DataFrame:
    """(node, copies, least_id, class_id, kept) of every distinct line. Only lines that share segments are moved as text."""
    counts = store(lines.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least_id")), "lines")
    long = lines.where(F.octet_length("line") >= SHORTEST).select("node", "line")
    segments = store(long.mapInArrow(partial(_file, edits=edits), "key long, node long, own boolean")
                     .repartition("key").sortWithinPartitions("key", F.desc("own"), "node")
                     .mapInArrow(_met, "key long, node long, own boolean"), "segments")
    nodes = store(segments.select("node").distinct(), "candidates")
    # Where the keys are few enough to broadcast, other lines are dropped before the shuffle.
    wanted = F.broadcast(nodes) if nodes.count() <= SENT else nodes
    texts = store(long.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("line").alias("line")), "texts")
    crowded = segments.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).where("parts > 1")
    met = (segments.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))).join(texts, "node")
           .withColumn("part", F.pmod("node", "parts"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "part", "node", "own", "line"))
    keys = ["key", "low", "high"]
    links = (met.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(partial(_link, edits=edits), "a long, b long"))
    linked = counts.join(connected_components(links), "node").join(texts, "node")
    first = linked.groupBy("component").agg(F.min_by("node", F.struct(F.col("least_id").isNull(), "least_id", "line")).alias("first"))
    classes = store(linked.select("node", "component").join(first, "component"), "line-classes")
    return counts.join(classes, "node", "left").select(
        "node", "copies", "least_id", F.coalesce("component", "node").alias("class_id"),
        F.coalesce(F.col("node") == F.col("first"), F.lit(True)).alias("kept"))


def find_duplicate_lines(docs: DataFrame, edits: int = EDITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(line, copies, least_id, class_id, kept) of every distinct non-empty line of `docs`.

    Lines within `edits` byte edits of each other, directly or through others, share a class;
    `kept` marks its line with the smallest document id (of those, the first in byte order).
    `copies` counts the line's occurrences. Lines shorter than SHORTEST bytes are only equal to
    themselves. Null texts have no lines. Null ids come last.
    """
    lines = _lines(docs, id_column, text_column)
    return (lines.groupBy("node").agg(F.min("line").alias("line")).join(_classes(lines, edits), "node")
            .select("line", "copies", "least_id", "class_id", "kept"))


def duplicate_lines_by_document(docs: DataFrame, edits: int = EDITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, line_sha256, n_bytes, times, copies, least_id, class_id, kept) of every document and distinct non-empty line in it.

    `times` counts the line in the document, `copies` in all documents. `kept` marks one document
    and line of each class: the line that `find_duplicate_lines` keeps, where it occurs first. Rows
    with the same id count as one document.
    """
    lines = _lines(docs, id_column, text_column)
    held = (lines.groupBy("id", "node", F.unhex(F.sha2("line", 256)).alias("digest"), F.octet_length("line").cast("long").alias("n_bytes"))
            .agg(F.count("*").alias("times")))
    return held.join(_classes(lines, edits), "node").select(
        "id", F.lower(F.hex("digest")).alias("line_sha256"), "n_bytes", "times", "copies", "least_id", "class_id",
        (F.col("kept") & F.col("id").eqNullSafe(F.col("least_id"))).alias("kept"))
