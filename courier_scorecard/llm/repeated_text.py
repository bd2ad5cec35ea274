"""Removal of text that repeats an earlier passage, byte for byte.

A passage is a string of LENGTH bytes; every later copy of one is removed. In each passage
the ANCHOR-byte string with the smallest hash is its anchor, so all copies of a passage carry the
same anchor at the same place. Only anchors that occur more than once are followed up: the
passages around them are gathered by anchor, and sorting brings equal passages together,
the earliest first. An interval of equal passages in that order is a repeat with all its
occurrences.

A very common anchor would bring the text of a large part of all documents together. Where there
is more than one task should hold, about PART_ROWS occurrences, it is dealt over as many parts as
it takes. Passages are compared in each part; the first occurrences that remain are
then compared by passage, so that no task gathers the text of all documents that hold one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text_arrays import RollingHash, mix, text_blocks

LENGTH = 100
ANCHOR = 24
CHUNK_BYTES = 8_000_000  # gathered text that is compared at once, whole anchors at a time
SAMPLE = 0.05     # of the rows, to find very common anchors; the result does not depend on which are found
PART_ROWS = 16384  # occurrences of one anchor whose text is compared at once


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first passage, last passage, anchor hash): runs of passages with one anchor, by start in `data`."""
    none = np.empty(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    start = np.arange(len(data) - ANCHOR + 1)
    hashes = RollingHash(data).of(start, start + ANCHOR)
    least = (hashes & ~np.uint64(0xFFFFFFFF)) | start.astype(np.uint64)  # of equal hashes the first
    count, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[count - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = start[:len(anchor)]
    row = np.searchsorted(offsets, start, side="right") - 1
    whole = start + LENGTH <= offsets[row + 1]
    start, row, anchor = start[whole], row[whole], anchor[whole]
    if not len(start):
        return none, none, none, none
    new = np.flatnonzero((row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(start)]]) - 1
    return row[first], start[first], start[last], hashes[anchor[first]].view(np.int64)


def _parts(anchor: np.ndarray, common: Broadcast) -> np.ndarray:
    """Over how many parts each anchor is dealt; 0 unless it is very common."""
    anchors, parts = common.value
    if not len(anchors):
        return np.zeros(len(anchor), dtype=np.int64)
    at = np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)
    return np.where(anchors[at] == anchor, parts[at], 0)


def _list_anchors(batches: Iterable[pa.RecordBatch], common: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Each run's anchor; `apart` is the row for very common anchors, which need no counting, and else null."""
    for batch in batches:
        rows = batch["row"].to_numpy()
        for first, data, offsets in text_blocks(batch["text"]):
            row, start, _, anchor = _anchors(data, offsets)
            counted = _parts(anchor, common) == 0 if common else np.ones(len(anchor), dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(rows[first + row]), pa.array((start - offsets[row]).astype(np.int32)),
                 pa.array(rows[first + row], mask=counted)], ["anchor", "row", "start", "apart"])


def _gather(batches: Iterable[pa.RecordBatch], common: Broadcast) -> Iterator[pa.RecordBatch]:
    """The text of all passages around each repeated anchor; `part` is 0 unless the anchor is very common."""
    for batch in batches:
        rows, ids, wanted = batch["row"].to_numpy(), batch["id"], batch["starts"]
        for first, data, offsets in text_blocks(batch["text"]):
            row, start, last, anchor = _anchors(data, offsets)
            here = wanted.slice(first, len(offsets) - 1)
            keep = np.flatnonzero(np.isin(start, here.flatten().to_numpy() + np.repeat(
                offsets[:-1], here.value_lengths().to_numpy())))
            size = last[keep] - start[keep] + LENGTH
            ends = np.cumsum(size)
            taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[keep] - ends + size, size)
            text = pa.Array.from_buffers(pa.binary(), len(keep), [
                None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(data[taken])])
            parts = _parts(anchor[keep], common)
            drawn = (mix(rows[first + row[keep]].astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            part = np.where(parts > 0, drawn % np.maximum(parts, 1) + 1, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[keep]), pa.array(part), ids.take(pa.array(first + row[keep])), pa.array(rows[first + row[keep]]),
                 pa.array((start - offsets[row])[keep].astype(np.int32)), text], ["anchor", "part", "id", "row", "start", "text"])


def _repeats(batches: Iterable[pa.RecordBatch], firsts: bool = False) -> Iterator[pa.RecordBatch]:
    """Text that an earlier passage holds too; rows come by anchor and part, then earliest first.

    With `firsts`, the first occurrences in each part of the very common anchors instead.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if firsts:
            batch = batch.filter(pc.greater(batch["part"], 0))
            if not len(batch):
                continue
        held.append(batch)
        size += batch["text"].nbytes
        if size >= CHUNK_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
            others = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            cut = int(others[-1]) + 1 if len(others) else 0
            if cut:
                yield _compare(table.slice(0, cut), firsts)
            held = table.slice(cut).to_batches()
            size = sum(b["text"].nbytes for b in held) if cut else 0
    if held:
        yield _compare(pa.Table.from_batches(held), firsts)


def _compare(table: pa.Table, firsts: bool) -> pa.RecordBatch:
    texts = table["text"].combine_chunks().cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    count = np.diff(offsets) - LENGTH + 1
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[owner] + place
    passages = RollingHash(data).of(start, start + LENGTH)
    part = table["part"].to_numpy()
    in_part = passages + mix(part.astype(np.uint64))[owner]
    order = np.argsort(in_part, kind="stable")
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = in_part[order[1:]] == in_part[order[:-1]]
    if firsts:
        once = np.flatnonzero(~again)
        return _ranges(table, owner[once], place[once], place[once], passages[once])
    later = np.flatnonzero(again)
    new = np.ones(len(later), dtype=bool)
    new[1:] = (later[1:] != later[:-1] + 1) | (owner[later[1:]] != owner[later[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(later))[:len(first)] - 1
    return _ranges(table, owner[later[first]], place[later[first]], place[later[last]], passages[later[first]])


def _ranges(table: pa.Table, at: np.ndarray, first: np.ndarray, last: np.ndarray, passage: np.ndarray) -> pa.RecordBatch:
    """Passages `first` to `last` of the table's rows `at`, as byte ranges of their texts, and the hash of the first."""
    origin = table["start"].to_numpy()[at].astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [table["id"].combine_chunks().take(pa.array(at)), pa.array(table["row"].to_numpy()[at]), pa.array(origin + first),
         pa.array(origin + last + LENGTH), pa.array(passage.view(np.int64))], ["id", "row", "start", "end", "passage"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated ranges and take them out."""
    for batch in batches:
        spans, kept = [], []
        for text, ranges in zip(batch["text"].cast(pa.binary()), batch["ranges"]):
            data, merged = text.as_py() or b"", []
            for start, end in sorted((r["start"], r["end"]) for r in ranges.as_py() or []):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(data)]
            digest = hashlib.sha256()
            for a, b in zip(edges[::2], edges[1::2]):
                digest.update(data[a:b])
            spans.append(merged)
            kept.append((len(data), digest.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([n for n, _ in kept], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array([d for _, d in kept], pa.string())],
            ["id", "n_bytes", "removed", "kept_sha256"])


def find_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept_sha256) of every row of `docs`.

    `removed` holds the byte ranges (start, end exclusive) covered by passages of LENGTH bytes that also
    start earlier: in a row with a smaller id, or before it in the same text. Null ids come
    first; rows with the same id count in the order they are read. Passages never cross texts, and
    null texts are empty.

    `docs` is read more than once and must deal its rows to the same partitions each time, as a
    table read from files does; write out anything else first.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    listed = "anchor long, row long, start int, apart long"
    common = (rows.select("row", "text").sample(SAMPLE, seed=1).mapInArrow(_list_anchors, listed)
              .groupBy("anchor").count().where(F.col("count") > SAMPLE * PART_ROWS).orderBy("anchor").toArrow())
    parts = np.ceil(common["count"].to_numpy() / (SAMPLE * PART_ROWS)).astype(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((common["anchor"].to_numpy(), parts))
    anchors = rows.select("row", "text").mapInArrow(partial(_list_anchors, common=sent), listed)
    repeated = (anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor", "apart"))).where("n > 1 or apart is not null")
                .groupBy("row").agg(F.collect_list("start").alias("starts")))
    gathered = (rows.join(repeated, "row").select("row", "id", "text", "starts")
                .mapInArrow(partial(_gather, common=sent), "anchor long, part long, id long, row long, start int, text binary")
                .repartition("anchor", "part").sortWithinPartitions("anchor", "part", "id", "row", "start"))
    schema = "id long, row long, start long, end long, passage long"
    found = gathered.mapInArrow(_repeats, schema).select("row", "start", "end")
    if len(common):  # of the first occurrences in the parts, only the earliest stays
        firsts = gathered.mapInArrow(partial(_repeats, firsts=True), schema)
        place = F.row_number().over(Window.partitionBy("passage").orderBy("id", "row", "start"))
        found = found.union(firsts.withColumn("place", place).where("place > 1").select("row", "start", "end"))
    ranges = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    # Both joins deal the texts out by row, so Spark shuffles them once.
    return (rows.join(ranges, "row", "left").select("id", "text", "ranges")
            .mapInArrow(_cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string"))
