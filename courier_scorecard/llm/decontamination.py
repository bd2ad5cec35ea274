"""Benchmark text in documents, by Wu-Manber multi-pattern search over words.

Every window of `width` words of a benchmark item is a pattern. A table of two-word blocks
says how far the search may shift when a block ends at its position: by nearly a whole
window where no pattern holds the block. Where a pattern may end, the hash of the window's
second half selects the patterns to compare word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import store
from .text_arrays import PUNCTUATION, window_hashes, word_blocks

# Benchmark text searched for in one pass over the documents; more takes further passes.
PASS_BYTES = 64_000_000
# Texts are searched in parallel stretches of this many window positions.
STRETCH = 128


class Patterns:
    """Distinct word windows of one length, with the items that hold each."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.width = windows.shape[1]
        self.block = min(2, self.width)
        self.half = max(self.block, self.width // 2)
        rows = np.ascontiguousarray(windows).view([("", np.uint64)] * self.width).ravel()
        _, first, which = np.unique(rows, return_index=True, return_inverse=True)
        owned = np.unique(np.stack([which.ravel(), items], axis=1), axis=0)
        windows = windows[first]

        ends = np.concatenate([self._hash(windows, end, self.block) for end in range(self.block, self.width + 1)])
        shifts = np.repeat(np.arange(self.width - self.block, -1, -1), len(windows))
        order = np.lexsort([shifts, ends])
        self.blocks, at = np.unique(ends[order], return_index=True)
        self.shifts = shifts[order][at]

        suffixes = self._hash(windows, self.width, self.half)
        order = np.argsort(suffixes, kind="stable")
        self.suffixes, self.windows = suffixes[order], windows[order]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        owned = np.stack([place[owned[:, 0]], owned[:, 1]], axis=1)
        self.owned = owned[np.argsort(owned[:, 0], kind="stable")]

    @staticmethod
    def _hash(windows: np.ndarray, end: int, width: int) -> np.ndarray:
        """Hash of the `width` words before `end` in each window."""
        part = windows[:, end - width:end].ravel()
        return window_hashes(part, width)[::width]

    def search(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence in texts that lie between `offsets`."""
        none = np.empty(0, dtype=np.int64)
        if len(words) < self.width:
            return none, none
        blocks, halves = window_hashes(words, self.block), window_hashes(words, self.half)
        first, last = offsets[:-1] + self.width, offsets[1:]  # exclusive ends of the texts' windows
        first, last = first[first <= last], last[first <= last]
        stretches = (last - first) // STRETCH + 1
        at = np.repeat(first, stretches) + STRETCH * (np.arange(stretches.sum())
                                                      - np.repeat(np.cumsum(stretches) - stretches, stretches))
        stop = np.minimum(at + STRETCH - 1, np.repeat(last, stretches))
        ends = [none]
        while len(at):
            seen = blocks[at - self.block]
            known = np.minimum(np.searchsorted(self.blocks, seen), len(self.blocks) - 1)
            shift = np.where(self.blocks[known] == seen, self.shifts[known], self.width - self.block + 1)
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at <= stop], stop[at <= stop]
        ends = np.concatenate(ends)
        suffix = halves[ends - self.half]
        low, high = (np.searchsorted(self.suffixes, suffix, side=side) for side in ("left", "right"))
        ends, low, count = ends[high > low], low[high > low], (high - low)[high > low]
        pattern = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(ends, count) - self.width
        same = np.ones(len(start), dtype=bool)
        for i in range(self.width):
            same &= words[start + i] == self.windows[pattern, i]
        return start[same], pattern[same]

    def items_of(self, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into `pattern`, item) for every item that holds the pattern."""
        low, high = (np.searchsorted(self.owned[:, 0], pattern, side=side) for side in ("left", "right"))
        count = high - low
        row = np.repeat(np.arange(len(pattern)), count)
        return row, self.owned[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()), 1]


def build_patterns(texts: pa.Array, width: int) -> list[Patterns]:
    """Windows of `width` words of each text; a shorter text is one window of its own length."""
    windows: dict[int, list] = {}
    for words in word_blocks(texts, PUNCTUATION):
        sizes = np.diff(words.offsets)
        for length in np.unique(np.minimum(sizes[sizes > 0], width)).tolist():
            chosen = np.flatnonzero(sizes >= width if length == width else sizes == length)
            count = sizes[chosen] - length + 1
            start = np.repeat(words.offsets[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
            windows.setdefault(length, []).append(
                (words.hashes[start[:, None] + np.arange(length)], np.repeat(chosen + words.first_row, count)))
    return [Patterns(*(np.concatenate(x) for x in zip(*found))) for found in windows.values()]


def _search(batches: Iterable[pa.RecordBatch], text: str, patterns: Broadcast) -> Iterator[pa.RecordBatch]:
    """Fill in `n_words` and add to the covered words and items of every document."""
    tables, ids = patterns.value
    for batch in batches:
        sizes, covered, items = [], batch["covered"].to_pylist(), batch["items"].to_pylist()
        for words in word_blocks(pc.struct_field(batch["doc"], text), PUNCTUATION):
            sizes.extend(np.diff(words.offsets).tolist())
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for table in tables:
                start, pattern = table.search(words.hashes, words.offsets)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + table.width, -1)
                hit, item = table.items_of(pattern)
                row = np.searchsorted(words.offsets, start[hit], side="right") - 1
                for r, i in np.unique(np.stack([row, item], axis=1), axis=0).tolist():
                    items[words.first_row + r] = sorted({*items[words.first_row + r], *([ids[i]] if ids[i] is not None else [])})
            hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            row = np.searchsorted(words.offsets, hit, side="right") - 1
            for r in np.unique(row).tolist():
                new = (hit[row == r] - words.offsets[r]).tolist()
                covered[words.first_row + r] = sorted({*covered[words.first_row + r], *new})
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(sizes, pa.int64()), pa.array(covered, pa.list_(pa.int32())),
             pa.array(items, pa.list_(pa.string()))], ["doc", "n_words", "covered", "items"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_column: str = "text",
                        item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every row of `docs` as (doc, n_words, covered, items).

    `doc` is the whole row, `covered` the positions of the words inside any occurrence of a
    window of `width` consecutive item words, and `items` the sorted ids (as strings) of the
    items with such windows. Words are runs of letters, digits and non-ASCII characters,
    A-Z in lower case. An item of fewer words is one window; one without words is never found.
    Null texts have no words; an item with a null id covers words but is not listed. Repeated
    items count once. Without benchmark rows nothing is covered.

    The benchmark is broadcast in portions of PASS_BYTES of text, one pass over the documents each.
    """
    text = F.col(text_column).cast("string")
    rows = docs.withColumn(text_column, text).select(
        F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("covered"), F.array().cast("array<string>").alias("items"))
    wanted = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).cast("string").alias("text"))
    passes = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    for i in range(passes):
        portion = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).toArrow()
        patterns = docs.sparkSession.sparkContext.broadcast(
            (build_patterns(portion["text"], width), portion["id"].to_pylist()))
        rows = rows.mapInArrow(partial(_search, text=text_column, patterns=patterns), rows.schema)
        if i + 1 < passes:
            rows = store(rows, "searched")
    return rows
