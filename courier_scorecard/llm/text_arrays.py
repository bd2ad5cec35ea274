"""Vectorised words, word hashes and word windows of a batch of texts.

Spark hands the operators Arrow batches of whole texts; the functions here turn one batch
into numpy arrays without a Python loop over words. A word is a longest run of bytes that
the chosen alphabet keeps, after A-Z are lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in blocks of about this many bytes, each of which takes some 50 bytes of
# memory meanwhile, so that memory stays bounded whatever a batch holds; a single longer text forms a block of its own.
BLOCK_BYTES = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that separate words: space and tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII byte but digits and (lower-cased) letters separates words.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"n": 0}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS["n"] < n:
        _POWERS.update(n=n, up=powers(_BASE, n), down=powers(_BASE_INVERSE, n))
    return _POWERS["up"], _POWERS["down"]


class RollingHash:
    """64-bit hashes of any byte ranges of one block, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]
                   + (end - start).astype(np.uint64))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into the bytes) of consecutive blocks of rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of one block: its bytes as given and in lower case, and the words' byte ranges,
    hashes and offsets by row."""

    first_row: int
    raw: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def word_blocks(texts: pa.Array, separators: np.ndarray = SPACES,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text of an Arrow column, block by block."""
    for first, data, text_offsets in text_blocks(texts, block_bytes):
        raw, data = data, _LOWER[data]
        inside = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = text_offsets[1:-1]
        cuts = cuts[cuts < len(data)]
        begins[cuts] = inside[cuts]  # a text's first word starts there, whatever precedes it
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(first, raw, data, text_offsets, start, end, RollingHash(data).of(start, end),
                    np.searchsorted(start, text_offsets))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words, by the run's first word."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + word_hashes[i:i + n]
    return mix(total + np.uint64(width))


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Each row's sorted distinct shingles; a shorter text is one shingle, an empty one none."""
    every = window_hashes(words.hashes, width)
    out = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(every[a:b - width + 1]))
        else:
            out.append(window_hashes(words.hashes[a:b], b - a) if b > a else every[:0])
    return out
