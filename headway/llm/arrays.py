"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

The operators that compare word sequences never build a Python string per word: they
find word limits and 64-bit word hashes for a whole Arrow column with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
PIECE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and each byte's random weight in a word's hash."""

    inside: np.ndarray
    weight: np.ndarray


def rule_of(separators: set[int], fold_case: bool) -> WordRule:
    inside = np.array([b not in separators for b in range(256)])
    weight = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        inside[65:91], weight[65:91] = inside[97:123], weight[97:123]
    return WordRule(inside, np.where(inside, weight, np.uint64(0)))


_SPACES = {0x20, *range(0x09, 0x0E)}
_NOT_ALPHANUMERIC = {*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
#: Runs of anything but ASCII white space, as written.
SPACED = rule_of(_SPACES, fold_case=False)
#: The same with A-Z lowered.
SPACED_LOWER = rule_of(_SPACES, fold_case=True)
#: Runs of ASCII letters (A-Z lowered), digits and all characters beyond ASCII.
ALPHANUMERIC_LOWER = rule_of(_NOT_ALPHANUMERIC, fold_case=True)


@dataclass(frozen=True)
class Words:
    """start, end: byte limits in data; hash: 64 bits; first: index of each text's first word,
    and at last the number of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def place(self) -> np.ndarray:
        """Each word's index within its text."""
        return np.arange(len(self.hash)) - np.repeat(self.first[:-1], self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose text takes about `limit` bytes; a longer text stands alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(size):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def buffer(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words(text: pa.Array, rule: WordRule) -> Words:
    """All words of a text column."""
    data, offsets = buffer(text)
    inside = rule.inside[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[filled] = inside[filled]
    last = filled[1:] - 1 if len(filled) else filled
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + PIECE_BYTES, side="right")))
        hashes[at:to] = _hash_words(data, start[at:to], end[at:to], rule)
        at = to
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, rule: WordRule) -> np.ndarray:
    """Sum of weight(byte) * base ** place over each word's bytes, mixed."""
    gaps = np.diff(start, append=end[-1])
    powers = np.ones(int(gaps.max()), np.uint64)
    powers[1:] = _BASE
    powers = np.cumprod(powers)
    place = np.arange(end[-1] - start[0]) - np.repeat(start - start[0], gaps)
    return mix(np.add.reduceat(rule.weight[data[start[0] : end[-1]]] * powers[place], start - start[0]))


def windows(w: Words, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Indices of words that start a window of `width` words of one text, and the windows' hashes."""
    n = max(0, len(w.hash) - width + 1)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(2 * seed + 1)
    for k in range(width):
        total += mix(w.hash[k : n + k] + factor) if seed else w.hash[k : n + k]
        total *= _STEP
        total ^= total >> np.uint64(29)
    left = np.repeat(w.first[1:], w.counts)[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return at, mix(total[at])
