"""Words, word hashes and shingles of whole texts, computed on flat numpy arrays.

Arrow batches are cut into slices of half a million bytes, so the
working arrays of a task stay small whatever the batch holds; a single longer
text makes a slice of its own.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
TOKEN_BITS = 48
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive rows whose texts hold about ``limit`` bytes; at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes + 64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()  # workers live on between stages


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice; a missing text is empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def text_column(compute: Callable[[list[str]], pa.Array], returns: str) -> Callable[..., Column]:
    """A column function that applies ``compute`` to slices of whole texts; a missing text is empty."""
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [compute(strings(part)) for part in text_slices(iter([batch]))]
        return pa.concat_arrays(parts) if parts else compute([])

    return F.arrow_udf(run, returns)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the longest table is kept unless a very long text asked for it."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(1 << 16, int(n * 1.2)), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, out=steps)
        if n <= 1 << 21:
            _POWERS[int(base)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Spans:
    """Order-sensitive hashes of any range of a sequence, from one running sum."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(_BASE, n), out=self.sums[1:])
        self.inverse = powers(_INVERSE, n + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


@functools.cache
def letters() -> np.ndarray:
    """For each code point, whether it belongs to a word: letters, marks and digits."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)), bool, 0x110000)


#: Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, Tai, Balinese, Javanese, kana and Han.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
            (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F),
            (0x20000, 0x3FFFF)]


@functools.cache
def unspaced() -> np.ndarray:
    """For each code point, whether its script is written without spaces between words."""
    table = np.zeros(0x110000, bool)
    for first, last in UNSPACED:
        table[first:last + 1] = True
    return table


@functools.cache
def not_blank() -> np.ndarray:
    """For each code point, whether it is other than ASCII white space."""
    table = np.ones(0x110000, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


class Texts:
    """A slice of texts as one array of code points, each text followed by a line break."""

    def __init__(self, texts: list[str]):
        self.rows = len(texts)
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, self.rows)
        self.start = np.concatenate([[0], np.cumsum(sizes + 1)])

    @functools.cached_property
    def spans(self) -> Spans:
        values = self.codes.astype(np.uint64) + np.uint64(1)
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        return Spans(values)

    def words(self, table: np.ndarray, alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each word; characters in the table ``alone`` are words of their own."""
        inside = np.zeros(len(self.codes) + 1, bool)
        np.take(table, self.codes, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        if alone is not None and (single := alone[self.codes]).any():
            cut = np.flatnonzero(inside[1:-1] & inside[2:] & (single[:-1] | single[1:])) + 1
            start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
        return start, end, np.repeat(np.arange(self.rows), np.diff(np.searchsorted(start, self.start)))


def word_hashes(texts: list[str], alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each word, lower-cased, punctuation ignored; see :meth:`Texts.words` for ``alone``."""
    flat = Texts([t.lower() for t in texts])
    start, end, row = flat.words(letters(), alone)
    return flat.spans.hash(start, end), row


def windows(words: np.ndarray, row: np.ndarray, rows: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of each window of ``size`` words; a shorter text is one window."""
    count = np.bincount(row, minlength=rows)
    first = np.cumsum(count) - count
    full = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    at_row = np.repeat(np.arange(rows), full)
    at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full) + first[at_row]
    end = np.minimum(at + size, (first + count)[at_row])
    return Spans(words).hash(at, end), at_row, at


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as ascending 48-bit values, and the first index of each row."""
    words, row = word_hashes(texts)
    shingles, at, _ = windows(words, row, len(texts), size)
    keys = np.sort((at.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (shingles >> np.uint64(64 - TOKEN_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS))
    return (keys & np.uint64((1 << TOKEN_BITS) - 1)).astype(np.int64), first


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes start[0] .. start[0] + length[0] - 1, start[1] .. and so on."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)
