"""Stretches of a text that repeat with a fixed period, in words, and texts without the repeats.

A run is a stretch of words, as long as it can be, in which words ``period`` apart are
equal, at least three periods and 24 words long; its period is the smallest there is.
Periods are searched octave by octave:

* For the periods from P to 2P a text is cut into overlapping tiles.  Every P words a
  tile has a boundary, so any run holds one with a period to spare behind it, and a run
  shows there as a window of P words that comes again a period later.
* From the boundary the two copies are followed both ways.  These are values of the
  Z-functions that start at the boundary, forwards and backwards; each is found by
  binary search over hashes of word ranges instead of a scan.
* What a tile finds ends at its edges at the latest.  The fragments of one document and
  period are shuffled together and stitched where they overlap by a period.

Tiles are solved where the text is read; only fragments are shuffled, and a document of
any length needs memory for its words and one tile's tables.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm.sizes import small_side
from furlong.llm.texts import Spans, Texts, not_blank, ragged, strings, text_slices
from furlong.session import ensure_checkpoint_dir, ship_package

MIN_WORDS = 24
MIN_PERIODS = 3
#: The first octave holds all periods below twice this.
FIRST = MIN_WORDS // MIN_PERIODS
TILE = 1 << 16
RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


@functools.lru_cache(2)
def prime_factor(limit: int) -> np.ndarray:
    """A prime factor of every number up to ``limit``; of primes, the number itself."""
    factor = np.arange(limit + 1)
    for p in range(2, int(limit ** 0.5) + 1):
        if factor[p] == p:
            factor[p * p::p] = p
    return factor


def primitive(words: Spans, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` on are not themselves a shorter stretch repeated."""
    out = np.ones(len(at), bool)
    rest = period.copy()
    factor = prime_factor(1 << int(period.max(initial=1)).bit_length())
    while (left := rest > 1).any():
        prime = factor[rest]
        shorter = np.where(left, period // prime, 0)
        out &= ~left | (words.hash(at, at + period - shorter) != words.hash(at + shorter, at + period))
        rest = np.where(left, rest // prime, 1)
    return out


def reach(words: Spans, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, at most ``room``; backwards if ``step`` is -1."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        back = middle if step < 0 else 0
        same = words.hash(a - back, a - back + middle) == words.hash(b - back, b - back + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def solve_tiles(words: Spans, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Tile, period, start and end of the repeating stretches in tiles ``words[start:end]``.

    Periods are those from ``size`` to twice that, in the first octave all below.
    """
    count = np.maximum(end - start - size + 1, 0)
    at, tile = ragged(start, count), np.repeat(np.arange(len(start)), count)
    window, inside = words.hash(at, at + size), at - start[tile]
    found = []
    for back in (0, 1) if size == FIRST else (1,):
        period = inside % size + back * size
        boundary = np.arange(len(at)) - period
        hit = np.flatnonzero((period > 0) & (inside >= period))
        hit = hit[window[hit] == window[boundary[hit]]]
        found.append((tile[hit], period[hit], at[hit]))
    tile, period, copy = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((copy, period, tile))
    tile, period, copy = tile[order], period[order], copy[order]
    again = np.zeros(len(tile), bool)  # windows in a row belong to one stretch
    again[1:] = (tile[1:] == tile[:-1]) & (period[1:] == period[:-1]) & (copy[1:] == copy[:-1] + size)
    tile, period, copy = tile[~again], period[~again], copy[~again]
    own = primitive(words, copy - period, period)
    tile, period, copy = tile[own], period[own], copy[own]
    boundary = copy - period
    after = reach(words, boundary, copy, end[tile] - copy, 1)
    before = reach(words, boundary, copy, boundary - start[tile], -1)
    return tile, period, boundary - before, copy + after


def fragments(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, period, start and end of all repeating stretches, cut at the edges of tiles.

    Text i is ``words[first[i]:first[i + 1]]``.  What lies within a tile and is too
    short for a run is left out.
    """
    spans, n = Spans(words), np.diff(first)
    size, out = FIRST, []
    while len(texts := np.flatnonzero(n >= max(MIN_WORDS, MIN_PERIODS * size))):
        step, overlap = max(TILE, 16 * size), 4 * size
        tiles = -(-np.maximum(n[texts] - overlap, 1) // step)
        text = np.repeat(texts, tiles)
        start = first[text] + ragged(np.zeros(len(tiles), np.int64), tiles) * step
        end = np.minimum(start + step + overlap, first[text + 1])
        group = np.cumsum(end - start) // (step + overlap)
        for low, high in zip(*(lambda b: (b[:-1], b[1:]))(np.searchsorted(group, np.arange(group[-1] + 2)))):
            if low == high:
                continue
            tile, period, left, right = solve_tiles(spans, start[low:high], end[low:high], size)
            owner = text[low:high][tile]
            open_ = (((left == start[low:high][tile]) & (left > first[owner]))
                     | ((right == end[low:high][tile]) & (right < first[owner + 1])))
            keep = open_ | (right - left >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
            out.append((owner[keep], period[keep], (left - first[owner])[keep], (right - first[owner])[keep]))
        size *= 2
    return tuple(np.unique(np.concatenate(out, 1), axis=1)) if out else (np.zeros(0, np.int64),) * 4


def _fragment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        flat = Texts(strings(part))
        start, end, row = flat.words(not_blank())
        first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=flat.rows))]).astype(np.int64)
        text, period, left, right = fragments(flat.spans.hash(start, end), first)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(text)), part.column("digest").take(pa.array(text)),
             pa.array(period), pa.array(left), pa.array(right)], ["doc_id", "digest", "period", "start", "end"])


def stitch(pieces: DataFrame) -> DataFrame:
    """Runs from fragments of the same doc_id, digest and period that overlap by at least the period."""
    order = Window.partitionBy("doc_id", "digest", "period").orderBy("start", "end")
    so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > so_far, F.lit(True)).cast("int")
    return (pieces.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
            .groupBy("doc_id", "digest", "period", "run")
            .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))))


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    sizes = np.concatenate([[0], np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    flat = runs.flatten()
    start, period, length = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    out = []
    for i, text in enumerate(texts):
        words = (text.as_py() or "").encode().split()  # bytes part at ASCII white space alone
        if sizes[i] < sizes[i + 1]:
            own = slice(sizes[i], sizes[i + 1])
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start[own] + period[own], 1)
            np.add.at(depth, start[own] + length[own], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``text``, the words of the text without the repeats, one blank between them.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` holds start,
    period and length of every run, by start, then period.  Of a run the first period
    stays; a word goes if any run repeats it.  Missing and empty texts have no runs and
    give an empty text; repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    pieces = rows.mapInArrow(_fragment_batches, "doc_id long, digest long, period long, start long, end long")
    runs = stitch(pieces).groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).checkpoint()
    known = small_side(runs, "1 + size(runs)").select(F.col("doc_id").alias("id"), F.col("digest").alias("own"), "runs")
    found = rows.join(known, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own")), "left")
    runs = F.coalesce("runs", F.array().cast(RUNS))
    return found.select("doc_id", runs.alias("runs"), F.arrow_udf(_without_repeats, "string")("text", runs).alias("text"))
