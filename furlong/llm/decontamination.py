"""Find benchmark items inside documents, exact or slightly edited.

Windows as long as an item slide over a document word by word, and each gets a
64-bit SimHash of its weighted words.  The fingerprints of the items are indexed
by four blocks of 16 bits together with all values that differ in up to two
bits, so every window within RADIUS bits of an item of its length is found.  A
window found this way counts when its weighted five-word shingles are similar
enough to the item's.  Windows without a single shingle of any item have
similarity zero and are passed over before they are hashed.

In scripts written without spaces every character counts as a word.  Items that
are shorter than a shingle are found where a text has exactly their words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.texts import mix, text_column, unspaced, windows, word_hashes
from furlong.session import ensure_checkpoint_dir, ship_package

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, FLIPS = 4, 16, 2
#: At least one of the blocks of two fingerprints this close differs in at most FLIPS bits.
RADIUS = BLOCKS * (FLIPS + 1) - 1
ITEMS_PER_PASS = 20_000
TABLE_BITS = 22
MATCH = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"

_FLIPPED = np.array([sum(1 << b for b in bits) for k in range(FLIPS + 1) for bits in combinations(range(BLOCK_BITS), k)],
                    np.int64)


class Weights:
    """Weight of a hash: one plus the log of how rare it is among the items."""

    def __init__(self, hashes: np.ndarray, item: np.ndarray, items: int):
        pairs = np.unique(np.stack([hashes, item.astype(np.uint64)]), axis=1) if len(hashes) else np.zeros((2, 0), np.uint64)
        self.known, count = np.unique(pairs[0], return_counts=True)
        self.most = 1 + math.log(max(1, items))
        self.weight = self.most - np.log(count)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(hashes), self.most)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.weight[at], self.most)


def signs(words: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Running sums of the signed weights of each of 64 bits, one row more than words."""
    bits = np.unpackbits(mix(words).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(words) + 1, 64))
    np.cumsum((bits * 2.0 - 1) * weight[:, None], axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of the words start .. end - 1."""
    return np.packbits(sums[end] - sums[start] > 1e-9, axis=1).view(np.uint64).reshape(-1)


def blocks_of(prints: np.ndarray) -> np.ndarray:
    """The blocks of each fingerprint, one column each."""
    return prints.view(np.uint16).reshape(-1, BLOCKS).astype(np.int64)


class ItemIndex:
    """Benchmark items by length and by fingerprint blocks."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, row = word_hashes(texts, unspaced())
        length = np.bincount(row, minlength=len(texts))
        shingles, owner, _ = windows(words, row, len(texts), SHINGLE)
        usable = length >= SHINGLE
        shingles, owner = shingles[usable[owner]], owner[usable[owner]]
        self.ids = ids
        self.words, self.shingles = (Weights(h, o, len(ids)) for h, o in ((words, row), (shingles, owner)))
        self.own = dict(enumerate(np.split(shingles, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])))
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[shingles >> np.uint64(64 - TABLE_BITS)] = True
        end = np.cumsum(length)
        self.prints = fingerprints(signs(words, self.words(words)), end - length, end) if len(words) else np.zeros(0, np.uint64)
        self.brief = {}
        for n in np.unique(length[(length > 0) & ~usable]).tolist():
            item = np.flatnonzero(length == n)
            whole = np.concatenate([windows(words[end[i] - n:end[i]], np.zeros(n, np.int64), 1, n)[0] for i in item])
            order = np.argsort(whole, kind="stable")
            self.brief[n] = whole[order], item[order]
        self.by_length = {}
        for n in np.unique(length[usable]).tolist():
            item = np.flatnonzero(length == n)
            tables = []
            for block in blocks_of(self.prints[item]).T:
                value = (block[:, None] ^ _FLIPPED).ravel()
                order = np.argsort(value, kind="stable")
                tables.append((value[order], np.repeat(item, len(_FLIPPED))[order]))
            self.by_length[n] = tables

    def near(self, n: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of window and item of length ``n`` whose fingerprints differ in at most RADIUS bits."""
        found = []
        for (value, item), block in zip(self.by_length[n], blocks_of(prints).T):
            low, high = (np.searchsorted(value, block, side) for side in ("left", "right"))
            window = np.repeat(np.arange(len(prints)), high - low)
            at = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)
            found.append(window * len(self.ids) + item[at])
        pairs = np.unique(np.concatenate(found))
        window, item = pairs // len(self.ids), pairs % len(self.ids)
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of two multisets of shingles."""
        both = np.concatenate([shingles, self.own[item]])
        kind, which = np.unique(both, return_inverse=True)
        mine = np.bincount(which[:len(shingles)], minlength=len(kind))
        other = np.bincount(which[len(shingles):], minlength=len(kind))
        weight = self.shingles(kind)
        return float(weight @ np.minimum(mine, other) / (weight @ np.maximum(mine, other)))

    def matches(self, texts: list[str], least: float) -> list[list[dict]]:
        """For each text the items it holds, each with its most similar window."""
        out = [[] for _ in texts]
        words, row = word_hashes(texts, unspaced())
        best = self.exact(words, row, len(texts)) | self.similar(words, row, len(texts), least)
        for (r, i), (like, first, n) in sorted(best.items()):
            out[r].append({"item_id": self.ids[i], "similarity": like, "first_word": first, "n_words": n})
        return out

    def exact(self, words: np.ndarray, row: np.ndarray, rows: int) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Similarity, first word and length of the first copy of each short item, by row and item."""
        found = {}
        begin = np.searchsorted(row, np.arange(rows))
        for n, (whole, item) in self.brief.items():
            hashes, at_row, at = windows(words, row, rows, n)
            hit = np.flatnonzero(np.isin(hashes, whole))
            _, first = np.unique(np.stack([at_row[hit].astype(np.uint64), hashes[hit]]), axis=1, return_index=True)
            for h in hit[first].tolist():
                r = int(at_row[h])
                for i in item[slice(*(np.searchsorted(whole, hashes[h], side) for side in ("left", "right")))].tolist():
                    found[r, i] = (1.0, int(at[h] - begin[r]), n)
        return found

    def similar(self, words: np.ndarray, row: np.ndarray, rows: int,
                least: float) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Similarity, first word and length of the most similar window of each longer item, by row and item."""
        shingles, at_row, at = windows(words, row, rows, SHINGLE)
        hit = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - TABLE_BITS)])
        hit = hit[np.isin(shingles[hit], self.shingles.known)]
        if not len(hit):
            return {}
        touched = np.zeros(rows, bool)
        touched[at_row[hit]] = True
        count = np.bincount(row, minlength=rows)
        marks = np.zeros(len(words) + 1, np.int64)
        marks[at[hit] + 1] = 1
        marks = np.cumsum(marks)[touched_words := np.append(touched[row], True)]
        words, row, shingle_of = words[touched_words[:-1]], row[touched_words[:-1]], {}
        begin = np.cumsum(np.where(touched, count, 0)) - np.where(touched, count, 0)
        finish = begin + np.where(touched, count, 0)
        sums = signs(words, self.words(words))
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        place = np.arange(len(words))
        for n in self.by_length:
            end = np.minimum(place + n, finish[row])
            whole = (end - place == n) | (place == begin[row])
            inner = np.maximum(end - SHINGLE + 1, place)
            start = np.flatnonzero(whole & (marks[inner] > marks[place]))
            if not len(start):
                continue
            window, item = self.near(n, fingerprints(sums, start, end[start]))
            for s, i in zip(start[window].tolist(), item.tolist()):
                r, e = int(row[s]), int(end[s])
                if (s, e) not in shingle_of:
                    shingle_of[s, e] = windows(words[s:e], np.zeros(e - s, np.int64), 1, SHINGLE)[0]
                like = self.similarity(shingle_of[s, e], i)
                if like >= least and like > best.get((r, i), (0,))[0]:
                    best[r, i] = (like, s - int(begin[r]), e - s)
        return best


def _searches(items: DataFrame, least: float) -> Iterator[Callable[[str], Column]]:
    """Column functions that find items in a text, each for ITEMS_PER_PASS of them on average."""
    spark = items.sparkSession
    ship_package(spark)
    items = items.where("item_id is not null and text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(ItemIndex([r[0] for r in part], [r[1] for r in part]))
        yield text_column(
            lambda texts, shared=shared: pa.array(shared.value.matches(texts, least), pa.list_(pa.struct([
                ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))),
            MATCH)


def _next_pass(docs: DataFrame, number: int) -> DataFrame:
    """``docs`` for another pass; what earlier ones found is stored, so that a task holds one index at a time."""
    if number:
        ensure_checkpoint_dir(docs.sparkSession)
        return docs.checkpoint()
    return docs


def with_leaks(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items found in each text.

    ``items`` has item_id and text.  They are handled ITEMS_PER_PASS at a time,
    so what a task holds stays bounded.  Items of fewer than five words must be
    there word for word; missing and empty texts hold no item; a text shorter than a
    longer item is compared with it as a whole.  A column ``leaks`` of ``docs`` is replaced.
    """
    out = docs.withColumn("leaks", F.array().cast(MATCH))
    for number, search in enumerate(_searches(items, least)):
        out = _next_pass(out, number).withColumn("leaks", F.concat("leaks", search("text")) if number else search("text"))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns.

    Items of fewer than five words don't count here: many texts hold such a phrase
    without having been copied from the benchmark.
    """
    for number, search in enumerate(_searches(items, least)):
        docs = _next_pass(docs, number).where(~F.exists(search("text"), lambda found: found["n_words"] >= SHINGLE))
    return docs


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words of every benchmark item found in a document."""
    return with_leaks(docs.select("doc_id", "text"), items, least).select("doc_id", F.inline("leaks"))
