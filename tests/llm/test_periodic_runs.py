"""Periodic runs against brute force over all periods."""

from __future__ import annotations

import numpy as np

from furlong.llm import periodic_runs
from furlong.llm.periodic_runs import collapse_runs, fragments


def all_runs(words):
    """(start, period, length) of every run, from the definition."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words) + 1)]
        i = 0
        while i < len(words):
            j = i
            while same[j]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j + q), q)  # periods ascend, so the smallest stays
            i = max(j, i + 1)
    return sorted((a, q, b - a) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for a, q, n in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng, size):
    words = []
    while len(words) < size:
        part = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 9, 15, 16, 17, 40, 70]))]
        words += (part * rng.randint(1, 9))[:rng.randint(1, 400)]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 20))]
    return words[:size]


def test_runs_and_collapsed_texts_equal_brute_force(documents, rng):
    words = {i: made_up(rng, rng.choice([23, 24, 25, 60, 200, 900])) for i in range(60)}
    texts = {i: rng.choice([" ", "\n", " \t "]).join(w) for i, w in words.items()}
    texts |= {100: None, 101: "", 102: " \n ", 103: "same " * 500, 104: "non breaking blank " * 30}
    words |= {i: (texts[i] or "").encode().split() for i in range(100, 105)}
    words = {i: [w if isinstance(w, str) else w.decode() for w in ws] for i, ws in words.items()}
    rows = collapse_runs(documents(texts, runs={}, digest={}, start={})).collect()
    assert len(rows) == len(texts)
    for r in rows:
        runs = all_runs(words[r.doc_id])
        assert [tuple(x) for x in r.runs] == runs
        assert r.text == collapsed(words[r.doc_id], runs)


def test_tiles_are_stitched(documents, rng, monkeypatch):
    # small tiles, solved in this process, so that runs of the first octaves span many of them
    monkeypatch.setattr(periodic_runs, "TILE", 64)
    spark = documents({}).sparkSession
    for trial in range(6):
        words = made_up(rng, 3000)
        hashes = np.array([hash(w) & 0xFFFFFFFF for w in words], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, period, start, end = fragments(hashes, np.array([0, len(words)]))
        pieces = spark.createDataFrame([(trial, 0, *map(int, p)) for p in zip(period, start, end)],
                                       "doc_id long, digest long, period long, start long, end long")
        got = sorted((r.start, r.period, r.length) for r in periodic_runs.stitch(pieces).collect())
        assert got == all_runs(words)


def test_repeated_rows_missing_ids_and_no_rows(documents):
    docs = documents({1: "x y " * 20, None: "x y " * 20})
    rows = collapse_runs(docs.union(docs)).collect()
    assert [(r.text, [tuple(x) for x in r.runs]) for r in rows] == [("x y", [(0, 2, 40)])] * 4
    assert collapse_runs(docs.limit(0)).count() == 0
