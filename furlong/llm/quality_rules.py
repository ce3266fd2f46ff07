"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Fixed base rules come first.  Beyond them, each rule rejects documents whose
score lies above a cutoff chosen per stratum (by default the language) from
labelled documents: a cutoff is admissible only when an exact binomial test
shows that it rejects at most its share of ``risk`` of the good documents.
Cutoffs are tested from the most lenient to the strictest and testing stops at
the first failure, so the grid needs no correction; the error probability
``delta`` is divided over strata and rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.texts import TOKEN_BITS, Texts, not_blank, strings, text_slices, windows
from furlong.session import ensure_checkpoint_dir, ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
RISK = 0.02
DELTA = 0.05

#: Score of each rule in terms of the counts, and its cutoffs from lenient to strict.
RULES = {
    "long_words": ("try_divide(word_chars, n_words)", [40, 30, 25, 20, 17, 15, 13, 12, 11, 10, 9]),
    "short_words": ("try_divide(n_words, word_chars)", [1.0, 0.7, 0.5, 0.45, 0.4, 0.36, 0.33, 0.3, 0.27]),
    "symbols": ("try_divide(n_symbols, n_words)", [2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05, 0.02]),
    "duplicate_lines": ("try_divide(n_dup_lines * 10, n_words)", [2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05]),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05]),
}


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def count_slice(texts: list[str]) -> dict[str, np.ndarray]:
    """The five counts of each text."""
    flat = Texts(texts)
    start, end, row = flat.words(not_blank())
    n = flat.rows
    symbol = np.zeros(0x110000, bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    in_row = lambda at, rows: (rows.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (at >> np.uint64(64 - TOKEN_BITS))

    shingles, at_row, at = windows(flat.spans.hash(start, end), row, n, 3)
    first = at[_repeated(in_row(shingles, at_row))]
    covered = np.zeros(len(start) + 2, bool)
    for k in range(3):
        covered[first + k] = True

    line_end = np.flatnonzero(flat.codes == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1]).astype(np.int64)
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_row = np.searchsorted(flat.start, line_start, "right") - 1
    lines = np.unique(in_row(flat.spans.hash(line_start, line_end), line_row))
    distinct = np.bincount((lines >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=n)

    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": np.bincount(row, weights=end - start, minlength=n).astype(np.int64),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(symbol[flat.codes]), flat.start)),
        "n_dup_lines": np.bincount(line_row, minlength=n) - distinct,
        "n_repeat_words": np.bincount(row[covered[:len(row)]], minlength=n),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        counts = count_slice(strings(part))
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
            ["doc_id", "stratum", *COUNTS])


def text_counts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum (missing: empty) and the five counts of each whole text; a missing text counts nothing."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), "text").mapInArrow(
        _count_batches, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly."""
    if k >= n:
        return 1.0
    log = math.lgamma
    terms = (log(n + 1) - log(i + 1) - log(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
             for i in range(k + 1))
    return min(1.0, math.fsum(math.exp(t) for t in terms))


def choose_cutoff(cutoffs: list[float], good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> float:
    """The admissible cutoff that rejects the most bad documents in excess of good ones; infinite if none helps.

    ``good[b]`` and ``bad[b]`` count labelled documents whose score exceeds exactly the b strictest cutoffs.
    """
    best, chosen, n = 0, math.inf, int(good.sum())
    for i, cutoff in enumerate(cutoffs):
        over = slice(len(cutoffs) - i, None)
        wrong, right = int(good[over].sum()), int(bad[over].sum())
        if wrong >= risk * n or binomial_tail(wrong, n, risk) > level:
            break
        if right - wrong > best:
            best, chosen = right - wrong, cutoff
    return chosen


def rule_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = RISK, delta: float = DELTA) -> DataFrame:
    """One row per stratum with a cutoff for every rule.

    ``labels`` has doc_id and quality (1 good, 0 bad; missing labels and repeated ids count for nothing or once).
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = counts.where(f"n_words >= {MIN_WORDS} and 2 * n_repeat_words <= n_words").join(marked, "doc_id")
    levels = F.array(*(
        F.struct(F.lit(name).alias("rule"),
                 sum((F.expr(score) > F.lit(float(c))).cast("int") for c in cuts).alias("over"))
        for name, (score, cuts) in RULES.items()))
    table = (scored.select("stratum", "quality", F.explode(levels).alias("r"))
             .groupBy("stratum", "r.rule", "r.over")
             .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    strata = scored.select("stratum").distinct().count()
    level = delta / (max(1, strata) * len(RULES))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": group["stratum"].iloc[0]}
        for name, (_, cuts) in RULES.items():
            own = group[group["rule"] == name]
            good, bad = (np.bincount(own["over"], weights=own[c], minlength=len(cuts) + 1) for c in ("good", "bad"))
            row[name] = choose_cutoff(cuts, good, bad, risk / len(RULES), level)
        return pd.DataFrame([row])

    return table.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                  risk: float = RISK, delta: float = DELTA) -> DataFrame:
    """Counts and verdict of every document.

    Returns doc_id, stratum, the five counts, ``base_failed`` (fewer than 50
    words, or more than half of them in repeated three-word windows) and
    ``kept``.  Missing and empty texts fail the base rules; a stratum without
    labelled documents has no cutoffs, so only the base rules apply there; an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = text_counts(docs, stratum).checkpoint()
    cutoffs = rule_cutoffs(counts, labels, risk, delta)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    passes = F.lit(True)
    for name, (score, _) in RULES.items():
        passes = passes & F.coalesce(F.expr(score) <= F.col(name), F.lit(True))
    return (counts.join(cutoffs, "stratum", "left")
            .select("doc_id", "stratum", *COUNTS, failed.alias("base_failed"),
                    F.when(failed, False).otherwise(passes).alias("kept")))
