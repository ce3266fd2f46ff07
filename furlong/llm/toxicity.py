"""Graded toxicity by cumulative-link ordinal regression on sparse word features.

One weight vector serves all grades: the chance that a text reaches grade k is
logistic(score - threshold_k), with thresholds in ascending order.  The weights
are fitted with an L1 penalty, so most words have none and scoring a text costs
one table lookup per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.texts import Texts, letters, strings, text_column, text_slices
from furlong.session import ship_package

BITS = 18
#: Letters of a long word that count as a feature of their own, for inflected and compound words.
STEM = 6
#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
FIT_ROWS = 10_000
LEVELS = 3
#: Chance of grade 1 above which a text counts as toxic.
LIMIT = 0.35
MIN_DOCS = 5


def word_features(texts: list[str], useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of each distinct word and of the first letters of longer words; only ``useful`` ones if given."""
    flat = Texts([t.lower() for t in texts])
    start, end, row = flat.words(letters())
    long = end - start > STEM
    start, end = np.append(start, start[long]), np.append(end, start[long] + STEM)
    row = np.append(row, row[long])
    feature = (flat.spans.hash(start, end) >> np.uint64(64 - BITS)).astype(np.int64)
    if useful is not None:
        keep = useful[feature]
        feature, row = feature[keep], row[keep]
    keys = np.unique(row << BITS | feature)
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass
class SeverityModel:
    """Weights of the hashed words and the ascending thresholds of grades 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, texts: list[str]) -> np.ndarray:
        """Chance of each text to reach each grade from 1 on; none for a text without words."""
        row, feature = word_features(texts, self.weights != 0)
        score = np.bincount(row, weights=self.weights[feature], minlength=len(texts))
        worded = np.array([any(map(str.isalnum, t)) for t in texts], float).reshape(-1, 1)
        return worded / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_severity(row: np.ndarray, feature: np.ndarray, grade: np.ndarray,
                 penalty: float = 5e-4, steps: int = 200, rate: float = 0.3) -> SeverityModel:
    """Fit the model to texts given as (row, feature) pairs and their grades from 0."""
    n, levels = len(grade), max(1, int(grade.max(initial=0)))
    common = np.bincount(feature, minlength=1 << BITS) >= MIN_DOCS
    row, feature = row[common[feature]], feature[common[feature]]
    weights = np.zeros(1 << BITS)
    least = [(np.sum(grade >= k) + 0.5) / (n + 1) for k in range(1, levels + 1)]
    thresholds = np.log1p(-np.array(least)) - np.log(least)
    seen, seen_thresholds = np.full(1 << BITS, 1e-12), np.full(levels, 1e-12)
    for _ in range(steps if n else 0):
        score = np.bincount(row, weights=weights[feature], minlength=n)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower, upper = (1 / (1 + np.exp(-np.clip(b - score, -50, 50))) for b in (bounds[grade], bounds[grade + 1]))
        lower[grade == 0], upper[grade == levels] = 0, 1
        share = np.maximum(upper - lower, 1e-12)
        slope = np.bincount(feature, weights=(1 - upper - lower)[row], minlength=1 << BITS) / n
        seen += slope ** 2
        pace = rate / np.sqrt(seen)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * penalty, 0)
        pull = (np.bincount(grade, weights=lower * (1 - lower) / share, minlength=levels + 1)[1:]
                - np.bincount(grade, weights=upper * (1 - upper) / share, minlength=levels + 1)[:-1]) / n
        seen_thresholds += pull ** 2
        thresholds = np.maximum.accumulate(thresholds - rate * pull / np.sqrt(seen_thresholds))
    return SeverityModel(weights, thresholds)


def grade_flags(row: np.ndarray, feature: np.ndarray, flagged: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Grades for labels that only flag toxicity.

    An unflagged text has grade 0.  Flagged texts are dealt to grades 1 to
    ``levels`` by how many different words they hold that are at least ten times
    as frequent among flagged texts as among the others.
    """
    inside = flagged[row] == 1
    with_flag, without = (np.bincount(feature[m], minlength=1 << BITS) for m in (inside, ~inside))
    n_flag, n_other = max(1, flagged.sum()), max(1, len(flagged) - flagged.sum())
    telling = (with_flag >= MIN_DOCS) & ((with_flag + 0.5) / n_flag >= 10 * (without + 0.5) / n_other)
    held = np.bincount(row, weights=telling[feature], minlength=len(flagged))
    cuts = np.quantile(held[flagged == 1], np.arange(1, levels) / levels) if flagged.any() else []
    return np.where(flagged == 1, 1 + np.searchsorted(cuts, held, "left"), 0)


def train_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", levels: int = LEVELS,
                   fit_rows: int = FIT_ROWS) -> SeverityModel:
    """Fit a model to at most ``fit_rows`` labelled documents.

    Labels of 0 and 1 are graded by :func:`grade_flags`; larger ones are grades
    already.  Missing labels are left out, and so are repeated ids but one.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id")).limit(fit_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, feature = word_features(strings(part))
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.ListArray.from_arrays(pa.array(ends), pa.array(feature, pa.int32()))],
                ["grade", "features"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
              .mapInArrow(run, "grade int, features array<int>").toArrow())
    grade = sample.column("grade").to_numpy().astype(np.int64)
    lists = sample.column("features").combine_chunks()
    feature = lists.flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(grade)), lists.value_lengths().to_numpy())
    if grade.max(initial=0) <= 1:
        grade = grade_flags(row, feature, grade, levels)
    return fit_severity(row, feature, grade)


def severity_column(spark: SparkSession, model: SeverityModel) -> Callable[..., Column]:
    """A column function giving ``reach``, the chance to reach each grade, of a text."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # 2 MB of weights, whatever the data
    return text_column(lambda texts: pa.array(list(shared.value.reach(texts)), pa.list_(pa.float64())), "array<double>")


def score_toxicity(docs: DataFrame, model: SeverityModel, limit: float = LIMIT) -> DataFrame:
    """doc_id, ``reach`` (chance to reach each grade), ``severity`` (expected grade) and ``toxic``.

    A document is toxic when its chance to reach grade 1 exceeds ``limit``.
    Missing texts and texts without words have severity 0.
    """
    reach = severity_column(docs.sparkSession, model)
    return (docs.select("doc_id", reach("text").alias("reach"))
            .select("doc_id", "reach", F.aggregate("reach", F.lit(0.0), lambda a, b: a + b).alias("severity"),
                    (F.col("reach")[0] > limit).alias("toxic")))
