"""Fitted scalers and encoders.

Each encoder is fitted with one aggregate over the training rows and applied as
plain column expressions (scalers, one-hot) or as an equi-join against a fitted
lookup table (target encoding, category codes).  State is small and explicit:
numbers and category lists as JSON, per-category tables as DataFrames that are
stored as Parquet.  Replaying never refits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions.numeric import finite
from furlong.functions.text import nfkc_trim_text, normalized_values
from furlong.operators.groups import small_table
from furlong.operators.ordering import global_positions
from furlong.session import ship_package

# Largest category list that one-hot encoding or category codes will hold;
# the list is collected to the driver and becomes columns or a broadcast table.
MAX_CATEGORIES = 100_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# -- scalers ---------------------------------------------------------------

def fit_standard(df: DataFrame, col: str) -> dict:
    """Mean and population deviation of the non-missing values (zero deviation -> 1)."""
    v = finite(_q(col))
    r = df.agg(F.avg(v).alias("m"), F.stddev_pop(v).alias("s")).first()
    s = r["s"]
    return {"mean": r["m"], "std": 1.0 if s is None or s == 0 or math.isnan(s) else s}


def apply_standard(df: DataFrame, col: str, state: dict, new_col: str | None = None) -> DataFrame:
    v = finite(_q(col))
    mean = state["mean"]
    e = (v - F.lit(mean)) / F.lit(state["std"]) if mean is not None else F.lit(None).cast("double")
    return df.withColumn(new_col or f"{col}_scale_standard", e)


def fit_minmax(df: DataFrame, col: str) -> dict:
    """Minimum and maximum of the non-missing values (zero range -> 1)."""
    v = finite(_q(col))
    r = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    rng = None if lo is None else (hi - lo if hi != lo else 1.0)
    return {"min": lo, "max": hi, "range": rng}


def apply_minmax(df: DataFrame, col: str, state: dict, new_col: str | None = None) -> DataFrame:
    v = finite(_q(col))
    e = ((v - F.lit(state["min"])) / F.lit(state["range"])) if state["min"] is not None \
        else F.lit(None).cast("double")
    return df.withColumn(new_col or f"{col}_scale_minmax", e)


# -- one-hot ---------------------------------------------------------------

def fit_onehot(df: DataFrame, col: str) -> dict:
    """Distinct non-null values in ascending order, and whether nulls occur."""
    c = _q(col)
    values = (df.select(c.alias("v")).where(c.isNotNull()).distinct()
              .orderBy("v").limit(MAX_CATEGORIES + 1).collect())
    if len(values) > MAX_CATEGORIES:
        raise ValueError(f"{col!r} has more than {MAX_CATEGORIES} categories")
    has_null = df.where(c.isNull()).limit(1).count() > 0
    return {"categories": [r["v"] for r in values], "has_null": has_null}


def _label(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(v)
    return str(v)


def apply_onehot(df: DataFrame, col: str, state: dict) -> DataFrame:
    """One 0/1 double column ``{col}_{value}`` per category, plus ``{col}_nan``."""
    c = _q(col)
    exprs = {f"{col}_{_label(v)}": F.when(c == F.lit(v), 1.0).otherwise(0.0)
             for v in state["categories"]}
    if state.get("has_null"):
        exprs[f"{col}_nan"] = F.when(c.isNull(), 1.0).otherwise(0.0)
    return df.withColumns(exprs)


# -- target encoding ---------------------------------------------------------

def fit_target_encoding(df: DataFrame, col: str, target_col: str,
                        min_samples: float = 20.0, smoothing: float = 10.0) -> tuple[DataFrame, float]:
    """Per-category smoothed target mean and the prior (Micci-Barreca 2001).

    ``encoding = s * mean + (1 - s) * prior`` with
    ``s = 1 / (1 + exp(-(n - min_samples) / smoothing))``.  A null category is
    a category of its own.
    """
    y = finite(_q(target_col))
    prior = df.agg(F.avg(y).alias("p")).first()["p"]
    n = F.count(F.lit(1))
    s = 1.0 / (1.0 + F.exp(-(n - F.lit(min_samples)) / F.lit(smoothing)))
    table = (df.groupBy(_q(col).alias("category"))
             .agg((s * F.avg(y) + (1 - s) * F.lit(prior)).alias("encoding")))
    return table, prior


def apply_target_encoding(df: DataFrame, col: str, table: DataFrame, prior: float,
                          new_col: str | None = None) -> DataFrame:
    """Join the fitted table (null-safe); unseen categories get the prior."""
    t = table.select(F.col("category").alias("__cat"), F.col("encoding").alias("__enc"))
    joined = df.join(small_table(t), _q(col).eqNullSafe(F.col("__cat")), "left")
    out = new_col or f"{col}_target_encode"
    return joined.withColumn(out, F.coalesce(F.col("__enc"), F.lit(prior).cast("double"))) \
        .drop("__cat", "__enc")


# -- category codes ------------------------------------------------------------

def fit_vocabulary(df: DataFrame, col: str, normalize: bool = True) -> list[str]:
    """Distinct (normalized) non-null values in code-point order."""
    if normalize:
        values = normalized_values(df, col, "v").select("v").where("v IS NOT NULL").distinct()
    else:
        values = df.select(_q(col).alias("v")).where("v IS NOT NULL").distinct()
    rows = values.orderBy("v").limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"{col!r} has more than {MAX_CATEGORIES} categories")
    return [r["v"] for r in rows]


def fit_dictionary(df: DataFrame, col: str, normalize: bool = True) -> DataFrame:
    """``__term`` and its 0-based ``__code`` in code-point order for the distinct (normalized) non-null values.

    Nothing is collected, so any number of values gets codes.
    """
    values = normalized_values(df, col, "__term") if normalize else df.select(_q(col).alias("__term"))
    terms = values.select("__term").where("__term IS NOT NULL").distinct()
    return global_positions(terms, [F.col("__term").asc()]).select(
        "__term", (F.col("position") - 1).cast("int").alias("__code"))


def category_codes(vocabulary: list[str], normalize: bool = True):
    """A function of a text column: the position of each (normalized) value in ``vocabulary``, else -1."""
    codes = {v: i for i, v in enumerate(vocabulary)}

    def code(values: pd.Series) -> pd.Series:
        numbers, distinct = pd.factorize(values)
        known = [codes.get(nfkc_trim_text(v) if normalize else v, -1) for v in distinct]
        return pd.Series(np.array(known + [-1], np.int32)[numbers])  # a missing value has number -1

    return F.pandas_udf(code, T.IntegerType())


def apply_vocabulary(df: DataFrame, col: str, vocabulary: list[str] | DataFrame, out: str | None = None,
                     normalize: bool = True) -> DataFrame:
    """Replace (or add as ``out``) the code of each value; unseen or null gives -1.

    A list is bounded by :data:`MAX_CATEGORIES`, so every task gets it and rows stay
    where they are; a table of :func:`fit_dictionary` is joined as its size asks for.
    """
    out = out or col
    if not isinstance(vocabulary, DataFrame):
        ship_package(df.sparkSession)
        return df.withColumn(out, category_codes(vocabulary, normalize)(_q(col)))
    vocab = vocabulary
    if normalize:
        mapping = normalized_values(df, col, "__norm")
        coded = mapping.join(vocab, F.col("__norm") == F.col("__term"), "left") \
            .select("__raw", "__code")
        joined = df.join(coded, _q(col) == F.col("__raw"), "left").drop("__raw")
    else:
        joined = df.join(vocab, _q(col) == F.col("__term"), "left").drop("__term")
    code = F.coalesce(F.col("__code"), F.lit(-1))
    if out in df.columns:
        cols = [code.alias(c) if c == out else _q(c) for c in df.columns]
        return joined.select(*cols)
    return joined.withColumn(out, code).drop("__code")
