"""Ordered group features: hand-worked panel values, and the hot-group split
agreeing with the single-window plan."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from furlong.operators.windows import Diff, Lag, PastAgg, Rolling, ordered_features

PANEL_FEATURES = [Lag("x", 1), Diff("x", 1), Rolling("x", 2, "mean"),
                  PastAgg("x", "mean", "past_mean"), PastAgg("x", "count", "past_count"),
                  PastAgg("x", "std", "past_std")]

# row_id: lag 1, diff 1, rolling 2 mean, past mean, past count, past std
EXPECTED = {
    0: (20, 10, 25, 15, 2, 7.071068),
    1: (None, None, None, None, 0, None),
    2: (10, 10, 15, 10, 1, None),
    3: (30, None, None, 20, 3, 10),
    4: (None, None, None, 20, 3, 10),
    5: (None, None, None, None, 0, None),
    6: (5, 10, 10, 5, 1, None),
    7: (None, None, None, None, None, None),
}


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None
    return b is not None and abs(a - b) < 1e-6


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_panel_features(panel, hot_rows):
    out = ordered_features(panel, ["entity"], "day", ["row_id"], PANEL_FEATURES, hot_rows=hot_rows)
    got = {r["row_id"]: r for r in out.collect()}
    names = [f.output() for f in PANEL_FEATURES]
    for rid, expected in EXPECTED.items():
        for name, want in zip(names, expected):
            assert _close(got[rid][name], want), (rid, name, got[rid][name], want)


def _random_frame(spark, seed):
    rng = np.random.default_rng(seed)
    n = 3000
    pdf = pd.DataFrame({
        "g": rng.choice(["hot", "a", "b", None], n, p=[0.7, 0.1, 0.15, 0.05]),
        "t": rng.integers(0, 60, n).astype(float),
        "k": np.arange(n),
        "v": np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n)),
    })
    pdf.loc[rng.random(n) < 0.05, "t"] = np.nan
    return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                                 "g string, t double, k bigint, v double")


@pytest.mark.parametrize("groups,heavy", [(["g"], False), ([], False), (["g"], True), ([], True)])
def test_hot_split_matches_single_window(spark, groups, heavy):
    df = _random_frame(spark, 7)
    if heavy:
        from pyspark.sql import functions as F
        # most rows share one sort value, so the split must also cut on the row key
        df = df.withColumn("t", F.when(F.col("k") % 5 != 0, F.lit(30.0)).otherwise(F.col("t")))
    feats = [Lag("v", 1), Lag("v", 3), Lag("v", -2), Diff("v", 2), Diff("v", -1), Rolling("v", 4, "std"), Rolling("v", 3, "max"),
             PastAgg("v", "sum", "s"), PastAgg("v", "mean", "m"), PastAgg("v", "std", "sd"),
             PastAgg("v", "min", "mn"), PastAgg("v", "count", "c", lower=-1.0, upper=1.0)]
    plain = ordered_features(df, groups, "t", ["k"], feats, hot_rows=10 ** 9).toPandas().set_index("k")
    split = ordered_features(df, groups, "t", ["k"], feats, hot_rows=200).toPandas().set_index("k")
    split = split.loc[plain.index]
    for f in feats:
        a, b = plain[f.output()].astype(float), split[f.output()].astype(float)
        ok = np.isclose(a, b, rtol=1e-9, atol=1e-9) | (a.isna() & b.isna())
        assert ok.all(), f.output()


def test_changing_a_later_row_never_changes_the_past(spark):
    df = _random_frame(spark, 11)
    feats = [Lag("v", 1), PastAgg("v", "mean", "m")]
    base = ordered_features(df, ["g"], "t", ["k"], feats).toPandas().set_index("k")
    from pyspark.sql import functions as F
    # rows sort by t ascending with nulls last, so the last row comes first in this order
    last = df.where("g = 'a'").orderBy(F.col("t").desc_nulls_first(), F.col("k").desc()).first()["k"]
    changed = df.withColumn("v", F.when(F.col("k") == last, F.lit(1e6)).otherwise(F.col("v")))
    after = ordered_features(changed, ["g"], "t", ["k"], feats).toPandas().set_index("k")
    others = [i for i in base.index if i != last]
    for c in ("v_lag_1", "m"):
        a, b = base.loc[others, c].astype(float), after.loc[others, c].astype(float)
        assert (np.isclose(a, b) | (a.isna() & b.isna())).all()


def test_split_groups_keep_the_digits_of_large_values(spark):
    df = spark.range(1000).selectExpr("id AS k", "'a' AS g", "1e9 + (id % 7) / 100 AS v")
    feats = [PastAgg("v", "std", "sd")]
    plain = ordered_features(df, ["g"], "k", [], feats, hot_rows=10 ** 9).toPandas().set_index("k")["sd"]
    split = ordered_features(df, ["g"], "k", [], feats, hot_rows=100).toPandas().set_index("k")["sd"]
    assert np.allclose(plain[2:], split[plain.index][2:], rtol=1e-3)


@pytest.mark.parametrize("text", ["id", "concat('2024/', 1 + id div 28, '/', 1 + id % 28)",
                                  "concat('round ', lpad(id, 3, '0'))"])
@pytest.mark.parametrize("hot_rows", [10 ** 9, 30])
def test_text_sort_columns_order_by_their_values(spark, text, hot_rows):
    df = spark.range(300).selectExpr("id AS k", "'a' AS g", f"CAST({text} AS string) AS t", "id AS v")
    out = ordered_features(df, ["g"], "t", ["k"], [Lag("v", 1)], hot_rows=hot_rows)
    assert out.columns == ["k", "g", "t", "v", "v_lag_1"]
    assert out.where("NOT (v_lag_1 <=> IF(v = 0, NULL, v - 1))").count() == 0
