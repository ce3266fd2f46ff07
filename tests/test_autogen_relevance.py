"""Generated features, selection filters and relevance measures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from furlong.operators import autogen


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame([(1.0, 2.0, 1.0, 5.0), (2.0, 4.0, 0.0, 5.0), (3.0, 6.0, 0.0, 5.0),
                                  (4.0, 8.0, 1.0, 5.0)], "a double, b double, c double, k double")


def test_pairwise_arithmetic(wide):
    gen = autogen.arithmetic_pairs(["a", "b", "c", "k"])
    assert len(gen) == 24
    assert [r[0] for r in wide.select(gen["a_div_c"]).collect()] == [1.0, None, None, 4.0]


def test_variance_and_correlation_filters(wide):
    res = autogen.select_features(wide, ["a", "b", "c", "k"], 0.0, 0.95)
    assert res["kept"] == ["a", "c"]


def test_polynomial_terms(spark):
    df = spark.createDataFrame([(2.0, None)], "a double, b double")
    gen = autogen.polynomial_terms(["a", "b"], 3)
    assert {"a_squared", "a_times_b", "b_squared", "a_cubed", "a_squared_times_b"} <= set(gen)
    row = df.select(*[e.alias(n) for n, e in gen.items()]).first()
    assert row["a_squared"] == 4.0 and row["a_cubed"] == 8.0 and row["a_times_b"] == 0.0


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(3)
    n = 4000
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 5, n).astype(float)
    y = 0.6 * x1 + 0.3 * x2 + rng.normal(size=n)
    x1[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"x1": x1, "x2": x2, "y": y})
    return pdf, spark.createDataFrame(pdf)
