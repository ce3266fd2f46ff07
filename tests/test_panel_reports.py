"""Drift between training and scoring rows."""

from __future__ import annotations

from furlong.jobs.panel_reports import drift


def test_drift_of_numbers_and_texts(spark):
    schema = "x double, t string"
    train = spark.createDataFrame([(1.0, "a"), (2.0, "a "), (3.0, "b"), (float("nan"), None)], schema)
    scoring = spark.createDataFrame([(2.0, "\uff41"), (4.0, "c")], schema)
    got = {r["column_name"]: tuple(r)[1:] for r in drift(train, scoring, ["x"], ["t"]).collect()}
    assert got["x"][:2] == (0.25, 0.0) and abs(got["x"][2] - 0.5) < 1e-12 and got["x"][3] is None
    assert abs(got["t"][2] - 0.5) < 1e-12 and got["t"][3] == 0.5
    empty = {r["column_name"]: tuple(r)[1:] for r in drift(train, scoring.limit(0), ["x"], ["t"]).collect()}
    assert empty == {"x": (0.25, None, None, None), "t": (0.25, None, None, None)}
