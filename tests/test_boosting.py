"""Boosted trees: equal to MLlib's, and independent of how the rows are dealt."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from furlong.plans import boosting
from furlong.plans.boosting import Boosting


@pytest.fixture(scope="module")
def rows(spark):
    values = [(i, float(i % 17), float(i * 7 % 23), float((i % 17) * 2 + i * i * 7919 % 101)) for i in range(3000)]
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(values, "id long, x double, y double, label double")).persist()


def predictions(model, table, column="prediction"):
    out = model.setFeaturesCol("features").transform(table).orderBy("id").toPandas()[column]
    return np.array([np.asarray(getattr(v, "values", v)).tolist() for v in out])


def test_models_equal_those_of_mllib(rows):
    ours = Boosting("squared", 12, 0.1, 3, 20, 32).fit(rows)
    theirs = GBTRegressor(maxIter=12, stepSize=0.1, maxDepth=3, minInstancesPerNode=20).fit(rows)
    assert np.allclose(predictions(ours, rows), predictions(theirs, rows), rtol=1e-9)
    win = rows.withColumn("label", (rows.label > 60).cast("double"))
    ours = Boosting("logistic", 12, 0.1, 3, 20, 32).fit(win)
    theirs = GBTClassifier(maxIter=12, stepSize=0.1, maxDepth=3, minInstancesPerNode=20).fit(win)
    assert np.allclose(predictions(ours, win, "probability"), predictions(theirs, win, "probability"), rtol=1e-9)


def test_rows_dealt_otherwise_grow_the_same_trees(spark, rows, monkeypatch):
    booster = Boosting("squared", 300, 0.2, 4, 5, 32, feature_fraction=0.5, row_fraction=0.7)
    train, valid = rows.where("id % 5 > 0"), rows.where("id % 5 = 0")
    one = booster.boost(train, valid, 5)
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    assert spark.sparkContext.defaultParallelism > 1
    several = booster.boost(train.repartition(7), valid, 5)
    assert len(one) == len(several)
    for a, b in zip(one, several):
        assert all(np.array_equal(a[k], b[k]) for k in ("feature", "threshold", "rows"))
        assert np.allclose(a["value"], b["value"], rtol=1e-9)
    errors = [t["valid"] for t in several]
    assert len(errors) == int(np.argmin(errors)) + 1 + 5 < 300
