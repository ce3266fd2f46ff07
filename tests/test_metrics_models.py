"""Evaluation metrics on worked examples, cluster diagnostics, training invariants
and exact tree attributions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furlong.operators import metrics
from furlong.operators.ordering import global_positions
from furlong.plans.training import early_stop_round, train_model


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (4.0, 2.0)], "actual double, prediction double")
    r = metrics.regression_metrics(df, []).first()
    assert (r["rmse"], r["mae"], r["r2"]) == pytest.approx((1.118034, 0.75, 0.0), abs=1e-6)


def test_binary_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.35), (1.0, 0.8)], "actual double, prediction double")
    r = metrics.binary_metrics(df, []).first()
    assert (r["auc"], r["accuracy"], r["f1"], r["logloss"]) == pytest.approx((0.75, 0.75, 0.666667, 0.517868),
                                                                           abs=1e-6)


def test_roc_points_keep_ties(spark):
    df = spark.createDataFrame([("m", 0.0, 0.5), ("m", 1.0, 0.5), ("m", 1.0, 0.9)], "k string, actual double, prediction double")
    pts = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in metrics.roc_points(df, ["k"]).collect())
    assert pts == [(0.5, 1.0, 1.0), (0.9, 0.0, 0.5)]


def test_roc_totals_need_no_window_over_a_whole_model(spark):
    df = spark.createDataFrame([("a", 0.0, 0.5), ("a", 1.0, 0.9), ("m", 1.0, 0.9)], "k string, actual double, prediction double")
    points = metrics.roc_points(df, ["k"])
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window [" in line and "AS __P" in line]
    assert sorted((r["k"], r["threshold"], r["fpr"], r["tpr"]) for r in points.collect()) == [
        ("a", 0.5, 1.0, 1.0), ("a", 0.9, 0.0, 1.0)]


def test_ranking_metrics(spark):
    df = spark.createDataFrame([(0, 1, 1.0, 0.9), (0, 2, 0.0, 0.5), (0, 3, 2.0, 0.1)],
                               "g int, entry_id int, actual double, prediction double")
    r = {x["k"]: x for x in metrics.ranking_metrics(df, [], "g", [3]).collect()}
    assert (r[3]["ndcg"], r[3]["map"]) == pytest.approx((0.688529, 0.833333), abs=1e-6)


def test_global_positions_match_a_sort(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"k": np.arange(5000), "v": rng.integers(0, 50, 5000).astype(float)})
    out = global_positions(spark.createDataFrame(pdf), [F.col("v").desc(), F.col("k")]).toPandas()
    want = pdf.sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    got = out.sort_values("position").reset_index(drop=True)
    assert (got["k"].to_numpy() == want["k"].to_numpy()).all()
    assert (got["position"].to_numpy() == np.arange(1, 5001)).all()


def test_early_stop_rule():
    errs = [5, 4, 3, 3.5] + [3.2] * 30
    assert early_stop_round(errs, 20) == (3, 23)
    assert early_stop_round([3, 2, 1], 20) == (3, 3)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    n = 3000
    pdf = pd.DataFrame({"entry_id": np.arange(n), "a": rng.normal(size=n), "b": rng.normal(size=n),
                        "c": rng.choice(["x", "y", "z"], n)})
    pdf["t"] = 3 * pdf["a"] + np.where(pdf["c"] == "y", 2.0, 0.0) + rng.normal(scale=0.3, size=n)
    pdf["cls"] = np.digitize(pdf["t"], [-1.0, 1.0]).astype(float)
    pdf.loc[rng.random(n) < 0.05, "b"] = np.nan
    return spark.createDataFrame(pdf)


def test_multiclass_probabilities_sum_to_one(spark, planted):
    params = {"n_estimators": 10, "learning_rate": 0.3, "num_leaves": 4}
    tm, scored = train_model(planted, "multiclass", "cls", ["a", "b", "c"], ["c"], params)
    sums = scored.select(F.aggregate("prediction", F.lit(0.0), lambda a, b: a + b).alias("s")).toPandas()["s"]
    assert np.allclose(sums, 1.0, atol=1e-9)


def test_ranker_learns_the_order_at_the_callers_rate_and_rounds(spark):
    rng = np.random.default_rng(3)
    n = 2000
    pdf = pd.DataFrame({"entry_id": np.arange(n), "race_id": np.arange(n) // 10, "a": rng.normal(size=n)})
    pdf["relevance"] = (pdf.groupby("race_id")["a"].rank(ascending=False) <= 3).astype(float)
    params = {"n_estimators": 35, "learning_rate": 0.1, "num_leaves": 4}
    tm, scored = train_model(spark.createDataFrame(pdf), "ranking", "relevance", ["a"], [], params,
                             group_col="race_id")
    assert set(tm.extra["weights"]) == {0.1} and tm.extra["last_round"] > 20
    valid = scored.where("__side = 'valid'").toPandas()
    assert valid[["a", "prediction"]].corr("spearman").iloc[0, 1] > 0.8
    assert scored.groupBy("race_id").agg(F.count_distinct("__side").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("metric,pick", [("auc", max), ("mae", min)])
def test_tuning_scores_the_requested_metric(spark, sf0001, metric, pick):
    from furlong.jobs.models import tune_hyperparameters
    rows = tune_hyperparameters(spark, sf0001, n_trials=3, metric=metric, max_rounds=3).collect()
    scores = [r[f"inner_{metric}"] for r in rows]
    assert len(rows) == 3
    assert [r[f"inner_{metric}"] for r in rows if r["best"]] == [pick(scores)]


def test_tuning_trials_boost_as_long_as_they_gain(spark, sf0001):
    from furlong.jobs.models import tune_hyperparameters
    few, more = (tune_hyperparameters(spark, sf0001, n_trials=1, max_rounds=r).first()["inner_rmse"] for r in (2, 8))
    assert more < few


def test_a_cut_booster_equals_one_fitted_to_the_best_round(spark, tmp_path):
    from pyspark.ml.feature import VectorAssembler

    from furlong.plans.training import DEFAULTS, Preparation, _gbt_classifier, _gbt_regressor, fit_boosted

    rows = [(i, float(i % 17), float(i * 7 % 23), float((i % 17) * 2 + i * i * 7919 % 101)) for i in range(600)]
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, x double, y double, label double"))
    win = data.withColumn("label", (F.col("label") > 60).cast("double"))
    prep = Preparation(["x", "y"], [])
    for estimator, table, loss in ((_gbt_regressor, data, "squared"), (_gbt_classifier, win, "logistic")):
        params = {**DEFAULTS, "learning_rate": 0.5, "num_leaves": 4}
        train, valid = table.where("id % 5 > 0").persist(), table.where("id % 5 = 0")
        model, curve, best, last = fit_boosted(lambda r: estimator(params, prep, r), train, valid, loss, 40, 3)
        assert model.getNumTrees == best < last == len(curve["valid"])
        model.write().overwrite().save(str(tmp_path / loss))
        kept = type(model).load(str(tmp_path / loss)).setFeaturesCol("features").transform(valid)
        again = estimator(params, prep, best).fit(train.coalesce(1)).transform(valid)
        assert [r.prediction for r in kept.orderBy("id").collect()] == [r.prediction for r in again.orderBy("id").collect()]
        train.unpersist()


def test_rows_are_kept_with_the_columns_of_the_model_while_it_trains(spark, sf0001, monkeypatch):
    from furlong.jobs import models
    seen = []

    class Enough(Exception):
        pass

    def look(data, *args, **kwargs):
        seen.append((data, set(data.columns), data.is_cached))
        raise Enough

    monkeypatch.setattr(models, "train_model", look)
    with pytest.raises(Enough):
        models.registered_model(spark, sf0001, "kept_rows_test", "regression", "finish_time", {"n_estimators": 1})
    (data, columns, cached), = seen
    assert columns == {"entry_id", "finish_time", *models.MODEL_FEATURES} and cached and not data.is_cached


def test_trees_grow_on_evenly_dealt_rows(spark, monkeypatch):
    from furlong.plans import training
    sizes = []

    def look(factory, train, *args):
        sizes.extend(r["n"] for r in train.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect())
        raise InterruptedError

    monkeypatch.setattr(training, "fit_boosted", look)
    # nine rows of ten share a category, and the table is dealt by it
    rows = spark.range(4000).select(F.col("id").alias("entry_id"), (F.col("id") % 7).cast("double").alias("y"),
                                    F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("kind"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with pytest.raises(InterruptedError):
            train_model(rows.repartition(8, "kind"), "regression", "y", ["kind"], ["kind"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
