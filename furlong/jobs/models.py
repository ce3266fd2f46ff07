"""Model jobs on the current results: train, tune, register and explain.

Trained models are registered under the workspace (``models/<name>/<tag>``,
MLlib models plus a manifest with features, target, parameters, metrics and
input preparation).  The tag is derived from the input and parameters, so a
registered model is reused by later jobs and reruns instead of being trained
again.
"""

from __future__ import annotations

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numeric import finite
from furlong.jobs.common import MODEL_FEATURES, current
from furlong.jobs.relevance import finish_band
from furlong.jobs.uploads import typed_version
from furlong.operators import metrics
from furlong.operators.sampling import split_random
from furlong.plans import explain
from furlong.plans.training import (DEFAULTS, Preparation, TrainedModel, _gbt_classifier, _gbt_regressor, evaluate,
                                    fit_boosted, random_params, spread, to_json, train_model, train_on_all)
from furlong.sources.store import dataset_path, read_manifest, read_version, stable_tag
from furlong.sources.tables import table_path, table_state

CATEGORICAL = ["surface", "going", "venue"]
KMEANS_COLUMNS = ["odds", "carried_weight", "distance", "body_weight"]


def model_path(spark: SparkSession, root: str, name: str, params: dict, source: str | None = None) -> str:
    """Where the model of these parameters and this source (default: the results table as it is) is kept."""
    source = source or table_state(spark, root, "race_results")
    return dataset_path(spark, name, stable_tag(source, name, to_json(params)), kind="models")


def with_targets(df: DataFrame) -> DataFrame:
    """Derived targets: is_win, finish_band and ranking relevance (3, 2, 1 for the first three)."""
    pos = F.col("finish_pos")
    return (df.withColumn("is_win", F.when(pos.isNull(), None).when(pos == 1, 1.0).otherwise(0.0))
            .withColumn("finish_band", finish_band(pos).cast("double"))
            .withColumn("relevance", F.when(pos == 1, 3.0).when(pos == 2, 2.0).when(pos == 3, 1.0)
                        .otherwise(0.0)))


def kept_rows(df: DataFrame, *columns: str | None) -> DataFrame:
    """These columns of a model's rows, kept until ``unpersist``.

    Training reads its rows for categories, value ranges, trees and each metric.
    """
    return df.select(*[F.col(f"`{c}`") for c in dict.fromkeys(columns) if c in df.columns]).persist()


def registered_model(spark: SparkSession, root: str, name: str, task: str, target: str | None,
                     params: dict, features: list[str] | None = None,
                     categorical: list[str] | None = None, group_col: str | None = None,
                     frame: DataFrame | None = None, key: str = "entry_id",
                     source: str | None = None) -> TrainedModel:
    """Load the registered model for these inputs, or train, evaluate and register it.

    ``source`` names the stored version that ``frame`` was read from.
    """
    path = model_path(spark, root, name, {**params, "task": task, "target": target,
                                          "features": features or MODEL_FEATURES}, source)
    if read_manifest(spark, path) is not None:
        return TrainedModel.load(spark, path)
    data = frame if frame is not None else with_targets(current(spark, root))
    groups = group_col or ("race_id" if task == "ranking" else None)
    data = kept_rows(data, key, groups, target, *(features or MODEL_FEATURES))
    try:
        tm, scored = train_model(data, task, target, features or MODEL_FEATURES,
                                 CATEGORICAL if categorical is None else categorical, params,
                                 key=key, group_col=group_col)
        tm.metrics = evaluate(tm, scored, key=key, group_col=group_col)
    finally:
        data.unpersist()
    tm.extra["registered_as"] = name
    tm.extra["source"] = source or table_path(root, "race_results")
    tm.save(spark, path)
    return tm


def _metrics_row(spark: SparkSession, tm: TrainedModel, names: list[str]) -> DataFrame:
    schema = ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame([tuple(float(tm.metrics[n]) if tm.metrics.get(n) is not None else None
                                        for n in names)], schema)


def finish_time_model(spark: SparkSession, root: str) -> TrainedModel:
    """The registered boosted-tree finish-time regressor."""
    return registered_model(spark, root, "finish_time_gbt", "regression", "finish_time", dict(DEFAULTS))


def train_regression_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees for finish time with early stopping; validation and training error."""
    tm = finish_time_model(spark, root)
    return _metrics_row(spark, tm, ["val_rmse", "val_mae", "val_r2", "train_rmse"])


def train_binary_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree win probability; validation AUC, accuracy, F1 and log loss."""
    tm = registered_model(spark, root, "win_gbt", "binary", "is_win", dict(DEFAULTS))
    return _metrics_row(spark, tm, ["val_auc", "val_accuracy", "val_f1", "val_logloss"])


def train_multiclass_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees per placing band, probabilities normalized; accuracy and log loss."""
    tm = registered_model(spark, root, "band_gbt", "multiclass", "finish_band", dict(DEFAULTS))
    return _metrics_row(spark, tm, ["val_accuracy", "val_multi_logloss"])


def train_ranking_model(spark: SparkSession, root: str) -> DataFrame:
    """Listwise boosted ranker of runners within races; validation NDCG at 1 to 5."""
    tm = registered_model(spark, root, "race_ranker", "ranking", "relevance", dict(DEFAULTS),
                          group_col="race_id")
    rows = [(k, float(tm.metrics[f"ndcg@{k}"])) for k in range(1, 6)]
    return spark.createDataFrame(rows, "k int, ndcg double")


def train_random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 100 bagged trees for finish time; error on both splits."""
    tm = registered_model(spark, root, "finish_time_rf", "random_forest", "finish_time",
                          {**DEFAULTS, "bagging_fraction": 1.0})
    return _metrics_row(spark, tm, ["val_rmse", "val_mae", "val_r2", "train_rmse"])


# Model features that uploaded files carry.
UPLOAD_FEATURES = ["distance", "surface", "going", "venue", "odds", "body_weight"]


def train_from_uploads(spark: SparkSession, root: str) -> DataFrame:
    """A finish-time model trained on all uploaded records, from raw files to a registered model.

    The typed records are stored as a version, which the model's manifest names.
    """
    version = typed_version(spark, root)
    typed = read_version(spark, "uploads", version["tag"]).where(finite(F.col("finish_time")).isNotNull()) \
        .withColumn("record", F.concat_ws(":", "file_name", "line_no"))
    tm = registered_model(spark, root, "uploaded_finish_time", "regression", "finish_time", dict(DEFAULTS),
                          UPLOAD_FEATURES, CATEGORICAL, frame=typed, key="record", source=version["path"])
    return typed.agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("records"),
                     *[F.lit(tm.metrics[m]).cast("double").alias(m)
                       for m in ("val_rmse", "val_mae", "val_r2", "train_rmse")])


def yearly_backtest(spark: SparkSession, root: str, params: dict | None = None, parallelism: int = 8) -> DataFrame:
    """Each year's finishing times predicted by a model that knows only the years before.

    Categories, missing-value codes and the number of rounds come from the earlier years
    too.  The baseline predicts their mean.
    """
    time_of = finite(F.col("finish_time"))
    data = current(spark, root).where(time_of.isNotNull()).select(
        "entry_id", *MODEL_FEATURES, time_of.alias("finish_time"), F.year("race_date").alias("year")).persist()
    years = sorted(r["year"] for r in data.select("year").distinct().collect())

    def judge(year: int) -> tuple:
        earlier, held = data.where(F.col("year") < year), data.where(F.col("year") == year)
        known = earlier.agg(F.count(F.lit(1)).alias("rows"), F.avg("finish_time").alias("mean")).first()
        tm = train_on_all(earlier, "finish_time", MODEL_FEATURES, CATEGORICAL, {**DEFAULTS, **(params or {})})
        scored = tm.predict(held).withColumn("actual", F.col("finish_time"))
        error = metrics.regression_metrics(scored, []).first()
        baseline = held.agg(F.sqrt(F.avg(F.pow(F.col("finish_time") - F.lit(known["mean"]), 2)))).first()[0]
        return year, known["rows"], error["rows"], error["rmse"], error["mae"], baseline

    # the years' models are independent; a few train concurrently as separate Spark jobs
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(judge, years[1:]))
    data.unpersist()
    return spark.createDataFrame(rows, "year int, train_rows bigint, valid_rows bigint, val_rmse double, "
                                       "val_mae double, baseline_rmse double")


def _regression_frames(spark: SparkSession, root: str):
    t = finite(F.col("finish_time"))
    data = kept_rows(current(spark, root).where(t.isNotNull()).withColumn("label", t),
                     "entry_id", "label", *MODEL_FEATURES)
    prep = Preparation.fit(data, MODEL_FEATURES, CATEGORICAL)
    prepared = spread(split_random(prep.transform(data), ["entry_id"], 0.2, 42, "__side")
                      .select("entry_id", "features", "label", "__side"), "entry_id").persist()
    prepared.count()
    data.unpersist()
    return prep, prepared


def early_stopping_curve(spark: SparkSession, root: str, max_rounds: int = 1000,
                         learning_rate: float = 0.2, patience: int = 20) -> DataFrame:
    """Training and validation RMSE at every round until 20 rounds after the best.

    The kept model (registered) predicts with the best round.
    """
    params = {**DEFAULTS, "learning_rate": learning_rate, "n_estimators": max_rounds}
    path = model_path(spark, root, "finish_time_curve", params)
    man = read_manifest(spark, path)
    if man is None:
        prep, prepared = _regression_frames(spark, root)
        train = prepared.where("__side = 'train'")
        valid = prepared.where("__side = 'valid'")
        model, curve, best, last = fit_boosted(lambda r: _gbt_regressor(params, prep, r), train, valid,
                                               "squared", max_rounds, patience)
        tm = TrainedModel("regression", "finish_time", prep, params, [model],
                          extra={"best_round": best, "last_round": last, "curve": curve})
        tm.save(spark, path)
        prepared.unpersist()
        man = read_manifest(spark, path)
    curve, best = man["extra"]["curve"], man["extra"]["best_round"]
    rows = [(r + 1, float(tr) ** 0.5, float(va) ** 0.5, r + 1 == best)
            for r, (tr, va) in enumerate(zip(curve["train"], curve["valid"]))]
    return spark.createDataFrame(rows, "round int, train_rmse double, valid_rmse double, is_best boolean")


# What tuning can score: the task, its target, and whether more is better.
TUNING_METRICS = {"rmse": ("regression", "finish_time", False), "mae": ("regression", "finish_time", False),
                  "auc": ("binary", "is_win", True), "accuracy": ("binary", "is_win", True),
                  "f1": ("binary", "is_win", True)}


def tune_hyperparameters(spark: SparkSession, root: str, n_trials: int = 20, timeout: float = 600.0,
                         metric: str = "rmse", max_rounds: int = 1000, patience: int = 20, seed: int = 42,
                         parallelism: int = 8) -> DataFrame:
    """Seeded random search of boosted-tree settings on an inner 80/20 split, best trial retrained.

    Errors (``rmse``, ``mae``) tune the finish-time model and are minimized; ``auc``,
    ``accuracy`` and ``f1`` tune the win model and are maximized.  Each trial boosts for up
    to ``max_rounds`` rounds, stops after ``patience`` without gain and is scored at its
    best round, so low learning rates get the rounds they need.  No trial begins after
    the deadline.  The best settings are then trained in the same way.
    """
    task, target, maximize = TUNING_METRICS[metric]
    data = with_targets(current(spark, root))
    data = kept_rows(data.withColumn("label", finite(F.col(target))).where("label IS NOT NULL"),
                     "entry_id", "label", *MODEL_FEATURES)
    prep = Preparation.fit(data, MODEL_FEATURES, CATEGORICAL)
    prepared = split_random(prep.transform(data), ["entry_id"], 0.2, 42, "__side").where("__side = 'train'")
    inner = spread(split_random(prepared, ["entry_id"], 0.2, seed + 1, "__inner"), "entry_id").persist()
    rng = random.Random(seed)
    draws = [random_params(rng) for _ in range(n_trials)]
    deadline = time.monotonic() + timeout
    train, valid = inner.where("__inner = 'train'"), inner.where("__inner = 'valid'")
    estimator, loss, measure = (_gbt_regressor, "squared", metrics.regression_metrics) if task == "regression" \
        else (_gbt_classifier, "logistic", metrics.binary_metrics)

    def run(trial: int):
        if time.monotonic() > deadline:
            return None
        p = {**DEFAULTS, **draws[trial - 1]}
        model, _, _, _ = fit_boosted(lambda r: estimator(p, prep, r), train, valid, loss, max_rounds, patience)
        scored = TrainedModel(task, target, prep, p, [model]).predict(valid.drop("features"))
        score = measure(scored.withColumn("actual", F.col("label")), []).first()[metric]
        return trial, json.dumps(draws[trial - 1], sort_keys=True), float(score)

    # trials are independent fits; a few run concurrently as separate Spark jobs
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for r in pool.map(run, range(1, n_trials + 1)) if r is not None]
    inner.unpersist()
    data.unpersist()
    best_trial = min(rows, key=lambda r: (-r[2] if maximize else r[2], r[0]))[0]
    registered_model(spark, root, f"{target}_tuned", task, target,
                     {**DEFAULTS, **draws[best_trial - 1], "n_estimators": max_rounds,
                      "early_stopping_rounds": patience})
    out = [(t, ps, s, t == best_trial) for t, ps, s in rows]
    return spark.createDataFrame(out, f"trial int, params string, inner_{metric} double, best boolean")


def tune_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Search boosted-tree settings for the win-probability model by AUC and register the best."""
    return tune_hyperparameters(spark, root, metric="auc")


def train_kmeans_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k-means (k-means|| start, seed 42) on four standardized columns; one cluster per entry."""
    cur = current(spark, root)
    filled = cur.withColumns({c: F.coalesce(finite(F.col(c)), F.lit(0.0)) for c in KMEANS_COLUMNS})
    params = {"n_clusters": k, "init": "k-means++"}
    path = model_path(spark, root, "entry_kmeans", params)
    if read_manifest(spark, path) is None:
        tm, _ = train_model(filled, "clustering", None, KMEANS_COLUMNS, [], params)
        tm.save(spark, path)
    tm = TrainedModel.load(spark, path)
    return tm.predict(filled.select("entry_id", *KMEANS_COLUMNS), "cluster").select("entry_id", "cluster")


def feature_importance_gain(spark: SparkSession, root: str) -> DataFrame:
    """Total split gain per feature of the finish-time booster, largest first."""
    tm = finish_time_model(spark, root)
    imp = explain.gain_importance(spark, f"{tm.path}/model_0", tm.prep.features)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("gain").desc(), F.col("feature"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "gain", "share")


def tree_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Exact path attributions of the finish-time booster for every validation entry."""
    tm = finish_time_model(spark, root)
    trees, weights = explain.read_nodes(spark, f"{tm.path}/model_0")
    compiled, _ = explain.compile_leaves(trees, weights)
    data = current(spark, root)
    t = finite(F.col("finish_time"))
    valid = split_random(data.where(t.isNotNull()), ["entry_id"], 0.2, 42, "__side") \
        .where("__side = 'valid'")
    prepared = tm.prep.transform(valid, "__features")
    return explain.attributions(prepared, "entry_id", "__features", tm.prep.features, compiled)


def expected_value(spark: SparkSession, root: str) -> float:
    """The finish-time booster's expected value under its training cover."""
    tm = finish_time_model(spark, root)
    trees, weights = explain.read_nodes(spark, f"{tm.path}/model_0")
    return explain.compile_leaves(trees, weights)[1]
