"""Training, evaluation and persistence of tabular models on MLlib.

Input preparation (shared by training and scoring):

* categorical features are NFKC-normalized and coded by the training
  vocabulary; unseen or missing values take one extra code;
* numeric features are read as numbers with NaN and infinities missing, and a
  missing value takes a sentinel below the training minimum, so trees can
  still separate it;
* the columns are assembled into one vector.

Learners: boosted trees (:mod:`furlong.plans.boosting`; one classifier
per class for multiclass, probabilities normalized), random forests, k-means,
and a boosted listwise ranker (ListNet top-one loss, Cao et al. 2007) whose
gradients need only per-group sums, so no pairs of rows are formed.

Early stopping keeps boosting while the validation error improved within the
last ``patience`` rounds; the kept model is the one of the best round.
"""

from __future__ import annotations

import json
import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numeric import finite, lenient_float, lenient_int
from furlong.operators import metrics
from furlong.operators.encoders import apply_vocabulary, fit_vocabulary
from furlong.operators.sampling import split_random, uniform
from furlong.plans.boosting import Boosting
from furlong.session import ensure_checkpoint_dir
from furlong.sources.store import read_manifest, write_manifest

DEFAULTS = {"n_estimators": 100, "learning_rate": 0.05, "num_leaves": 31, "max_depth": -1,
            "min_child_samples": 20, "feature_fraction": 1.0, "bagging_fraction": 1.0,
            "bagging_freq": 0, "early_stopping_rounds": 20}


def tree_depth(params: dict) -> int:
    """Largest MLlib depth with at most ``num_leaves`` leaves, capped by a positive ``max_depth``."""
    leaves = max(2, lenient_int(params.get("num_leaves"), 31))
    depth = max(1, math.floor(math.log2(leaves)))
    cap = lenient_int(params.get("max_depth"), -1)
    if cap and cap > 0:
        depth = min(depth, cap)
    return min(depth, 30)


@dataclass
class Preparation:
    """Fitted input preparation: vocabularies and missing-value sentinels."""
    features: list[str]
    categorical: list[str]
    vocabularies: dict = field(default_factory=dict)
    sentinels: dict = field(default_factory=dict)

    @staticmethod
    def fit(df: DataFrame, features: list[str], categorical: list[str]) -> Preparation:
        absent = [f for f in features if f not in df.columns]
        if absent:
            raise ValueError(f"features absent from the table: {absent}")
        vocab = {c: fit_vocabulary(df, c) for c in categorical}
        numeric = [f for f in features if f not in categorical]
        sentinels = {}
        if numeric:
            row = df.agg(*[F.min(finite(F.col(f"`{f}`"))).alias(f"m{i}") for i, f in enumerate(numeric)]).first()
            for i, f in enumerate(numeric):
                lo = row[f"m{i}"]
                sentinels[f] = -1.0 if lo is None else float(lo) - max(1.0, abs(float(lo)))
        return Preparation(list(features), list(categorical), vocab, sentinels)

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        absent = [f for f in self.features if f not in df.columns]
        if absent:
            raise ValueError(f"model features absent from the input: {absent}")
        x = df
        coded = []
        for c in self.categorical:
            name = f"__code_{c}"
            x = apply_vocabulary(x, c, self.vocabularies[c], out=name)
            size = len(self.vocabularies[c])
            x = x.withColumn(name, F.when(F.col(name) < 0, F.lit(size)).otherwise(F.col(name)).cast("double"))
            coded.append(name)
        cols = []
        for f in self.features:
            if f in self.categorical:
                cols.append(f"__code_{f}")
            else:
                name = f"__num_{f}"
                x = x.withColumn(name, F.coalesce(finite(F.col(f"`{f}`")), F.lit(self.sentinels[f])))
                cols.append(name)
        assembled = VectorAssembler(inputCols=cols, outputCol=out).transform(x)
        return assembled.drop(*cols)

    def max_bins(self) -> int:
        return max([32] + [len(v) + 2 for v in self.vocabularies.values()])

    def to_json(self) -> dict:
        return {"features": self.features, "categorical": self.categorical,
                "vocabularies": self.vocabularies, "sentinels": self.sentinels}

    @staticmethod
    def from_json(d: dict) -> Preparation:
        return Preparation(d["features"], d["categorical"], d["vocabularies"], d["sentinels"])


def early_stop_round(valid_errors: list[float], patience: int) -> tuple[int, int]:
    """(best round, last round) of the stopping rule, 1-based."""
    best, best_err = 1, math.inf
    for r, err in enumerate(valid_errors, start=1):
        if err < best_err:
            best, best_err = r, err
        if r - best >= patience:
            return best, r
    return best, len(valid_errors)


@dataclass
class TrainedModel:
    """A fitted model with its preparation, parameters and metrics."""
    task: str
    target: str | None
    prep: Preparation
    params: dict
    models: list = field(default_factory=list)
    metrics: dict = field(default_factory=dict)
    extra: dict = field(default_factory=dict)
    path: str | None = None

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Append the prediction (value, probability of 1, class array, score or cluster)."""
        x = self.prep.transform(df, "__features")
        if self.task in ("regression", "random_forest"):
            x = self.models[0].setFeaturesCol("__features").setPredictionCol("__p").transform(x)
            pred = finite(F.col("__p"))
            return x.withColumn(out, pred).drop("__features", "__p")
        if self.task == "binary":
            x = self.models[0].setFeaturesCol("__features").setProbabilityCol("__prob") \
                .setRawPredictionCol("__raw").setPredictionCol("__cls").transform(x)
            return x.withColumn(out, vector_to_array("__prob")[1]).drop("__features", "__prob", "__raw", "__cls")
        if self.task == "multiclass":
            probs = []
            for i, m in enumerate(self.models):
                x = m.setFeaturesCol("__features").setProbabilityCol(f"__prob{i}") \
                    .setRawPredictionCol(f"__raw{i}").setPredictionCol(f"__cls{i}").transform(x)
                probs.append(vector_to_array(f"__prob{i}")[1])
            total = sum(probs[1:], probs[0])
            arr = F.array(*[p / total for p in probs])
            drop = ["__features"] + [f"__{k}{i}" for i in range(len(self.models)) for k in ("prob", "raw", "cls")]
            return x.withColumn(out, arr).drop(*drop)
        if self.task == "ranking":
            score = F.lit(0.0)
            for i, (m, w) in enumerate(zip(self.models, self.extra["weights"])):
                x = m.setFeaturesCol("__features").setPredictionCol(f"__t{i}").transform(x)
                score = score + F.lit(w) * F.col(f"__t{i}")
            return x.withColumn(out, score).drop("__features", *[f"__t{i}" for i in range(len(self.models))])
        if self.task == "clustering":
            scaled = _standardize(x, "__features", self.extra["mean"], self.extra["std"], "__scaled")
            y = self.models[0].setFeaturesCol("__scaled").setPredictionCol("__c").transform(scaled)
            return y.withColumn(out, F.col("__c").cast("int")).drop("__features", "__scaled", "__c")
        raise ValueError(f"unknown task {self.task!r}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Models under ``path/model_<i>``, then a manifest written last."""
        for i, m in enumerate(self.models):
            m.write().overwrite().save(f"{path}/model_{i}")
        manifest = {"task": self.task, "target": self.target, "prep": self.prep.to_json(),
                    "params": self.params, "metrics": self.metrics, "extra": self.extra,
                    "n_models": len(self.models), "saved_at": time.time(), "path": path}
        write_manifest(spark, path, manifest)
        self.path = path

    @staticmethod
    def load(spark: SparkSession, path: str) -> TrainedModel:
        m = read_manifest(spark, path)
        if m is None:
            raise FileNotFoundError(f"no complete model at {path}")
        loader = {"regression": GBTRegressionModel, "random_forest": RandomForestRegressionModel,
                  "binary": GBTClassificationModel, "multiclass": GBTClassificationModel,
                  "ranking": DecisionTreeRegressionModel, "clustering": KMeansModel}[m["task"]]
        models = [loader.load(f"{path}/model_{i}") for i in range(m["n_models"])]
        return TrainedModel(m["task"], m["target"], Preparation.from_json(m["prep"]), m["params"],
                            models, m["metrics"], m["extra"], path)


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(prepared: DataFrame, key: str) -> DataFrame:
    """Prepared rows dealt evenly by ``key``.

    Joining category codes may gather rows by category; every level of every tree would
    then wait for the task with the most frequent one.
    """
    return prepared.repartition(key)


def _booster(loss: str, params: dict, prep: Preparation, rounds: int) -> Boosting:
    bagging = lenient_float(params.get("bagging_fraction"), 1.0) if lenient_int(params.get("bagging_freq"), 1) != 0 else 1.0
    return Boosting(loss, rounds, lenient_float(params.get("learning_rate"), 0.05), tree_depth(params),
                    lenient_int(params.get("min_child_samples"), 20), prep.max_bins(),
                    feature_fraction=max(0.01, min(1.0, lenient_float(params.get("feature_fraction"), 1.0))),
                    row_fraction=max(0.01, min(1.0, bagging)))


def _gbt_regressor(params: dict, prep: Preparation, rounds: int) -> Boosting:
    return _booster("squared", params, prep, rounds)


def _gbt_classifier(params: dict, prep: Preparation, rounds: int) -> Boosting:
    return _booster("logistic", params, prep, rounds)


def fit_boosted(estimator_factory, train: DataFrame, valid: DataFrame, loss: str, max_rounds: int, patience: int):
    """Boost with early stopping; returns (model at its best round, curve, best, last)."""
    booster = estimator_factory(max_rounds)
    trees = booster.boost(train, valid, patience)
    curve = {"train": [t["train"] for t in trees], "valid": [t["valid"] for t in trees]}
    best, last = early_stop_round(curve["valid"], patience)
    return booster.model(trees[:best]), curve, best, last


def split_sides(df: DataFrame, key: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    return split_random(df, [key], test_size, seed, "__side")


def train_model(df: DataFrame, task: str, target: str | None, features: list[str],
                categorical: list[str], params: dict | None = None, key: str = "entry_id",
                group_col: str | None = None, seed: int = 42) -> tuple[TrainedModel, DataFrame]:
    """Fit a model and return it with the scored rows (``__side`` train/valid, ``prediction``).

    Rows with a missing target are dropped.  The split is by ``key`` hash, or by
    ``group_col`` hash for ranking so whole groups fall on one side.
    """
    params = {**DEFAULTS, **(params or {})}
    data = df
    if target is not None:
        t = finite(F.col(f"`{target}`"))
        data = df.where(t.isNotNull()).withColumn("label", t)
    prep = Preparation.fit(data if task != "clustering" else data, features, categorical)
    prepared = prep.transform(data)
    if task == "clustering":
        return _train_kmeans(prepared, prep, params, key, seed)
    side_key = [group_col] if (task == "ranking" and group_col) else [key]
    needed = dict.fromkeys([key, *([group_col or "race_id"] if task == "ranking" else []), "label", "features", "__side"])
    prepared = _persist(spread(split_random(prepared, side_key, 0.2, seed, "__side").select(*needed), key))
    train = prepared.where(F.col("__side") == "train")
    valid = prepared.where(F.col("__side") == "valid")
    patience = lenient_int(params.get("early_stopping_rounds"), 20)
    rounds = lenient_int(params.get("n_estimators"), 100)
    if task == "regression":
        model, curve, best, last = fit_boosted(lambda r: _gbt_regressor(params, prep, r), train, valid,
                                               "squared", rounds, patience)
        tm = TrainedModel(task, target, prep, params, [model],
                          extra={"best_round": best, "last_round": last, "curve": curve})
    elif task == "random_forest":
        rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=rounds,
                                   maxDepth=tree_depth(params),
                                   minInstancesPerNode=lenient_int(params.get("min_child_samples"), 20),
                                   subsamplingRate=min(1.0, lenient_float(params.get("bagging_fraction"), 1.0)),
                                   bootstrap=True, maxBins=prep.max_bins(), seed=42,
                                   featureSubsetStrategy="onethird")
        tm = TrainedModel(task, target, prep, params, [rf.fit(train)])
    elif task == "binary":
        model, curve, best, last = fit_boosted(lambda r: _gbt_classifier(params, prep, r), train, valid,
                                               "logistic", rounds, patience)
        tm = TrainedModel(task, target, prep, params, [model],
                          extra={"best_round": best, "last_round": last})
    elif task == "multiclass":
        classes = sorted(int(r[0]) for r in train.select(F.col("label").cast("int")).distinct().collect())

        def one_class(c):
            one = prepared.withColumn("label", (F.col("label").cast("int") == c).cast("double"))
            m, _, _, _ = fit_boosted(lambda r: _gbt_classifier(params, prep, r),
                                     one.where(F.col("__side") == "train"), one.where(F.col("__side") == "valid"),
                                     "logistic", rounds, patience)
            return m

        # one-vs-rest fits are independent Spark jobs; run them concurrently
        with ThreadPoolExecutor(max_workers=max(1, len(classes))) as pool:
            models = list(pool.map(one_class, classes))
        tm = TrainedModel(task, target, prep, params, models, extra={"classes": classes})
    elif task == "ranking":
        tm = _train_listwise(prepared, prep, params, target, group_col or "race_id", key)
    else:
        raise ValueError(f"unknown task {task!r}")
    prepared.unpersist()
    return tm, tm.predict(split_random(data, side_key, 0.2, seed, "__side"))


def train_on_all(df: DataFrame, target: str, features: list[str], categorical: list[str],
                 params: dict | None = None, key: str = "entry_id") -> TrainedModel:
    """A regressor fitted to every row, with as many rounds as an inner validation split finds best."""
    inner, _ = train_model(df, "regression", target, features, categorical, params, key)
    labelled = df.withColumn("label", finite(F.col(f"`{target}`"))).where("label IS NOT NULL")
    rows = spread(inner.prep.transform(labelled).select(key, "features", "label"), key)
    model = _gbt_regressor(inner.params, inner.prep, inner.extra["best_round"]).fit(rows)
    return TrainedModel("regression", target, inner.prep, inner.params, [model],
                        extra={"best_round": inner.extra["best_round"]})


def evaluate(tm: TrainedModel, scored: DataFrame, key: str = "entry_id",
             group_col: str | None = None) -> dict:
    """Validation metrics (and training RMSE for regressors) of a scored table."""
    if tm.task in ("regression", "random_forest", "ranking"):
        reg = metrics.regression_metrics(scored.withColumn("actual", finite(F.col(tm.target))),
                                         ["__side"]).collect()
        by = {r["__side"]: r for r in reg}
        out = {"val_rmse": by["valid"]["rmse"], "val_mae": by["valid"]["mae"], "val_r2": by["valid"]["r2"],
               "train_rmse": by["train"]["rmse"]}
        if tm.task == "ranking":
            rk = metrics.ranking_metrics(scored.where(F.col("__side") == "valid")
                                         .withColumn("actual", F.col(tm.target).cast("double")),
                                         [], group_col or "race_id", [1, 2, 3, 4, 5], row_key=key).collect()
            out.update({f"ndcg@{r['k']}": r["ndcg"] for r in rk})
        return out
    if tm.task == "binary":
        b = metrics.binary_metrics(scored.where(F.col("__side") == "valid")
                                   .withColumn("actual", F.col(tm.target).cast("double")), []).first()
        return {"val_auc": b["auc"], "val_accuracy": b["accuracy"], "val_f1": b["f1"], "val_logloss": b["logloss"]}
    if tm.task == "multiclass":
        m = metrics.multiclass_metrics(scored.where(F.col("__side") == "valid")
                                       .withColumn("actual", F.col(tm.target).cast("double")), [],
                                       probs="prediction").first()
        return {"val_accuracy": m["accuracy"], "val_multi_logloss": m["multi_logloss"]}
    return cluster_spread(tm, scored)


# -- listwise ranking ----------------------------------------------------------

def _train_listwise(data: DataFrame, prep: Preparation, params: dict,
                    target: str, group_col: str, key: str) -> TrainedModel:
    """Boosted trees on the ListNet top-one loss within each group.

    Each round needs per-group sums of exp(score) and of gains (an aggregate
    with partial aggregation, joined back), then one weighted regression tree
    fitted to the Newton step of the training groups.  Boosting stops when the
    loss of the validation groups has not improved for ``early_stopping_rounds``,
    and the model keeps the trees up to its best round; without validation rows
    it uses every round.  Scores are checkpointed every few rounds to keep the
    lineage short.
    """
    rounds = lenient_int(params.get("n_estimators"), 100)
    patience = lenient_int(params.get("early_stopping_rounds"), 20)
    lr = lenient_float(params.get("learning_rate"), 0.05)
    gain = F.pow(F.lit(2.0), F.col("label")) - 1
    state = data.select(key, group_col, "features", "__side", gain.alias("__gain")).withColumn("__score", F.lit(0.0))
    totals = state.groupBy(group_col).agg(F.sum("__gain").alias("__gsum"), F.count(F.lit(1)).alias("__gn"))
    state = state.join(totals, group_col).withColumn(
        "__t", F.when(F.col("__gsum") > 0, F.col("__gain") / F.col("__gsum")).otherwise(1.0 / F.col("__gn"))) \
        .select(key, group_col, "features", "__side", "__t", "__score")
    ensure_checkpoint_dir(data.sparkSession)
    state = state.checkpoint()
    models, losses, held = [], [], []
    while True:
        z = state.withColumn("__e", F.exp(F.col("__score")))
        den = z.groupBy(group_col).agg(F.sum("__e").alias("__den"))
        z = z.join(den, group_col).withColumn("__p", F.col("__e") / F.col("__den"))
        hess = F.greatest(F.col("__p") * (1 - F.col("__p")), F.lit(1e-6))
        z = _persist(z.select("features", "__side", "__t", "__p", hess.alias("__w"),
                              ((F.col("__t") - F.col("__p")) / hess).alias("__step")))
        if models:
            loss = z.where("__side = 'valid'").agg(F.sum(-F.col("__t") * F.log("__p"))).first()[0]
            losses.append(-len(models) if loss is None else loss)
        best, _ = early_stop_round(losses, patience)
        if len(models) >= rounds or len(losses) - best >= patience:
            z.unpersist()
            break
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="__step", weightCol="__w",
                                     maxDepth=tree_depth(params),
                                     minInstancesPerNode=lenient_int(params.get("min_child_samples"), 20),
                                     maxBins=prep.max_bins(), seed=42).fit(z.where("__side = 'train'"))
        z.unpersist()
        models.append(tree)
        upd = tree.setPredictionCol("__delta").transform(state)
        state = upd.withColumn("__score", F.col("__score") + lr * F.col("__delta")).drop("__delta")
        if len(models) % 5 == 0:
            state = state.checkpoint()
            for old in held:
                old.unpersist()
            held = []
        else:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(state)
    for old in held:
        old.unpersist()
    return TrainedModel("ranking", target, prep, params, models[:best],
                        extra={"weights": [lr] * best, "group_col": group_col, "best_round": best,
                               "last_round": len(models)})


# -- clustering ------------------------------------------------------------------

def _standardize(df: DataFrame, vec: str, mean: list, std: list, out: str) -> DataFrame:
    arr = vector_to_array(F.col(vec))
    cols = [(arr[i] - F.lit(mean[i])) / F.lit(std[i]) for i in range(len(mean))]
    return VectorAssembler(inputCols=[f"__s{i}" for i in range(len(mean))], outputCol=out) \
        .transform(df.withColumns({f"__s{i}": c for i, c in enumerate(cols)})) \
        .drop(*[f"__s{i}" for i in range(len(mean))])


def cluster_spread(tm: TrainedModel, df: DataFrame) -> dict:
    """Sum of squared distances of all rows to their cluster's center, and to a single common one."""
    x = _standardize(tm.prep.transform(df, "__vector"), "__vector", tm.extra["mean"], tm.extra["std"], "__scaled")
    values = vector_to_array("__scaled")

    def distance(center) -> Column:
        return sum(((values[i] - F.lit(float(c))) ** 2 for i, c in enumerate(center)), F.lit(0.0))

    nearest = F.array_min(F.array(*[distance(c) for c in tm.models[0].clusterCenters()]))
    row = x.agg(F.sum(nearest).alias("inertia"), F.sum(distance([0.0] * len(tm.prep.features))).alias("whole")).first()
    return {"inertia": row["inertia"], "inertia_one_cluster": row["whole"]}


def _train_kmeans(prepared: DataFrame, prep: Preparation, params: dict, key: str, seed: int):
    arr = vector_to_array(F.col("features"))
    d = len(prep.features)
    row = prepared.agg(*[F.avg(arr[i]).alias(f"m{i}") for i in range(d)],
                       *[F.stddev_pop(arr[i]).alias(f"s{i}") for i in range(d)]).first()
    mean = [row[f"m{i}"] or 0.0 for i in range(d)]
    std = [row[f"s{i}"] if row[f"s{i}"] else 1.0 for i in range(d)]
    scaled = _persist(_standardize(prepared, "features", mean, std, "__scaled"))
    k = lenient_int(params.get("n_clusters"), 3)
    init = "random" if params.get("init") == "random" else "k-means||"
    km = KMeans(featuresCol="__scaled", predictionCol="__c", k=k, seed=42, initMode=init,
                maxIter=lenient_int(params.get("max_iter"), 300), tol=0.0).fit(scaled)
    tm = TrainedModel("clustering", None, prep, params, [km], extra={"mean": mean, "std": std})
    scored = km.transform(scaled).withColumn("prediction", F.col("__c").cast("int")).drop("__c", "__scaled")
    return tm, scored


def random_params(rng: random.Random) -> dict:
    """One draw from the tuning ranges."""
    return {"learning_rate": math.exp(rng.uniform(math.log(0.01), math.log(0.3))),
            "num_leaves": rng.randint(2, 256), "min_child_samples": rng.randint(5, 100),
            "feature_fraction": rng.uniform(0.4, 1.0), "bagging_fraction": rng.uniform(0.4, 1.0),
            "bagging_freq": rng.randint(1, 7)}


def to_json(d: dict) -> str:
    return json.dumps(d, sort_keys=True, default=float)


def uniform_column(keys: list[str], seed: int) -> Column:
    return uniform(keys, seed)
