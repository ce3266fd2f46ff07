"""Model evaluation metrics over scored rows.

Every metric is an aggregate grouped by the caller's keys (for example model
and split), so one pass evaluates any number of models.  Metrics that depend
on score order (AUC, ROC points) use per-score counts and running totals from
the skew-aware ordered operator rather than a sort of all rows; ranking
metrics order rows within each query group only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.windows import PastAgg, ordered_features

EPS = 1e-15


def regression_metrics(df: DataFrame, keys: list[str], actual: str = "actual",
                       prediction: str = "prediction") -> DataFrame:
    """rows, rmse, mae and r2 (null when the actual values do not vary) per key."""
    y, p = F.col(actual), F.col(prediction)
    kept = df.where(y.isNotNull() & p.isNotNull())
    err = p - y
    agg = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(y) * F.count(y)).alias("__sst"))
    r2 = F.when(F.col("__sst") > 0, 1 - F.col("__sse") / F.col("__sst"))
    return agg.select(*keys, "rows", "rmse", "mae", r2.alias("r2"))


def _score_counts(df: DataFrame, keys: list[str], actual: str, prediction: str) -> DataFrame:
    """Per key and distinct score: positives, negatives, and how many of each score lower."""
    y = F.col(actual)
    counts = df.groupBy(*keys, F.col(prediction).alias("__score")).agg(
        F.count_if(y == 1).cast("double").alias("__pos"),
        F.count_if(y == 0).cast("double").alias("__neg"))
    return ordered_features(counts, keys, "__score", [],
                            [PastAgg("__pos", "sum", "__pos_below"), PastAgg("__neg", "sum", "__neg_below")])


def binary_metrics(df: DataFrame, keys: list[str], actual: str = "actual",
                   prediction: str = "prediction") -> DataFrame:
    """auc (ties count one half), accuracy and f1 at p > 0.5, clipped log loss."""
    y, p = F.col(actual), F.col(prediction)
    kept = df.where(y.isNotNull() & p.isNotNull())
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    pred = p > 0.5
    basic = kept.groupBy(*keys).agg(
        F.avg(F.when(pred == (y == 1), 1.0).otherwise(0.0)).alias("accuracy"),
        F.count_if(pred & (y == 1)).alias("__tp"),
        F.count_if(pred & (y == 0)).alias("__fp"),
        F.count_if(~pred & (y == 1)).alias("__fn"),
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("logloss"))
    f1 = F.when(2 * F.col("__tp") + F.col("__fp") + F.col("__fn") > 0,
                2 * F.col("__tp") / (2 * F.col("__tp") + F.col("__fp") + F.col("__fn")))
    ranked = _score_counts(kept, keys, actual, prediction)
    auc = ranked.groupBy(*keys).agg(
        F.sum(F.col("__pos") * (F.coalesce(F.col("__neg_below"), F.lit(0.0)) + 0.5 * F.col("__neg")))
        .alias("__wins"),
        F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    auc = auc.select(*keys, F.when((F.col("__P") > 0) & (F.col("__N") > 0),
                                   F.col("__wins") / (F.col("__P") * F.col("__N"))).alias("auc"))
    joined = basic.join(auc, keys, "left") if keys else basic.crossJoin(auc)
    return joined.select(*keys, "auc", "accuracy", f1.alias("f1"), "logloss")


def roc_points(df: DataFrame, keys: list[str], actual: str = "actual",
               prediction: str = "prediction") -> DataFrame:
    """fpr and tpr at every distinct score t (share with score >= t); keys lacking a class omitted."""
    y, p = F.col(actual), F.col(prediction)
    kept = df.where(y.isNotNull() & p.isNotNull())
    totals = kept.groupBy(*[F.col(k).alias(f"__of_{k}") for k in keys]).agg(
        F.count_if(y == 1).cast("double").alias("__P"), F.count_if(y == 0).cast("double").alias("__N"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__of_{k}"))
    r = _score_counts(kept, keys, actual, prediction).join(F.broadcast(totals), same)
    fpr = (F.col("__N") - F.coalesce(F.col("__neg_below"), F.lit(0.0))) / F.col("__N")
    tpr = (F.col("__P") - F.coalesce(F.col("__pos_below"), F.lit(0.0))) / F.col("__P")
    return r.where((F.col("__P") > 0) & (F.col("__N") > 0)).select(
        *keys, F.col("__score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))


def argmax_class(probs: Column) -> Column:
    """0-based position of the first largest probability."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def multiclass_metrics(df: DataFrame, keys: list[str], actual: str = "actual",
                       probs: str = "class_probs") -> DataFrame:
    """accuracy by first arg-max and mean -ln(max(p[actual], 1e-15))."""
    y, pr = F.col(actual), F.col(probs)
    kept = df.where(y.isNotNull() & pr.isNotNull())
    p_true = F.element_at(pr, y.cast("int") + 1)
    return kept.groupBy(*keys).agg(
        F.avg(F.when(argmax_class(pr) == y.cast("int"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_true, F.lit(EPS)))).alias("multi_logloss"))


def ranking_metrics(df: DataFrame, keys: list[str], group: str, ks: list[int],
                    actual: str = "actual", prediction: str = "prediction",
                    row_key: str = "entry_id") -> DataFrame:
    """NDCG@k and MAP@k averaged over query groups, per key and k.

    Gain ``2^label - 1``, discount ``log2(position + 1)``; a group whose ideal
    DCG is 0 scores NDCG 1, and a group without relevant rows scores AP 1.
    """
    y = F.col(actual)
    kept = df.where(y.isNotNull())
    gkeys = keys + [group]
    by_score = Window.partitionBy(*gkeys).orderBy(F.col(prediction).desc_nulls_last(), F.col(row_key))
    by_label = Window.partitionBy(*gkeys).orderBy(y.desc(), F.col(row_key))
    rel = F.when(y > 0, 1).otherwise(0)
    ranked = (kept.withColumn("__pos", F.row_number().over(by_score))
              .withColumn("__ipos", F.row_number().over(by_label))
              .withColumn("__ilabel", y)
              .withColumn("__hits", F.sum(rel).over(by_score.rowsBetween(Window.unboundedPreceding, 0))))
    gain = F.pow(F.lit(2.0), y) - 1
    aggs = [F.sum(rel).alias("__R")]
    for k in ks:
        aggs += [
            F.sum(F.when(F.col("__pos") <= k, gain / F.log2(F.col("__pos") + 1)).otherwise(0.0)).alias(f"__dcg{k}"),
            F.sum(F.when(F.col("__ipos") <= k, gain / F.log2(F.col("__ipos") + 1)).otherwise(0.0)).alias(f"__idcg{k}"),
            F.sum(F.when((F.col("__pos") <= k) & (y > 0), F.col("__hits") / F.col("__pos")).otherwise(0.0))
            .alias(f"__ap{k}")]
    per_group = ranked.groupBy(*gkeys).agg(*aggs)
    rows = []
    for k in ks:
        ndcg = F.when(F.col(f"__idcg{k}") > 0, F.col(f"__dcg{k}") / F.col(f"__idcg{k}")).otherwise(1.0)
        ap = F.when(F.col("__R") > 0, F.col(f"__ap{k}") / F.least(F.lit(k), F.col("__R"))).otherwise(1.0)
        rows.append(F.struct(F.lit(k).alias("k"), ndcg.alias("ndcg"), ap.alias("map")))
    long = per_group.select(*keys, F.explode(F.array(*rows)).alias("__m")).select(*keys, "__m.*")
    return long.groupBy(*keys, "k").agg(F.avg("ndcg").alias("ndcg"), F.avg("map").alias("map"))


def confusion_counts(df: DataFrame, keys: list[str], actual: Column, predicted: Column,
                     classes: Column) -> DataFrame:
    """Rows per (actual, predicted) over the full class grid of each key, zeros included.

    ``classes`` is an array column of the key's class labels; the grid is
    generated per key (classes squared cells), not from the data.
    """
    counts = df.select(*keys, actual.alias("actual_class"), predicted.alias("predicted_class")) \
        .groupBy(*keys, "actual_class", "predicted_class").agg(F.count(F.lit(1)).alias("rows"))
    grid = (df.select(*keys, classes.alias("__classes")).dropDuplicates(keys)
            .select(*keys, F.explode("__classes").alias("actual_class"), "__classes")
            .select(*keys, "actual_class", F.explode("__classes").alias("predicted_class")))
    return grid.join(counts, keys + ["actual_class", "predicted_class"], "left") \
        .select(*keys, "actual_class", "predicted_class",
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
