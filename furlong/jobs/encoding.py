"""Fitted encoders learned on current results and applied to scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numeric import finite
from furlong.functions.text import nfkc_trim
from furlong.jobs.common import current, results
from furlong.operators.encoders import apply_vocabulary, fit_dictionary
from furlong.plans.steps import fit_recipe
from furlong.session import ship_package
from furlong.sources.store import dataset_path, stable_tag
from furlong.sources.tables import read_table, table_state

SCALER_STEPS = [{"op": "scale_standard", "col": "carried_weight"},
                {"op": "scale_minmax", "col": "odds"}]

FIT_SCALERS_SQL = """
WITH cur AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1
), c AS (
  SELECT CASE WHEN isnan(carried_weight) OR isinf(carried_weight) THEN NULL ELSE carried_weight END AS w,
         CASE WHEN isnan(odds) OR isinf(odds) THEN NULL ELSE odds END AS o FROM cur
), s AS (
  SELECT avg(w) AS m, CASE WHEN stddev_pop(w) = 0 THEN 1 ELSE stddev_pop(w) END AS sd,
         min(o) AS lo, CASE WHEN max(o) = min(o) THEN 1 ELSE max(o) - min(o) END AS rng FROM c
)
SELECT e.entry_id,
  (CASE WHEN isnan(e.carried_weight) OR isinf(e.carried_weight) THEN NULL ELSE e.carried_weight END - s.m) / s.sd
    AS carried_weight_scale_standard,
  (CASE WHEN isnan(e.odds) OR isinf(e.odds) THEN NULL ELSE e.odds END - s.lo) / s.rng AS odds_scale_minmax
FROM scoring_entries e CROSS JOIN s
"""

ONEHOT_SQL = """
SELECT entry_id, going,
  CASE WHEN going = 'firm' THEN 1.0 ELSE 0.0 END AS going_firm,
  CASE WHEN going = 'good' THEN 1.0 ELSE 0.0 END AS going_good,
  CASE WHEN going = 'heavy' THEN 1.0 ELSE 0.0 END AS going_heavy,
  CASE WHEN going = 'soft' THEN 1.0 ELSE 0.0 END AS going_soft,
  CASE WHEN going = 'yielding' THEN 1.0 ELSE 0.0 END AS going_yielding,
  CASE WHEN going IS NULL THEN 1.0 ELSE 0.0 END AS going_nan
FROM scoring_entries
"""

TARGET_ENCODE_SQL = """
WITH cur AS (
  SELECT *, CASE WHEN finish_pos = 1 THEN 1 ELSE 0 END AS is_win FROM race_results
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1
), p AS (SELECT avg(is_win) AS prior FROM cur),
t AS (
  SELECT jockey_id, count(*) AS n, avg(is_win) AS m FROM cur GROUP BY jockey_id
), enc AS (
  SELECT jockey_id, s * m + (1 - s) * prior AS enc
  FROM (SELECT jockey_id, m, 1 / (1 + exp(-(n - 20) / 10.0)) AS s FROM t) CROSS JOIN p
)
SELECT e.entry_id, e.jockey_id, coalesce(enc.enc, p.prior) AS jockey_id_target_encode
FROM scoring_entries e LEFT JOIN enc ON e.jockey_id IS NOT DISTINCT FROM enc.jockey_id CROSS JOIN p
"""


def _state_path(spark: SparkSession, root: str, name: str) -> str:
    return dataset_path(spark, name, stable_tag(table_state(spark, root, "race_results"), name), kind="state")


def fit_scalers(spark: SparkSession, root: str) -> DataFrame:
    """Standard scaler on carried weight and min-max scaler on odds, fitted on
    current results, saved, and applied to the scoring rows."""
    _, fitted = fit_recipe(current(spark, root), SCALER_STEPS)
    fitted.save(spark, _state_path(spark, root, "scalers"))
    out = fitted.transform(read_table(spark, root, "scoring_entries"))
    return out.select("entry_id", "carried_weight_scale_standard", "odds_scale_minmax")


def onehot_encode_going(spark: SparkSession, root: str) -> DataFrame:
    """Going categories learned on current results, expanded on the scoring rows."""
    _, fitted = fit_recipe(current(spark, root).select("entry_id", "going"),
                           [{"op": "onehot", "col": "going"}])
    fitted.save(spark, _state_path(spark, root, "onehot_going"))
    out = fitted.transform(read_table(spark, root, "scoring_entries"))
    names = [f"going_{v}" for v in fitted.states[0]["categories"]]
    if fitted.states[0]["has_null"]:
        names.append("going_nan")
    return out.select("entry_id", "going", *names)


def with_win_target(df: DataFrame) -> DataFrame:
    """``is_win``: 1 when the placing is first, else 0 (a missing placing counts 0)."""
    return df.withColumn("is_win", F.when(F.col("finish_pos") == 1, 1).otherwise(0))


def target_encode_jockey(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed win rate per jockey, fitted on current results, applied to scoring rows."""
    train = with_win_target(current(spark, root)).select("jockey_id", "is_win")
    _, fitted = fit_recipe(train, [{"op": "target_encode", "col": "jockey_id", "target_col": "is_win"}])
    fitted.save(spark, _state_path(spark, root, "target_encode_jockey"))
    fitted = type(fitted).load(spark, _state_path(spark, root, "target_encode_jockey"))
    out = fitted.transform(read_table(spark, root, "scoring_entries"))
    return out.select("entry_id", "jockey_id", "jockey_id_target_encode")


def venue_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Venue codes from the normalized training vocabulary; unseen or null is -1."""
    path = _state_path(spark, root, "venue_dictionary")
    fit_dictionary(current(spark, root), "venue").write.mode("overwrite").parquet(path)
    scoring = read_table(spark, root, "scoring_entries").select("entry_id", "venue")
    return apply_vocabulary(scoring, "venue", spark.read.parquet(path), out="venue_code") \
        .select("entry_id", "venue", F.col("venue_code").cast("int"))


ALIGN_FEATURES = ["venue", "distance", "odds", "going", "body_weight"]
ALIGN_CATEGORIES = ["venue", "going"]


def align_features(train: DataFrame, scoring: DataFrame, features: list[str],
                   categorical: list[str], key: str = "entry_id") -> DataFrame:
    """Scoring rows shaped into the model's features, in order.

    Categories become codes of the normalized training vocabulary (-1 unseen
    or null); everything else becomes double with NaN and infinities null.  An
    absent feature is an error.
    """
    absent = [f for f in features if f not in scoring.columns]
    if absent:
        raise ValueError(f"model features absent from the input: {absent}")
    out = scoring.select(key, *features)
    for c in categorical:
        out = apply_vocabulary(out, c, fit_dictionary(train, c))
    return out.select(key, *[F.col(c).cast("int") if c in categorical else finite(F.col(c)).alias(c)
                             for c in features])


def align_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows as model input: coded venue and going, numeric others."""
    return align_features(current(spark, root), read_table(spark, root, "scoring_entries"),
                          ALIGN_FEATURES, ALIGN_CATEGORIES)


def normalize_venue_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw venue spelling over both tables, its normalized form and row count."""
    ship_package(spark)
    raw = results(spark, root).select("venue").unionAll(
        read_table(spark, root, "scoring_entries").select("venue"))
    counts = raw.where(F.col("venue").isNotNull()).groupBy("venue").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("venue", nfkc_trim(F.col("venue")).alias("venue_norm"), "rows")


def venue_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Raw venue spellings grouped by their normalized name, with row counts per table.

    Shows which spelling variants feed each venue, so new variants can be
    reviewed before they reach encoders and models.
    """
    ship_package(spark)
    raw = (results(spark, root).select("venue", F.lit(1).alias("r"), F.lit(0).alias("s"))
           .unionAll(read_table(spark, root, "scoring_entries").select("venue", F.lit(0).alias("r"),
                                                                        F.lit(1).alias("s"))))
    per = raw.where(F.col("venue").isNotNull()).groupBy("venue").agg(
        F.sum("r").cast("bigint").alias("results_rows"), F.sum("s").cast("bigint").alias("scoring_rows"))
    named = per.withColumn("venue_norm", nfkc_trim(F.col("venue")))
    return named.groupBy("venue_norm").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("results_rows").alias("results_rows"), F.sum("scoring_rows").alias("scoring_rows"),
        F.sort_array(F.collect_list("venue")).alias("variants"))
