"""Feature relevance and selection jobs over the current results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.jobs.common import RELEVANCE_FEATURES, current
from furlong.jobs.runner_windows import CURRENT_CTE
from furlong.operators import relevance
from furlong.operators.autogen import select_features
from furlong.plans.steps import fit_recipe, parse_steps
from furlong.sources.store import dataset_path, stable_tag
from furlong.sources.tables import read_table, table_state

TARGET = "finish_time"

VARIANCE_CANDIDATES = ["distance", "gate", "horse_no", "carried_weight", "body_weight", "odds",
                       "popularity", "finish_pos", "finish_time", "prize"]
CORRELATION_ORDER = ["finish_time", "distance", "odds", "popularity", "carried_weight",
                     "body_weight", "finish_pos", "prize"]
MATRIX_COLUMNS = ["distance", "gate", "horse_no", "carried_weight", "body_weight", "odds",
                  "popularity", "finish_pos", "prize", "finish_time"]

# Long form (feature, x, y) of the prepared relevance input, for the oracles below.
_LONG_CTE = CURRENT_CTE + """
, base AS (SELECT * FROM c WHERE finish_time IS NOT NULL),
long AS (
  SELECT feature, x, finish_time AS y FROM (
    UNPIVOT (SELECT finish_time, distance::DOUBLE AS distance, gate::DOUBLE AS gate,
                    horse_no::DOUBLE AS horse_no, carried_weight, body_weight::DOUBLE AS body_weight,
                    odds, popularity::DOUBLE AS popularity, finish_pos::DOUBLE AS finish_pos, prize
             FROM base)
    ON distance, gate, horse_no, carried_weight, body_weight, odds, popularity, finish_pos, prize
    INTO NAME feature VALUE x)
  WHERE x IS NOT NULL
),
kept AS (SELECT feature FROM long GROUP BY feature HAVING stddev_samp(x) > 0)
"""

PEARSON_SQL = _LONG_CTE + """
SELECT feature, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0
  THEN greatest(-1, least(1, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END AS pearson
FROM long WHERE feature IN (SELECT feature FROM kept) GROUP BY feature
"""

SPEARMAN_SQL = _LONG_CTE + """
, ranked AS (
  SELECT feature, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry
  FROM long WHERE feature IN (SELECT feature FROM kept)
)
SELECT feature, CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0
  THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS spearman
FROM ranked GROUP BY feature
"""

LEAKAGE_SQL = """
WITH p AS (""" + PEARSON_SQL + """), s AS (""" + SPEARMAN_SQL + """)
SELECT p.feature, coalesce(abs(pearson) > 0.99, false) OR coalesce(abs(spearman) > 0.99, false) AS is_leak
FROM p JOIN s USING (feature)
"""

TOP_FEATURES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY abs(coalesce(pearson, 0)) DESC, feature) AS INTEGER) AS rank,
       feature, pearson
FROM (""" + PEARSON_SQL + """) ORDER BY rank LIMIT 10
"""

BINNED_MI_SQL = _LONG_CTE + """
, rng AS (SELECT feature, min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM long GROUP BY feature),
b AS (
  SELECT l.feature,
    CASE WHEN xh > xl THEN least(9, (SELECT count(*) FROM range(1, 10) t(i) WHERE l.x >= xl + i * (xh - xl) / 10.0)) ELSE 0 END AS bx,
    CASE WHEN yh > yl THEN least(9, (SELECT count(*) FROM range(1, 10) t(i) WHERE l.y >= yl + i * (yh - yl) / 10.0)) ELSE 0 END AS b_y
  FROM long l JOIN rng USING (feature) WHERE feature IN (SELECT feature FROM kept)
), cells AS (SELECT feature, bx, b_y, count(*) AS n FROM b GROUP BY ALL),
m AS (SELECT feature, n::DOUBLE AS n, (sum(n) OVER (PARTITION BY feature))::DOUBLE AS tot,
             (sum(n) OVER (PARTITION BY feature, bx))::DOUBLE AS nx,
             (sum(n) OVER (PARTITION BY feature, b_y))::DOUBLE AS ny FROM cells)
SELECT feature, sum(n / tot * ln(n * tot / (nx * ny))) AS mutual_info FROM m GROUP BY feature
"""

VARIANCE_SQL = CURRENT_CTE + """
, long AS (
  UNPIVOT (SELECT distance::DOUBLE AS distance, gate::DOUBLE AS gate, horse_no::DOUBLE AS horse_no,
                  carried_weight, body_weight::DOUBLE AS body_weight, odds, popularity::DOUBLE AS popularity,
                  finish_pos::DOUBLE AS finish_pos, finish_time, prize FROM c)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), n AS (SELECT count(*) AS n FROM c)
SELECT column_name, var_pop(v) * count(v) / (SELECT n FROM n) AS variance,
       coalesce(var_pop(v) * count(v) / (SELECT n FROM n) > 0, false) AS kept
FROM long GROUP BY column_name
"""

CORR_MATRIX_SQL = CURRENT_CTE + """
, d AS (SELECT distance::DOUBLE AS distance, gate::DOUBLE AS gate, horse_no::DOUBLE AS horse_no, carried_weight,
               body_weight::DOUBLE AS body_weight, odds, popularity::DOUBLE AS popularity,
               finish_pos::DOUBLE AS finish_pos, prize, finish_time, row_number() OVER () AS rid FROM c),
long AS (UNPIVOT d ON COLUMNS(* EXCLUDE (rid)) INTO NAME f VALUE v),
pairs AS (SELECT a.f AS feature_a, b.f AS feature_b, a.v AS x, b.v AS y FROM long a JOIN long b USING (rid))
SELECT feature_a, feature_b,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
       THEN greatest(-1, least(1, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END AS corr
FROM pairs GROUP BY feature_a, feature_b
"""


def _prepared(spark: SparkSession, root: str, features=None):
    return relevance.prepare(current(spark, root), TARGET, list(features or RELEVANCE_FEATURES))


def pearson_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each candidate feature with the finish time."""
    x, kept = _prepared(spark, root)
    return relevance.pearson(x, kept)


def spearman_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of each candidate feature with the finish time."""
    x, kept = _prepared(spark, root)
    return relevance.spearman(x, kept)


def approx_spearman_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Spearman from quantile-bin mid-ranks: no sort of the table."""
    x, kept = _prepared(spark, root)
    return relevance.approx_spearman(x, kept)


def binned_mutual_info(spark: SparkSession, root: str) -> DataFrame:
    """Mutual information with the finish time on ten equal-width bins per variable."""
    x, kept = _prepared(spark, root)
    return relevance.binned_mutual_info(x, kept, 10)


def mutual_info_regression(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour (k = 3) mutual information with the finish time, in nats."""
    cur = current(spark, root)
    x, kept = relevance.prepare(cur.withColumn("__key", F.col("entry_id")), TARGET,
                                RELEVANCE_FEATURES + ["__key"])
    kept = [f for f in kept if f != "__key"]
    return relevance.knn_mutual_info(x, kept, F.col("__key"))


def finish_band(finish_pos) -> object:
    """Placing band: 0 for places 1-3, 1 for 4-8, 2 for 9 and beyond; null when unplaced."""
    return (F.when(finish_pos.isNull(), None).when(finish_pos <= 3, 0)
            .when(finish_pos <= 8, 1).otherwise(2))


def mutual_info_classification(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour mutual information with the placing band (Ross 2014)."""
    cur = current(spark, root).withColumn("finish_band", finish_band(F.col("finish_pos")))
    feats = [f for f in RELEVANCE_FEATURES if f != "finish_pos"]
    x, kept = relevance.prepare(cur.withColumn("__key", F.col("entry_id")), "finish_band",
                                feats + ["__key"])
    kept = [f for f in kept if f != "__key"]
    return relevance.knn_mutual_info(x, kept, F.col("__key"), discrete=True)


def leakage_flags(spark: SparkSession, root: str) -> DataFrame:
    """Features whose |Pearson| or |Spearman| with the finish time is above 0.99."""
    x, kept = _prepared(spark, root)
    return relevance.leak_flags(relevance.pearson(x, kept), relevance.spearman(x, kept)) \
        .select("feature", "is_leak")


def analyze_feature_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, Spearman, nearest-neighbour MI and leak flag per candidate feature."""
    cur = current(spark, root).withColumn("__key", F.col("entry_id"))
    x, kept = relevance.prepare(cur, TARGET, RELEVANCE_FEATURES + ["__key"])
    kept = [f for f in kept if f != "__key"]
    flags = relevance.leak_flags(relevance.pearson(x, kept), relevance.spearman(x, kept))
    mi = relevance.knn_mutual_info(x, kept, F.col("__key"))
    return flags.join(mi, "feature", "left").select("feature", "pearson", "spearman", "mutual_info", "is_leak")


def top_relevant_features(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` features with the largest |Pearson| (null as 0), ties by name."""
    x, kept = _prepared(spark, root)
    p = relevance.pearson(x, kept)
    top = p.orderBy(F.abs(F.coalesce("pearson", F.lit(0.0))).desc(), "feature").limit(n)
    w = Window.orderBy(F.abs(F.coalesce("pearson", F.lit(0.0))).desc(), "feature")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "pearson")


def variance_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of each mean-filled candidate column and whether it is kept (> 0)."""
    result = select_features(current(spark, root), VARIANCE_CANDIDATES, 0.0, 1.0)
    rows = [(c, result["variance"][c], result["variance"][c] is not None and result["variance"][c] > 0.0)
            for c in VARIANCE_CANDIDATES]
    return spark.createDataFrame(rows, "column_name string, variance double, kept boolean")


def correlation_feature_selection(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """Columns dropped for |r| above the threshold with any earlier column."""
    result = select_features(current(spark, root), CORRELATION_ORDER, None, threshold)
    rows = []
    for pos, c in enumerate(CORRELATION_ORDER, start=1):
        m = result["max_abs_corr_earlier"].get(c)
        rows.append((c, pos, m, m is None or m <= threshold))
    return spark.createDataFrame(rows, "column_name string, position int, max_abs_corr_earlier double, "
                                       "kept boolean")


def auto_generate_features(spark: SparkSession, root: str, feature_set_id: int = 105) -> DataFrame:
    """Run a recipe's automatic generation step and list the surviving generated columns.

    The fitted survivors are saved so replay computes only them.
    """
    row = read_table(spark, root, "feature_sets").where(F.col("feature_set_id") == feature_set_id) \
        .select("steps").first()
    steps = [s for s in parse_steps(row["steps"]) if s.get("op") == "auto_gen"]
    _, fitted = fit_recipe(current(spark, root), steps)
    fitted.save(spark, dataset_path(spark, f"auto_gen_{feature_set_id}",
                                    stable_tag(table_state(spark, root, "race_results"), feature_set_id), kind="state"))
    survivors = fitted.states[0]["survivors"]
    return spark.createDataFrame([(s,) for s in survivors], "feature string")


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the numeric result columns, long form."""
    return relevance.pairwise_correlation(current(spark, root), MATRIX_COLUMNS)
