"""Reports on the panel before it is used: how long histories are, and how far new rows have drifted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numeric import finite
from furlong.functions.text import normalize_column
from furlong.jobs.common import current
from furlong.operators.windows import PastAgg, ordered_features
from furlong.session import ensure_checkpoint_dir
from furlong.sources.tables import read_table

# The code shared by all runners that have no registration.
PLACEHOLDER_RUNNER = "R000000000"

RUNNER_HISTORY_SQL = """
SELECT runner_id, count(*) AS runs, min(race_date) AS first_race, max(race_date) AS last_race,
  date_diff('day', min(race_date), max(race_date)) AS span_days, runner_id = 'R000000000' AS is_placeholder
FROM (SELECT * FROM race_results QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1)
GROUP BY runner_id
"""

DRIFT_NUMBERS = ["distance", "gate", "carried_weight", "body_weight", "odds", "popularity"]
DRIFT_TEXTS = ["venue", "surface", "going", "jockey_id"]


def runner_history_depth(spark: SparkSession, root: str) -> DataFrame:
    """Runs and days of history per runner, to size history windows; the placeholder code is marked."""
    day = F.col("race_date")
    return current(spark, root).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("runs"), F.min(day).alias("first_race"), F.max(day).alias("last_race")) \
        .select("runner_id", "runs", "first_race", "last_race",
                F.datediff("last_race", "first_race").cast("bigint").alias("span_days"),
                (F.col("runner_id") == PLACEHOLDER_RUNNER).alias("is_placeholder"))


def _value_counts(train: DataFrame, scoring: DataFrame, columns: list[str],
                  value: Callable[[Column], Column]) -> DataFrame:
    """Rows of each side per column and value, nulls included."""
    def long(df: DataFrame, side: str) -> DataFrame:
        return df.select(*[value(F.col(c)).alias(c) for c in columns]) \
            .unpivot([], columns, "column_name", "value").withColumn("side", F.lit(side))

    return long(train, "train").unionByName(long(scoring, "scoring")).groupBy("column_name", "value").agg(
        F.count_if(F.col("side") == "train").cast("double").alias("train"),
        F.count_if(F.col("side") == "scoring").cast("double").alias("scoring"))


def drift(train: DataFrame, scoring: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """Missing shares, distance between distributions (0 to 1) and unseen share per column.

    Numbers are compared by the largest difference of their cumulative shares, texts by
    half the summed difference of their values' shares, after NFKC and trimming.  Both
    sides are first reduced to counts per value, so only these are ordered or normalized.
    A side without values has no distance.
    """
    ensure_checkpoint_dir(train.sparkSession)
    number_counts = _value_counts(train, scoring, numbers, finite).checkpoint()
    text_counts = normalize_column(_value_counts(train, scoring, texts, lambda c: c), "value") \
        .groupBy("column_name", "value").agg(F.sum("train").alias("train"), F.sum("scoring").alias("scoring")) \
        .checkpoint()

    def totals(counts: DataFrame) -> DataFrame:
        known = F.col("value").isNotNull()
        return counts.groupBy("column_name").agg(
            F.sum("train").alias("train_rows"), F.sum("scoring").alias("scoring_rows"),
            F.coalesce(F.sum(F.when(known, F.col("train"))), F.lit(0.0)).alias("train_known"),
            F.coalesce(F.sum(F.when(known, F.col("scoring"))), F.lit(0.0)).alias("scoring_known"))

    def difference(train_rows: Column, scoring_rows: Column) -> Column:
        return F.abs(F.try_divide(train_rows, F.col("train_known"))
                     - F.try_divide(scoring_rows, F.col("scoring_known")))

    below = ordered_features(number_counts.where("value IS NOT NULL"), ["column_name"], "value", [], [
        PastAgg("train", "sum", "train_below"), PastAgg("scoring", "sum", "scoring_below")])

    def up_to(side: str) -> Column:
        return F.col(side) + F.coalesce(F.col(f"{side}_below"), F.lit(0.0))

    number_shift = below.join(totals(number_counts), "column_name").groupBy("column_name").agg(
        F.max(difference(up_to("train"), up_to("scoring"))).alias("shift"),
        F.lit(None).cast("double").alias("unseen_share"))
    text_shift = text_counts.where("value IS NOT NULL").join(totals(text_counts), "column_name") \
        .groupBy("column_name").agg(
            (F.sum(difference(F.col("train"), F.col("scoring"))) / 2).alias("shift"),
            F.try_divide(F.sum(F.when(F.col("train") == 0, F.col("scoring")).otherwise(0.0)), F.sum("scoring"))
            .alias("unseen_share"))
    listed = train.sparkSession.createDataFrame([(c,) for c in numbers + texts], "column_name string")
    return listed.join(totals(number_counts).unionByName(totals(text_counts)), "column_name", "left") \
        .join(number_shift.unionByName(text_shift), "column_name", "left") \
        .select("column_name", (1 - F.try_divide("train_known", "train_rows")).alias("train_missing"),
                (1 - F.try_divide("scoring_known", "scoring_rows")).alias("scoring_missing"), "shift", "unseen_share")


def scoring_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the model inputs of new scoring rows differ from those of the current results."""
    return drift(current(spark, root), read_table(spark, root, "scoring_entries"), DRIFT_NUMBERS, DRIFT_TEXTS)
