"""Inputs shared by the race-panel jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.text import normalized_values
from furlong.operators.current import current_results
from furlong.sources.tables import read_table

RESULT_COLUMNS = [
    "entry_id", "race_id", "race_date", "post_time", "venue", "race_class", "surface",
    "distance", "going", "runner_id", "jockey_id", "trainer_id", "gate", "horse_no",
    "carried_weight", "body_weight", "odds", "popularity", "finish_pos", "finish_time",
    "prize", "comment", "recorded_at",
]

# Model features of the finish-time, win and placing-band models.
MODEL_FEATURES = ["distance", "surface", "going", "venue", "carried_weight", "body_weight",
                  "odds", "popularity", "gate"]

# Candidate features for relevance analysis against finish_time.
RELEVANCE_FEATURES = ["distance", "gate", "horse_no", "carried_weight", "body_weight", "odds",
                      "popularity", "finish_pos", "prize"]


def results(spark: SparkSession, root: str) -> DataFrame:
    """race_results as delivered: every version and repeat."""
    return read_table(spark, root, "race_results")


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current race results: per entry_id the latest delivered version."""
    return current_results(results(spark, root))


def keep_normalized(df: DataFrame, column: str, value: str, spellings_from: DataFrame | None = None) -> DataFrame:
    """Rows whose ``column``, NFKC-normalized and trimmed, equals ``value``.

    The raw spellings that normalize to ``value`` are found among the distinct
    values (of ``spellings_from`` when given, a cheaper superset such as the
    raw table) and applied as a semi-join, so the UDF never sees every row.
    """
    source = df if spellings_from is None else spellings_from
    spellings = normalized_values(source, column, "__norm").where(F.col("__norm") == value)
    return df.join(spellings, df[column] == spellings["__raw"], "left_semi")
