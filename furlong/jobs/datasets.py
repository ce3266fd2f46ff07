"""Dataset jobs: the current results table, profiles, stored versions, previews,
samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions.numeric import coerce_numeric
from furlong.jobs.common import MODEL_FEATURES, RESULT_COLUMNS, current, results
from furlong.operators.current import upsert_latest
from furlong.operators.ordering import global_positions
from furlong.operators.profile import profile_table
from furlong.operators.sampling import sample_rows, split_by_group, split_random
from furlong.sources.store import read_version, stable_tag, write_version
from furlong.sources.tables import read_table, table_path, table_state

CURRENT_SQL = """
SELECT * FROM race_results
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1
"""

PROFILE_SQL = """
SELECT 'rows' AS metric, '' AS column_name, count(*)::BIGINT AS value FROM race_results
UNION ALL SELECT 'columns', '', 23
UNION ALL SELECT 'duplicate_rows', '', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM race_results)) FROM race_results)
UNION ALL SELECT 'missing', column_name, value FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE entry_id IS NULL) AS entry_id, count(*) FILTER (WHERE race_id IS NULL) AS race_id,
    count(*) FILTER (WHERE race_date IS NULL) AS race_date, count(*) FILTER (WHERE post_time IS NULL) AS post_time,
    count(*) FILTER (WHERE venue IS NULL) AS venue, count(*) FILTER (WHERE race_class IS NULL) AS race_class,
    count(*) FILTER (WHERE surface IS NULL) AS surface, count(*) FILTER (WHERE distance IS NULL) AS distance,
    count(*) FILTER (WHERE going IS NULL) AS going, count(*) FILTER (WHERE runner_id IS NULL) AS runner_id,
    count(*) FILTER (WHERE jockey_id IS NULL) AS jockey_id, count(*) FILTER (WHERE trainer_id IS NULL) AS trainer_id,
    count(*) FILTER (WHERE gate IS NULL) AS gate, count(*) FILTER (WHERE horse_no IS NULL) AS horse_no,
    count(*) FILTER (WHERE carried_weight IS NULL OR isnan(carried_weight)) AS carried_weight,
    count(*) FILTER (WHERE body_weight IS NULL) AS body_weight,
    count(*) FILTER (WHERE odds IS NULL OR isnan(odds)) AS odds, count(*) FILTER (WHERE popularity IS NULL) AS popularity,
    count(*) FILTER (WHERE finish_pos IS NULL) AS finish_pos,
    count(*) FILTER (WHERE finish_time IS NULL OR isnan(finish_time)) AS finish_time,
    count(*) FILTER (WHERE prize IS NULL OR isnan(prize)) AS prize, count(*) FILTER (WHERE comment IS NULL) AS comment,
    count(*) FILTER (WHERE recorded_at IS NULL) AS recorded_at
  FROM race_results) ON COLUMNS(*) INTO NAME column_name VALUE value)
"""

DROP_COLUMNS = ["comment", "post_time", "trainer_id", "no_such_column"]

DROP_SQL = "SELECT * EXCLUDE (comment, post_time, trainer_id) FROM race_results"

PREVIEW_SQL = """
SELECT entry_id, race_date, venue, runner_id, finish_pos, finish_time FROM (""" + CURRENT_SQL + """)
ORDER BY entry_id LIMIT 20
"""

DISTINCT_VENUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY venue) AS INTEGER) AS position, venue
FROM (SELECT DISTINCT venue FROM race_results WHERE venue IS NOT NULL ORDER BY venue LIMIT 1000)
"""

TRAINING_FRAME_SQL = """
SELECT entry_id, distance, surface, going, venue, carried_weight, body_weight, odds, popularity, gate,
       finish_time AS __target__
FROM (""" + CURRENT_SQL + """) WHERE finish_time IS NOT NULL AND NOT isnan(finish_time)
"""

SORT_SCORED_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(prediction, 0) DESC, entry_id) AS position, entry_id, prediction
FROM (SELECT DISTINCT * FROM model_scores WHERE model_id = 1)
"""

COERCE_SQL = """
SELECT entry_id::DOUBLE AS entry_id, race_id::DOUBLE AS race_id, epoch_us(race_date)::DOUBLE AS race_date,
  TRY_CAST(CASE WHEN regexp_matches(trim(venue), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(venue) END AS DOUBLE) AS venue,
  TRY_CAST(CASE WHEN regexp_matches(trim(surface), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(surface) END AS DOUBLE) AS surface,
  distance::DOUBLE AS distance,
  TRY_CAST(CASE WHEN regexp_matches(trim(going), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(going) END AS DOUBLE) AS going,
  TRY_CAST(CASE WHEN regexp_matches(trim(runner_id), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(runner_id) END AS DOUBLE) AS runner_id,
  TRY_CAST(CASE WHEN regexp_matches(trim(jockey_id), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(jockey_id) END AS DOUBLE) AS jockey_id,
  TRY_CAST(CASE WHEN regexp_matches(trim(trainer_id), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(trainer_id) END AS DOUBLE) AS trainer_id,
  gate::DOUBLE AS gate, CASE WHEN isnan(carried_weight) THEN NULL ELSE carried_weight END AS carried_weight,
  body_weight::DOUBLE AS body_weight, CASE WHEN isnan(odds) THEN NULL ELSE odds END AS odds,
  popularity::DOUBLE AS popularity, finish_pos::DOUBLE AS finish_pos,
  CASE WHEN isnan(finish_time) THEN NULL ELSE finish_time END AS finish_time,
  is_upcoming::DOUBLE AS is_upcoming
FROM scoring_entries
"""


def latest_result_versions(spark: SparkSession, root: str) -> DataFrame:
    """Merge the results feed into the stored current table and return it.

    The current table (one per feed folder) is a stored dataset version;
    merging keeps per entry the row with the greatest recorded_at, and a
    stored row wins a tie, so merging the same input again leaves the table
    unchanged.  The new version's tag is derived from the previous version and
    the input, so a rerun finds it.
    """
    from furlong.sources.store import list_versions
    source = table_path(root, "race_results")
    name = "current_results_" + stable_tag(source, prefix="")
    versions = list_versions(spark, name)
    previous = read_version(spark, name, versions[-1]["tag"]) if versions else None
    prev_tag = versions[-1]["tag"] if versions else None
    source = table_state(spark, root, "race_results")
    if versions and versions[-1].get("source") == source:
        return previous
    tag = stable_tag(prev_tag, source)
    write_version(merge_latest(previous, results(spark, root)), name, tag,
                  extra={"source": source, "previous": prev_tag})
    return read_version(spark, name, tag)


def merge_latest(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert of result rows: per entry the greatest recorded_at; a stored row wins a tie."""
    return upsert_latest(stored, incoming.select(*RESULT_COLUMNS), "entry_id", "recorded_at")


def profile_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, repeated rows and missing values per column of race_results."""
    return profile_table(results(spark, root))


def drop_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Drop the chosen columns that exist and store the rest as a new version."""
    src = results(spark, root)
    kept = src.drop(*[c for c in DROP_COLUMNS if c in src.columns])
    tag = stable_tag(table_state(spark, root, "race_results"), "drop", *DROP_COLUMNS)
    write_version(kept, "race_results_dropped", tag,
                  extra={"source": table_path(root, "race_results"), "dropped": DROP_COLUMNS})
    return read_version(spark, "race_results_dropped", tag)


def preview_current_results(spark: SparkSession, root: str) -> DataFrame:
    """First 20 current entries by entry key, a few columns."""
    return (current(spark, root).orderBy("entry_id").limit(20)
            .select("entry_id", "race_date", "venue", "runner_id", "finish_pos", "finish_time"))


def distinct_venue_values(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """Distinct non-null venue texts in code-point order, first ``limit`` with positions."""
    top = (results(spark, root).select("venue").where("venue IS NOT NULL").distinct()
           .orderBy("venue").limit(limit))
    return top.select(F.row_number().over(Window.orderBy("venue")).cast("int").alias("position"), "venue")


def training_frame(spark: SparkSession, root: str, target: str = "finish_time",
                   features: list[str] | None = None) -> DataFrame:
    """Rows and columns a finish-time model trains on; the label is ``__target__``."""
    feats = features or MODEL_FEATURES
    cur = current(spark, root)
    absent = [f for f in feats if f not in cur.columns]
    if absent:
        raise ValueError(f"requested features absent: {absent}")
    t = F.col(target)
    return (cur.where(t.isNotNull() & ~F.isnan(t))
            .select("entry_id", *feats, t.alias("__target__")))


def coerce_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring column as a number, text that is not a number as null."""
    return coerce_numeric(read_table(spark, root, "scoring_entries"))


def sort_scored_rows(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """One model's scored rows by prediction, highest first, with global positions."""
    scores = (read_table(spark, root, "model_scores").where(F.col("model_id") == model_id)
              .dropDuplicates(["model_id", "entry_id"]).select("entry_id", "prediction"))
    order = [F.coalesce(F.col("prediction"), F.lit(0.0)).desc(), F.col("entry_id").asc()]
    return global_positions(scores, order).select("position", "entry_id", "prediction")


def sample_entries(spark: SparkSession, root: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, entries) distinct current entries, repeatably for the seed."""
    return sample_rows(current(spark, root).select("entry_id"), n, ["entry_id"], seed)


def random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each current entry to 'train' or 'valid' (probability 0.2), repeatably."""
    return split_random(current(spark, root).select("entry_id"), ["entry_id"], 0.2, seed)


def group_split_counts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A fifth of the runners, whole, held out; each runner's current entries counted."""
    counts = current(spark, root).groupBy("runner_id").agg(F.count(F.lit(1)).alias("rows"))
    return split_by_group(counts, ["runner_id"], 0.2, seed).select("runner_id", "side", "rows")


def sql_over_dataset(spark: SparkSession, root: str, query: str | None = None) -> DataFrame:
    """Run SQL against a stored version of the results exposed as ``target_table``."""
    tag = stable_tag(table_state(spark, root, "race_results"), "sql_source")
    write_version(results(spark, root), "race_results", tag,
                  extra={"source": table_path(root, "race_results")})
    return run_sql(read_version(spark, "race_results", tag), query or DEFAULT_SQL)


DEFAULT_SQL = """
SELECT venue, surface, count(*) AS runs, avg(finish_time) AS mean_finish_time
FROM target_table GROUP BY venue, surface
"""


def run_sql(df: DataFrame, query: str) -> DataFrame:
    """Evaluate ``query`` with ``df`` visible as ``target_table`` (Spark SQL dialect)."""
    return df.sparkSession.sql(query, target_table=df) if "{target_table}" in query else \
        _with_view(df, query)


def _with_view(df: DataFrame, query: str) -> DataFrame:
    df.createOrReplaceTempView("target_table")
    return df.sparkSession.sql(query)
