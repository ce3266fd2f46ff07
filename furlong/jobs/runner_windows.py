"""Per-runner and whole-table ordered features over the current results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.jobs.common import current, results
from furlong.operators.groups import group_aggregates
from furlong.operators.windows import Diff, Lag, PastAgg, Rolling, ordered_features

CURRENT_CTE = """
WITH cur AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1
), c AS (
  SELECT * REPLACE (
    CASE WHEN isnan(odds) OR isinf(odds) THEN NULL ELSE odds END AS odds,
    CASE WHEN isnan(finish_time) OR isinf(finish_time) THEN NULL ELSE finish_time END AS finish_time,
    CASE WHEN isnan(carried_weight) OR isinf(carried_weight) THEN NULL ELSE carried_weight END AS carried_weight,
    CASE WHEN isnan(prize) OR isinf(prize) THEN NULL ELSE prize END AS prize)
  FROM cur
)
"""

RUNNER_LAG_RANGE_SQL = CURRENT_CTE + """
SELECT entry_id,
  lag(finish_pos, 1) OVER w AS finish_pos_lag_1, lag(finish_pos, 2) OVER w AS finish_pos_lag_2,
  lag(finish_pos, 3) OVER w AS finish_pos_lag_3,
  lag(odds, 1) OVER w AS odds_lag_1, lag(odds, 2) OVER w AS odds_lag_2, lag(odds, 3) OVER w AS odds_lag_3
FROM c WINDOW w AS (PARTITION BY runner_id ORDER BY race_date ASC NULLS LAST, entry_id)
"""

RUNNER_ROLLING_SQL = CURRENT_CTE + """
SELECT entry_id,
  CASE WHEN count(finish_pos) OVER r = 5 THEN avg(finish_pos) OVER r END AS finish_pos_rolling_5_mean,
  CASE WHEN count(finish_pos) OVER r = 5 THEN max(finish_pos) OVER r END::DOUBLE AS finish_pos_rolling_5_max,
  CASE WHEN count(finish_pos) OVER r = 5 THEN min(finish_pos) OVER r END::DOUBLE AS finish_pos_rolling_5_min,
  CASE WHEN count(finish_pos) OVER r = 5 THEN stddev_samp(finish_pos) OVER r END AS finish_pos_rolling_5_std
FROM c WINDOW r AS (PARTITION BY runner_id ORDER BY race_date ASC NULLS LAST, entry_id
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

RUNNER_PAST_SQL = CURRENT_CTE + """
SELECT entry_id,
  avg(finish_time) OVER p AS finish_time_past_mean,
  max(finish_time) OVER p AS finish_time_past_max,
  min(finish_time) OVER p AS finish_time_past_min,
  stddev_samp(finish_time) OVER p AS finish_time_past_std,
  count(finish_time) OVER p AS finish_time_past_count,
  avg(CASE WHEN odds BETWEEN 1 AND 100 THEN odds END) OVER p AS odds_past_mean
FROM c WINDOW p AS (PARTITION BY runner_id ORDER BY race_date ASC NULLS LAST, entry_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

GLOBAL_LAG_SQL = CURRENT_CTE + """
SELECT entry_id,
  lag(odds) OVER w AS odds_lag_1,
  odds - lag(odds) OVER w AS odds_diff_1,
  CASE WHEN count(odds) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN avg(odds) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS odds_rolling_3_mean
FROM c WINDOW w AS (ORDER BY race_date ASC NULLS LAST, entry_id)
"""

COURSE_GROUP_SQL = CURRENT_CTE + """
, g AS (
  SELECT venue, distance,
    avg(v) AS course_mean_time, max(v) AS course_max_time, min(v) AS course_min_time,
    stddev_samp(v) AS course_std_time, count(v) AS course_count
  FROM (SELECT venue, distance, CASE WHEN finish_time BETWEEN 40 AND 300 THEN finish_time END AS v FROM c)
  WHERE venue IS NOT NULL AND distance IS NOT NULL
  GROUP BY venue, distance
)
SELECT c.entry_id, c.venue, c.distance, g.course_mean_time, g.course_max_time, g.course_min_time,
       g.course_std_time, g.course_count
FROM c LEFT JOIN g ON c.venue = g.venue AND c.distance = g.distance
"""


def _runner(df: DataFrame, features, profile: DataFrame) -> DataFrame:
    return ordered_features(df, ["runner_id"], "race_date", ["entry_id"], features, profile=profile)


def runner_lag_range(spark: SparkSession, root: str) -> DataFrame:
    """Previous one, two and three placings and odds of the same runner."""
    feats = [Lag(c, k) for c in ("finish_pos", "odds") for k in (1, 2, 3)]
    out = _runner(current(spark, root), feats, results(spark, root).select("runner_id", "race_date", "entry_id"))
    return out.select("entry_id", *[f.output() for f in feats])


def runner_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max, min and sample std of the last five placings, current run included."""
    feats = [Rolling("finish_pos", 5, f) for f in ("mean", "max", "min", "std")]
    out = _runner(current(spark, root), feats, results(spark, root).select("runner_id", "race_date", "entry_id"))
    return out.select("entry_id", *[f.output() for f in feats])


def runner_past_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Strictly earlier finish-time statistics and mean odds (1 to 100) per runner."""
    feats = [PastAgg("finish_time", f, f"finish_time_past_{f}") for f in ("mean", "max", "min", "std", "count")]
    feats.append(PastAgg("odds", "mean", "odds_past_mean", lower=1, upper=100))
    out = _runner(current(spark, root), feats, results(spark, root).select("runner_id", "race_date", "entry_id"))
    return out.select("entry_id", *[f.output() for f in feats])


def global_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lag, difference and three-row mean of odds over the whole table in date order.

    There is no grouping, so the table is one sequence; it is split into
    date ranges with halo rows rather than sorted in a single task.
    """
    feats = [Lag("odds", 1), Diff("odds", 1), Rolling("odds", 3, "mean")]
    out = ordered_features(current(spark, root), [], "race_date", ["entry_id"], feats,
                           profile=results(spark, root).select("race_date", "entry_id"))
    return out.select("entry_id", *[f.output() for f in feats])


def course_group_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Finish-time statistics (40 to 300 s) of each run's (venue, distance) course."""
    out = group_aggregates(
        current(spark, root), ["venue", "distance"], "finish_time",
        {"course_mean_time": "mean", "course_max_time": "max", "course_min_time": "min",
         "course_std_time": "std", "course_count": "count"}, lower=40, upper=300)
    return out.select("entry_id", "venue", "distance", "course_mean_time", "course_max_time",
                      "course_min_time", "course_std_time", "course_count")
