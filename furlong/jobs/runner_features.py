"""Runner form: each runner's earlier results attached to every run.

Per runner, runs are ordered by race date and then entry key.  Features come
from :func:`furlong.operators.windows.ordered_features`, which splits the
placeholder runner code (a large share of all rows) into date ranges so that
no single task holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.jobs.common import current, keep_normalized, results
from furlong.operators.windows import Diff, Lag, PastAgg, Rolling, ordered_features

MAIN_VENUE = "青波"

RUNNER_FORM_SQL = """
WITH cur AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1
), f AS (
  SELECT entry_id, runner_id, race_date, venue, finish_time,
    lag(finish_time) OVER w AS finish_time_lag_1,
    finish_time - lag(finish_time) OVER w AS finish_time_diff_1,
    CASE WHEN count(finish_time) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
         THEN avg(finish_time) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END
      AS finish_time_rolling_3_mean,
    avg(finish_time) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS finish_time_past_mean,
    count(finish_time) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS finish_time_past_count
  FROM cur
  WINDOW w AS (PARTITION BY runner_id ORDER BY race_date ASC NULLS LAST, entry_id)
)
SELECT entry_id, runner_id, race_date, finish_time, finish_time_lag_1, finish_time_diff_1,
       finish_time_rolling_3_mean, finish_time_past_mean, finish_time_past_count
FROM f
WHERE regexp_replace(venue, '^[\\s　]+|[\\s　]+$', '', 'g') = '青波'
"""


def runner_form(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Lag, difference, three-run mean and past mean and count of finish_time per runner."""
    return ordered_features(
        df, ["runner_id"], "race_date", ["entry_id"],
        [Lag("finish_time", 1), Diff("finish_time", 1), Rolling("finish_time", 3, "mean"),
         PastAgg("finish_time", "mean", "finish_time_past_mean"),
         PastAgg("finish_time", "count", "finish_time_past_count")],
        profile=profile)


def runner_form_entry(spark: SparkSession, root: str) -> DataFrame:
    """Runs at the main venue with the runner's recent and past finishing times.

    Features are computed over every current run, then runs are kept whose
    normalized venue is the main venue.
    """
    raw = results(spark, root)
    feats = runner_form(current(spark, root), profile=raw.select("runner_id", "race_date", "entry_id"))
    kept = keep_normalized(feats, "venue", MAIN_VENUE, spellings_from=raw.select("venue"))
    return kept.select("entry_id", "runner_id", "race_date", "finish_time",
                       "finish_time_lag_1", "finish_time_diff_1", "finish_time_rolling_3_mean",
                       "finish_time_past_mean", "finish_time_past_count")
