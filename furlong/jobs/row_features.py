"""Row-local feature jobs: column steps, formulas, filters and generated terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.jobs.common import current, results
from furlong.jobs.runner_windows import CURRENT_CTE
from furlong.operators import autogen
from furlong.operators.filters import filter_rows, latest_rows
from furlong.plans.steps import fit_recipe
from furlong.sources.tables import read_table

ROW_LOCAL_STEPS = [
    {"op": "log", "col": "prize"},
    {"op": "arithmetic", "col": "body_weight", "operator": "div", "operand_type": "column",
     "right_col": "carried_weight", "new_col": "weight_ratio"},
    {"op": "fillna", "col": "body_weight", "value": 0},
    {"op": "clip", "col": "odds", "lower": 1, "upper": "200"},
    {"op": "arithmetic", "col": "odds", "operator": "div", "operand_type": "scalar", "value": "10"},
]

ROW_LOCAL_SQL = CURRENT_CTE + """
SELECT entry_id,
  CASE WHEN prize > -1 THEN ln(1 + prize) END AS prize_log,
  coalesce(body_weight, 0) AS body_weight,
  CASE WHEN odds IS NULL THEN NULL WHEN odds < 1 THEN 1.0 WHEN odds > 200 THEN 200.0 ELSE odds END AS odds_clip,
  odds / 10.0 AS odds_arithmetic,
  CASE WHEN carried_weight <> 0 THEN body_weight / carried_weight END AS weight_ratio
FROM c
"""

FORMULA_STEPS = [
    {"op": "custom_formula", "expression": "(`distance` / `finish_time`) ** 2", "new_col": "speed_sq"},
    {"op": "custom_formula", "expression": "-`finish_pos` % 3", "new_col": "pos_mod"},
    {"op": "custom_formula", "expression": "`odds` > 10 & `gate` <= 4", "new_col": "longshot_inside"},
]

FORMULA_SQL = """
WITH cur AS (
  SELECT * FROM race_results
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1
)
SELECT entry_id,
  CASE WHEN finish_time <> 0 AND NOT isnan(finish_time) THEN pow(distance / finish_time, 2) END AS speed_sq,
  CAST(((-finish_pos % 3) + 3) % 3 AS BIGINT) AS pos_mod,
  coalesce(odds > 10 AND NOT isnan(odds), false) AND coalesce(gate <= 4, false) AS longshot_inside
FROM cur
"""

TYPED_CONDITIONS = [
    {"col": "distance", "op": "gte", "val": "1600"},
    {"col": "race_date", "op": "lt", "val": "2026-01-01"},
    {"col": "surface", "op": "neq", "val": "dirt"},
    {"col": "going", "op": "not_in", "val": "soft, heavy"},
]

FILTER_TYPED_SQL = """
SELECT * FROM race_results
WHERE distance >= 1600 AND race_date < TIMESTAMP '2026-01-01'
  AND (surface IS NULL OR surface <> 'dirt')
  AND (going IS NULL OR going NOT IN ('soft', 'heavy'))
"""

LATEST_DAY_SQL = """
SELECT * FROM scoring_entries WHERE race_date = (SELECT max(race_date) FROM scoring_entries)
"""

ARITHMETIC_SOURCES = ["odds", "carried_weight", "body_weight"]

ARITHMETIC_PAIR_SQL = CURRENT_CTE + """
, f AS (SELECT entry_id, odds AS a, carried_weight AS b, body_weight::DOUBLE AS w FROM c)
SELECT entry_id,
  a + b AS odds_plus_carried_weight, a - b AS odds_minus_carried_weight,
  a * b AS odds_times_carried_weight, CASE WHEN b <> 0 THEN a / b END AS odds_div_carried_weight,
  a + w AS odds_plus_body_weight, a - w AS odds_minus_body_weight,
  a * w AS odds_times_body_weight, CASE WHEN w <> 0 THEN a / w END AS odds_div_body_weight,
  b + w AS carried_weight_plus_body_weight, b - w AS carried_weight_minus_body_weight,
  b * w AS carried_weight_times_body_weight, CASE WHEN w <> 0 THEN b / w END AS carried_weight_div_body_weight
FROM f
"""

POLYNOMIAL_SQL = CURRENT_CTE + """
SELECT entry_id, coalesce(odds, 0) ^ 2 AS odds_squared,
  coalesce(distance, 0)::DOUBLE ^ 2 AS distance_squared,
  coalesce(odds, 0) * coalesce(distance, 0) AS odds_times_distance
FROM c
"""


def row_local_feature_steps(spark: SparkSession, root: str) -> DataFrame:
    """log, fillna, clip and scalar and column arithmetic on every current run."""
    out, _ = fit_recipe(current(spark, root), ROW_LOCAL_STEPS)
    return out.select("entry_id", "prize_log", "body_weight", "odds_clip", "odds_arithmetic",
                      "weight_ratio")


def custom_formula_features(spark: SparkSession, root: str) -> DataFrame:
    """Columns derived from user formulas, evaluated as native expressions."""
    out, _ = fit_recipe(current(spark, root), FORMULA_STEPS)
    return out.select("entry_id", "speed_sq", "pos_mod", "longshot_inside")


def filter_typed_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Results rows meeting typed conditions (pushed down to the scan where possible)."""
    return filter_rows(results(spark, root), TYPED_CONDITIONS)


def latest_race_day_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows of the latest race day across the whole table."""
    return latest_rows(read_table(spark, root, "scoring_entries"), "race_date")


def arithmetic_pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Sum, difference, product and quotient of every pair of three numeric columns."""
    gen = autogen.arithmetic_pairs(ARITHMETIC_SOURCES)
    return current(spark, root).select("entry_id", *[e.alias(n) for n, e in gen.items()])


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-two terms of odds and distance, missing values as zero."""
    gen = autogen.polynomial_terms(["odds", "distance"], 2)
    return current(spark, root).select("entry_id", *[gen[n].alias(n) for n in
                                       ("odds_squared", "distance_squared", "odds_times_distance")])
