"""Physical-plan checks: no whole-table single-partition windows where a group
is split, filters reach the scan, and Python runs only on small inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from furlong.jobs import runner_features
from furlong.jobs.common import current
from furlong.operators.windows import Lag, Rolling, ordered_features


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_whole_table_sequence_is_not_one_partition(spark, sf001, capsys):
    df = ordered_features(current(spark, sf001), [], "race_date", ["entry_id"],
                          [Lag("odds", 1), Rolling("odds", 3, "mean")], hot_rows=2_000)
    plan = _plan(df, capsys)
    assert "hashpartitioning(__b" in plan
    # a single partition only ever holds the per-bucket summary, never table rows
    for block in plan.split("\n\n"):
        if ") Exchange" in block and "SinglePartition" in block:
            assert "comment" not in block and "odds#" not in block
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flagship_runs_python_only_on_distinct_values(spark, sf001, capsys):
    plan = _plan(runner_features.runner_form_entry(spark, sf001), capsys)
    assert plan.count(") ArrowEvalPython") == 1
    # the one Python step sits below the aggregate of distinct spellings
    python_at = plan.index("ArrowEvalPython")
    assert plan.count("Exchange") >= 3 and "HashAggregate" in plan[python_at:]


def test_samples_per_group_rank_few_rows(spark):
    from furlong.operators.sampling import sample_each

    rows = spark.range(60_000).selectExpr("id", "CASE WHEN id < 50000 THEN 'large' WHEN id < 59990 THEN 'middle' ELSE NULL END AS g")
    drawn = sample_each(rows, "g", 2000, ["id"])
    assert {r.g: r.n for r in drawn.groupBy("g").agg(F.countDistinct("id").alias("n")).collect()} == {
        "large": 2000, "middle": 2000, None: 10}
    assert drawn.where("g = 'large'").agg(F.avg("id")).first()[0] == pytest.approx(25_000, abs=1500)
    assert {r.id for r in drawn.collect()} == {r.id for r in sample_each(rows.repartition(3), "g", 2000, ["id"]).collect()}
