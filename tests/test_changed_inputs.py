"""Results follow their input, the session's settings and the order asked for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furlong.functions.numeric import coerce_numeric, parse_integer_truncated
from furlong.jobs import datasets
from furlong.operators.autogen import select_features
from furlong.operators.ordering import global_positions
from furlong.plans.training import tree_depth


def test_appended_rows_reach_the_stored_results(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/race_results.parquet")
    target = f"{tmp_path}/race_results.parquet"
    rows.where("entry_id % 2 = 0").write.parquet(target)
    half = datasets.latest_result_versions(spark, str(tmp_path)).count()
    dropped = datasets.drop_feature_columns(spark, str(tmp_path)).count()
    rows.where("entry_id % 2 = 1").write.mode("append").parquet(target)
    assert datasets.latest_result_versions(spark, str(tmp_path)).count() == rows.select("entry_id").distinct().count() > half
    assert datasets.drop_feature_columns(spark, str(tmp_path)).count() == rows.count() > dropped


def test_positions_are_gapless_with_other_columns(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("score"), "id", F.lit("note").alias("note"))
    got = global_positions(rows, [F.col("score"), F.col("id")], partitions=16)
    found = got.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (300_000, 1, 300_000)


def test_numbers_keep_their_value_and_dates_their_hour(spark):
    frame = spark.createDataFrame([(float("inf"), dt.datetime(2024, 3, 2, 1, 2, 3, 4)), (float("nan"), None)],
                                  "x double, t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = coerce_numeric(frame).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [(float("inf"), 1709341323000004.0), (None, None)]
    whole = spark.createDataFrame([("9007199254740993",), ("-3.7",), ("x",)], "v string")
    assert [r[0] for r in whole.select(parse_integer_truncated(F.col("v"))).collect()] == [9007199254740993, -3, None]


def test_constant_columns_are_not_selected(spark):
    frame = spark.createDataFrame([(0.1, 0.7, float(i)) for i in range(10)], "a double, b double, c double")
    assert select_features(frame, ["a", "b", "c"], 0.0, 0.9)["kept"] == ["c"]


def test_default_trees_have_at_most_31_leaves():
    assert 2 ** tree_depth({}) <= 31 and 2 ** tree_depth({"num_leaves": 64}) == 64
