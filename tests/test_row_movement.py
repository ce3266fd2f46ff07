"""Wide rows stay where they are unless a result needs them moved."""

from __future__ import annotations

from pyspark.sql import functions as F

from furlong.operators.current import latest_versions
from furlong.operators.encoders import apply_vocabulary
from furlong.operators.profile import duplicate_rows
from furlong.operators.repeats import split_repeated
from furlong.operators.windows import _count_first


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_keys_are_compared(spark):
    rows = [(i, 1, "a") for i in range(500)] + [(7, 3, "b"), (7, 2, "c"), (None, 1, "d"), (None, 2, "e"), (9, 1, "a")]
    feed = spark.createDataFrame(rows, "k long, version int, v string")
    alone, others = split_repeated(feed, ["k"])
    assert {r["k"] for r in others.collect()} >= {7, 9, None}
    assert alone.count() > 450 and alone.count() + others.count() == len(rows)
    got = {r["k"]: r["v"] for r in latest_versions(feed, "k", "version").collect()}
    assert got == {i: "a" for i in range(500)} | {7: "b", None: "e"}
    assert duplicate_rows(feed).first()["value"] == 1


def test_buckets_are_found_by_halving(spark):
    for size in (0, 1, 2, 5, 8):
        items = F.transform(F.sequence(F.lit(1), F.lit(size + 1)), lambda x: x * 10)
        got = spark.range(100).select("id", _count_first(F.slice(items, 1, size), size, lambda p: p <= F.col("id")).alias("n"))
        assert all(r["n"] == min(size, r["id"] // 10) for r in got.collect())


def test_category_codes_need_no_join(spark):
    df = spark.createDataFrame([(1, " ａ "), (2, "b"), (3, None), (4, "new")], "id int, c string")
    coded = apply_vocabulary(df, "c", ["a", "b"], out="code")
    assert [r["code"] for r in coded.orderBy("id").collect()] == [0, 1, -1, -1]
    assert "Join" not in plan(coded)
