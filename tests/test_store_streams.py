"""Versioned storage and the exactly-once stream jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from furlong.jobs.datasets import CURRENT_SQL
from furlong.sources.store import list_versions, read_version, write_version


def test_write_version_is_idempotent(spark):
    df = spark.range(5)
    first = write_version(df, "demo", "v_test0001")
    again = write_version(spark.range(50), "demo", "v_test0001")
    assert again["created_at"] == first["created_at"]
    assert read_version(spark, "demo", "v_test0001").count() == 5
    assert [m["tag"] for m in list_versions(spark, "demo")] == ["v_test0001"]


def _feed(spark, folder):
    """Made-up deliveries in three files: a repeat, a late run, a correction and a change of runner."""
    def row(entry, runner, day, time, recorded):
        return entry, runner, dt.datetime(2024, 1, day), time, dt.datetime(2024, 2, recorded)

    files = [[row(1, "A", 1, 60.0, 1), row(3, "A", 3, 62.0, 1), row(3, "A", 3, 62.0, 1), row(4, "B", 1, 70.0, 1)],
             [row(2, "A", 2, 61.0, 2), row(1, "A", 1, 59.0, 3), row(3, "A", 3, 10.0, 1)],
             [row(4, "A", 4, float("nan"), 4), row(5, "A", 5, 64.0, 4)]]
    schema = "entry_id bigint, runner_id string, race_date timestamp_ntz, finish_time double, recorded_at timestamp_ntz"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        yield i


def _waiting_files(spark, folder: str) -> None:
    rows = [(i % 40, f"R{i % 7}", dt.datetime(2024, 1, 1 + i % 28), float(60 + i % 9), dt.datetime(2024, 2, 1 + i // 10))
            for i in range(100)]
    spark.createDataFrame(rows, "entry_id long, runner_id string, race_date timestamp_ntz, finish_time double, "
                                "recorded_at timestamp_ntz").repartition(5).write.parquet(f"{folder}/feed")
