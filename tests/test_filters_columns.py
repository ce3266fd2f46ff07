"""Filters with per-operator null rules, row-local columns and formulas."""

from __future__ import annotations

import math

import pytest


def ids(df):
    return sorted(r["row_id"] for r in df.select("row_id").collect())




def test_text_sort_key_reads_numbers_dates_or_text(spark):
    from furlong.operators.ordering import text_sort_key

    def order(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, k string")
        return [r["k"] for r in df.orderBy(*text_sort_key(df, "k"), "i").collect()]

    assert order(["10", "2", "1"]) == ["1", "2", "10"]
    assert order(["10", "2", "1", "x"]) == ["1", "10", "2", "x"]
    assert order(["2024/3/2", "2024-03-01", None, "20240229"]) == ["20240229", "2024-03-01", "2024/3/2", None]
