"""Models judged on the year after their training rows."""

from __future__ import annotations

import duckdb

from furlong.jobs.models import yearly_backtest


def test_each_year_is_predicted_from_earlier_years(spark, sf0001):
    rows = yearly_backtest(spark, sf0001, {"n_estimators": 4, "learning_rate": 0.5}).collect()
    counts = duckdb.connect().execute(f"""
        SELECT year(race_date) AS y, count(*) FROM (SELECT * FROM '{sf0001}/race_results.parquet'
          QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) = 1)
        WHERE isfinite(finish_time) GROUP BY y ORDER BY y""").fetchall()
    assert [r["year"] for r in rows] == [y for y, _ in counts[1:]]
    for i, r in enumerate(rows):
        assert r["train_rows"] == sum(n for _, n in counts[:i + 1]) and r["valid_rows"] == counts[i + 1][1]
        assert r["val_mae"] <= r["val_rmse"] < r["baseline_rmse"]
