"""Fitted scalers and encoders, category codes, and the recipe runner."""

from __future__ import annotations

import pytest

from furlong.operators import encoders


def by_id(df, col):
    return {r["row_id"]: r[col] for r in df.select("row_id", col).collect()}


def test_standard_scaler_uses_population_deviation(panel):
    state = encoders.fit_standard(panel, "x")
    assert state["mean"] == pytest.approx(25.714286, abs=1e-6)
    assert state["std"] == pytest.approx(31.671142, abs=1e-6)


def test_minmax_replay_is_not_clipped(spark, panel):
    state = encoders.fit_minmax(panel, "x")
    new = spark.createDataFrame([(9, 150.0)], "row_id bigint, x double")
    assert by_id(encoders.apply_minmax(new, "x", state), "x_scale_minmax") == {9: 1.5}


def test_onehot_with_missing_category(spark, panel):
    state = encoders.fit_onehot(panel, "cat")
    out = encoders.apply_onehot(spark.createDataFrame([(9, "purple")], "row_id bigint, cat string"), "cat", state)
    assert [c for c in out.columns if c.startswith("cat_")] == ["cat_blue", "cat_green", "cat_red", "cat_nan"]
    assert [out.first()[c] for c in ("cat_blue", "cat_green", "cat_red", "cat_nan")] == [0.0] * 4


def test_target_encoding_values(spark, panel):
    table, prior = encoders.fit_target_encoding(panel, "cat", "y")
    new = spark.createDataFrame([(1, "red"), (2, "blue"), (3, "green"), (4, None), (5, "violet")],
                                "row_id bigint, cat string")
    got = by_id(encoders.apply_target_encoding(new, "cat", table, prior), "cat_target_encode")
    want = {1: 0.458005, 2: 0.570926, 3: 0.565054, 4: 0.434946, 5: 0.5}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_category_codes_normalize_both_sides(spark):
    train = spark.createDataFrame([("ABC",), ("カナ",), ("東京",)], "venue string")
    vocab = encoders.fit_vocabulary(train, "venue")
    score = spark.createDataFrame([(1, "ＡＢＣ"), (2, "ｶﾅ"), (3, "東京　"), (4, "大阪"), (5, None)],
                                  "row_id bigint, venue string")
    got = by_id(encoders.apply_vocabulary(score, "venue", vocab, out="code"), "code")
    assert got == {1: 0, 2: 1, 3: 2, 4: -1, 5: -1}
    assert by_id(encoders.apply_vocabulary(score, "venue", encoders.fit_dictionary(train, "venue"), out="code"), "code") == got


def test_any_number_of_categories_gets_codes(spark):
    runners = spark.range(200_000).selectExpr("id", "concat('R', id) AS runner")
    coded = encoders.apply_vocabulary(runners.union(spark.createDataFrame([(-1, "new"), (-2, None)], "id long, runner string")),
                                      "runner", encoders.fit_dictionary(runners, "runner"), out="code")
    got = {r.id: r.code for r in coded.collect()}
    names = sorted(range(200_000), key=lambda i: f"R{i}")
    assert got == {i: code for code, i in enumerate(names)} | {-1: -1, -2: -1}


STEPS = [
    {"op": "lag", "col": "x", "periods": "1", "sort_col": "day", "group_col": "entity"},
    {"op": "groupby_agg", "col": "x", "group_col": "entity", "date_col": "day", "func": "mean"},
    {"op": "scale_standard", "col": "x"},
    {"op": "onehot", "col": "cat"},
    {"op": "fillna", "col": "x", "value": 0},
    {"op": "filter", "conditions": [{"col": "y", "op": "eq", "val": "1"}]},
]




def test_venue_spelling_groups_match_python(spark, sf001):
    import unicodedata
    import duckdb
    from furlong.jobs.encoding import venue_spelling_groups
    con = duckdb.connect()
    rows = con.execute(f"SELECT venue, 'r' FROM '{sf001}/race_results.parquet' WHERE venue IS NOT NULL "
                       f"UNION ALL SELECT venue, 's' FROM '{sf001}/scoring_entries.parquet' "
                       f"WHERE venue IS NOT NULL").fetchall()
    want = {}
    for venue, side in rows:
        key = unicodedata.normalize("NFKC", venue).strip()
        g = want.setdefault(key, {"r": 0, "s": 0, "v": set()})
        g[side] += 1
        g["v"].add(venue)
    got = {r["venue_norm"]: r for r in venue_spelling_groups(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, g in want.items():
        assert (got[k]["results_rows"], got[k]["scoring_rows"]) == (g["r"], g["s"])
        assert got[k]["variants"] == sorted(g["v"]) and got[k]["spellings"] == len(g["v"])
