"""The corpus pipeline over a small corpus that the test builds."""

from __future__ import annotations

import pytest

import corpus_pipeline
from furlong.llm import decontamination
from furlong.llm.decontamination import with_leaks, without_leaks


@pytest.fixture
def corpus(spark, rng, tmp_path):
    """Folder with documents, labels and a benchmark; all texts are made up."""
    word = lambda: "".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3))
    text = lambda n=60: " ".join(word() for _ in range(n))
    item = text(20)
    texts = {i: text() if i % 4 else f"{text(20)} vilescum {text(20)} vilescum" for i in range(100, 300)}
    texts |= {1: text(), 2: None, 3: "", 4: f"{text(30)} {item} {text(30)}", 5: text(), 7: f"one {text()} word"}
    texts |= {6: texts[5] + " more", 8: text() + " short"}
    rows = [(i, t, "web", "en", len(t or "")) for i, t in texts.items()]
    rows.append(next(r for r in rows if r[0] == 1))
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 300)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "short")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_one_row_of_each_clean_document_is_encoded(spark, corpus):
    kept = sorted(r.doc_id for r in corpus_pipeline.run(spark, corpus).collect())
    # the repeated row stays once, of two near copies the first, and no document goes for a benchmark item of one word
    assert kept == [1, 2, 3, 5, 7, 8, *(i for i in range(100, 300) if i % 4)]


def test_stages_but_the_last_keep_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(20), corpus).columns == docs.columns, name


def test_benchmark_items_are_searched_in_several_passes(spark, documents, rng, monkeypatch):
    item = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    items = {i: item() for i in range(40)}
    texts = {i: f"before {t} after" for i, t in items.items()} | {100: "nothing of it", 101: None, 102: ""}
    docs, table = documents(texts, leaks={}), spark.createDataFrame(list(items.items()), "item_id long, text string")
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 15)
    found = {r.doc_id: [m.item_id for m in r.leaks] for r in with_leaks(docs, table).collect()}
    assert found == {i: [i] if i in items else [] for i in texts}
    left = without_leaks(docs, table)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [100, 101, 102]
