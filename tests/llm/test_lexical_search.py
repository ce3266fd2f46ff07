"""Ranked search against scores of all documents; the texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

from furlong.llm.lexical_search import BLOCK, index_documents, search, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def all_scores(texts, items, k=10):
    """The best documents of each item, from the formula; ``texts`` is a list of (doc_id, text)."""
    docs = [(i, Counter(terms(t))) for i, t in texts]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = {}
    for item, text in items.items():
        scored = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score:
                scored.append((-score, i))
        out |= {(item, r): (i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up(rng, size):
    return " ".join(rng.choice(["", "W", "Ä"]) + str(int(rng.paretovariate(0.4)) % 3000) for _ in range(size))


def test_best_documents_equal_a_full_scan(documents, rng):
    texts = {i: made_up(rng, rng.choice([1, 5, 40, 300])) for i in range(1, 8 * BLOCK)}
    texts |= {0: None, 5000: "", 5001: "... !", 5002: texts[7], 5003: texts[7], 5004: "w1 " * 70_000, 5005: "w1-" * 300}
    items = {i: made_up(rng, rng.choice([1, 3, 20])) for i in range(40)} | {90: None, 91: "!", 92: texts[7], 93: "w1 w1 W1 w2"}
    docs, wanted = documents(texts, terms={}), documents(items).withColumnRenamed("doc_id", "item_id")
    index = index_documents(docs.repartition(3), shard_bytes=40_000).cache()
    assert index.count() > 6
    for rows in (search(index, wanted.union(wanted)).collect(), search_documents(docs, wanted).collect()):
        assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows} == all_scores(list(texts.items()), items)


def test_repeated_documents_and_no_rows(documents):
    docs, items = documents({1: "one two", 2: "two three", 3: "four"}), documents({7: "two"}).withColumnRenamed("doc_id", "item_id")
    rows = search_documents(docs.union(docs), items, k=3).orderBy("rank").collect()
    assert [r.doc_id for r in rows] == [1, 1, 2] and len({r.score for r in rows}) == 1
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
