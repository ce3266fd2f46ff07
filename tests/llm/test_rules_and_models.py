"""Quality rules, URL rules, toxicity, decontamination, shards and quotes."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm.decontamination import benchmark_leaks
from furlong.llm.quality_rules import COUNTS, binomial_tail, choose_cutoff, count_slice, judge_quality
from furlong.llm.quote_links import link_quotes
from furlong.llm.sharding import shard_documents
from furlong.llm.toxicity import score_toxicity, train_severity
from furlong.llm.url_rules import judge_urls


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts_match_a_plain_count(rng):
    texts = ["", "\n\n", "# é　<>\x85", "a b c a b c a"] + [
        "".join(rng.choice(["a ", "b ", "\n", "#", " ", "é", "c\t"]) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    counts = count_slice(texts)
    assert [[int(counts[c][i]) for c in COUNTS] for i in range(len(texts))] == [counted(t) for t in texts]


def test_a_cutoff_needs_evidence():
    assert binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    bad = np.array([0, 5, 9])
    assert choose_cutoff([2.0, 1.0], np.array([2000, 0, 0]), bad, 0.01, 0.01) == 1.0
    assert choose_cutoff([2.0, 1.0], np.array([1900, 100, 0]), bad, 0.01, 0.01) == 2.0
    assert choose_cutoff([2.0, 1.0], np.array([20, 0, 0]), bad, 0.01, 0.01) == np.inf


def test_quality_verdicts(documents, spark):
    clean = "".join(f"word{i} " for i in range(60))
    texts = {i: clean + f"own{i}" for i in range(3000)}
    texts |= {i: clean + "### " * 3 + f"## ## ## ## ## ## end{i}" for i in range(3000, 3200)}
    texts |= {9000: None, 9001: "short", 9002: "a b c " * 40}
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in texts if i < 9000 and i % 10] + [(5, None)],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(documents(texts, lang={i: "en" for i in texts}), labels).collect()}
    assert all(kept[i] for i in range(3000)) and not any(kept[i] for i in texts if i >= 3000)


def test_url_rules_match_a_plain_search(spark, rng):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "", "block"), ("com", "/x", "block")]
    hosts = ["net", "a.net", "b.a.net", "c.b.a.net", "xa.net", "com", "A.COM", "org", "", "a b.net"]
    urls = [None, "", "net/en/", "http://"] + [
        f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/1', '/x?/en/', '#/'])}" for _ in range(300)]

    def expected(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in (url or "") else ("", "")
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_severity_grows_with_abusive_words(documents, spark, rng):
    # the abusive vocabulary is made up
    text = lambda bad: " ".join(rng.sample([rng.choice("bcdfg") + str(rng.randint(0, 300)) for _ in range(40)]
                                           + rng.sample([f"abuse{i}" for i in range(8)], bad), 40 + bad))
    grade = {i: rng.choice([0, 0, 0, 1, 3, 6]) for i in range(4500)}
    docs = documents({i: text(b) for i, b in grade.items()} | {9000: None, 9001: ""})
    labels = spark.createDataFrame([(i, int(b > 0)) for i, b in grade.items() if i < 4000], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs, train_severity(docs, labels)).collect()}
    held_out = range(4000, 4500)
    assert np.mean([rows[i].toxic == (grade[i] > 0) for i in held_out]) > 0.95
    means = [np.mean([rows[i].severity for i in held_out if grade[i] == b]) for b in (0, 1, 3, 6)]
    assert means == sorted(means) and not rows[9000].toxic and not rows[9001].toxic


def test_benchmark_items_are_found_exact_and_edited(documents, spark, rng):
    words = lambda n: [rng.choice("abcdef") + str(rng.randint(0, 9999)) for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([12, 30, 55, 55, 3])}
    edited = items[2][:25] + ["Changed,"] + items[2][26:]
    texts = {1: " ".join(words(200) + items[0] + words(50)), 2: " ".join(words(9) + edited + words(9)).upper(),
             3: " ".join(items[3][:-2]), 4: " ".join(words(300) + items[1][:15]), 5: None, 6: "", 7: " ".join(items[4])}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(documents(texts, leaks={}), table).collect()}
    assert set(found) == {(1, 0), (2, 2), (3, 3), (7, 4)}
    assert (found[1, 0].first_word, found[1, 0].n_words, found[1, 0].similarity) == (200, 12, pytest.approx(1))
    assert benchmark_leaks(documents(texts), table.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_searched(documents, spark):
    # made-up questions
    items = {1: "世界上最高的山是哪一座？", 2: "Who wrote Hamlet?", 3: "ประเทศไทยมีกี่จังหวัด", 4: "who wrote hamlet", 5: "...", 6: "山"}
    texts = {1: "前言。世界上最高的山是哪一座？答案在后面。", 2: "He asked: who wrote 'Hamlet'? Who wrote Hamlet?", 3: "Who wrote it? Hamlet.",
             4: "ถาม ประเทศไทยมีกี่จังหวัด ตอบ", 5: "世界上最大的海在哪里", 6: None}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in benchmark_leaks(documents(texts), table).collect()}
    assert found == {(1, 1): (2, 11), (1, 6): (8, 1), (2, 2): (2, 3), (2, 4): (2, 3), (4, 3): (3, 21)}


def test_shards_are_even_and_slots_gapless(documents, rng):
    texts = {i: "same text" if i % 3 == 0 else "é" * rng.randint(0, 300) for i in range(6000)} | {9000: None}
    rows = shard_documents(documents(texts, source={i: f"s{i % 2}" for i in texts}, lang={}), 7).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    total = Counter()
    for r in rows:
        total[r.shard] += r["size"]
    assert set(total) == set(range(7)) and max(total.values()) - min(total.values()) < 2000
    for shard in total:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert shard_documents(documents(texts, source={}, lang={}).limit(0), 7).count() == 0


def test_quotes_give_reply_order(spark):
    # made-up messages
    rows = [(1, 0, "ann", "How are you?\nIs the report done?"), (1, 1, "bob", "Another matter."),
            (1, 2, "bob", "ann wrote:\n> Is the  report\n> done?\nNearly."),
            (1, 3, "ann", "bob wrote:\n> ann wrote:\n> > Is the report done?\n> Nearly.\nGood."),
            (1, 4, "cat", "> never said here\nHm"), (2, 0, "ann", None), (2, 0, "ann", None), (3, None, None, "")]
    got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    first = [tuple(r) for r in got.where("conv_id = 1").orderBy("conv_id", "thread", "depth", "turn").collect()]
    assert first == [(1, 0, 0, 0, None, "ann", "How are you?\nIs the report done?"), (1, 0, 1, 2, 0, "bob", "Nearly."),
                     (1, 0, 2, 3, 2, "ann", "Good."), (1, 1, 0, 1, None, "bob", "Another matter."),
                     (1, 4, 0, 4, None, "cat", "> never said here\nHm")]
    assert got.where("conv_id > 1").count() == 3


def test_quoted_paragraphs_may_be_wrapped_anew(spark):
    # made-up messages
    first = "Hello all,\n\nthe pump in the cellar\nhas failed again.\n\nWho can look\nat it this week?\n\nThanks"
    reply = "> the pump in\n> the cellar has\n> failed again.\nSince when?\n> Who can look at it\n> this week?\nI can."
    rows = [(1, 0, "ann", first), (1, 1, "bob", "Lunch?"), (1, 2, "cat", reply)]
    got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: (r.reply_to, r.text) for r in got.collect()}[2] == (0, "Since when?\nI can.")


def test_long_messages_take_time_in_proportion(spark):
    def linked(lines):
        # a made-up message, quoted whole by its answer
        text = "\n".join(f"line {i} of {lines}" for i in range(lines))
        rows = [(1, 0, "ann", text), (1, 1, "bob", "ann wrote:\n> " + text.replace("\n", "\n> ") + "\nYes."),
                (1, 2, "cat", ">>> print(1)\n1")]
        began = time.perf_counter()
        got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
        assert [(r.turn, r.reply_to, r.text) for r in got] == [(0, None, text), (1, 0, "Yes."), (2, None, ">>> print(1)\n1")]
        return time.perf_counter() - began

    linked(100)
    assert linked(40_000) < 6 * linked(10_000)
