"""Near duplicates and repeated lines against brute force."""

from __future__ import annotations

import pytest

from furlong.llm import ngram_join
from furlong.llm.line_dedup import drop_repeated_lines, repeated_lines
from furlong.llm.ngram_join import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_and_classes_match_all_pairs(documents, rng):
    texts = {}
    for group in range(12):
        base = [rng.choice("abcdefghijklmnop") * 3 for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts[len(texts) + 100] = " ".join(words)
    texts |= {1: None, 2: "", 3: "...", 4: "", 5: texts[100], 6: texts[100]}
    sets = {i: shingles(t if t != "..." else "") for i, t in texts.items()}
    linked = {i: {j for j in sets if j != i and sets[i] and
                  len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    group = {i: i for i in sets}
    while any(group[j] < group[i] for i in sets for j in linked[i]):
        group = {i: min([group[i], *(group[j] for j in linked[i])]) for i in sets}
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(texts, lang={})).collect()}
    assert got == {i: (group[i], len(linked[i])) for i in sets}


def test_the_work_for_near_copies_grows_with_their_number(documents, monkeypatch):
    compared, deal = [], ngram_join.in_blocks
    monkeypatch.setattr(ngram_join, "in_blocks", lambda rows: compared.append(deal(rows)) or compared[-1])
    base = [f"w{i}" for i in range(80)]
    rows = {}
    for size in (600, 2400):
        compared.clear()
        texts = {i: " ".join([*base, f"x{i}"]) for i in range(size)}
        found = near_duplicates(documents(texts)).collect()
        assert {r.class_id for r in found} == {0} and all(0 < r.n_links < size for r in found)
        rows[size] = sum(table.count() for table in compared)
    assert rows[2400] < 6 * rows[600]


def test_groups_within_large_buckets_are_linked_like_all_pairs(documents, rng):
    # edits of one text: many pairs lie near the threshold, and some texts are linked with few others
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(700):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 4])):
            words[rng.randrange(60)] = f"x{rng.randrange(40)}"
        texts[i] = " ".join(words)
    sets = [shingles(texts[i]) for i in range(700)]
    group = list(range(700))
    for i in range(700):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 1
    assert [r.class_id for r in near_duplicates(documents(texts)).orderBy("doc_id").collect()] == group


def test_every_link_among_hundreds_of_near_copies_is_counted(documents, rng):
    base = [f"w{i}" for i in range(90)]
    texts = {}
    for i in range(600):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            words[rng.randrange(90)] = f"x{rng.randrange(40)}"
        texts[i] = " ".join(words)
    sets = [shingles(t) for t in texts.values()]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert len(set(links)) > 10
    assert [r.n_links for r in near_duplicates(documents(texts)).orderBy("doc_id").collect()] == links


def test_short_sets_in_large_buckets_are_linked(documents):
    # each template and its 300 continuations by one word have 4 of 5 shingles in common
    texts = {}
    for t in range(20):
        template = " ".join(f"t{t}w{i}" for i in range(8))
        texts |= {t * 1000: template} | {t * 1000 + i: f"{template} last{i}" for i in range(1, 301)}
    links = {r.doc_id: r.n_links for r in near_duplicates(documents(texts)).where("doc_id % 1000 = 0").collect()}
    assert sum(n == 300 for n in links.values()) >= 19


def within_edit(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines_match_all_pairs(documents, rng):
    base = [[rng.choice("abcdefghij") for _ in range(rng.randint(1, 14))] for _ in range(20)]

    def edited():
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"]])
        return " ".join(words)

    texts = {i: "\n".join(edited() for _ in range(rng.randint(0, 6))) for i in range(80)} | {100: None, 101: "", 102: "\n\n"}
    seen, expected = [], {}
    for doc, text in sorted(texts.items()):
        for pos, line in enumerate((text or "").split("\n")):
            if words := line.lower().split():
                if any(within_edit(words, other) for other in seen):
                    expected.setdefault(doc, []).append(pos)
                seen.append(words)
    docs = documents(texts, dropped={1: "an extra column with a clashing name"})
    assert {r.doc_id: r.dropped for r in repeated_lines(docs).collect()} == expected
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "dropped", "lines_dropped"]
    assert drop_repeated_lines(cleaned).columns == cleaned.columns
    assert {r.dropped for r in cleaned.where("doc_id = 1").collect()} == {"an extra column with a clashing name"}
    for row in cleaned.collect():
        lines = texts[row.doc_id].split("\n") if texts[row.doc_id] is not None else None
        gone = expected.get(row.doc_id, [])
        assert row.lines_dropped == len(gone)
        assert row.text == (None if lines is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))


def test_short_lines_repeat_up_to_punctuation_and_one_letter(documents):
    repeats = ["Sign up for our newsletter today", "Sign up for our newsletter today!", "- Sign up for our newsletters today",
               "Sign up for our newslettor today", "Sign up, for our news letter today"]
    apart = ["Chapter 1", "Chapter 2", "Chapter 11", "Chapter 1.1", "Part I of the book", "Part II of the book", "Home", "Hose",
             "I can attend", "I can't attend", "---", "***", "第一章开始的地方", "第二章开始的地方"]
    texts = dict(enumerate(repeats)) | {10: "\n".join(apart), 11: "Chapter 2."}
    assert {r.doc_id: r.dropped for r in repeated_lines(documents(texts)).collect()} == {i: [0] for i in (1, 2, 3, 4, 11)}


@pytest.mark.parametrize("work", [near_duplicates, drop_repeated_lines])
def test_an_empty_table_gives_an_empty_result(documents, spark, work):
    assert work(spark.createDataFrame([], "doc_id long, text string")).count() == 0
