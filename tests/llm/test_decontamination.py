"""Benchmark passages in documents, with and without edits."""

import random

from chronodim.llm import decontamination as dec

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghijklmnopqrstuvwxyz", k=DRAW.randint(2, 9))) for _ in range(900)]


def passage(words):
    return " ".join(DRAW.choices(WORDS, k=words))


def test_edited_passages_are_found_where_they_are():
    items = [passage(30) for _ in range(20)]
    passages = dec.Passages.of(list(range(20)), items)
    for i, item in enumerate(items):
        letters = list(item)
        for at in DRAW.sample(range(len(letters)), len(item) // 25):
            letters[at] = DRAW.choice(["", "q", letters[at] + "z"])
        before, after = passage(50) + " É ", passage(50)
        text = before + "".join(letters).upper() + ". " + after
        found = passages.find(text)
        assert [f[0] for f in found] == [i]
        _, start, end, edits = found[0]
        assert abs(start - len(before)) <= 3 and abs(end - len(text) + len(after) + 2) <= 3 and edits <= dec.edit_budget(len(item))


def test_clean_and_partly_shared_texts_are_left_alone():
    items = [passage(30) for _ in range(20)]
    passages = dec.Passages.of(list(range(20)), items)
    for item in items:
        half = item[:len(item) // 2]
        assert passages.find(passage(100) + half + passage(100)) == []
    assert passages.find(None) == passages.find("") == passages.find("short") == []


def test_alignment_equals_full_edit_distance():
    def fewest(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
        return min(row)

    import numpy as np
    for _ in range(60):
        a = DRAW.choices([1, 2, 3], k=12)
        b = DRAW.choices([1, 2, 3], k=5) + [x for x in a if DRAW.random() > 0.1] + DRAW.choices([1, 2, 3], k=4)
        assert dec.align(np.array(a, np.uint8), np.array(b, np.uint8), len(b) + 1)[0] == fewest(a, b)


def test_blocks_and_odd_rows(spark):
    items = [passage(20) for _ in range(6)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "tiny"), (None, passage(20))], "item_id long, text string")
    docs = spark.createDataFrame([(1, items[2]), (None, items[3]), (3, None), (4, passage(40)), (1, items[2])],
                                 "doc_id long, text string").selectExpr("*", "0 as item_id")
    for characters in (10**6, 200):
        got = sorted((r.doc_id or 0, r.item_id, r.edits) for r in dec.contaminated(docs, benchmark, characters=characters).collect())
        assert got == [(0, 3, 0), (1, 2, 0), (1, 2, 0)]
    assert sorted(r.doc_id for r in dec.without_passages(docs, benchmark).collect()) == [3, 4]
    assert dec.contaminated(docs, benchmark.limit(0)).count() == 0


def test_items_without_an_id_are_found(spark):
    items = [passage(20) for _ in range(3)]
    benchmark = spark.createDataFrame([(None, items[0]), (5, items[1]), (None, items[2])], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(items)), (2, items[0]), (3, passage(40))], "doc_id long, text string")
    found = [(r.doc_id, r.item_id) for r in dec.contaminated(docs, benchmark).collect()]
    assert sorted(found, key=str) == [(1, 5), (1, None), (1, None), (2, None)]
    assert [r.doc_id for r in dec.without_passages(docs, benchmark).collect()] == [3]


def test_repetitive_texts_need_little_time_and_memory():
    import time
    import tracemalloc

    passages = dec.Passages.of([1, 2], ["0 " * 500, passage(30)])
    began = time.monotonic()
    tracemalloc.start()
    found = passages.find("0 " * 200_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 400 and all(f[0] == 1 and f[3] == 0 for f in found)
    assert peak < 500_000_000 and time.monotonic() - began < 60


def test_findings_equal_a_plain_search():
    """Copies side by side, repeated inside one item, cut off and edited, against a search of every place."""
    words = [passage(1) for _ in range(6)]
    items = [" ".join(DRAW.choices(words, k=12)) for _ in range(6)] + ["ab " * 20]
    data = [dec.lettered(t) for t in items]
    passages = dec.Passages.of(list(range(len(items))), items)
    for _ in range(25):
        parts = [DRAW.choice([*items, passage(5), items[0][:20]]) for _ in range(8)]
        text = " ".join(parts)
        found = passages.find(text)
        letters = dec.lettered(text)
        for item, passed in enumerate(data):
            here = [letters.find(passed, at) for at in range(len(letters)) if letters.startswith(passed, at)]
            spans = [(len(dec.lettered(text[:a])), len(dec.lettered(text[:b]))) for i, a, b, _ in found if i == item]
            # Every exact copy overlaps a finding of its item, and findings lie apart.
            assert all(any(a < at + len(passed) and at < b for a, b in spans) for at in here)
            assert all(b <= c for (_, b), (c, _) in zip(sorted(spans), sorted(spans)[1:]))


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "The quick fox"), (2, "short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "see: the quick fox!"), (2, "bathe quick foxes"), (3, "short")], "doc_id long, text string")
    assert [tuple(r) for r in dec.contaminated(docs, benchmark).collect()] == [(1, 1, 5, 18, 0)]
    assert dec.without_passages(docs, benchmark).count() == 3
