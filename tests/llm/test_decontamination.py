"""Leaked benchmark items against an alignment of every document with every item."""

import random
import re

import numpy as np

from starmart.llm.decontamination import alignment, find_leaks, leaked_documents, seed_places
from starmart.llm.tables import documents, read_table


def plain_alignment(item, words):
    last, best = [0] * (len(words) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(words, 1):
            row.append(max(0, last[j - 1] + (2 if a == b else -1), last[j] - 1, row[-1] - 1))
        last, best = row, max(best, *row)
    return best / (2 * len(item))


def test_alignment_scores():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (np.array([rng.randrange(5) for _ in range(rng.randrange(1, 14))]) for _ in range(2))
        assert alignment(a, b)[0] == plain_alignment(list(a), list(b))


def test_documents_match_all_alignments(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {r.item_id: split(r.text) for r in read_table(spark, root, "benchmark").collect()}
    want = set()
    for r in documents(spark, root).collect():
        words = np.array([hash(w) for w in split(r.text)])
        want |= {(r.doc_id, i) for i, item in items.items() if len(words) and alignment(np.array([hash(w) for w in item]), words)[0] >= 0.5}
    assert {(r.doc_id, r.item_id) for r in leaked_documents(spark, root).collect()} == want


def test_edited_copies(spark, texts):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    item, other = some(40), some(40)
    edited = [w if i % 6 else "new" for i, w in enumerate(item) if i % 11]
    rows = [" ".join(w) for w in (some(50) + item + some(9), some(5) + edited, item[:9] + some(40), other[::-1], some(70_000) + item)] + [None, "", ", ".join(item).upper(), "a b", "a b c d"]
    items = [(0, " ".join(item)), (0, " ".join(item)), (1, None), (2, ""), (3, "a b"), (None, "x y z"), (4, "a b c d")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(texts(rows), items)
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(0, 0), (1, 0), (4, 0), (7, 0), (8, 3), (8, 4), (9, 3), (9, 4)]
    assert found.where("id = 0").select("score", "start", "stop").first() == (1.0, 50, 90)
    assert find_leaks(texts(rows), items.limit(0)).collect() == find_leaks(texts(rows).limit(0), items).collect() == []


def test_edited_short_items(spark, texts):
    """Items of 1 to 20 words with changed, added and dropped words: the same pairs as aligning everything."""
    rng = random.Random(12)
    items = [[f"w{rng.randrange(40 if i % 4 == 0 else 900)}" for _ in range(1 + i % 20)] for i in range(200)]
    rows = []
    for _ in range(1200):
        copy = []
        for word in rng.choice(items):
            copy += rng.choices([[word], ["new"], [word, "more"], []], [8, 2, 1, 1])[0]
        around = [[f"w{rng.randrange(900)}" for _ in range(rng.randrange(12))] for _ in range(2)]
        rows.append(around[0] + copy + around[1])
    want, long_ones = set(), set()
    arrays = [np.array([hash(w) for w in item]) for item in items]
    for d, row in enumerate(rows):
        words, text = np.array([hash(w) for w in row]), f" {' '.join(row)} "
        for i, item in enumerate(items):
            if f" {' '.join(item)} " in text if len(item) <= 3 else len(words) and alignment(arrays[i], words)[0] >= 0.5:
                want.add((d, i))
                if len(item) >= 15:
                    long_ones.add((d, i))
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.id, r.item_id) for r in find_leaks(texts([" ".join(r) for r in rows]), table).collect()}
    assert got <= want and want - got <= long_ones and len(want - got) <= 0.05 * len(long_ones)


def test_scripts_without_spaces(spark, texts):
    items = spark.createDataFrame([(1, "東京は日本の首都です"), (2, "水は何度で沸騰しますか"), (3, "犬")], "item_id long, text string")
    found = find_leaks(texts(["質問:東京は日本の首都でした。", "水は百度で沸騰します", "The answer: 犬x", "山と川"]), items)
    assert {(r.id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (2, 3)}


def test_passages_shared_by_many_items(spark, texts):
    rng = random.Random(4)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = some(40)
    items = spark.createDataFrame([(i, " ".join(passage + some(8))) for i in range(9)] + [(9, " ".join(some(30)))], "item_id long, text string")
    edited = [w if i % 7 else "new" for i, w in enumerate(passage)]
    found = find_leaks(texts([" ".join(w) for w in (some(20) + passage + some(20), edited, passage[:10] + some(30))]), items)
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(d, i) for d in (0, 1) for i in range(9)]


def test_every_stretch_has_seeds():
    counts = np.array([900, 900, 1, 1, 1, 1, 1, 1, 1, 1] + [70, 50, 60, 90, 80, 40] * 3)
    kept = seed_places(counts, 0.5)
    assert not kept[:2].any() and kept[2:10].all()
    assert min(kept[i : i + 13].sum() for i in range(len(counts) - 12)) >= 7
