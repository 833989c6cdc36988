"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

import random
import re

import numpy as np

from starmart.llm.components import connected_components
from starmart.llm.minhash_dedup import near_duplicate_documents, near_duplicates, spanning_links
from starmart.llm.tables import documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_documents_match_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in documents(spark, root).collect()]
    got = near_duplicate_documents(spark, root)
    assert result(got) == all_pairs(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


def test_odd_rows(texts):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    near = [" ".join(w if rng.random() > 0.02 else "x" for w in base) for _ in range(40)]
    long = " ".join(f"v{i}" for i in range(60_000))
    rows = [None, "", " \n\t", "One two", "one TWO", "two one", "a b", "É é", "é é", long, long + " end", *near, *near[:3]]
    assert result(near_duplicates(texts(rows))) == all_pairs(list(enumerate(rows)))


def test_missing_and_repeated_ids(texts):
    got = near_duplicates(texts([(None, "a b c d e f"), (1, "a b c d e f"), (1, "other words of the same id"), (2, "other words of the same id")]))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id or 0, r.kept) for r in got.collect()) == [
        (False, 1, 1, True), (False, 1, 1, True), (False, 2, 1, False), (True, 0, 0, True)]


def test_empty_table(texts):
    assert near_duplicates(texts([(0, "x")]).limit(0)).collect() == []


def test_groups_are_searched_whole():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([np.arange(k, k + 40), rng.integers(1000, 9000, 4)])).astype(np.uint64) for k in range(0, 90, 3)]
    links = [(a, b) for a in range(30) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    assert components(range(30), spanning_links(sets, 75)) == components(range(30), links)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (260, 259)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 261)}}
