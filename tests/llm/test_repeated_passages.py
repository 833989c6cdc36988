"""Removal of repeated passages against a count of all windows."""

import hashlib
import random
import re
from collections import Counter

from starmart.llm.repeated_passages import documents_without_repeats, greedy_factors, remove_repeats
from starmart.llm.tables import documents


def expected(rows, size=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_documents_match_all_windows(spark, data_dir):
    for size in ("sf0.01", "odd"):
        rows = documents(spark, f"{data_dir}/{size}").collect()
        want = {r.doc_id: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for r, (n, gone, kept) in zip(rows, expected([r.text for r in rows]))}
        got = documents_without_repeats(spark, f"{data_dir}/{size}").collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_odd_texts(texts):
    rng = random.Random(1)
    some = lambda n, k=50: " ".join(f"w{rng.randrange(k)}" for _ in range(n))
    passage, short = some(60), some(34)
    rows = [None, "", " \n ", "one", passage, f" {passage}\n", f"{some(50)} {passage}\t\t {some(9)} {passage} end", short, short, f"é {short} ü", f"x {short} ü"]
    rows += ["a " * 300, "a b " * 40, some(40_000, 3), f"{passage[:200]} cut", "y" * 3000 + " " + passage]
    found = sorted(remove_repeats(texts(rows)).collect(), key=lambda r: r.document.doc_id)
    got = {r.document.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found}
    assert got == dict(enumerate(expected(rows)))
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows]
    for r in found:
        own, end = r.document.doc_id, 0
        for f in r.factors:
            assert f.start >= end and (own, f.start) != (f.reference, f.position)
            assert words[own][f.start : f.start + f.n] == words[f.reference][f.position : f.position + f.n]
            end = f.start + f.n
        assert sum(f.n for f in r.factors) == r.n_removed
    assert [tuple(f) for f in found[5].factors] == [(0, 60, 4, 0)]  # one text holds the whole passage


def test_greedy_factors():
    spans = [(0, 35, 7, 100), (1, 36, 7, 101), (10, 60, 8, 0), (30, 50, 9, 0), (60, 70, 7, 160), (80, 90, 5, 5), (80, 95, 6, 6), (95, 99, 6, 21)]
    assert greedy_factors(spans) == [(0, 36, 7, 100), (36, 24, 8, 26), (60, 10, 7, 160), (80, 19, 6, 6)]
    assert greedy_factors([]) == []


def test_repeated_rows_and_missing_ids(texts):
    text = " ".join(map(str, range(40)))
    got = remove_repeats(texts([(1, text), (1, text), (None, "a b"), (None, f"c {text}"), (1, "other")])).collect()
    assert sorted((r.n_words, r.n_removed, r.kept_text) for r in got) == [(1, 0, "other"), (2, 0, "a b"), (40, 40, ""), (40, 40, ""), (41, 40, "c")]
    assert remove_repeats(texts([(1, text)]).limit(0)).collect() == []
