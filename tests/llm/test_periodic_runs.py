"""Periodic runs against a comparison of each text with itself at every lag."""

import hashlib
import random
import re

import pytest

from starmart.llm.periodic_runs import find_periodic_runs, run_digests
from starmart.llm.tables import documents


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, n = {}, len(words)
    for lag in range(1, n // 4 + 1):
        i = lag
        while i < n:
            end = i
            while end < n and words[end] == words[end - lag]:
                end += 1
            if end - i + lag >= max(6, 4 * lag):
                runs.setdefault((i - lag, end), lag)  # the smallest period comes first
            i = end + 1
    gone = {i for (a, b), lag in runs.items() for i in range(a + lag, b)}
    return sorted((a, b - a, lag) for (a, b), lag in runs.items()), " ".join(w for i, w in enumerate(words) if i not in gone)


def found(docs):
    return {r.document.doc_id: ([tuple(x) for x in r.runs], r.kept_text) for r in find_periodic_runs(docs).collect()}


def test_small_alphabets(texts):
    rng = random.Random(3)
    rows = [" ".join(rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randrange(40))) for _ in range(500)]
    for _ in range(300):
        stretches = [[rng.choice("abcd") for _ in range(rng.randint(1, 9))] * rng.randint(1, 7) for _ in range(4)]
        rows.append(" ".join(w for s in stretches for w in s[: rng.randint(1, len(s))]))
    assert found(texts(rows)) == {i: expected(t) for i, t in enumerate(rows)}


def test_odd_texts(texts):
    rng = random.Random(4)
    line = " ".join(f"w{rng.randrange(9)}" for _ in range(130))
    rows = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "\ta\na  a a\r\na a ", "é ü é ü é ü é ü", "x " + f"{line} " * 5 + "y", "a b " * 3 + "a", "a b " * 3 + "a b", f"{line} {line} {line}"]
    assert found(texts(rows)) == {i: expected(t) for i, t in enumerate(rows)}
    assert found(texts(["a"]).limit(0)) == {}


def test_very_long_texts(texts):
    line = " ".join(map(str, range(50_000)))
    got = found(texts(["a " * 1_000_000, f"{line} " * 5, "b " * 10]))
    assert got == {0: ([(0, 1_000_000, 1)], "a"), 1: ([(0, 250_000, 50_000)], line), 2: ([(0, 10, 1)], "b")}


def test_clashing_columns_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a a a a a a", "x", 1), (1, "a a a a a a", "x", 1), (None, None, None, None)], "doc_id long, text string, runs string, document int")
    got = find_periodic_runs(df).select("document.*", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a a a a a a", "x", 1, "a"), (1, "a a a a a a", "x", 1, "a"), (None, None, None, None, "")]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_documents(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    want = {}
    for r in documents(spark, root).collect():
        runs, kept = expected(r.text) if len(r.text or "") < 20_000 else found(documents(spark, root).where(f"doc_id = {r.doc_id}"))[r.doc_id]
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        want[r.doc_id] = (r.doc_id, len(runs), start, length, period, runs and 1000 * length // period or None, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)))
    assert {r.doc_id: tuple(r) for r in run_digests(documents(spark, root)).collect()} == want
