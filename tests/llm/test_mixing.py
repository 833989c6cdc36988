"""Source mixes against targets and quotas worked out one step at a time."""

import random
import re
from collections import defaultdict

from starmart.llm.mixing import apportion, document_mix, mix_sources
from starmart.llm.tables import documents


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    left, open_, out = sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= 3 * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / total for s in open_}
        out |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return out


def check(docs, got):
    rows = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, size in rows.values():
        sizes[source] += size
    targets = expected_targets(sizes)
    got = got.collect()
    assert len(got) == len(rows)
    for r in got:
        source, size = rows[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and 0 <= r.taken <= 3 * size
        assert abs(r.target - targets[source]) <= 1e-6 * max(1, r.target)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 8 for s in sizes)


def test_documents_meet_targets(spark, data_dir):
    for size in ("sf0.01", "odd"):
        docs = documents(spark, f"{data_dir}/{size}")
        check(docs, document_mix(spark, f"{data_dir}/{size}"))


def test_small_and_odd_sources(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(500, "a"), (3, "b"), (0, "c"), (40, None), (900, "Z"), (7, ""), (1, "é"), (200, "a")])] + [(99, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    check(docs, mix_sources(docs))
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).collect() == []


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(8)
    for seats in (0, 1, 7, 100, 1001):
        weights = {f"p{i}": rng.choice([0, 1, rng.randrange(1, 50), rng.randrange(1, 90_000)]) + i / 1000 for i in range(12)}
        want = dict.fromkeys(weights, 0)
        for _ in range(seats):
            want[max(want, key=lambda p: weights[p] / (2 * want[p] + 1))] += 1
        parties = spark.createDataFrame([(p, float(w), seats) for p, w in weights.items()], "party string, weight double, seats long")
        assert {r.party: r.quota for r in apportion(parties, [], "weight", "seats").collect()} == want
