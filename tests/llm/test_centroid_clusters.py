"""Clusters against distances worked out vector by vector in Python integers."""

import hashlib
import math
import random

import pytest

from starmart.llm.centroid_clusters import cluster_vectors, embedding_clusters
from starmart.llm.tables import read_table


def expected(rows, size, n_clusters, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 2**20 for x in v)]
    seeds = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in seeds[:n_clusters]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((gap(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in set(own):
            members = [v for (_, v), k in zip(kept, own) if k == j]
            centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    sums = {j: sum(d for _, k, d in found if k == j) for _, j, _ in found}
    return sorted(((i, j, d, sums[j], sum(sums.values()), centroids[j]) for i, j, d in found), key=str)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_embeddings(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    want = expected([(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()], 64, 16)
    got = [tuple(r) for r in embedding_clusters(spark, root).collect()]
    assert sorted(got, key=str) == sorted(((*w[:5], hashlib.sha256(",".join(map(str, w[5])).encode()).hexdigest()) for w in want), key=str)


def test_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, 1.0, 7.75, -1e5]) for _ in range(3)]) for i in range(200)]
    rows += [(0, rows[0][1]), (0, rows[0][1]), (None, [1.0, 1.0, 1.0]), (300, None), (301, []), (302, [1.0, None, 2.0]), (303, [1.0, 2.0])]
    rows += [(304, [math.nan, 0.0, 0.0]), (305, [math.inf, 0.0, 0.0]), (306, [1e30, 0.0, 0.0]), (307, [0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*r, "x", 5, 0) for r in rows], "vec_id long, embedding array<double>, cluster string, dots long, vector int")
    for data, n in ((df, 5), (df.repartition(7), 5), (df.where("vec_id < 3"), 16)):
        got = cluster_vectors(data, size=3, n_clusters=n).collect()
        assert sorted(map(tuple, got), key=str) == expected([(r.vec_id, r.embedding) for r in data.collect()], 3, n)
    assert cluster_vectors(df.limit(0), size=3).collect() == []
