"""Vector links against a comparison of all pairs."""

import math

import numpy as np

from starmart.llm.tables import read_table
from starmart.llm.vector_dedup import embedding_groups, link_vectors, similar
from tests.llm.test_minhash_dedup import components


def all_pairs(rows, least=0.93):
    units = {}
    for i, vector, label in rows:
        if vector and label is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            v = np.array(vector, dtype=float) / max(map(abs, vector))
            units[i] = (label, v / np.linalg.norm(v))
    links = [(a, b) for a, (k, x) in units.items() for b, (m, y) in units.items() if a < b and k == m and len(x) == len(y) and x @ y >= least]
    top = components([r[0] for r in rows], links)
    return {i: (sum(i in link for link in links), top[i], top[i] == i) for i in top}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_embeddings_match_all_pairs(spark, data_dir):
    for size in ("sf0.01", "odd"):
        rows = read_table(spark, f"{data_dir}/{size}", "embeddings").select("vec_id", "embedding", "label").collect()
        assert result(embedding_groups(spark, f"{data_dir}/{size}")) == all_pairs(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [2.0, 0.1], [1.0, 0.4], [1.0, 0.0, 0.0], [1e-300, 0.0], [1e300, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(50, [1.0, 0.0], None), (51, [1.0, 0.0], 2), (52, [1.0, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert result(link_vectors(table)) == all_pairs(rows)
    assert link_vectors(table.limit(0)).collect() == []
    assert [tuple(r) for r in link_vectors(table.where("vec_id = 52").union(table.where("vec_id = 52"))).collect()] == [(52, 1, 52, True)] * 2


def test_no_similar_pair_is_missed():
    rng = np.random.default_rng(9)
    a = np.repeat(rng.normal(size=(40, 48)), 6, axis=0) + rng.normal(size=(240, 48)) * 0.25
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    rotation = np.linalg.eigh(a.T @ a)[1][:, ::-1]
    for least in (0.0, 0.9, 0.95):
        assert set(zip(*similar(a, a, rotation, least))) == set(zip(*np.nonzero(a @ a.T >= least)))
