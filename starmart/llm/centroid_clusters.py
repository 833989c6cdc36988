"""Clustering of vectors around centroids with exact integer distances.

Every vector keeps its dot product with each centroid. When centroids move, only
the components that changed are multiplied, and the change is added to the stored
products; the nearest centroid is then chosen anew. All sums are whole numbers, so
results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

#: Vectors are multiplied by this before they are rounded down.
SCALE = 64
#: Larger whole numbers could make a squared distance overflow 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components as whole numbers, of rows that can be clustered."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))  # false for NaN, which is the greatest
    usable = vectors.where((F.size(vector_col) == size) & fits)
    return usable.select(F.col(id_col).cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector"))


def first_centroids(rows: DataFrame, n: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the least SHA-256 digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.where("vec_id is not null").select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(n)
    return np.array([r.vector for r in chosen.collect()], dtype=np.int64)


def _assign(old: np.ndarray, new: np.ndarray):
    """Bring the stored dot products from the old centroids to the new ones and choose the nearest."""
    moves, norms = new - old, (new * new).sum(axis=1)

    def run(batches):
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            dots = batch.column(2).flatten().to_numpy().reshape(len(batch), -1).copy()
            for centroid, move in enumerate(moves):
                changed = np.flatnonzero(move)
                dots[:, centroid] += vectors[:, changed] @ move[changed]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = distances.argmin(axis=1)  # the first of equal ones
            borders = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(new))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.ListArray.from_arrays(borders, pa.array(dots.ravel())),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distances[np.arange(len(batch)), nearest]),
                ],
                ["vec_id", "vector", "dots", "cluster", "distance"],
            )

    return run


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, n_clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign vectors of ``size`` components to the nearest of ``n_clusters`` centroids.

    Components are taken as floor(64 * x). Centroids start as the vectors chosen by
    ``seed`` and move ``rounds`` times to the floor of their cluster's mean; an
    empty cluster keeps its centroid. Equal distances go to the lower number.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid``, one row per vector, repeated rows kept. Left out are
    vectors that are NULL, have another size, or a component that is NULL, not
    finite or 2**20 and more in magnitude. Rows without an id are clustered but
    never chosen as first centroids. Fewer vectors than clusters give fewer clusters.
    """
    rows = stored(whole_vectors(vectors, id_col, vector_col, size), "whole-vectors")
    new = first_centroids(rows, n_clusters, seed).reshape(-1, size)
    if not len(new):
        return rows.limit(0).selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "cast(vector as array<long>) centroid")
    old = np.zeros_like(new)
    state = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(new)))
    schema = "vec_id long, vector array<int>, dots array<long>, cluster int, distance long"
    for step in range(rounds + 1):
        state = stored(state.select("vec_id", "vector", "dots").mapInArrow(_assign(old, new), schema), "assigned-vectors")
        if step == rounds:
            break
        old, new = new, new.copy()
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(size)))
        for cluster, n, *total in sums.collect():  # one row per cluster
            new[cluster] = [s // n for s in total]

    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", F.expr("sum(cluster_inertia) over ()"))
    centroids = state.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(new)], "cluster int, centroid array<long>")
    clusters = inertia.join(centroids, "cluster")
    return state.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with a digest of the cluster's centroid."""
    clusters = cluster_vectors(read_table(spark, root, "embeddings"))
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
