"""Near-duplicate vectors by a tiled comparison in the order of principal components.

Vectors of one label are sorted along their first principal component and cut into
tiles; tiles too far apart on it are never compared. Within a pair of tiles the
leading components are multiplied first. What the others can still add is at most
the product of the norms that remain, so most pairs end there; the rest are decided
by their full cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import read_table, stored

#: Vectors in a tile.
TILE = 1024
#: Vectors that the principal components are computed from, at most; they decide the order, not the result.
SAMPLE = 10_000
#: Components multiplied at a time.
STEP = 16


def _matrix(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Unit vectors by their number of components, with their rows; unusable ones are left out."""
    out = {}
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        with np.errstate(all="ignore"):
            units = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares in range
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
        fit = np.isfinite(values).all(axis=1) & np.isfinite(units).all(axis=1)
        out[int(size)] = rows[fit], units[fit]
    return out


def principal_components(sample: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components, the rotation onto the principal ones, from a bounded sample."""
    column = pa.array([r[0] for r in sample.collect()], pa.list_(pa.float64()))
    return {size: np.linalg.eigh(units.T @ units)[1][:, ::-1] for size, (_, units) in _matrix(column).items()}


def _place(rotations: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            places, sizes = np.full(len(batch), np.nan), np.zeros(len(batch), dtype=np.int32)
            for size, (rows, units) in _matrix(batch.column(2)).items():
                places[rows], sizes[rows] = units @ rotations.get(size, np.eye(size))[:, 0], size
            usable = pa.array(places, mask=np.isnan(places))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), usable], ["id", "label", "vector", "size", "place"])

    return run


def _pack(batches):
    """Rows sorted by label, size and place as tiles of one label and size each."""
    tile = TaskContext.get().partitionId() << 32
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 3)])
        cuts = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(batch)]):
            for at in range(low, high, TILE):
                part = batch.slice(at, min(TILE, high - at))
                places = part.column(4).to_numpy()
                values = part.column(2).flatten().to_numpy().tobytes()
                tile += 1
                rows = [[tile], [part.column(1)[0].as_py()], [part.column(3)[0].as_py()], [places.min()], [places.max()], [part.column(0).to_pylist()], [values]]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], ["tile", "label", "size", "low", "high", "ids", "vectors"])


def similar(a: np.ndarray, b: np.ndarray, rotation: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` whose cosine is at least ``least``."""
    x, y = a @ rotation, b @ rotation
    done, size = np.zeros((len(a), len(b))), a.shape[1]
    left = right = np.zeros(0, dtype=np.int64)
    for at in range(0, size, STEP):
        done += x[:, at : at + STEP] @ y[:, at : at + STEP].T
        rest = np.outer(np.linalg.norm(x[:, at + STEP :], axis=1), np.linalg.norm(y[:, at + STEP :], axis=1))
        left, right = np.nonzero(done + rest >= least - 1e-9)
        if len(left) < done.size / 50:
            break
    found = [np.zeros(0, dtype=bool)]
    for at in range(0, len(left), 1 << 16):
        part = slice(at, at + (1 << 16))
        found.append(np.einsum("ij,ij->i", a[left[part]], b[right[part]]) >= least)
    found = np.concatenate(found)
    return left[found], right[found]


def _smallest_reachable(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each node reaches over the links a - b."""
    out = np.arange(nodes)
    while True:
        least = np.minimum(out[a], out[b])
        new = out.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == out).all():
            return out
        out = new


def _compare(rotations: dict[int, np.ndarray], least: float, kind: str):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                (own, a), (other, b) = ((r, u) for r, u in (_units(row[v], size, kind) for v in ("vectors", "other_vectors")))
                same = row["tile"] == row["other_tile"]
                left, right = similar(a, b, rotations.get(size, np.eye(size)), least)
                if same:
                    left, right = left[left < right], right[left < right]
                right = right if same else right + len(a)
                ids = row["ids"] if same else row["ids"] + row["other_ids"]
                order = np.argsort(np.array(ids), kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                first = order[_smallest_reachable(len(ids), rank[left], rank[right])][rank]
                links = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
                for tile, at, n in ((row["tile"], 0, len(a)), (row["other_tile"], len(a), 0 if same else len(b))):
                    linked = at + np.flatnonzero(links[at : at + n])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(linked), tile)),
                            pa.array((linked - at).astype(np.int32)),
                            pa.array(links[linked]),
                            pa.array([ids[i] for i in linked], pa.int64()),
                            pa.array([ids[i] for i in first[linked]], pa.int64()),
                        ],
                        ["tile", "pos", "n_links", "id", "first_id"],
                    )

    return run


def _units(values: bytes, size: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(values, dtype=kind)
    return _matrix(pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, size, dtype=np.int32)), pa.array(values)))[size]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, its own included)
    and ``kept`` (true for the vector with that id). Rows without a label or id, and
    vectors that are NULL, empty, zero or have a NULL or non-finite component, link
    with nothing. Vectors of different lengths are never linked. Rows that share an
    id are one node of the graph, but each counts its own links.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    rotations = principal_components(rows.select("vector", "id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector"))
    kind = "float32" if "float" in vectors.schema[vector_col].dataType.simpleString() else "float64"
    full = F.forall("vector", lambda x: x.isNotNull())
    rows = rows.withColumn("vector", F.when(full, F.col("vector")).cast("array<float>" if kind == "float32" else "array<double>"))
    schema = f"id long, label long, vector {rows.schema['vector'].dataType.simpleString()}, size int, place double"
    placed = stored(rows.mapInArrow(_place(rotations), schema), "placed-vectors")
    usable = placed.where("id is not null and label is not null and place is not null")
    parts = max(1, -(-usable.count() // TILE))
    packed = usable.repartitionByRange(parts, "label", "size", "place", "id").sortWithinPartitions("label", "size", "place", "id")
    tiles = stored(packed.mapInArrow(_pack, "tile long, label long, size int, low double, high double, ids array<long>, vectors binary"), "tiles")

    spans = tiles.select("tile", "label", "size", "low", "high")
    others = spans.toDF("other_tile", "label", "size", "other_low", "other_high")
    gap = (2 - 2 * least) ** 0.5 + 1e-6 if least < 1 else 1e-6
    near = spans.join(others, ["label", "size"]).where(f"tile <= other_tile and other_low - high <= {gap} and low - other_high <= {gap}")
    pairs = near.select("tile", "other_tile").join(tiles.select("tile", "size", "ids", "vectors"), "tile")
    pairs = pairs.join(tiles.select(F.col("tile").alias("other_tile"), F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors")), "other_tile")
    compared = pairs.repartition("tile", "other_tile").mapInArrow(_compare(rotations, least, kind), "tile long, pos int, n_links long, id long, first_id long")
    compared = stored(compared, "linked-vectors")

    component = connected_components(compared.select("id", "first_id")).withColumnRenamed("node", "id")
    counts = compared.groupBy("tile", "pos").agg(F.sum("n_links").alias("n_links"))
    indexed = tiles.select("tile", F.posexplode("ids").alias("pos", "id")).join(counts, ["tile", "pos"], "left").select("id", "n_links")
    unusable = placed.where("id is null or label is null or place is null").select("id", F.lit(None).cast("long").alias("n_links"))
    return indexed.union(unusable).join(component, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"), F.expr("component is null").alias("kept")
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links between the embeddings of each label, one vector of each group marked as kept."""
    return link_vectors(read_table(spark, root, "embeddings"))
