"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations serve a whole signature: the first scatters a document's
shingles over a ring, the second, shifted by one place per coordinate, ranks
them. Shifting is reading the next entry of the ranked ring, so a shingle's
ranks for all coordinates are one slice of it. Documents whose signatures agree
in a whole band are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import documents, stored
from starmart.llm.words import Words, mix, run_hashes, word_blocks

#: 32 bands of 4 coordinates miss a pair of similarity 0.75 once in 190,000.
BANDS = 32
BAND_SIZE = 4
RING = 1 << 20
#: Shingles compared at once; larger groups are compared piece by piece.
GROUP_SHINGLES = 1 << 20


@lru_cache(maxsize=1)
def _ring() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each place its ranks under all shifts."""
    places = np.arange(RING, dtype=np.uint64)
    scatter = np.argsort(mix(places + np.uint64(1 << 40)))
    ranks = np.argsort(mix(places + np.uint64(1 << 41))).astype(np.uint32)
    size = BANDS * BAND_SIZE
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:size]]), size)


def signature(shingles: np.ndarray) -> np.ndarray:
    scatter, ranks = _ring()
    places = scatter[(shingles >> np.uint64(44)).astype(np.int64)]
    out = ranks[places[:2048]].min(axis=0)
    for at in range(2048, len(places), 2048):
        np.minimum(out, ranks[places[at : at + 2048]].min(axis=0), out=out)
    return out


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles; a text of fewer words has its whole sequence as one."""
    hashes = words.hashes()
    runs = run_hashes(hashes, size)
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= size:
            yield np.unique(runs[lo : hi - size + 1])
        elif hi > lo:
            yield run_hashes(hashes[lo:hi], int(hi - lo))[:1]
        else:
            yield hashes[:0]


def _sign(size: int):
    def run(batches):
        for part, words in word_blocks(batches, "text", lower=True):
            sets = list(shingle_sets(words, size))
            full = np.array([len(s) > 0 for s in sets])
            signs = np.array([signature(s) for s in sets if len(s)], dtype=np.uint32).reshape(-1, BANDS, BAND_SIZE)
            twos = signs.view(np.uint64)
            bands = mix(twos[:, :, 0] + mix(twos[:, :, 1] ^ np.arange(1, BANDS + 1, dtype=np.uint64)))
            borders = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(borders), pa.array(bands.ravel().view(np.int64))),
                ],
                ["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join the same sets as all such links would.

    Starting from a set, every set linked with it is reached once and then
    searched from in turn, against those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    borders = np.concatenate([[0], np.cumsum(sizes)])
    own = [codes[lo:hi] for lo, hi in zip(borders[:-1], borders[1:])]
    marks = np.zeros(codes.max() + 1, dtype=np.uint8)
    rest, links, front = np.arange(len(sets)), [], []
    left = np.ones(len(sets), dtype=bool)
    while len(rest):
        if not front:
            front = [rest[0]]
            left[rest[0]] = False
            rest = rest[1:]
            packed = None
            continue
        if packed is None or 2 * len(rest) < len(packed[0]):
            packed = rest, np.concatenate([own[i] for i in rest]), np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        i = front.pop()
        marks[own[i]] = 1
        shared = np.add.reduceat(marks[packed[1]], packed[2], dtype=np.int64)
        marks[own[i]] = 0
        near = packed[0][(100 * shared >= percent * (sizes[i] + sizes[packed[0]] - shared)) & left[packed[0]]]
        if len(near):
            left[near] = False
            links += [(i, j) for j in near]
            front += list(near)
            rest = rest[left[rest]]
    return links


def _compare(size: int, percent: int):
    def run(batches):
        group, ids, sets = None, [], []

        def links():
            found = spanning_links(sets, percent) if len(sets) > 1 else []
            ends = np.array([(ids[i], ids[j]) for i, j in found], dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for part, words in word_blocks(batches, "text", lower=True):
            keys = zip(*(part.column(k).to_pylist() for k in ("bucket", "low", "high")))
            for key, id_, shingles in zip(keys, part.column("id").to_pylist(), shingle_sets(words, size)):
                if key != group:
                    yield links()
                    group, ids, sets = key, [], []
                if len(shingles):
                    ids.append(id_)
                    sets.append(shingles)
        yield links()

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` percent.

    Words are compared with A-Z in lower case. Returns one row per document:
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id
    reachable over links, the document's own included) and ``kept`` (true for the
    document with that id). Documents without words, NULL texts included, have no
    shingles and link with nothing. Rows that share an id count as one document.
    A row without an id links with nothing, has no component and is kept.

    Equal shingle sets are merged before banding. A bucket's documents are
    compared in groups of bounded size that together cover all its pairs, so no
    bucket is cut short.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_sign(size), "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("first_id"))
    first = signed.join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    banded = first.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"), F.sum("n_shingles").alias("total"))
        .where("n > 1")
        .groupBy("n", "members", "total")  # buckets with the same documents are compared once
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("total") / F.lit(GROUP_SHINGLES)).cast("int").alias("parts"))
    )
    members = banded.join(buckets, "bucket").select("bucket", "id", "parts", F.expr("cast(pmod(xxhash64(id, 1), parts) as int)").alias("part"))
    members = members.select("bucket", "id", "part", F.explode(F.expr("case when parts = 1 then array(0) else filter(sequence(0, parts - 1), p -> p <> part) end")).alias("other"))
    groups = members.select("bucket", "id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    compared = texts.join(groups, "id").select("bucket", "low", "high", "id", "text")
    compared = compared.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    links = compared.mapInArrow(_compare(size, percent), "a long, b long")
    same = signed.join(classes, ["n_shingles", "set_a", "set_b"]).where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    component = connected_components(links.union(same)).withColumnRenamed("node", "id")
    return signed.join(component, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.expr("component is null").alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, one document of each marked as kept."""
    return near_duplicates(documents(spark, root))
