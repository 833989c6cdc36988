"""Language of whole texts by nearest centroid over TF-IDF vectors of letter n-grams.

Each language is described by a few centroids, clustered from a bounded sample of
its texts, so that different kinds of text in one language each have their own.
A text takes the language of the centroid with the greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import held_out
from starmart.llm.tables import documents
from starmart.llm.words import LETTER, LOWER, text_blocks

FEATURES = 4096
UNKNOWN = "und"
_LETTERS = np.where(LETTER, LOWER, np.uint8(32))


def gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed 3-byte grams for up to 128 texts at a time; words carry a space at each end."""
    for _, _, data, borders in text_blocks(column):
        for at in range(0, len(borders) - 1, 128):
            own = borders[at : at + 129]
            sizes = np.diff(own)
            texts = np.repeat(np.arange(len(sizes)), sizes)
            spaced = np.full(own[-1] - own[0] + 2 * len(sizes), 32, dtype=np.uint32)
            places = np.arange(own[-1] - own[0]) + 2 * texts + 1
            spaced[places] = _LETTERS[data[own[0] : own[-1]]]
            middle = places[spaced[places] != 32]
            grams = spaced[middle - 1] | spaced[middle] << 8 | spaced[middle + 1] << 16
            hashed = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
            rows = np.repeat(np.arange(len(sizes)), sizes + 2)[middle]
            yield np.bincount(rows * FEATURES + hashed, minlength=len(sizes) * FEATURES).reshape(-1, FEATURES)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts.astype(np.float32)) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` unit centroids of unit vectors, and the least cosine of each one's members."""
    chosen = [int((points @ points.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(points)):
        chosen.append(int((points @ points[chosen].T).max(axis=1).argmin()))
    centres = points[chosen]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    cosines = points @ centres.T
    own = cosines.argmax(axis=1)
    return centres, np.array([cosines[own == i, i].min(initial=1.0) for i in range(len(centres))])


def _document_frequencies(batches):
    found, n = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for counts in gram_counts(batch.column(0)):
            found += (counts > 0).sum(axis=0)
            n += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate([[n], found]))], ["gram", "n"])


def _fit(idf: np.ndarray, k: int):
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate([vectors(c, idf) for c in gram_counts(pa.array(rows["text"], pa.string()))])
        centres, least = cluster(points, k)
        return pd.DataFrame({"lang": key[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "least": least.astype(float)})

    return run


def _predict(languages: list[str], idf: np.ndarray, centres: np.ndarray, least: np.ndarray):
    names = np.array(languages, dtype=object)

    def run(batches):
        for batch in batches:
            best, score = [], []
            for counts in gram_counts(batch.column(1)):
                cosines = vectors(counts, idf) @ centres.T
                best.append(cosines.argmax(axis=1))
                score.append(cosines.max(axis=1))
            best, score = (np.concatenate([np.zeros(0), *x]) for x in (best, score))
            best = best.astype(int)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1).astype(float)), pa.array(score < least[best])],
                ["row", "lang_pred", "score", "rejected"],
            )

    return run


def identify_languages(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 400, k: int = 4) -> DataFrame:
    """Predict the language of each whole text in ``docs``.

    ``known`` has an id, a text and ``lang`` to learn from: gram frequencies come
    from all of its rows, centroids from about ``sample`` rows per language, chosen
    by a hash of id and text. Rows without a language or text are ignored.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid, 0
    to 1) and ``rejected``: true if the text is farther from that centroid than
    every text it was built from. ``lang_pred`` is the nearest language even then,
    and ``und`` with score 0 if the text is NULL or has no letter, or if there was
    nothing to learn from.
    """
    known = known.where("lang is not null").where(F.col(text_col).isNotNull())
    known = known.select("lang", F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    out = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not sizes:
        return out.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    found = {r["gram"]: r["n"] for r in known.select("text").mapInArrow(_document_frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((1 + found[-1]) / (1 + np.array([found[i] for i in range(FEATURES)]))).astype(np.float32) + np.float32(0.1)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = known.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    fitted = chosen.groupBy("lang").applyInPandas(_fit(idf, k), "lang string, centre binary, least double").collect()
    fitted.sort(key=lambda r: (r["lang"], r["centre"]))
    if not fitted:
        fitted = [{"lang": min(sizes), "centre": np.ones(FEATURES, np.float32).tobytes(), "least": 1.0}]
    centres = np.stack([np.frombuffer(r["centre"], dtype=np.float32) for r in fitted])
    guess = _predict([r["lang"] for r in fitted], idf, centres, np.array([r["least"] for r in fitted]))
    row = F.struct("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = f"row struct<doc_id: {docs.schema[id_col].dataType.simpleString()}, letters: boolean>, lang_pred string, score double, rejected boolean"
    guessed = out.select(row.alias("row"), "text").mapInArrow(guess, schema)
    return guessed.select(
        "row.doc_id",
        F.when(F.col("row.letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("row.letters"), F.col("score")).otherwise(0.0).alias("score"),
        F.expr("rejected or not row.letters").alias("rejected"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, root)
    found = identify_languages(docs, docs.where(~held_out("doc_id", 4, 2)))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected")
