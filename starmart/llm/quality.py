"""Quality of whole texts: random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random vector and sums, over all texts,
the random vectors of its neighbours: words used alike get similar vectors. A text is the mean of its words' vectors plus a few figures on how they
spread. A two-layer network turns that into a probability, calibrated by a
temperature fitted on part of the sample that the network did not see.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import held_out, labelled_texts
from starmart.llm.tables import documents, read_table
from starmart.llm.words import LETTER_CLASS, mix, word_blocks

BUCKETS = 8192
WIDTH = 64
#: Entries of a random vector that are 1 or -1; the others are 0.
FILLED = 4
HIDDEN = 32
#: Labelled documents that are learned from, at most.
SAMPLE = 20_000

#: Parts that the sums of all words are split into, to be added up by separate tasks.
PARTS = 64

_DRAWS = mix(np.arange(BUCKETS * FILLED, dtype=np.uint64)).reshape(BUCKETS, FILLED)
_PLACES = (_DRAWS % np.uint64(WIDTH)).astype(np.int64)
_SIGNS = np.where(_DRAWS >> np.uint64(63), 1.0, -1.0)


def index_vectors() -> np.ndarray:
    out = np.zeros((BUCKETS, WIDTH), dtype=np.float32)
    for k in range(FILLED):
        np.add.at(out, (np.arange(BUCKETS), _PLACES[:, k]), _SIGNS[:, k])
    return out


def _buckets(words) -> np.ndarray:
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)


def _neighbours(batches):
    """Sum of the random vectors of each word's two neighbours on either side, in parts.

    The sums are whole numbers, so the order in which tasks add them changes nothing.
    """
    total = np.zeros(BUCKETS * WIDTH)
    for part, words in word_blocks(batches, "text", classes=LETTER_CLASS):
        own, texts = _buckets(words), np.repeat(np.arange(len(part)), np.diff(words.first))
        for step in (1, 2):
            a, b = own[:-step], own[step:]
            same = texts[:-step] == texts[step:]
            a, b = a[same], b[same]
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            places, signs = a[:, None] * WIDTH + _PLACES[b], _SIGNS[b]
            total += np.bincount(places.ravel(), weights=signs.ravel(), minlength=len(total))
    yield _parts(dict(enumerate(np.split(total.astype(np.int64), PARTS))))


def _parts(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["part", "sums"])


def _add_up(batches):
    sums = {}
    for batch in batches:
        for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[part] = sums.get(part, 0) + np.frombuffer(values.as_buffer(), dtype=np.int64)
    yield _parts(sums)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of length 1 for all words of the column ``text``, one for each bucket of words.

    Each task sends sums of a fixed size, and the result has that size too,
    whatever the number of texts.
    """
    schema = "part int, sums binary"
    parts = texts.select("text").mapInArrow(_neighbours, schema).repartition(PARTS, "part").mapInArrow(_add_up, schema).collect()
    sums = {r["part"]: np.frombuffer(r["sums"], dtype=np.int64) for r in parts}
    empty = np.zeros(BUCKETS * WIDTH // PARTS, dtype=np.int64)
    vectors = np.concatenate([sums.get(i, empty) for i in range(PARTS)]).reshape(BUCKETS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def pooled(words, vectors: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """One row of figures for each text; zeros for a text without words."""
    own = _buckets(words)
    out = np.zeros((len(words.first) - 1, WIDTH + 4), dtype=np.float32)
    for i, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
        if hi > lo:
            counts = np.bincount(own[lo:hi], minlength=0)
            used = np.flatnonzero(counts)
            share = (counts[used] / (hi - lo)).astype(np.float32)
            out[i, :WIDTH] = share @ vectors[used]
            out[i, WIDTH] = np.linalg.norm(share @ indexes[used])
            out[i, WIDTH + 1 :] = len(used) / (hi - lo), share.max(), np.log1p(hi - lo) / 10
    return out


class Network:
    """Two layers, trained by Adam on standardised figures."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.centre, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        order = rng.permutation(len(x))
        rest, learned = order[: len(x) // 5], order[len(x) // 5 :]
        self.layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        means, squares = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        z = (x - self.centre) / self.spread
        for step in range(1, steps + 1 if len(learned) else 1):
            rows = learned[rng.integers(0, len(learned), 256)]
            hidden = np.maximum(z[rows] @ self.layers[0] + self.layers[1], 0)
            error = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - y[rows]) / len(rows)
            back = np.outer(error, self.layers[2]) * (hidden > 0)
            for i, slope in enumerate((z[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                slope = slope + 1e-4 * self.layers[i]
                means[i] += 0.1 * (slope - means[i])
                squares[i] += 0.001 * (slope**2 - squares[i])
                self.layers[i] -= 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
        if len(rest):
            logits, own = self.logits(x[rest]), 2 * y[rest] - 1
            tried = np.geomspace(0.25, 8, 60)
            self.temperature = float(tried[np.argmin([np.logaddexp(0, -own * logits / t).mean() for t in tried])])

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.spread @ self.layers[0] + self.layers[1], 0)
        return hidden @ self.layers[2] + self.layers[3]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _pool(vectors: np.ndarray):
    def run(batches):
        indexes = index_vectors()
        for part, words in word_blocks(batches, "text", classes=LETTER_CLASS):
            figures = pooled(words, vectors, indexes)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([f.tobytes() for f in figures], pa.binary())], ["label", "figures"])

    return run


def _score(vectors: np.ndarray, network: Network):
    def run(batches):
        indexes = index_vectors()
        for part, words in word_blocks(batches, "text", classes=LETTER_CLASS):
            scores = network.probabilities(pooled(words, vectors, indexes))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores.astype(float))], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each whole text is of good quality.

    The word vectors come from all of ``docs`` and need no labels. ``labelled`` has ``label`` (0 or 1) and ``text``; it must be bounded, since the
    network is fitted in one place. Returns ``doc_id`` and ``score``, one row per
    input row. NULL and empty texts share one score, that of a text without words.
    Without labelled texts every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vectors = word_vectors(texts)
    rows = labelled.select("label", "text").mapInArrow(_pool(vectors), "label int, figures binary").collect()
    if not rows:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    rows.sort(key=lambda r: (r["figures"], r["label"]))
    network = Network(np.stack([np.frombuffer(r["figures"], dtype=np.float32) for r in rows]).astype(float), np.array([r["label"] for r in rows], dtype=float))
    return texts.mapInArrow(_score(vectors, network), f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = documents(spark, root)
    scored = score_quality(docs, labelled_texts(docs, read_table(spark, root, "labels"), "quality", SAMPLE))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
