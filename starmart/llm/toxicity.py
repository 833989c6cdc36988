"""Toxic spans by a linear-chain conditional random field, and toxicity of whole texts.

The chain runs over the words of a sentence; each word is toxic or not. Its weights
come from hashed features of the word and its beginning, so inflected forms are
known too. Training words are labelled from labelled documents: a word of a toxic
document is toxic if one of its features is surely more frequent in toxic documents
than in others.
Forward and backward passes give each word's marginal probability; a text's score
rests on how many words are likely to be toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import held_out, labelled_texts
from starmart.llm.tables import documents, read_table
from starmart.llm.words import LETTER, Words, mix, word_blocks

BUCKETS = 1 << 18
#: Features of a word: the whole of it, and its first bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Labelled documents that are learned from, at most.
SAMPLE = 20_000
#: Words in a sentence, at most.
LONGEST = 64
#: Log-odds of a word with unseen features, towards which the common weight is drawn.
UNSEEN = -4.0
#: Least log-odds ratio of a feature that tells toxic documents, and the standard errors it must exceed that by.
TELLING = 1.0
ERRORS = 2.0
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


def features(words: Words) -> np.ndarray:
    """Hashed features of each word, one column each."""
    columns = [words.hashes(), *(mix(mix(words.beginnings(n)) + np.uint64(n)) for n in BEGINNINGS)]
    return np.stack([(c % np.uint64(BUCKETS)).astype(np.int32) for c in columns], axis=1)


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each sentence; none spans two texts, and long ones are cut."""
    stops = np.concatenate([[0], np.cumsum(_STOP[words.data])])
    new = np.diff(stops[words.starts], prepend=-1) != 0
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    places = np.arange(len(new))
    new |= (places - np.maximum.accumulate(np.where(new, places, 0))) % LONGEST == 0
    start = np.flatnonzero(new)
    return start, np.diff(start, append=len(words.starts))


def chain_logits(own: np.ndarray, start: np.ndarray, size: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word from the words up to it, and from those after it.

    ``own`` is each word's own log-odds and moves[i, j] the weight of state j after
    state i. All sentences advance together, one word at a time.
    """
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")
    before, after, odds = own.copy(), np.zeros_like(own), np.exp(moves)
    for t in range(1, longest):
        at = start[: active[t]] + t
        last = np.exp(np.clip(before[at - 1], -40, 40))
        before[at] += np.log((odds[0, 1] + odds[1, 1] * last) / (odds[0, 0] + odds[1, 0] * last))
    for t in range(longest - 1, 0, -1):
        at = start[: active[t]] + t
        later = np.exp(np.clip(own[at] + after[at], -40, 40))
        after[at - 1] = np.log((odds[1, 0] + odds[1, 1] * later) / (odds[0, 0] + odds[0, 1] * later))
    return before, after


def fit_chain(found: np.ndarray, toxic: np.ndarray, size: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights (the last one is for every word) and moves of greatest likelihood."""
    start = np.cumsum(size) - size
    inner = np.ones(len(toxic), dtype=bool)
    inner[start] = False
    at = np.flatnonzero(inner)
    params = np.zeros(BUCKETS + 5)
    params[-5] = UNSEEN
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        moves = params[-4:].reshape(2, 2)
        own = sum(params[column] for column in found.T) + params[-5]
        before, after = chain_logits(own, start, size, moves)
        wrong = 1 / (1 + np.exp(-np.clip(before + after, -50, 50))) - toxic
        slope = 1e-3 * params
        for column in found.T:
            slope[:BUCKETS] += np.bincount(column, weights=wrong, minlength=BUCKETS)
        slope[-5] += wrong.sum() + len(toxic) / 10 * (params[-5] - UNSEEN)
        last, later = before[at - 1], own[at] + after[at]
        pairs = np.stack([moves[0, 0] + 0 * last, moves[0, 1] + later, moves[1, 0] + last, moves[1, 1] + last + later])
        pairs = np.exp(pairs - pairs.max(axis=0))
        slope[-4:] += len(toxic) / 50 * params[-4:]
        slope[-4:] += (pairs / pairs.sum(axis=0)).sum(axis=1) - np.bincount(2 * toxic[at - 1].astype(int) + toxic[at].astype(int), minlength=4)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        params -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params[: BUCKETS + 1].astype(np.float32), params[-4:].reshape(2, 2)


def _document_counts(batches):
    """In how many documents of each label a feature is found."""
    counts = np.zeros((2, BUCKETS), dtype=np.int32)
    for part, words in word_blocks(batches, "text", lower=True, classes=LETTER):
        found = features(words)
        for i, label in enumerate(part.column(0).to_pylist()):
            counts[label, np.unique(found[words.first[i] : words.first[i + 1]])] += 1
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def _training_sentences(telling: np.ndarray):
    """Sentences with a telling feature, and a few of the others, as features and word labels."""

    def run(batches):
        for part, words in word_blocks(batches, "text", lower=True, classes=LETTER):
            found = features(words)
            marked = telling[found].any(axis=1)
            texts = np.repeat(np.arange(len(part)), np.diff(words.first))
            toxic = marked & (part.column(0).to_numpy()[texts] == 1)
            start, size = sentences(words)
            if not len(start):
                continue
            wanted = np.flatnonzero((np.add.reduceat(marked, start, dtype=int) > 0) | (words.hashes()[start] % np.uint64(50) == 0))
            inside = np.repeat(np.isin(np.arange(len(start)), wanted), size)
            parts = found[inside], toxic[inside], size[wanted].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], ["found", "toxic", "size"])

    return run


class Tagger:
    """The fitted chain; ``curve`` turns a text's figures into a score."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves, self.curve = weights, moves, np.zeros(6)

    def marginals(self, words: Words) -> np.ndarray:
        own = self.weights[features(words)].sum(axis=1, dtype=float) + self.weights[-1]
        before, after = chain_logits(own, *sentences(words), self.moves)
        return 1 / (1 + np.exp(-np.clip(before + after, -50, 50)))

    def figures(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        """Per text: a constant, expected toxic words and their share on two scales each, and the likeliest one."""
        sizes = np.diff(words.first)
        expected = np.diff(np.concatenate([[0], np.cumsum(marginals)])[words.first])
        most, full = np.zeros(len(sizes)), sizes > 0
        if full.any():
            most[full] = np.maximum.reduceat(marginals, words.first[:-1][full])
        expected = np.maximum(expected, 0)
        share = np.minimum(10 * expected / np.maximum(sizes, 20), 1)
        return np.stack([np.ones(len(sizes)), np.log1p(expected), np.log(expected + 0.05), share, np.log(sizes + 10.0), most], axis=1)

    def scores(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(figures @ self.curve, -50, 50)))

    def fit_curve(self, figures: np.ndarray, labels: np.ndarray) -> None:
        for _ in range(30):
            p = self.scores(figures)
            slope = figures.T @ (p - labels) + 0.01 * self.curve
            self.curve = self.curve - np.linalg.solve((figures.T * (p * (1 - p))) @ figures + 0.01 * np.eye(6), slope)


def _figures(tagger: Tagger):
    def run(batches):
        for part, words in word_blocks(batches, "text", lower=True, classes=LETTER):
            rows = tagger.figures(words, tagger.marginals(words))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "figures"])

    return run


def telling_features(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """Features that tell toxic documents, from the number of documents of each label that have them.

    The lower confidence bound of the smoothed log-odds ratio decides, for few labels
    as for many. If no feature of a toxic document reaches it, the best ones count.
    """
    cells = [n + 0.5 for n in (toxic, n_toxic - toxic, clean, n_clean - clean)]
    ratio = np.log(cells[0] / cells[1]) - np.log(cells[2] / cells[3])
    bound = np.where(toxic > 0, ratio - ERRORS * np.sqrt(sum(1 / n for n in cells)), -np.inf)
    return (toxic > 0) & (bound >= min(TELLING, bound.max()))


def fit_tagger(labelled: DataFrame) -> Tagger | None:
    """Fit on a bounded table of ``label`` (0 or 1) and ``text``; None if it lacks a label or toxic texts have no words."""
    totals = labelled.select("label", "text").repartition(8).mapInArrow(_document_counts, "counts binary").collect()
    clean, toxic = sum((np.frombuffer(r["counts"], dtype=np.int32).reshape(2, BUCKETS) for r in totals), np.zeros((2, BUCKETS), dtype=np.int64))
    n_clean, n_toxic = np.bincount([r["label"] for r in labelled.select("label").collect()], minlength=2)
    if not n_clean or not toxic.any():
        return None
    telling = telling_features(clean, toxic, n_clean, n_toxic)
    rows = labelled.select("label", "text").mapInArrow(_training_sentences(telling), "found binary, toxic binary, size binary").collect()
    rows.sort()
    found = np.frombuffer(b"".join(r["found"] for r in rows), dtype=np.int32).reshape(-1, 1 + len(BEGINNINGS))
    marked = np.frombuffer(b"".join(r["toxic"] for r in rows), dtype=bool).astype(float)
    size = np.frombuffer(b"".join(r["size"] for r in rows), dtype=np.int32)
    del rows
    tagger = Tagger(*fit_chain(found, marked, size.astype(np.int64)))
    rows = sorted(labelled.select("label", "text").mapInArrow(_figures(tagger), "label int, figures binary").collect())
    tagger.fit_curve(np.stack([np.frombuffer(r["figures"]) for r in rows]), np.array([r["label"] for r in rows], dtype=float))
    return tagger


def toxic_spans(words: Words, toxic: np.ndarray) -> pa.ListArray:
    """Character offsets of each text's runs of toxic words."""
    edge = np.zeros(len(toxic) + 1, dtype=bool)
    edge[words.first] = True
    before, after = np.concatenate([[False], toxic[:-1]]), np.concatenate([toxic[1:], [False]])
    first = np.flatnonzero(toxic & (~before | edge[:-1]))
    last = np.flatnonzero(toxic & (~after | edge[1:]))
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    offset = characters[words.borders[np.searchsorted(words.first, first, side="right") - 1]]
    sides = [pa.array((characters[at] - offset).astype(np.int32)) for at in (words.starts[first], words.ends[last])]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.first).astype(np.int32)), pa.StructArray.from_arrays(sides, ["start", "stop"]))


def _tag(tagger: Tagger):
    def run(batches):
        for part, words in word_blocks(batches, "text", lower=True, classes=LETTER):
            marginals = tagger.marginals(words)
            scores = tagger.scores(tagger.figures(words, marginals))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), toxic_spans(words, marginals >= 0.5)], ["document", "score", "toxic_spans"])

    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """Probability that each whole text is toxic, and where.

    ``labelled`` is a bounded table of ``label`` (0 or 1) and ``text``. Returns one
    row per input row: ``document`` (the row as it was, whatever its columns),
    ``score`` and ``toxic_spans``, the character offsets of toxic words. NULL and
    empty texts have no spans and the score of a text without toxic words. Without
    labelled texts of both kinds there is nothing to compare, and every score is 0.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"))
    spans = "array<struct<start: int, stop: int>>"
    tagger = fit_tagger(labelled)
    if tagger is None:
        return rows.select("document", F.lit(0.0).alias("score"), F.expr(f"cast(array() as {spans})").alias("toxic_spans"))
    return rows.mapInArrow(_tag(tagger), f"document {rows.schema['document'].dataType.simpleString()}, score double, toxic_spans {spans}")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score_toxicity`` learned from the labels of documents that are not held out."""
    return score_toxicity(docs, labelled_texts(docs, labels, "toxic", SAMPLE))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a score of 0.7 or more counts as toxic."""
    scored = score_documents(documents(spark, root), read_table(spark, root, "labels"))
    scored = scored.select("document.doc_id", "score", "toxic_spans")
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", F.expr("int(score >= 0.7)").alias("predicted"), "toxic_spans")
