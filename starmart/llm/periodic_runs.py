"""Runs of words that repeat with a fixed period, found on diagonals of equal words.

An earlier occurrence of a word, ``lag`` words back, extends the match on the
diagonal of that lag by one, or starts a new one; a diagonal that ends with a
sufficient length is a run. A common word has too many earlier occurrences to
follow them all. But within a run of period p, the ``reach`` words from any word on
(p <= reach) last occurred exactly p words back: a nearer copy would mean a smaller
period. So for each reach of 1, 2, 4, ... words, only the last occurrence of the words
that begin there extends a diagonal, and only if its lag is over half the reach and
within it. Every run is found once, at its smallest period, and work grows with the
number of words times its logarithm, whatever the text repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import Words, mix, word_blocks

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: Words, least_length: int = 6, least_periods: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (within the block), length and period of every run, by first word and period."""
    counts = np.diff(words.first)
    # Equal values mean equal words of one text; matches never cross the border of a text.
    grams = mix(words.hashes() + mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts)))
    found, reach = [np.zeros((3, 0), dtype=np.int64)], 1
    left = np.arange(len(grams))
    while len(left):
        order = np.argsort(grams[left], kind="stable")
        twins = grams[left[order[1:]]] == grams[left[order[:-1]]]
        lags = np.zeros(len(left), dtype=np.int64)
        lags[order[1:][twins]] = (left[order[1:]] - left[order[:-1]])[twins]

        near = np.flatnonzero((lags > reach // 2) & (lags <= reach))
        at, lag = left[near], lags[near]
        ends = np.flatnonzero((np.diff(at, append=-1) != 1) | (np.diff(lag, append=-1) != 0))
        matched = np.diff(ends, prepend=-1)
        period = lag[ends]
        length = matched + reach - 1 + period
        full = length >= np.maximum(least_length, least_periods * period)
        found.append(np.stack([at[ends] - matched + 1 - period, length, period])[:, full])

        # Words that begin a repeated stretch of twice the reach begin a repeated one of this reach too.
        repeated = np.zeros(len(left), dtype=bool)
        repeated[order[1:][twins]] = repeated[order[:-1][twins]] = True
        grams = mix(grams[:-reach] * np.uint64(3) + grams[reach:])
        left = left[repeated]
        left = left[left < len(grams)]
        reach *= 2
    found = np.concatenate(found, axis=1)
    return tuple(found[:, np.lexsort((found[2], found[0]))])


def _find(text: str, least_length: int, least_periods: int):
    def run(batches):
        for part, words in word_blocks((pa.RecordBatch.from_struct_array(b.column(0)) for b in batches), text):
            start, length, period = find_runs(words, least_length, least_periods)
            texts = np.searchsorted(words.first, start, side="right") - 1
            edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept_text = words.joined(np.cumsum(edges[:-1]) == 0)
            runs = pa.StructArray.from_arrays([pa.array(start - words.first[texts]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            borders = np.searchsorted(texts, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.to_struct_array(), pa.ListArray.from_arrays(pa.array(borders), runs), kept_text], ["document", "runs", "kept_text"])

    return run


def find_periodic_runs(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Find stretches of words that repeat with a fixed period in every text.

    A run is as long as its smallest period holds, at least ``least_length`` words
    and ``least_periods`` periods. Returns one row per input row: ``document`` (the
    row as it was, whatever its columns), ``runs`` (an array of ``start``, counted in
    words from 0, ``length`` and ``period``, ordered by start and period) and
    ``kept_text``, the text's words joined by single spaces, without those that
    repeat an earlier period of a run. NULL and empty texts have no runs and an
    empty ``kept_text``.
    """
    whole = docs.select(F.struct("*").alias("document"))
    schema = f"document {whole.schema['document'].dataType.simpleString()}, runs {RUNS}, kept_text string"
    return whole.mapInArrow(_find(text_col, least_length, least_periods), schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its number of runs, the longest (the first of equal ones), and digests of all runs and of the text without repeats."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as before, -r.period as shorter)))")
    return (
        find_periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "document.doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.expr("-longest.before").alias("start"),
            "longest.length",
            F.expr("-longest.shorter").alias("period"),
            F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
            F.sha2(F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"), 256).alias("runs_sha256"),
            F.sha2("kept_text", 256).alias("collapsed_sha256"),
        )
    )
