"""Passages that occur more than once in a corpus, found by relative Lempel-Ziv parsing.

Every text is parsed against blocks of all texts. Block borders depend only on
nearby words: the successive windows that share their least 8-word run form one
block, so equal passages fall into equal blocks wherever they stand. A block that
is indexed more than once points to the first place that holds it, or from there to the last. Where a block as a
whole is new but its 8-word run is not, as at the ends of a shared passage, the
block's windows are looked up one by one. Each text is then factored greedily: from
every place on, the text that agrees longest is the factor's reference. Only blocks
travel between machines, about one for every 15 words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import documents, stored
from starmart.llm.words import WORD_BYTE, find_words, mix, run_hashes, text_blocks, word_blocks

#: Words of the run that a block is built around.
RUN = 8
SPAN = ("start", "stop", "reference", "position")
FACTOR = ("start", "n", "reference", "position")
_FACTORS = pa.list_(pa.struct([(name, pa.int64() if name == "reference" else pa.int32()) for name in FACTOR]))
_PLACE = np.uint64((1 << 28) - 1)


def _least_runs(runs: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of each `width` successive values; the first of equal ones."""
    least = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    return (least & _PLACE).astype(np.int64)


def _parse(window: int):
    def run(batches):
        for part, words in word_blocks(batches, "text"):
            hashes, places = words.hashes(), np.arange(len(words.starts))
            counts = np.diff(words.first)
            whole = np.repeat(words.first[1:], counts) - places >= window
            if not whole.any():
                continue
            runs, windows = run_hashes(hashes, RUN), run_hashes(hashes, window)
            core = np.where(whole, _least_runs(runs, window - RUN + 1), -1)
            changes = np.flatnonzero(np.diff(core, prepend=-1, append=-1))
            low, high = changes[:-1], changes[1:] - 1
            low, high = low[core[low] >= 0], high[core[low] >= 0]
            texts = np.searchsorted(words.first, low, side="right") - 1
            block = mix(windows[low] + mix(windows[high] + (high - low).astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(texts)),
                    part.column(1).take(pa.array(texts)),
                    pa.array((low - words.first[texts]).astype(np.int32)),
                    pa.array((high - low + 1).astype(np.int32)),
                    pa.array(runs[core[low]].view(np.int64)),
                    pa.array(block.view(np.int64)),
                ],
                ["id", "tag", "start", "n", "core", "block"],
            )

    return run


def _windows(window: int):
    def run(batches):
        for part, words in word_blocks(batches, "text"):
            windows = run_hashes(words.hashes(), window).view(np.int64)
            blocks = part.column(part.schema.get_field_index("blocks"))
            fields = blocks.flatten()
            texts = np.repeat(np.arange(len(part)), blocks.value_lengths().to_numpy(zero_copy_only=False))
            start, n = fields.field("start").to_numpy(), fields.field("n").to_numpy()
            each = np.repeat(np.arange(len(start)), n)
            at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(texts[each])),
                    part.column(1).take(pa.array(texts[each])),
                    pa.array(at.astype(np.int32)),
                    fields.field("core").take(pa.array(each)),
                    fields.field("single").take(pa.array(each)),
                    pa.array(windows[words.first[texts[each]] + at]),
                ],
                ["id", "tag", "start", "core", "single", "window"],
            )

    return run


def greedy_factors(spans) -> list[tuple[int, int, int, int]]:
    """Factors ``(start, n, reference, position)`` that cover the same words as ``spans``.

    A span ``(start, stop, reference, position)`` says that those words also stand in the
    text ``reference`` from word ``position`` on. Spans that go on in one text are
    joined; then, from each place on, the longest one is taken.
    """
    matches, open_matches = [], {}
    for start, stop, reference, position in sorted(spans):
        match = open_matches.get((reference, position - start))
        if match and start <= match[1]:
            match[1] = max(match[1], stop)
        else:
            match = open_matches[reference, position - start] = [start, stop, reference, position]
            matches.append(match)
    factors, at, best = [], 0, None
    for match in [*matches, None]:
        if best and (match is None or match[0] > at):  # no other match goes on from here
            start, stop, reference, position = best
            if stop > at:
                factors.append((at, stop - at, reference, position + at - start))
                at = stop
            best = None
        if match:
            at = max(at, match[0]) if best is None else at
            best = match if best is None or match[1] > best[1] else best
    return factors


def _cut(column: str):
    def run(batches):
        for batch in batches:
            documents_, spans = batch.column(0), batch.column(1)
            for row, end, data, borders in text_blocks(documents_.field(column)):
                words = find_words(data, borders)
                inside = WORD_BYTE[data]
                keep = inside.copy()
                keep[1:] |= inside[:-1]  # one separator after each word
                full = borders[:-1][borders[1:] > borders[:-1]]
                keep[full] = inside[full]
                removed = np.zeros(end - row, dtype=np.int64)
                factors = [[] for _ in range(end - row)]
                part = spans.slice(row, end - row)
                for i in np.flatnonzero(part.is_valid().to_numpy(zero_copy_only=False)):
                    first, last = words.first[i], words.first[i + 1]
                    found = part[int(i)].values
                    factors[i] = greedy_factors(zip(*(found.field(name).to_numpy().tolist() for name in SPAN)))
                    for a, n, _, _ in factors[i]:
                        removed[i] += n
                        keep[words.starts[first + a] : words.starts[first + a + n] if first + a + n < last else borders[i + 1]] = False
                text, kept = np.where(inside, data, np.uint8(32))[keep], np.concatenate([[0], np.cumsum(keep)])[borders]
                yield pa.RecordBatch.from_arrays(
                    [
                        documents_.slice(row, end - row),
                        pa.array(np.diff(words.first)),
                        pa.array(removed),
                        pa.array([text[a:b].tobytes().rstrip(b" ") for a, b in zip(kept[:-1], kept[1:])], pa.binary()).cast(pa.string()),
                        pa.array([[dict(zip(FACTOR, f)) for f in own] for own in factors], _FACTORS),
                    ],
                    ["document", "n_words", "n_removed", "kept_text", "factors"],
                )

    return run


def _places(*more: str):
    """The first and the last place that hold something."""
    return F.min(F.struct("id", "start", *more)).alias("least"), F.max(F.struct("id", "start")).alias("greatest")


def _span(stop: str):
    """Words from ``start`` to ``stop``, and another place that holds them."""
    other = F.when((F.col("id") == F.col("least.id")) & (F.col("start") == F.col("least.start")), F.col("greatest"))
    other = other.otherwise(F.struct("least.id", "least.start"))
    return F.col("start"), F.expr(stop).alias("stop"), other["id"].alias("reference"), other["start"].alias("position")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Cut every passage of at least ``window`` words that also starts elsewhere.

    Words are compared unchanged; a passage that repeats within one text counts
    too, and every occurrence is cut. Returns one row per input row:
    ``document`` (the row as it was, whatever its columns), ``n_words``,
    ``n_removed``, ``kept_text``, the remaining words joined by single spaces, and
    ``factors``, what was cut: ``n`` words from word ``start`` on also stand in the text
    with the id ``reference`` (a hash of the text if it has none) from word ``position`` on.
    NULL and empty texts have no words and an empty ``kept_text``. Repeated rows
    are repeats of each other. Rows without an id are treated like any other.
    """
    text = F.col(text_col)
    keyed = [F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text)).alias("id"), F.hash(text).alias("tag")]
    texts = docs.select(*keyed, text.alias("text"))
    blocks = stored(texts.mapInArrow(_parse(window), "id long, tag int, start int, n int, core long, block long"), "blocks")
    # Lists of keys are stored before they are joined: Spark then splits a key that many texts share.
    cores = stored(blocks.groupBy("core").count().where("count > 1").select("core"), "cores")
    blocks = stored(blocks.join(cores, "core", "left_semi"), "shared-blocks")
    index = stored(blocks.groupBy("core", "block").agg(F.count("*").alias("times"), *_places("n", "tag")), "index")

    new = stored(index.groupBy("core").count().where("count > 1").select("core"), "new-cores")
    edges = index.join(new, "core", "left_semi").select("core", "least.*", F.expr("times = 1").alias("single"))
    edges = edges.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "n", "core", "single")).alias("blocks"))
    edges = texts.join(edges, ["id", "tag"]).select("id", "tag", "text", "blocks")
    windows = stored(edges.mapInArrow(_windows(window), "id long, tag int, start int, core long, single boolean, window long"), "windows")
    again = stored(windows.groupBy("core", "window").agg(F.count("*").alias("times"), *_places()).where("times > 1"), "shared-windows")
    found = windows.where("single").join(again, ["core", "window"]).select("id", "tag", *_span(f"start + {window}"))
    whole_blocks = blocks.join(index.where("times > 1").select("core", "block", "least", "greatest"), ["core", "block"])
    spans = whole_blocks.select("id", "tag", *_span(f"start + n + {window - 1}")).union(found)
    spans = spans.groupBy("id", "tag").agg(F.collect_list(F.struct(*SPAN)).alias("spans"))

    whole = docs.select(F.struct("*").alias("document"), *keyed).join(spans, ["id", "tag"], "left").select("document", "spans")
    schema = f"document {whole.schema['document'].dataType.simpleString()}, n_words long, n_removed long, kept_text string, factors array<struct<start: int, n: int, reference: long, position: int>>"
    return whole.mapInArrow(_cut(text_col), schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words, those in repeated passages, and a digest of the rest."""
    return remove_repeats(documents(spark, root)).select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
