"""Benchmark items that leaked into documents, even if edited or paraphrased.

Runs of three words are seeds: those that few benchmark items share, and the rarest
ones of every stretch of an item, so that a passage shared by many items is found
too. Two seeds of one item near each other in a document make it worth aligning: the
Smith-Waterman score of the item against that part of the document tells how much of
it is there, whatever words were changed, added or left out.

A few edits can break every run of a short item. Its seeds are pairs of words, next
to each other or with one word between. An alignment of n words that reaches half of
the full score has at least n / 2 - 1 such pairs, since wider gaps cost it too much;
documents with fewer need no alignment.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import documents, read_table, stored
from starmart.llm.words import LETTER_OR_DIGIT, mix, run_hashes, split_characters, word_blocks

SEED = 3
#: Items of fewer words are found by pairs of words; up to WHOLE words count only if copied exactly.
SHORT = 15
WHOLE = 3
#: A run found in more benchmark items than this is a seed only where an item has few rarer ones.
RARE = 5
#: Runs in a stretch of an item, at most.
STRETCH = 64
#: Bits of a table that tells most other runs from seeds before any join; its size is fixed.
BITS = 23
#: Words around the expected place of an item that are aligned too.
MARGIN = 12


def _blocks(batches):
    for part, words in word_blocks(batches, "text", lower=True, classes=LETTER_OR_DIGIT):
        yield part, split_characters(words)


def _words(batches):
    for part, words in _blocks(batches):
        hashes = words.hashes()
        rows = [hashes[lo:hi].tobytes() for lo, hi in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], ["item_id", "item"])


def _runs(batches):
    for batch in batches:
        for item, words in zip(*(c.to_pylist() for c in batch.columns)):
            runs = run_hashes(np.frombuffer(words, dtype=np.uint64), SEED)[: max(0, len(words) // 8 - SEED + 1)]
            text = int.from_bytes(hashlib.blake2b(words, digest_size=8).digest(), "little", signed=True)  # an id may have several texts
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(runs), batch.schema.field(0).type), pa.array([text] * len(runs), pa.int64()), pa.array(np.arange(len(runs), dtype=np.int32)), pa.array(runs.view(np.int64))], ["item_id", "text", "pos", "run"])


def seed_places(counts: np.ndarray, least: float) -> np.ndarray:
    """Which runs of an item are seeds, from the number of items that hold each.

    An alignment that reaches ``least`` covers at least that share of the item's
    words. At least half the runs of every stretch of that length are seeds, the
    rarest ones and all that are as rare.
    """
    rare = counts <= RARE
    size = min(STRETCH, len(counts), max(2, int(np.ceil(least * (len(counts) + SEED - 1))) - SEED + 1))
    if rare.sum() < 2 or size <= 2:
        return np.ones(len(counts), dtype=bool)
    middle = max(2, (size + 1) // 2) - 1
    limits = np.partition(sliding_window_view(counts, size), middle, axis=1)[:, middle]
    return rare | (counts <= sliding_window_view(np.pad(limits, size - 1), size).max(axis=1))


def _seeds(least: float):
    def run(batches):
        for batch in batches:
            for item, runs in zip(*(c.to_pylist() for c in batch.columns)):
                pos, hashes, counts = (np.array([r[c] for r in runs]) for c in ("pos", "run", "n"))
                kept = seed_places(counts, least)
                yield pa.RecordBatch.from_arrays([pa.array([item] * int(kept.sum()), batch.schema.field(0).type), pa.array(pos[kept], pa.int32()), pa.array(hashes[kept], pa.int64())], ["item_id", "pos", "run"])

    return run


def _suspects(table: bytes, reach: int):
    def run(batches):
        known = np.unpackbits(np.frombuffer(table, dtype=np.uint8)).astype(bool)
        for part, words in _blocks(batches):
            hashes = words.hashes()
            runs = run_hashes(hashes, SEED)
            at = np.flatnonzero(known[(runs >> np.uint64(64 - BITS)).astype(np.int64)])
            text = np.searchsorted(words.first, at, side="right") - 1
            whole = at + SEED <= words.first[text + 1]
            at, text = at[whole], text[whole]
            near = (np.diff(at) <= reach) & (np.diff(text) == 0)
            kept = np.concatenate([near, [False]])[: len(at)] | np.concatenate([[False], near])[: len(at)]
            at, text = at[kept], text[kept]
            rows, count = np.unique(text, return_counts=True)
            borders = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
            places = pa.StructArray.from_arrays([pa.array((at - words.first[text]).astype(np.int32)), pa.array(runs[at].view(np.int64))], ["at", "run"])
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(i).take(pa.array(rows)) for i in (0, 1)),
                    pa.array([hashes[words.first[i] : words.first[i + 1]].tobytes() for i in rows], pa.binary()),
                    pa.ListArray.from_arrays(borders, places),
                ],
                ["id", "tag", "words", "places"],
            )

    return run


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment: 2 for an equal word, -1 for a changed, missing or added one.

    Returns its share of the score of a full copy, and where it ends.
    """
    steps = np.arange(len(words) + 1)
    last, best, stop = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        row = np.maximum(last - 1, 0)
        row[1:] = np.maximum(row[1:], last[:-1] + np.where(words == word, 2, -1))
        last = np.maximum.accumulate(row + steps) - steps
        top = int(last.argmax())
        if last[top] > best:
            best, stop = float(last[top]), top
    return best / max(1, 2 * len(item)), stop


def word_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word with the next one and the one after that, and the place of the first."""
    places = np.arange(len(hashes))
    pairs = [mix(hashes[:-gap] ^ mix(hashes[gap:])) for gap in (1, 2)]
    return np.concatenate(pairs), np.concatenate([places[:-gap] for gap in (1, 2)])


def _pair_seeds(batches):
    for batch in batches:
        for item, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = np.frombuffer(text, dtype=np.uint64)
            pairs, places = word_pairs(words) if len(words) > 1 else (words, np.zeros(1, dtype=np.int64))
            rows = [pa.array([item] * len(pairs), batch.schema.field(0).type), pa.array([text] * len(pairs), pa.binary()), pa.array(places.astype(np.int32)), pa.array(pairs.view(np.int64))]
            yield pa.RecordBatch.from_arrays(rows, ["item_id", "item", "pos", "pair"])


def _pairs(table: bytes):
    def run(batches):
        known = np.unpackbits(np.frombuffer(table, dtype=np.uint8)).astype(bool)
        for part, words in _blocks(batches):
            hashes = words.hashes()
            rows, found = [], []
            for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                own = np.concatenate([hashes[low:high], word_pairs(hashes[low:high])[0]])
                own = np.unique(own[known[(own >> np.uint64(64 - BITS)).astype(np.int64)]])
                if len(own):
                    rows.append(row)
                    found.append(own.view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            binary = pa.array([hashes[words.first[i] : words.first[i + 1]].tobytes() for i in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)), binary, lists], ["id", "tag", "words", "pairs"])

    return run


def likely_starts(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of a document around which enough of a short item's words stand."""
    shared = np.isin(words, item)
    within = np.convolve(shared, np.ones(2 * len(item), dtype=np.int64))[: len(words)]  # an alignment with more words scores too low
    return np.flatnonzero(shared & (2 * within >= len(item)))


def best_alignment(item: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[float, int, int]:
    """Score of the best alignment near any of the places, and the words it spans."""
    best = (0.0, 0, 0)
    if len(item) <= WHOLE:
        whole = np.flatnonzero((sliding_window_view(words, len(item)) == item).all(axis=1)) if len(words) >= len(item) else starts[:0]
        return (1.0, int(whole[0]), int(whole[0]) + len(item)) if len(whole) else best
    for group in np.split(starts, np.flatnonzero(np.diff(starts) > len(item)) + 1) if len(starts) else []:
        low = max(0, int(group[0]) - MARGIN)
        high = int(group[-1]) + len(item) + MARGIN
        score, stop = alignment(item, words[low:high])
        if score > best[0]:
            _, back = alignment(item[::-1], words[low : low + stop][::-1])
            best = score, low + stop - back, low + stop
    return best


def _align(least: float):
    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], dtype=np.uint64)
                for near in row["items"]:
                    item = np.frombuffer(near["item"], dtype=np.uint64)
                    starts = likely_starts(item, words) if near["starts"] is None else np.unique(near["starts"])
                    score, start, stop = best_alignment(item, words, starts)
                    if score >= least:
                        out.append({"id": row["id"], "tag": row["tag"], "item_id": near["item_id"], "score": score, "start": start, "stop": stop})
            item_id = batch.schema.field("items").type.value_type.field("item_id")
            schema = [batch.schema.field("id"), batch.schema.field("tag"), item_id, pa.field("score", pa.float64()), pa.field("start", pa.int32()), pa.field("stop", pa.int32())]
            yield pa.RecordBatch.from_pylist(out, pa.schema(schema))

    return run


def _bit_table(hashes: DataFrame) -> bytes:
    """Which leading bits occur among the 64-bit hashes; its size is fixed."""
    table = np.zeros(1 << BITS, dtype=bool)
    table[[r[0] for r in hashes.toDF("h").select(F.shiftrightunsigned("h", 64 - BITS)).distinct().collect()]] = True
    return np.packbits(table).tobytes()


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Align each document with its candidate items; its words are sent once for all of them."""
    item_type = pairs.schema["item_id"].dataType.simpleString()
    listed = pairs.groupBy("id", "tag").agg(F.collect_list(F.struct("item_id", "item", "starts")).alias("items"))
    rows = listed.join(texts.select("id", "tag", "words"), ["id", "tag"])
    return rows.mapInArrow(_align(least), f"id long, tag int, item_id {item_type}, score double, start int, stop int")


def short_leaks(texts: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """Alignments of items of fewer than SHORT words."""
    item_type = items.schema["item_id"].dataType.simpleString()
    seeds = stored(items.select("item_id", "item").mapInArrow(_pair_seeds, f"item_id {item_type}, item binary, pos int, pair long"), "pair-seeds")
    found = texts.mapInArrow(_pairs(_bit_table(seeds.select("pair"))), "id long, tag int, words binary, pairs array<long>")
    found = stored(found, "pair-suspects")
    hits = found.select("id", "tag", F.explode("pairs").alias("pair")).join(seeds, "pair")
    enough = F.expr("n >= greatest(1, ceil(length(item) / 16) - 1)")  # eight bytes a word
    pairs = hits.groupBy("id", "tag", "item_id", "item").agg(F.count_distinct("pos").alias("n")).where(enough)
    return _aligned(pairs.withColumn("starts", F.lit(None).cast("array<int>")), found, least)


def document_key(id_col: str, text_col: str) -> list:
    """Columns ``id`` and ``tag``, which tell documents apart even if an id is missing or repeated."""
    return [F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("id"), F.hash(text_col).alias("tag")]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Benchmark items found in documents.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits,
    A-Z in lower case. Returns one row per document and item whose best alignment
    reaches ``least`` of a full copy's score: ``id`` and ``tag`` (see
    ``document_key``), ``item_id``, ``score`` and the words ``start`` to ``stop`` of the
    document. Chinese and Japanese characters are words of their own. Items of up to
    three words must be copied exactly. NULL and empty texts match nothing, nor do
    items without an id. Repeated documents or items give one row.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = stored(benchmark.select("item_id", "text").distinct().mapInArrow(_words, f"item_id {item_type}, item binary").where("item_id is not null and length(item) > 0"), "items")
    short = items.where(f"length(item) < {8 * SHORT}")
    items = items.where(f"length(item) >= {8 * SHORT}")
    runs = items.select("item_id", "item").mapInArrow(_runs, f"item_id {item_type}, text long, pos int, run long")
    counted = runs.join(runs.groupBy("run").agg(F.count_distinct("item_id").alias("n")), "run")
    listed = counted.groupBy("item_id", "text").agg(F.sort_array(F.collect_list(F.struct("pos", "run", "n"))).alias("runs"))
    seeds = stored(listed.select("item_id", "runs").mapInArrow(_seeds(least), f"item_id {item_type}, pos int, run long"), "seeds")

    reach = 2 * (items.agg(F.max(F.length("item"))).first()[0] or 0) // 8
    texts = docs.select(*document_key(id_col, text_col), F.col(text_col).alias("text"))
    suspects = texts.mapInArrow(_suspects(_bit_table(seeds.select("run")), reach), "id long, tag int, words binary, places array<struct<at: int, run: long>>")
    suspects = stored(suspects, "suspects")

    hits = suspects.select("id", "tag", F.explode("places").alias("place")).select("id", "tag", "place.*").join(seeds, "run")
    pairs = hits.groupBy("id", "tag", "item_id").agg(F.collect_set(F.expr("at - pos")).alias("starts"), F.count_distinct("at").alias("n")).where("n > 1").drop("n")
    found = _aligned(pairs.join(items, "item_id"), suspects, least)
    if not short.isEmpty():
        found = found.union(short_leaks(texts, short, least))
    return found.groupBy("id", "tag", "item_id").agg(F.max_by(F.struct("score", "start", "stop"), "score").alias("best")).select("id", "tag", "item_id", "best.*")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    leaks = find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
    return leaks.select(F.col("id").alias("doc_id"), "item_id", "score", "start", "stop")
