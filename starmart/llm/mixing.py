"""Mixing sources to target weights by Sainte-Laguë apportionment.

All sources together get as many equal blocks of words as their targets hold. The
blocks go to the highest quotients, target / (2 * blocks + 1), first over the
sources and then, within a source, over shards of its documents. A shard's
documents stand in a seeded random order, and its blocks are taken from there,
starting again at the front if the source is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import documents, stored

#: Words in a block, and about how many words a shard holds.
BLOCK = 8
SHARD = 4_000_000


def apportion(parties: DataFrame, group: list[str], weight: str, seats: str) -> DataFrame:
    """Share out ``seats`` (a count, equal within a group) to the highest quotients.

    Adds ``quota`` to the rows, which must differ. A divisor that is surely too large
    gives each party most of its seats at once; only the few that remain are ranked.
    """
    whole = Window.partitionBy(*group)
    sized = parties.withColumns({"_n": F.count("*").over(whole), "_sum": F.sum(weight).over(whole)}).withColumn("_share", F.expr(f"if(_sum > 0, {weight} / _sum, 0D)"))
    # Rounding shares of (seats - n / 2) gives out at most all seats, of (seats + n / 2) at least all.
    low = F.expr(f"greatest(0L, cast(floor(_share * ({seats} - _n / 2) + 0.5D) as long))")
    high = F.expr(f"cast(ceil(_share * ({seats} + _n / 2) + 0.5D) as long)")
    bounds = sized.withColumns({"_low": low, "_high": high}).withColumn("_left", F.col(seats) - F.sum("_low").over(whole))
    order = Window.partitionBy(*group).orderBy(F.expr(f"{weight} / (2 * _seat + 1)").desc(), *parties.columns)
    ranked = bounds.withColumn("_seat", F.explode(F.expr("sequence(_low, greatest(_low, _high))")))
    ranked = ranked.withColumn("_won", (F.row_number().over(order) <= F.col("_left")).cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.first("_low") + F.sum("_won")).alias("quota"))


def source_targets(sizes: DataFrame, most: int) -> DataFrame:
    """Words that each source should give: its weight's share of all, ``most`` times its size at the utmost.

    ``sizes`` has one row per source with ``source_size`` and ``weight``. Sources are
    filled up in order of size per weight; what full ones cannot take is shared by
    the others, by weight.
    """
    order = Window.orderBy(F.expr("source_size / weight"), "unnamed", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = {"_full": F.coalesce(F.sum("source_size").over(order), F.lit(0)) * most, "_used": F.coalesce(F.sum("weight").over(order), F.lit(0))}
    level = (F.sum("source_size").over(everything) - F.col("_full")) / (F.sum("weight").over(everything) - F.col("_used"))
    levels = sizes.withColumns(before).withColumn("_level", level)
    shared = F.max(F.expr(f"if(source_size * {most} / weight > _level, _level, null)")).over(everything)
    target = F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(F.col("weight") * shared, F.col("source_size") * F.lit(float(most))))
    return levels.select(*sizes.columns, target.cast("double").alias("target"))


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights in turn over the sources in code point order, a missing source last."""
    place = F.row_number().over(Window.orderBy("unnamed", "source_key")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def mix_sources(docs: DataFrame, weigh=cycled_weights, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix takes so that sources meet their weights.

    ``weigh`` adds ``weight`` (positive) to a table with one row per source, named
    by ``source_key`` and ``unnamed`` (true for rows without a source, which form a
    source of their own). The mix is as large as the input, and no source or document
    is taken more than ``most`` times. Returns one row per input row: ``doc_id``,
    ``tag`` (a hash of the text), ``size`` (words; 0 for NULL), ``source_size``, ``target`` of its source, and
    ``taken``, repeats counted. Documents without words give none. The same rows
    give the same mix in every run.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.hash(text_col).alias("tag"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_key"),
        F.col(source_col).isNull().alias("unnamed"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("place"),
    )
    rows = stored(rows, "sizes")
    source = ["source_key", "unnamed"]
    sizes = weigh(rows.groupBy(*source).agg(F.sum("size").alias("source_size")))
    targets = source_targets(sizes, most).withColumn("blocks", F.expr(f"cast(round(sum(source_size) over () / {BLOCK}) as long)"))
    shares = apportion(targets, [], "target", "blocks").select(*source, "source_size", "target", F.col("quota").alias("source_blocks"))
    shares = stored(shares.withColumn("shards", F.expr(f"greatest(1L, ceil(source_size / {SHARD}))")), "shares")

    rows = rows.join(shares, source).withColumn("shard", F.expr("pmod(place, shards)"))
    shards = rows.groupBy(*source, "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards, source, "shard_size", "source_blocks")
    quotas = quotas.select(*source, "shard", "shard_size", F.least(F.col("quota") * BLOCK, F.col("shard_size") * most).alias("words"))
    order = Window.partitionBy(*source, "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("before", F.sum("size").over(order) - F.col("size")).join(quotas, [*source, "shard"])
    taken = F.expr("if(shard_size = 0, 0L, words div shard_size * size + greatest(0L, least(size, words % shard_size - before)))")
    return placed.select("doc_id", "tag", "size", "source_size", "target", taken.alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document in a mix of all sources by cycled weights."""
    return mix_sources(documents(spark, root)).drop("tag")
