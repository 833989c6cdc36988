"""Permanent keys that no two values of a column share.

A value keeps its 32-bit hash as key unless another value of its column has that key
already; then it gets the next free number above all hashes. The keys given are a
small stored table that later batches extend, and that facts and dimensions both use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key

TEXTS = ("segment", "country", "product", "discount_band")
#: The first number above all 32-bit hashes.
ABOVE = 1 << 32
SCHEMA = "column_name string, value string, key long, first_batch date"


def texts_sold(sales: DataFrame, batch: str = "_ingestion_date") -> DataFrame:
    """Each dimension text of the sales with the first batch that has it."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXTS])).alias("p")
    found = sales.select(*TEXTS, batch).distinct().select(batch, pairs).where("p.value is not null")
    return found.groupBy("p.column_name", "p.value").agg(F.min(batch).alias("first_batch"))


def extend_keys(known: DataFrame, texts: DataFrame) -> DataFrame:
    """``known`` keys and those of new ``texts``, given in order of first batch and text.

    Keys once given stay. Both tables have ``column_name``, ``value`` and
    ``first_batch``; ``known`` has ``key`` too, and may be empty.
    """
    new = texts.join(known, ["column_name", "value"], "left_anti").withColumn("hash", surrogate_key("value"))
    taken = known.select("column_name", F.col("key").alias("hash"), F.lit(True).alias("taken"))
    first = F.row_number().over(Window.partitionBy("column_name", "hash").orderBy("first_batch", "value")) == 1
    new = new.join(taken, ["column_name", "hash"], "left").withColumn("free", first & F.col("taken").isNull())
    top = known.where(F.col("key") >= ABOVE).groupBy("column_name").agg(F.max("key").alias("top"))
    clashing = new.where("not free").join(top, "column_name", "left")
    place = F.row_number().over(Window.partitionBy("column_name").orderBy("first_batch", "value"))
    clashing = clashing.withColumn("key", F.coalesce("top", F.lit(ABOVE - 1)) + place)
    columns = ["column_name", "value", "key", "first_batch"]
    return known.select(*columns).union(new.where("free").withColumn("key", F.col("hash")).select(*columns)).union(clashing.select(*columns))


def keyed_sales(sales: DataFrame, keys: DataFrame) -> DataFrame:
    """Sales with the key of each dimension text (``segment_key`` and so on) in its place."""
    for c in TEXTS:
        own = keys.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("key").alias(f"{c}_key"))
        sales = sales.join(own, c, "left").drop(c)
    return sales


def sales_by_key(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Facts and sales of every value, joined by key."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_key").alias("key")) for c in TEXTS])).alias("p")
    sums = facts.groupBy(*[f"{c}_key" for c in TEXTS]).agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"))
    totals = sums.select(pairs, "n", "s").groupBy("p.column_name", "p.key").agg(F.sum("n").alias("rows"), F.sum("s").cast("decimal(28,2)").alias("total_sales"))
    return keys.join(totals, ["column_name", "key"], "left").fillna(0, ["rows"]).select("column_name", "value", "key", "first_batch", "rows", "total_sales")
