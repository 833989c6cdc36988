"""Joins: the star join, current dimension versions and as-of lookups.

Dimensions are small (bounded by calendar days, segments, products and
countries, not by sales volume). Spark broadcasts a stored one if its size
allows, and the star join then runs inside the fact's scan stage; a larger
one is joined by a shuffle, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.model import DIMENSIONS


def current_version(dim: DataFrame, key: str, attributes, batch: str = "_ingestion_date") -> DataFrame:
    """One row per key: the latest batch's row, ties by greatest attribute tuple.

    A single partial aggregate of ``max(struct(batch, attributes))``; its
    result does not depend on the order the batches were stored in.
    """
    attrs = list(attributes)
    best = F.max(F.struct(F.col(batch).alias("__batch"), *[F.col(a) for a in attrs])).alias("__v")
    out = dim.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"__v.{a}").alias(a) for a in attrs], F.col("__v.__batch").alias(batch))


def current_dimensions(dims: dict[str, DataFrame], batch: str = "_ingestion_date") -> dict[str, DataFrame]:
    out = {}
    for name, df in dims.items():
        key, _, attrs = DIMENSIONS[name]
        out[name] = current_version(df, key, attrs, batch)
    return out


def merge_versions(current: DataFrame | None, rows: DataFrame, name: str, batch: str = "_ingestion_date") -> DataFrame:
    """Merge rows of one or more batches into dimension ``name``'s current table.

    The table has one row per key: the attributes of the latest batch (ties by
    greatest attribute tuple), that ``batch``, and ``versions``, all attribute tuples
    the key ever had. Batches may be merged in any order and more than once. A tuple
    that a repeated batch no longer holds stays: merge all batches anew to lose it.
    """
    key, _, attrs = DIMENSIONS[name]
    state = [key, F.struct(batch, *attrs).alias("latest")]
    merged = rows.select(*state, F.array(F.struct(*attrs)).alias("versions"))
    if current is not None:
        merged = merged.unionByName(current.select(*state, "versions"))
    merged = merged.groupBy(key).agg(F.max("latest").alias("latest"), F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions"))
    return merged.select(key, "latest.*", "versions")


def star_join(fact: DataFrame, dims: dict[str, DataFrame], batch: str | None = "_ingestion_date") -> DataFrame:
    """Left-join each fact row to the current version of its dimensions.

    ``dims`` maps dimension names to stored per-batch rows (with ``batch``)
    or, with ``batch=None``, to rows already unique per key. Unmatched and
    NULL keys keep NULL attributes; facts are never multiplied because each
    dimension is reduced to one row per key first. Pass only the
    dimensions a report needs.
    """
    out = fact
    for name, df in dims.items():
        key, _, attrs = DIMENSIONS[name]
        if batch is not None:
            df = current_version(df, key, attrs, batch).drop(batch)
        df = df.select(key, *attrs)
        out = out.join(df, key, "left")
    return out


def asof_periods(versions: DataFrame, key: str, start: str, until: str = "valid_until") -> DataFrame:
    """Turn versions (key, start, ...) into half-open periods [start, next start)."""
    w = Window.partitionBy(key).orderBy(start)
    return versions.withColumn(until, F.lead(start).over(w))


def price_lookup(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the price version in force on each row's date.

    ``sales`` has ``product`` and ``date``; ``prices`` has ``price_id``,
    ``product``, ``manufacturing_price``, ``sale_price`` and ``valid_from``.
    A version applies from its ``valid_from`` until the product's next
    version. This is an as-of join written as an equi-join on product with
    a range condition against the small period table, so each row matches
    at most one version. Adds ``price_id``, ``list_manufacturing_price``
    and ``list_sale_price`` (NULL without a version).
    """
    periods = asof_periods(prices, "product", "valid_from").select(
        F.col("product").alias("__product"),
        "price_id",
        F.col("manufacturing_price").cast("decimal(18,2)").alias("list_manufacturing_price"),
        F.col("sale_price").cast("decimal(18,2)").alias("list_sale_price"),
        F.col("valid_from").alias("__from"),
        F.col("valid_until").alias("__until"),
    )
    cond = (
        (sales["product"] == periods["__product"])
        & (sales["date"] >= periods["__from"])
        & (periods["__until"].isNull() | (sales["date"] < periods["__until"]))
    )
    return sales.join(periods, cond, "left").drop("__product", "__from", "__until")
