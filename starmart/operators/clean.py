"""Cleaning operators for landed sales and country rows.

All are narrow transformations (projections and filters) that Spark fuses
into the scan stage: cleaning a batch needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import ratio


def canonicalize_values(
    df: DataFrame, column: str, mapping: DataFrame, key: str = "alias", value: str = "country"
) -> DataFrame:
    """Rewrite values equal to a mapping key (exact, case-sensitive).

    ``mapping`` is a table of (key, value) with unique keys; other values
    and NULL pass through. While the mapping is small enough for Spark to
    broadcast it, the rewrite happens in the scan stage of ``df``.
    """
    m = mapping.select(F.col(key).alias("__alias"), F.col(value).alias("__canonical"))
    joined = df.join(m, F.col(column) == F.col("__alias"), "left")
    return joined.withColumn(column, F.coalesce(F.col("__canonical"), F.col(column))).drop(
        "__alias", "__canonical"
    )


def drop_incomplete(df: DataFrame, required=("country", "product")) -> DataFrame:
    """Drop rows with NULL in any required column; other NULLs stay.

    Written as plain ``IS NOT NULL`` tests (not ``dropna``) so the filter
    is pushed into the Parquet scan.
    """
    cond = None
    for c in required:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def repair_by_ratio(
    df: DataFrame,
    target: str = "units_sold",
    numerator: str = "gross_sales",
    denominator: str = "sale_price",
    only_missing: bool = False,
) -> DataFrame:
    """Set ``target`` to numerator / denominator as double.

    A zero or NULL denominator gives NULL, never an error. With
    ``only_missing`` a present value is kept.
    """
    repaired = ratio(numerator, denominator)
    if only_missing:
        repaired = F.coalesce(F.col(target).cast("double"), repaired)
    return df.withColumn(target, repaired)


def sql_step(spark: SparkSession, df: DataFrame, query: str, name: str = "src") -> DataFrame:
    """Transform ``df`` with SQL text that refers to it as ``{name}``.

    The DataFrame is passed as a named argument, so no global view is
    registered and concurrent jobs cannot see each other's tables.
    """
    return spark.sql(query, **{name: df})
