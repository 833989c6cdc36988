"""The landed tables, one Parquet dataset each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sales_feed", "country_snapshots", "price_list", "country_aliases")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def sales_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_feed")


def country_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_snapshots")


def price_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_list")


def country_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_aliases")
