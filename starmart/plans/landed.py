"""Inputs of a job: the landed tables under one root and what derives from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.model import fact_sales, gold_tables
from starmart.plans.silver import silver_countries, silver_sales
from starmart.sources import tables
from starmart.sources.landings import index_landings, latest_landing


class Landed:
    """DataFrames over the landed tables at ``root``, built when first used.

    Only the index of landings and the dimensions built from sales are stored, once
    each; they are small. All else is a plan that Spark optimizes together with
    whatever the caller selects from it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def feed(self) -> DataFrame:
        return tables.sales_feed(self.spark, self.root)

    @cached_property
    def aliases(self) -> DataFrame:
        return tables.country_aliases(self.spark, self.root)

    @cached_property
    def snapshots(self) -> DataFrame:
        return tables.country_snapshots(self.spark, self.root)

    @cached_property
    def prices(self) -> DataFrame:
        return tables.price_list(self.spark, self.root)

    @cached_property
    def landings(self) -> DataFrame:
        return index_landings(self.feed)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_landing(self.feed, self.landings)

    @cached_property
    def batches(self) -> DataFrame:
        """Distinct batch dates of all files that landed."""
        return self.landings.where("batch_date is not null").select("batch_date").distinct()

    @cached_property
    def silver(self) -> DataFrame:
        return silver_sales(self.latest, self.aliases)

    @cached_property
    def silver_countries(self) -> DataFrame:
        return silver_countries(self.batches, self.snapshots, self.aliases)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_sales(self.silver)

    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        return gold_tables(self.silver, self.silver_countries)

    def dimensions(self, names) -> dict[str, DataFrame]:
        """The dimensions named, per batch; sales are read at most once for them."""
        return gold_tables(self.silver, self.silver_countries, names=names)

    def max_batch_date(self):
        return self.batches.agg(F.max("batch_date")).first()[0]
