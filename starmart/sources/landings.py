"""The index of landings: which copies of which sales files there are.

A sales file can land more than once, and its latest landing replaces earlier ones.
The index is found with one small aggregate over two columns of the feed and stored.
Its size is then known, so Spark broadcasts it while it is small, and choosing the
latest lines is a filter in the feed's scan: sales lines are not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.feed import batch_date, source_system
from starmart.sources.storage import stored


def index_landings(feed: DataFrame) -> DataFrame:
    """One row per landing: ``source_file``, ``landed_at``, ``source_system``, ``batch_date``, ``rows``, ``first`` and ``latest``."""
    copies = feed.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    of_file = Window.partitionBy("source_file")
    index = copies.select(
        "source_file",
        "landed_at",
        source_system().alias("source_system"),
        batch_date().alias("batch_date"),
        "rows",
        (F.col("landed_at") == F.min("landed_at").over(of_file)).alias("first"),
        (F.col("landed_at") == F.max("landed_at").over(of_file)).alias("latest"),
    )
    return stored(index, "landings")


def lines_of(feed: DataFrame, landings: DataFrame) -> DataFrame:
    """Lines of the landings listed."""
    return feed.join(landings.select("source_file", "landed_at"), ["source_file", "landed_at"], "left_semi")


def latest_dated(feed: DataFrame, index: DataFrame) -> DataFrame:
    """Lines of each file's latest landing with its ``batch_date``, which the index has found once per file."""
    return feed.join(index.where("latest").select("source_file", "landed_at", "batch_date"), ["source_file", "landed_at"])


def latest_landing(feed: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Lines of each file's latest landing; the index is built if none is given."""
    return lines_of(feed, (index or index_landings(feed)).where("latest"))
