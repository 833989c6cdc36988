"""A landing log: landed sales lines as an append-only Parquet folder.

Streaming jobs read the log with a file source. Each landing of a file
arrives whole (all its lines in one append), and appends happen in
``landed_at`` order, so a stream sees deliveries in the order they landed.
``replay_landings`` fills a log from stored history, for backfilling a
stream or rebuilding its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.feed import FEED_SCHEMA


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The landing log as a stream with the feed's declared schema.

    A micro-batch takes all new files, so it never holds part of a landing.
    """
    return spark.readStream.schema(FEED_SCHEMA).parquet(folder)


def append_landings(rows: DataFrame, folder: str) -> None:
    """Append whole landings to the log in one write."""
    rows.select(*FEED_SCHEMA.fieldNames()).write.mode("append").parquet(folder)


def landing_waves(feed: DataFrame, unit: str = "month") -> list:
    """Wave boundaries: distinct truncated ``landed_at`` values, in order.

    A wave is every landing whose ``landed_at`` falls in one period; the
    number of waves is bounded by the calendar, not by the data.
    """
    period = F.date_trunc(unit, "landed_at").alias("wave")
    return [r[0] for r in feed.select(period).where("wave is not null").distinct().orderBy("wave").collect()]


def wave_rows(feed: DataFrame, wave, following=None) -> DataFrame:
    """Rows of the wave that begins at ``wave``, up to the ``following`` one.

    The bounds are compared with ``landed_at`` itself, so that a scan skips other waves.
    """
    rows = feed.where(F.col("landed_at") >= F.lit(wave))
    return rows if following is None else rows.where(F.col("landed_at") < F.lit(following))
