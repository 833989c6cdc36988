"""Loading what landed since the last run: new, late and re-sent files alike."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.plans.lakehouse import Lakehouse, load_batches
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import LATEST, SILVER, batch
from starmart.sources import storage
from starmart.sources.landings import index_landings

LAST_RUN = dt.datetime(2026, 5, 13, 12, tzinfo=dt.timezone.utc)


def load_arrivals(house: Lakehouse, feed: DataFrame, aliases: DataFrame, snapshots: DataFrame, last_run: dt.datetime) -> DataFrame:
    """Bring silver and gold up to date with all landings after ``last_run``.

    Only the batches of files that landed since then are read and replaced. Returns
    one row for each: ``files_new``, ``files_replaced`` (re-sent ones), and its silver
    rows and sales before and after. Loading again changes nothing.
    """
    since = F.lit(last_run)
    files = index_landings(feed).where("batch_date is not null").groupBy("batch_date", "source_file")
    files = files.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).where(F.col("last") > since)
    arrived = files.groupBy("batch_date").agg(F.count_if(F.col("first") > since).alias("files_new"), F.count_if(F.col("first") <= since).alias("files_replaced"))
    arrived = storage.stored(arrived, "arrivals")
    dates = [r.batch_date for r in arrived.select("batch_date").collect()]

    def totals(when: str) -> DataFrame:
        rows = storage.read_partitions(house.spark, house.path("silver_sales"), dates).groupBy(F.col(storage.BATCH).alias("batch_date"))
        return storage.stored(rows.agg(F.count(F.lit(1)).alias(f"rows_{when}"), F.sum("sales").cast(TOTAL).alias(f"sales_{when}")), f"totals-{when}")

    before = totals("before")
    load_batches(house, feed, aliases, snapshots, dates, land=False)
    both = arrived.join(before, "batch_date", "left").join(totals("after"), "batch_date", "left").fillna(0, ["rows_before", "rows_after"])
    return both.select("batch_date", "files_new", "files_replaced", "rows_before", "rows_after", "sales_before", "sales_after")


def load_new_arrivals_job(spark: SparkSession, root: str, last_run: dt.datetime = LAST_RUN, store: str | None = None) -> DataFrame:
    """Load what landed up to ``last_run``, then what landed later; what that changed."""
    landed = Landed(spark, root)
    house = Lakehouse(spark, store or storage.work_root(spark, "arrivals"))
    tables = (landed.aliases, landed.snapshots)
    load_batches(house, landed.feed.where(F.col("landed_at") <= F.lit(last_run)), *tables, land=False)
    return load_arrivals(house, landed.feed, *tables, last_run)


_SINCE = "TIMESTAMPTZ '2026-05-13 12:00:00+00'"
_EARLIER = LATEST.replace("sales_feed", "earlier_feed").replace("latest AS", "earlier_latest AS")
LOAD_NEW_ARRIVALS_SQL = f"""
WITH earlier_feed AS (SELECT * FROM sales_feed WHERE landed_at <= {_SINCE}), {LATEST}, {SILVER}, {_EARLIER},
{SILVER.strip().replace("silver AS", "earlier AS").replace("FROM latest", "FROM earlier_latest")},
f AS (
  SELECT {batch("source_file")} AS batch_date, source_file, min(landed_at) AS a, max(landed_at) AS z FROM sales_feed GROUP BY ALL
),
n AS (
  SELECT batch_date, count(*) FILTER (WHERE a > {_SINCE}) AS files_new, count(*) FILTER (WHERE a <= {_SINCE}) AS files_replaced
  FROM f WHERE z > {_SINCE} AND batch_date IS NOT NULL GROUP BY 1
),
x AS (SELECT _ingestion_date AS batch_date, count(*) AS r, sum(sales) AS s FROM earlier GROUP BY 1),
y AS (SELECT _ingestion_date AS batch_date, count(*) AS r, sum(sales) AS s FROM silver GROUP BY 1)
SELECT n.*, coalesce(x.r, 0) AS rows_before, coalesce(y.r, 0) AS rows_after, x.s AS sales_before, y.s AS sales_after
FROM n LEFT JOIN x USING (batch_date) LEFT JOIN y USING (batch_date)"""
