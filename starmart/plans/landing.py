"""Landing jobs: files, deliveries and reference snapshots.

A sales file may be delivered several times; the latest landing wins.
These jobs land files as CSV, read them back with a declared schema,
pick one run date's files, merge redeliveries and report what changed
between deliveries, and choose or refresh the country snapshot in effect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.lakehouse import as_date, batch_rows
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import LATEST, batch, snap_date, system, with_
from starmart.sources import storage
from starmart.sources.csv import (
    SALES_CSV_SCHEMA,
    SNAPSHOT_SCHEMA,
    land_sales_files,
    scan_csv,
    scan_landed_sales,
    write_snapshot_file,
)
from starmart.sources.feed import FEED_COLUMNS, batch_date, source_system
from starmart.sources.landings import index_landings, latest_landing
from starmart.sources.snapshots import (
    SNAPSHOT_COLUMNS,
    refresh_snapshot,
    snapshot_file_name,
    snapshot_in_effect,
)

DEFAULT_SNAPSHOT_RUN_DATE = dt.date(2026, 6, 30)


def land_sales_files_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land each file's latest delivery as headed CSV; lines written per system and batch date."""
    landed = Landed(spark, root)
    folder = store or storage.work_root(spark, "landing")
    land_sales_files(landed.latest, folder)
    back = scan_csv(spark, folder, SALES_CSV_SCHEMA)
    return back.groupBy("source_system", "batch_date").agg(F.count(F.lit(1)).alias("row_count"))


def scan_sales_csv_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land the latest deliveries as CSV and read every file back with the declared schema."""
    landed = Landed(spark, root)
    folder = store or storage.work_root(spark, "landing")
    land_sales_files(landed.latest, folder)
    return scan_landed_sales(spark, folder)


def scan_dated_batch(feed: DataFrame, run_date) -> DataFrame:
    """Latest-landing lines of one run date's files, all systems; fails when there are none."""
    rows = batch_rows(feed, run_date)
    index = index_landings(rows)
    if index.isEmpty():
        raise FileNotFoundError(f"no sales file for batch date {as_date(run_date)}")
    return latest_landing(rows, index)


def scan_dated_batch_job(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    landed = Landed(spark, root)
    run_date = run_date or landed.max_batch_date()
    return scan_dated_batch(landed.feed, run_date).select("source_file", "landed_at", *FEED_COLUMNS)


def scan_latest_snapshot_job(spark: SparkSession, root: str, run_date=DEFAULT_SNAPSHOT_RUN_DATE) -> DataFrame:
    """Rows of the country snapshot in effect on the run date."""
    return snapshot_in_effect(Landed(spark, root).snapshots, run_date)


def refresh_country_snapshot_job(
    spark: SparkSession,
    root: str,
    run_date=DEFAULT_SNAPSHOT_RUN_DATE,
    max_age_days: int = 180,
    source: DataFrame | None = None,
    store: str | None = None,
) -> DataFrame:
    """The snapshot in effect after a refresh check, with ``refreshed``.

    A stale or missing snapshot is renewed by writing a dated snapshot
    file (headed CSV) to the landing folder; the rows returned are then
    read back from that file.
    """
    snapshots = Landed(spark, root).snapshots
    rows, refreshed = refresh_snapshot(snapshots, run_date, source, max_age_days)
    if refreshed:
        folder = store or storage.work_root(spark, "snapshots")
        path = write_snapshot_file(rows, folder, snapshot_file_name(run_date))
        rows = scan_csv(spark, path, SNAPSHOT_SCHEMA).select(
            F.lit(as_date(run_date)).alias("snapshot_date"), *SNAPSHOT_COLUMNS
        )
    return rows.select("snapshot_date", F.lit(refreshed).alias("refreshed"), *SNAPSHOT_COLUMNS)


def merge_redelivered(feed: DataFrame) -> DataFrame:
    """Keep each file's latest landing, with its batch date and source system."""
    return latest_landing(feed).select(
        "source_file",
        "landed_at",
        source_system().alias("source_system"),
        batch_date().alias("batch_date"),
        *FEED_COLUMNS,
    )


def merge_redelivered_files_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store one landing per file (partitioned by batch date) and read it back."""
    landed = Landed(spark, root)
    path = store or storage.work_root(spark, "merged")
    storage.write_batches(merge_redelivered(landed.feed), path, by="batch_date")
    back = storage.read_table(spark, path, by="batch_date")
    return back.select("source_file", "landed_at", "source_system", "batch_date", *FEED_COLUMNS)


def redelivery_diff(feed: DataFrame) -> DataFrame:
    """Lines added and removed between the last two landings of each redelivered file.

    Landings are ranked per file on the small table of (file, landing);
    the feed is reduced to the two latest landings of files landed more
    than once, and lines are compared as bags by counting each distinct
    line per landing (NULL equal to NULL, as grouping treats it).
    """
    per_landing = index_landings(feed).select("source_file", "landed_at", "rows")
    ranked = per_landing.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source_file").orderBy(F.desc("landed_at")))
    ).withColumn("landings", F.count(F.lit(1)).over(Window.partitionBy("source_file")))
    pairs = ranked.where((F.col("landings") >= 2) & (F.col("rank") <= 2))
    summary = pairs.groupBy("source_file").agg(
        F.max("landings").alias("landings"),
        F.max(F.when(F.col("rank") == 2, F.col("landed_at"))).alias("previous_landed_at"),
        F.max(F.when(F.col("rank") == 1, F.col("landed_at"))).alias("latest_landed_at"),
        F.sum(F.when(F.col("rank") == 2, F.col("rows"))).alias("rows_previous"),
        F.sum(F.when(F.col("rank") == 1, F.col("rows"))).alias("rows_latest"),
    )
    marks = pairs.select("source_file", "landed_at", "rank")
    lines = feed.join(marks, ["source_file", "landed_at"], "inner")
    counts = lines.groupBy("source_file", *FEED_COLUMNS).agg(
        F.count_if(F.col("rank") == 2).alias("prev"), F.count_if(F.col("rank") == 1).alias("last")
    )
    diff = counts.groupBy("source_file").agg(
        F.sum(F.greatest(F.col("prev") - F.col("last"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("last") - F.col("prev"), F.lit(0))).alias("rows_added"),
    )
    return summary.join(diff, "source_file", "left").select(
        "source_file",
        F.col("landings").cast("bigint").alias("landings"),
        "previous_landed_at",
        "latest_landed_at",
        "rows_previous",
        "rows_latest",
        F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
    )


def redelivery_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_diff(Landed(spark, root).feed)


SNAPSHOT_COLUMNS_SQL = ", ".join(SNAPSHOT_COLUMNS)

SCAN_LATEST_SNAPSHOT_SQL = f"""
WITH s AS (SELECT *, {snap_date("source_file")} AS snapshot_date FROM country_snapshots),
pick AS (SELECT max(snapshot_date) AS d FROM s WHERE snapshot_date <= DATE '2026-06-30')
SELECT snapshot_date, {SNAPSHOT_COLUMNS_SQL} FROM s WHERE snapshot_date = (SELECT d FROM pick)"""

REFRESH_COUNTRY_SNAPSHOT_SQL = f"""
WITH s AS (SELECT *, {snap_date("source_file")} AS snapshot_date FROM country_snapshots),
pick AS (SELECT max(snapshot_date) AS d FROM s WHERE snapshot_date <= DATE '2026-06-30')
SELECT snapshot_date, false AS refreshed, {SNAPSHOT_COLUMNS_SQL} FROM s
WHERE snapshot_date = (SELECT d FROM pick)"""

SCAN_DATED_BATCH_SQL = (
    with_(LATEST)
    + f"""
SELECT source_file, landed_at, {", ".join(FEED_COLUMNS)} FROM latest
WHERE {batch("source_file")} = (SELECT max({batch("source_file")}) FROM sales_feed)"""
)

MERGE_REDELIVERED_FILES_SQL = (
    with_(LATEST)
    + f"""
SELECT source_file, landed_at, {system("source_file")} AS source_system, {batch("source_file")} AS batch_date,
       {", ".join(FEED_COLUMNS)}
FROM latest"""
)

LAND_SALES_FILES_SQL = (
    with_(LATEST)
    + f"""
SELECT {system("source_file")} AS source_system, {batch("source_file")} AS batch_date, count(*) AS row_count
FROM latest GROUP BY 1, 2"""
)

SCAN_SALES_CSV_SQL = (
    with_(LATEST)
    + """
SELECT source_file, segment, country, product, discount_band, units_sold,
       CAST(manufacturing_price AS DECIMAL(18,2)), CAST(sale_price AS DECIMAL(18,2)),
       CAST(gross_sales AS DECIMAL(18,2)), CAST(discounts AS DECIMAL(18,2)), CAST(sales AS DECIMAL(18,2)),
       CAST(cogs AS DECIMAL(18,2)), CAST(profit AS DECIMAL(18,2)), sale_date, month_number, month_name, year_number
FROM latest"""
)

_LINE = ", ".join(FEED_COLUMNS)

REDELIVERY_DIFF_SQL = f"""
WITH l AS (SELECT source_file, landed_at, count(*) AS rows FROM sales_feed GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC) AS rk,
             count(*) OVER (PARTITION BY source_file) AS landings FROM l),
p AS (SELECT * FROM r WHERE landings >= 2 AND rk <= 2),
s AS (
  SELECT source_file, max(landings) AS landings, max(landed_at) FILTER (WHERE rk = 2) AS previous_landed_at,
         max(landed_at) FILTER (WHERE rk = 1) AS latest_landed_at,
         sum(rows) FILTER (WHERE rk = 2) AS rows_previous, sum(rows) FILTER (WHERE rk = 1) AS rows_latest
  FROM p GROUP BY source_file
),
c AS (
  SELECT f.source_file, {", ".join("f." + c for c in FEED_COLUMNS)},
         count(*) FILTER (WHERE p.rk = 2) AS prev, count(*) FILTER (WHERE p.rk = 1) AS last
  FROM sales_feed f JOIN p ON f.source_file = p.source_file AND f.landed_at = p.landed_at
  GROUP BY ALL
),
d AS (
  SELECT source_file, sum(greatest(prev - last, 0)) AS rows_removed, sum(greatest(last - prev, 0)) AS rows_added
  FROM c GROUP BY source_file
)
SELECT s.source_file, s.landings, s.previous_landed_at, s.latest_landed_at, s.rows_previous, s.rows_latest,
       coalesce(d.rows_removed, 0) AS rows_removed, coalesce(d.rows_added, 0) AS rows_added
FROM s LEFT JOIN d ON s.source_file = d.source_file"""
