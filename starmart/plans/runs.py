"""Jobs over a stored lakehouse: loads, daily runs, reruns, backfills, exports.

Each job builds its own lakehouse in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``), reads the landed tables
from ``root``, and returns a DataFrame read back from what it stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.audits import fact_batch_totals
from starmart.plans.lakehouse import (
    GOLD_TABLES,
    Lakehouse,
    StopRequested,
    as_date,
    load_batches,
    run_batch,
    run_batches,
)
from starmart.plans.landed import Landed
from starmart.operators.joins import current_dimensions
from starmart.operators.model import DIMENSIONS
from starmart.operators.reports import REPORT_DIMENSIONS, REPORTS, build_report, key_sums, report_from_facts, report_order
from starmart.plans.audits import BATCH_TOTALS_SQL
from starmart.plans.reporting import REPORT_COUNTRY_PRODUCT_SQL
from starmart.plans.silver import SILVER_COUNTRIES_COLUMNS, SILVER_SALES_COLUMNS, silver_countries
from starmart.plans.sql_parts import COUNTRIES, CURRENT, GOLD, KEYS, LATEST, SILVER, STAR, iso, with_
from starmart.sources import storage
from starmart.sources.csv import scan_csv, write_single_csv
from starmart.sources.feed import batch_date
from starmart.sources.landings import latest_landing, lines_of
from starmart.sources.snapshots import snapshot_for_dates


def _house(spark: SparkSession, name: str, store: str | None = None, gold_mode: str = "replace_batch") -> Lakehouse:
    return Lakehouse(spark, store or storage.work_root(spark, name), gold_mode)


def _dates(landed: Landed) -> list[dt.date]:
    return sorted(r[0] for r in landed.batches.collect())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_sales_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land every batch as CSV, clean it into silver (partitioned by batch), read it back."""
    landed = Landed(spark, root)
    house = _house(spark, "silver-sales", store)
    load_batches(house, landed.feed, landed.aliases, landed.snapshots, record=False, tables=("silver_sales",))
    return house.table("silver_sales").select(*SILVER_SALES_COLUMNS)


def silver_countries_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The snapshot in effect for every batch date, stored as silver countries."""
    landed = Landed(spark, root)
    house = _house(spark, "silver-countries", store)
    load_batches(
        house, landed.feed, landed.aliases, landed.snapshots, record=False, land=False, tables=("silver_countries",)
    )
    return house.table("silver_countries").select(*SILVER_COUNTRIES_COLUMNS)


def scan_silver_partition_job(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """Store silver for all batches, then read back one batch's partition only."""
    landed = Landed(spark, root)
    house = _house(spark, "silver-partition", store)
    load_batches(
        house, landed.feed, landed.aliases, landed.snapshots, record=False, land=False, tables=("silver_sales",)
    )
    run_date = run_date or landed.max_batch_date()
    return house.batch("silver_sales", run_date).select(*SILVER_SALES_COLUMNS)


def replay_snapshot_refreshes_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep the country snapshot fresh over all daily runs, and what each run then used.

    The landed snapshots only supply fresh rows. Every run date gets its countries from
    the snapshots that this or an earlier run stored. ``source_date`` is the date of the
    landed file that a stored snapshot was made from.
    """
    landed = Landed(spark, root)
    house = _house(spark, "snapshot-refreshes", store)
    house.refresh_snapshots(landed.snapshots, _dates(landed))
    kept = house.stored_snapshots()
    countries = silver_countries(landed.batches, kept, landed.aliases)
    house.write(countries, "silver_countries", batches=_dates(landed))

    used = snapshot_for_dates(landed.batches, kept, "batch_date")
    made = snapshot_for_dates(used.select(F.col("snapshot_date").alias("made_on")).distinct(), landed.snapshots, "made_on")
    made = made.select(F.col("made_on").alias("snapshot_date"), F.col("snapshot_date").alias("source_date"))
    totals = house.table("silver_countries").groupBy(F.col("_ingestion_date").alias("batch_date"))
    totals = totals.agg(F.count(F.lit(1)).alias("rows"), F.sum("population").alias("population"))
    runs = used.join(made, "snapshot_date").join(totals, "batch_date")
    return runs.select("batch_date", "snapshot_date", "source_date", F.expr("snapshot_date = batch_date").alias("refreshed"), "rows", "population")


def stored_counts(house: Lakehouse, tables=GOLD_TABLES) -> DataFrame:
    """Rows stored per table and batch."""
    parts = [
        house.table(t).groupBy("_ingestion_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "_ingestion_date", "rows"
        )
        for t in tables
    ]
    return _union(parts)


def gold_star_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the five dimensions and the fact per batch; rows stored per table and batch."""
    landed = Landed(spark, root)
    house = _house(spark, "gold-star", store)
    load_batches(house, landed.feed, landed.aliases, landed.snapshots, record=False, land=False, tables=GOLD_TABLES, reports=False)
    return stored_counts(house)


def daily_run_job(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """Run one day on top of stored history: rows stored for the day and report sizes.

    Earlier batches are loaded first (as their own daily runs would have
    left them); then ``run_date`` is processed alone and the reports over
    all history are written to its dated folder.
    """
    landed = Landed(spark, root)
    house = _house(spark, "daily-run", store)
    dates = _dates(landed)
    run_date = as_date(run_date) if run_date else dates[-1]
    load_batches(house, landed.feed, landed.aliases, landed.snapshots, [d for d in dates if d < run_date], land=False)
    counts = run_batch(house, landed.feed, landed.aliases, landed.snapshots, run_date)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def replay_all_runs_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay every batch in order, backfill the three earliest and rerun the latest.

    Each batch date is a run of its own, with its reports rebuilt after it, so the
    job takes as many runs as there are dates. Returns the country-product report
    read from the final state.
    """
    landed = Landed(spark, root)
    house = _house(spark, "replay", store)
    dates = _dates(landed)
    for again in (dates, dates[:3] + dates[-1:]):
        run_batches(house, landed.feed, landed.aliases, landed.snapshots, again)
    return house.reports()["report_country_product"]


def _final_batch_totals(house: Lakehouse) -> DataFrame:
    return fact_batch_totals(house.table("fact_sales"))


def rerun_batch_job(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """Load every batch, using the first landing for ``run_date``; rerun it with the latest.

    ``run_date`` defaults to the latest batch date with a file landed more
    than once. Returns per-batch totals of the final fact table.
    """
    landed = Landed(spark, root)
    house = _house(spark, "rerun", store)
    feed = landed.feed
    if run_date is None:
        twice = landed.landings.where("not latest").agg(F.max("batch_date")).first()[0]
        run_date = twice or landed.max_batch_date()
    run_date = as_date(run_date)
    own = F.col("batch_date").eqNullSafe(F.lit(run_date))
    first_copy = lines_of(feed, landed.landings.where((own & F.col("first")) | (~own & F.col("latest"))))
    load_batches(house, first_copy, landed.aliases, landed.snapshots, land=False)
    run_batch(house, feed, landed.aliases, landed.snapshots, run_date, export=False)
    return _final_batch_totals(house)


def rerun_with(
    spark: SparkSession,
    root: str,
    replacement: Callable[[DataFrame], DataFrame],
    run_date=None,
    store: str | None = None,
) -> DataFrame:
    """Load every batch, then rerun ``run_date`` from ``replacement(its lines)``.

    Returns per-batch totals of the final fact table.
    """
    landed = Landed(spark, root)
    house = _house(spark, "rerun", store)
    run_date = as_date(run_date or landed.max_batch_date())
    load_batches(house, landed.feed, landed.aliases, landed.snapshots, land=False)
    in_batch = latest_landing(landed.feed.where(batch_date() == F.lit(run_date)))
    run_batch(house, replacement(in_batch), landed.aliases, landed.snapshots, run_date, export=False)
    return _final_batch_totals(house)


def resume_after_stop_job(
    spark: SparkSession,
    root: str,
    stop_at: tuple[dt.date, str] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Stop the daily runs after a step of one batch, start them again and finish.

    ``stop_at`` names the batch date and the step; by default it is the last date but
    one, after silver sales are stored. Earlier batches are loaded first, as their
    own daily runs would have left them. Both starts are the same call: it skips the
    batches recorded as complete and redoes the others from their first step.
    Returns per-batch totals of the final fact.
    """
    landed = Landed(spark, root)
    house = _house(spark, "resume", store)
    dates = _dates(landed)
    stop_at = stop_at or (dates[-2:][0], "silver_sales")
    load_batches(house, landed.feed, landed.aliases, landed.snapshots, [d for d in dates if d < stop_at[0]], land=False)

    def stop(run_date: dt.date, step: str) -> None:
        if (run_date, step) == stop_at:
            raise StopRequested(f"stopped after {step} of {run_date}")

    for hook in (stop, None):
        try:
            run_batches(house, landed.feed, landed.aliases, landed.snapshots, dates, on_step=hook, resume=True)
        except StopRequested:
            continue
    return _final_batch_totals(house)


def backfill_range_job(spark: SparkSession, root: str, start_date=None, end_date=None, store: str | None = None) -> DataFrame:
    """Reprocess batch dates in a range through silver and gold; per-batch row counts."""
    landed = Landed(spark, root)
    house = _house(spark, "backfill", store)
    dates = _dates(landed)
    start = as_date(start_date) if start_date else dates[0]
    end = as_date(end_date) if end_date else dates[-1]
    wanted = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    processed = load_batches(house, landed.feed, landed.aliases, landed.snapshots, wanted, land=False)
    silver = house.table("silver_sales").groupBy("_ingestion_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    fact = house.table("fact_sales").groupBy("_ingestion_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales").alias("total_sales")
    )
    dim_dates = house.table("dim_date").groupBy("_ingestion_date").agg(F.count(F.lit(1)).alias("dim_date_rows"))
    batches = spark.createDataFrame([(d,) for d in processed], "_ingestion_date date")
    out = batches.join(silver, "_ingestion_date", "left").join(fact, "_ingestion_date", "left").join(
        dim_dates, "_ingestion_date", "left"
    )
    return out.select(
        F.col("_ingestion_date").alias("batch_date"),
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("dim_date_rows", F.lit(0)).alias("dim_date_rows"),
        "total_sales",
    )


def report_country_product_for_batch_job(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """The country-product report over one batch, read from that batch's part of the stored fact."""
    landed = Landed(spark, root)
    house = _house(spark, "batch-report", store)
    run_date = run_date or landed.max_batch_date()
    load_batches(house, landed.feed, landed.aliases, landed.snapshots, record=False, land=False, tables=("fact_sales",), reports=False)
    current = current_dimensions(landed.dimensions(REPORT_DIMENSIONS["report_country_product"]))
    return report_from_facts("report_country_product", house.batch("fact_sales", run_date), current)


def export_reports_csv_job(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """Export the four reports over all batches to the run date's folder and read them back.

    Each report is one headed CSV file with its rows in the report's order;
    the result gives each file's data lines and its total sales.
    """
    landed = Landed(spark, root)
    house = _house(spark, "export", store)
    run_date = as_date(run_date or landed.max_batch_date())
    current = current_dimensions(landed.dimensions(DIMENSIONS))
    sums = storage.stored(key_sums(landed.fact), "report-sums")
    folder = house.report_folder(run_date)
    for name in REPORTS:
        write_single_csv(build_report(name, sums, current), f"{folder}/{name}", report_order(name))
    parts = []
    for name in ("report_country_product", "report_segment_discount", "report_daily_sales", "report_country_population_sales"):
        back = scan_csv(spark, f"{folder}/{name}", _report_schema(name))
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").cast("decimal(28,2)").alias("total_sales")).select(
                F.lit(name).alias("report_name"), "rows", "total_sales"
            )
        )
    return _union(parts)


REPORT_SCHEMAS = {
    "report_country_product": "country string, region string, product string, total_sales decimal(28,2), "
    "total_profit decimal(28,2), total_units double",
    "report_segment_discount": "segment string, discount_band string, total_sales decimal(28,2), "
    "total_profit decimal(28,2), avg_profit double",
    "report_daily_sales": "date date, year int, month_name string, day int, total_sales decimal(28,2), "
    "total_profit decimal(28,2), total_units double",
    "report_country_population_sales": "country string, population bigint, total_sales decimal(28,2), "
    "total_profit decimal(28,2)",
}


def _report_schema(name: str) -> str:
    return REPORT_SCHEMAS[name]


def sink_gold_batches_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write every batch's gold tables twice per mode; rows read back per mode and table."""
    landed = Landed(spark, root)
    base = store or storage.work_root(spark, "gold-modes")
    tables = landed.gold
    parts = []
    for mode in ("replace_batch", "append"):
        house = Lakehouse(spark, f"{base}/{mode}", gold_mode=mode)
        for _ in range(2):
            house.store_gold(tables, sums=False)
        for t in GOLD_TABLES:
            parts.append(house.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(mode).alias("mode"), F.lit(t).alias("table_name"), "rows"
            ))
    return _union(parts)


# DuckDB statements of the stored results (what reading the store back must give).
_SILVER = with_(LATEST, SILVER)
_COUNTRIES = with_(LATEST, SILVER, COUNTRIES)
_GOLD = with_(LATEST, SILVER, COUNTRIES, KEYS, GOLD)

SILVER_SALES_SQL = _SILVER + "\nSELECT " + ", ".join(SILVER_SALES_COLUMNS) + " FROM silver"

SILVER_COUNTRIES_SQL = (
    _COUNTRIES
    + f"""
SELECT country, region, official_language, currency, population,
       CAST(gdp_billion_usd AS DECIMAL(18,2)) AS gdp_billion_usd_, {iso("as_of_date")} AS date, month_number,
       month_name, year_number AS year, {iso("last_updated")} AS last_updated, batch_date AS _ingestion_date,
       'ERP Global - Sales System' AS _data_source
FROM countries"""
)

SCAN_SILVER_PARTITION_SQL = (
    _COUNTRIES
    + "\nSELECT "
    + ", ".join(SILVER_SALES_COLUMNS)
    + " FROM silver WHERE _ingestion_date = (SELECT max(batch_date) FROM batches)"
)

GOLD_STAR_SQL = (
    _GOLD
    + """
SELECT 'dim_date' AS table_name, _ingestion_date, count(*) AS rows FROM g_date GROUP BY 2
UNION ALL SELECT 'dim_segment', _ingestion_date, count(*) FROM g_segment GROUP BY 2
UNION ALL SELECT 'dim_discount_band', _ingestion_date, count(*) FROM g_band GROUP BY 2
UNION ALL SELECT 'dim_country', _ingestion_date, count(*) FROM g_country GROUP BY 2
UNION ALL SELECT 'dim_product', _ingestion_date, count(*) FROM g_product GROUP BY 2
UNION ALL SELECT 'fact_sales', _ingestion_date, count(*) FROM fact GROUP BY 2"""
)

SINK_GOLD_BATCHES_SQL = (
    _GOLD
    + """,
n AS (
  SELECT 'dim_date' AS table_name, count(*) AS rows FROM g_date
  UNION ALL SELECT 'dim_segment', count(*) FROM g_segment
  UNION ALL SELECT 'dim_discount_band', count(*) FROM g_band
  UNION ALL SELECT 'dim_country', count(*) FROM g_country
  UNION ALL SELECT 'dim_product', count(*) FROM g_product
  UNION ALL SELECT 'fact_sales', count(*) FROM fact
)
SELECT 'replace_batch' AS mode, table_name, rows FROM n
UNION ALL SELECT 'append', table_name, 2 * rows FROM n"""
)

BACKFILL_RANGE_SQL = (
    _GOLD
    + """,
f AS (SELECT _ingestion_date, count(*) AS n, sum(sales) AS total_sales FROM fact GROUP BY 1),
d AS (SELECT _ingestion_date, count(*) AS n FROM g_date GROUP BY 1)
SELECT b.batch_date, coalesce(f.n, 0) AS silver_rows, coalesce(f.n, 0) AS fact_rows,
       coalesce(d.n, 0) AS dim_date_rows, f.total_sales
FROM batches b LEFT JOIN f ON f._ingestion_date = b.batch_date LEFT JOIN d ON d._ingestion_date = b.batch_date"""
)

DAILY_RUN_SQL = (
    _GOLD
    + """,
last AS (SELECT max(batch_date) AS d FROM batches)
SELECT 'silver_sales' AS table_name, count(*) AS rows FROM silver WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'silver_countries', count(*) FROM countries WHERE batch_date = (SELECT d FROM last)
UNION ALL SELECT 'dim_date', count(*) FROM g_date WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'dim_segment', count(*) FROM g_segment WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'dim_discount_band', count(*) FROM g_band WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'dim_country', count(*) FROM g_country WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'dim_product', count(*) FROM g_product WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'fact_sales', count(*) FROM fact WHERE _ingestion_date = (SELECT d FROM last)
UNION ALL SELECT 'report_country_product', count(*) FROM (SELECT DISTINCT country, region, product FROM star)
UNION ALL SELECT 'report_segment_discount', count(*) FROM (SELECT DISTINCT segment, discount_band FROM star)
UNION ALL SELECT 'report_daily_sales', count(*) FROM (SELECT DISTINCT date FROM star)
UNION ALL SELECT 'report_country_population_sales', count(*) FROM (SELECT DISTINCT country, population FROM star)"""
)
DAILY_RUN_SQL = DAILY_RUN_SQL.replace(_GOLD, with_(LATEST, SILVER, COUNTRIES, KEYS, GOLD, CURRENT, STAR), 1)

EXPORT_REPORTS_CSV_SQL = (
    with_(LATEST, SILVER, COUNTRIES, KEYS, GOLD, CURRENT, STAR)
    + """,
t AS (SELECT sum(sales) AS s FROM star)
SELECT 'report_country_product' AS report_name, count(*) AS rows, (SELECT s FROM t) AS total_sales
FROM (SELECT DISTINCT country, region, product FROM star)
UNION ALL SELECT 'report_segment_discount', count(*), (SELECT s FROM t) FROM (SELECT DISTINCT segment, discount_band FROM star)
UNION ALL SELECT 'report_daily_sales', count(*), (SELECT s FROM t) FROM (SELECT DISTINCT date FROM star)
UNION ALL SELECT 'report_country_population_sales', count(*), (SELECT s FROM t)
FROM (SELECT DISTINCT country, population FROM star)"""
)

REPLAY_ALL_RUNS_SQL = REPORT_COUNTRY_PRODUCT_SQL
RERUN_BATCH_SQL = BATCH_TOTALS_SQL
RESUME_AFTER_STOP_SQL = BATCH_TOTALS_SQL
