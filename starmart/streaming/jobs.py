"""Streaming versions of the silver load, the quality scorecard and two reports.

Each job replays the landed history into a landing log wave by wave (in
``landed_at`` order) and runs its stream once per wave with the
``availableNow`` trigger from a saved checkpoint, so every wave is a
stop and restart. State is kept per file (``file_state``), so a
redelivered file replaces what its earlier landing contributed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.quality import file_scorecard
from starmart.plans.landed import Landed
from starmart.functions.keys import surrogate_key
from starmart.operators.joins import current_version
from starmart.operators.model import DIMENSIONS, dim_country
from starmart.plans.silver import SILVER_SALES_COLUMNS, silver_countries, silver_sales
from starmart.plans.sql_parts import LATEST, SILVER, batch, with_
from starmart.sources import storage
from starmart.sources.landings import latest_landing
from starmart.streaming import file_state
from starmart.streaming.landing_log import append_landings, landing_waves, read_log, wave_rows

LINEAGE = ("source_file", "landed_at")


def stream_in_waves(
    spark: SparkSession,
    feed: DataFrame,
    contribute: Callable[[DataFrame, DataFrame, DataFrame | None, str], DataFrame],
    name: str,
    unit: str = "quarter",
    store: str | None = None,
) -> str:
    """Replay ``feed`` into a landing log and stream it wave by wave; returns the state path."""
    base = store or storage.work_root(spark, name)
    log, state, checkpoint = f"{base}/log", f"{base}/state", f"{base}/checkpoint"
    waves = landing_waves(feed, unit)
    for wave, following in zip(waves, [*waves[1:], None]):
        append_landings(wave_rows(feed, wave, following), log)
        file_state.run_stream(read_log(spark, log), state, checkpoint, contribute, f"{name}_{id(base)}")
    return state


def _silver_contribution(aliases: DataFrame):
    def contribute(rows: DataFrame, index: DataFrame, stored: DataFrame | None, state_path: str) -> DataFrame:
        cleaned = silver_sales(latest_landing(rows, index), aliases, keep=LINEAGE)
        return cleaned.withColumn(file_state.PART, F.col("_ingestion_date"))

    return contribute


def stream_sales_to_silver_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Silver sales maintained by a stream of landings; the final table."""
    landed = Landed(spark, root)
    state = stream_in_waves(spark, landed.feed, _silver_contribution(landed.aliases), "stream-silver", store=store)
    return file_state.contributions(spark, state).select(*SILVER_SALES_COLUMNS)


def _quality_contribution(aliases: DataFrame):
    def contribute(rows: DataFrame, index: DataFrame, stored: DataFrame | None, state_path: str) -> DataFrame:
        card = file_scorecard(latest_landing(rows, index), aliases).drop("landings")
        seen = index.groupBy("source_file").agg(F.collect_set("landed_at").alias("new_seen"))
        card = card.join(seen, "source_file", "left")
        if stored is not None:
            before = stored.groupBy("source_file").agg(F.flatten(F.collect_list("seen")).alias("old_seen"))
            card = card.join(before, "source_file", "left")
        else:
            card = card.withColumn("old_seen", F.lit(None).cast("array<timestamp>"))
        all_seen = F.array_distinct(F.concat(F.coalesce("old_seen", F.array().cast("array<timestamp>")), "new_seen"))
        return card.withColumn("seen", all_seen).drop("old_seen", "new_seen")

    return contribute


def stream_quality_counts_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The per-file quality scorecard maintained by a stream of landings."""
    landed = Landed(spark, root)
    state = stream_in_waves(spark, landed.feed, _quality_contribution(landed.aliases), "stream-quality", store=store)
    out = file_state.contributions(spark, state)
    return out.select(
        "source_file",
        "source_system",
        "batch_date",
        "landed_at",
        F.size("seen").cast("bigint").alias("landings"),
        "rows",
        "null_country",
        "null_product",
        "null_units",
        "aliased_country",
        "day_first_dates",
        "bad_dates",
        "late_rows",
        "kept_rows",
    )


def _micros(c) -> F.Column:
    return F.unix_micros(F.col(c))


def _watermark_contribution(aliases: DataFrame, allowed_days: int = 7):
    def contribute(rows: DataFrame, index: DataFrame, stored: DataFrame | None, state_path: str) -> DataFrame:
        spark = rows.sparkSession
        # Every landing counts for the watermark, including ones a later copy replaces.
        landings = index.select("source_file", "landed_at", F.col("batch_date").alias("landing_batch"))
        rows = latest_landing(rows, index)
        first_new = landings.agg(F.min("landed_at")).first()[0]
        # Greatest batch date landed before this micro-batch, by files without a kept row too.
        before = None
        if storage.table_exists(spark, file_state.landings_path(state_path)):
            earlier = file_state.landings(spark, state_path)
            before = earlier.where(F.col("landed_at") < first_new).agg(F.max(file_state.PART).alias("before_max")).first()[0]
        w = Window.orderBy(_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
        marks = landings.withColumn("within_max", F.max("landing_batch").over(w))
        latest = F.greatest(F.col("within_max"), F.lit(before).cast("date"))
        marks = marks.withColumn("watermark", F.date_sub(latest, allowed_days)).select(
            "source_file", "landed_at", "watermark"
        )
        cleaned = silver_sales(rows, aliases, keep=LINEAGE).join(marks, list(LINEAGE), "left")
        counted = F.col("date").isNotNull() & (F.col("watermark").isNull() | (F.col("date") >= F.col("watermark")))
        tagged = cleaned.select(
            "source_file",
            "landed_at",
            F.col("_ingestion_date").alias(file_state.PART),
            F.when(counted, F.col("date")).otherwise(F.col("_ingestion_date")).alias("date"),
            counted.alias("counted"),
            "sales",
        )
        return tagged.groupBy("source_file", "landed_at", file_state.PART, "date").agg(
            F.count_if("counted").alias("rows"),
            F.sum(F.when(F.col("counted"), F.col("sales"))).alias("total_sales"),
            F.count_if(~F.col("counted")).alias("dropped_late"),
        )

    return contribute


def stream_daily_sales_watermark_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily sales totals from a stream, late lines beyond seven days counted as dropped."""
    landed = Landed(spark, root)
    state = stream_in_waves(spark, landed.feed, _watermark_contribution(landed.aliases), "stream-watermark", store=store)
    out = file_state.contributions(spark, state)
    return out.groupBy("date").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(28,2)").alias("total_sales"),
        F.sum("dropped_late").alias("dropped_late"),
    )


def _report_contribution(aliases: DataFrame):
    def contribute(rows: DataFrame, index: DataFrame, stored: DataFrame | None, state_path: str) -> DataFrame:
        cleaned = silver_sales(latest_landing(rows, index), aliases, keep=LINEAGE)
        return cleaned.groupBy(
            "source_file", "landed_at", F.col("_ingestion_date").alias(file_state.PART), "country", "product"
        ).agg(
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
            F.sum("units_sold").alias("units"),
        )

    return contribute


def stream_report_country_product_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The country-product report maintained by a stream of landings.

    The stream keeps per-file sums by (country, product). Country
    attributes are the current versions the batch report uses: for each
    country, its row in the snapshot in effect for the latest batch seen
    that lists it (a repeated country taking its greatest tuple).
    """
    landed = Landed(spark, root)
    state = stream_in_waves(spark, landed.feed, _report_contribution(landed.aliases), "stream-report", store=store)
    parts = file_state.contributions(spark, state)
    totals = parts.groupBy("country", "product").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.sum("units").alias("u")
    )
    seen = file_state.landings(spark, state).select(F.col(file_state.PART).alias("batch_date")).where("batch_date is not null").distinct()
    countries = silver_countries(seen, landed.snapshots, landed.aliases)
    current = current_version(dim_country(countries, "_ingestion_date"), "country_key", DIMENSIONS["dim_country"][2])
    attrs = current.select("country_key", F.col("country").alias("dim_country"), "region")
    joined = totals.withColumn("country_key", surrogate_key("country")).join(attrs, "country_key", "left")
    out = joined.groupBy(F.col("dim_country").alias("country"), "region", "product").agg(
        F.sum("s").cast("decimal(28,2)").alias("total_sales"),
        F.sum("p").cast("decimal(28,2)").alias("total_profit"),
        F.sum("u").alias("total_units"),
    )
    return out.orderBy(F.desc_nulls_last("total_sales"), "country", "region", "product")


# DuckDB statement of the watermark job's final result, used by the tests.

STREAM_DAILY_SALES_WATERMARK_SQL = (
    with_(LATEST)
    + f""",
landings AS (SELECT DISTINCT source_file, landed_at, {batch("source_file")} AS b FROM sales_feed),
wm AS (
  SELECT l.source_file, l.landed_at,
         (SELECT max(e.b) FROM landings e WHERE e.landed_at < l.landed_at) - INTERVAL 7 DAY AS watermark
  FROM landings l
),
{SILVER.strip().replace("FROM latest l LEFT JOIN", "FROM latest l LEFT JOIN").replace("'ERP Global - Sales System' AS _data_source", "'ERP Global - Sales System' AS _data_source, l.source_file AS sf, l.landed_at AS la")},
t AS (
  SELECT s.*, (s.date IS NOT NULL AND (w.watermark IS NULL OR s.date >= w.watermark)) AS counted
  FROM silver s JOIN wm w ON s.sf = w.source_file AND s.la = w.landed_at
),
c AS (SELECT date, count(*) AS rows, sum(sales) AS total_sales FROM t WHERE counted GROUP BY date),
d AS (SELECT _ingestion_date AS date, count(*) AS dropped_late FROM t WHERE NOT counted GROUP BY 1)
SELECT coalesce(c.date, d.date) AS date, coalesce(c.rows, 0) AS rows,
       coalesce(c.total_sales, 0)::DECIMAL(28,2) AS total_sales, coalesce(d.dropped_late, 0) AS dropped_late
FROM c FULL JOIN d ON c.date = d.date"""
)
