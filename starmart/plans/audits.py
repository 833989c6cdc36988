"""Audit jobs: data-quality scorecards, lookups and consistency checks.

Each aggregates early (per file, per key or per distinct value) so the
joins that follow run on small, bounded inputs rather than on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.keys import surrogate_key
from starmart.operators.clean import canonicalize_values
from starmart.operators.joins import price_lookup
from starmart.operators.model import DIMENSIONS, FACT_KEYS
from starmart.operators.quality import count_where, file_scorecard, null_counts, rejected_rows
from starmart.plans.landed import Landed
from starmart.plans.silver import countries_for_batches, mapped_snapshots
from starmart.plans.sql_parts import (
    COUNTRIES,
    GOLD,
    KEYS,
    LATEST,
    SILVER,
    batch,
    crc32,
    day_first,
    iso,
    sale_date,
    system,
    with_,
)
from starmart.sources import storage


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in the key sales columns, in one pass."""
    latest = Landed(spark, root).latest.select(
        "country", "product", F.col("units_sold").alias("units"),
        F.col("discount_band").alias("band"), parse_date("sale_date").alias("date"),
    )
    return null_counts(latest, ["country", "product", "units", "band", "date"])


def distinct_clean_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale dates and countries after cleaning, with their silver rows."""
    silver = Landed(spark, root).silver
    pairs = silver.select(
        F.explode(
            F.array(
                F.struct(F.lit("date").alias("column_name"), F.date_format("date", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("country").alias("column_name"), F.col("country").alias("value")),
            )
        ).alias("p")
    )
    return pairs.groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("rows"))


def quality_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: defect counts of its latest landing and how often it landed."""
    landed = Landed(spark, root)
    counts = landed.landings.groupBy("source_file").agg(F.count(F.lit(1)).alias("landings"))
    return file_scorecard(landed.latest, landed.aliases, counts)


def quarantine_rejected_rows_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Lines cleaning drops, kept with their reason in a table partitioned by batch date.

    Every batch of the feed is replaced, also one that rejects nothing any more.
    """
    store = store or storage.work_root(spark, "quarantine")
    landed = Landed(spark, root)
    rejected = rejected_rows(landed.latest)
    processed = [r["batch_date"] for r in landed.batches.collect()]
    storage.write_batches(rejected, store, processed, by="batch_date")
    back = storage.read_table(spark, store, by="batch_date", schema=rejected.schema)
    return back.select(
        "source_file", "reason", "segment", "country", "product", "discount_band", "units_sold", "sales", "sale_date"
    )


def late_sale_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and days late: silver rows whose sale date precedes their batch."""
    silver = Landed(spark, root).silver
    late = silver.where(F.col("date") < F.col("_ingestion_date"))
    return late.groupBy(
        F.col("_ingestion_date").alias("batch_date"),
        F.datediff("_ingestion_date", "date").alias("days_late"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("total_sales"))


def unmatched_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales countries missing from their batch's snapshot."""
    landed = Landed(spark, root)
    per_batch = landed.silver.groupBy("_ingestion_date", "country").agg(F.count(F.lit(1)).alias("rows"))
    known = countries_for_batches(landed.batches, landed.snapshots, landed.aliases).select(F.col("batch_date").alias("_ingestion_date"), "country").distinct()
    missing = per_batch.join(known, ["_ingestion_date", "country"], "left_anti")
    return missing.groupBy("country").agg(
        F.sum("rows").alias("rows"),
        F.min("_ingestion_date").alias("first_batch"),
        F.max("_ingestion_date").alias("last_batch"),
    )


_KEYED = ("segment", "country", "product", "discount_band")


def _keyed_values(silver: DataFrame) -> DataFrame:
    return (
        silver.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in _KEYED])).alias("p")
        )
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct dimension text with its CRC-32 key."""
    values = _keyed_values(Landed(spark, root).silver)
    return values.withColumn("key", surrogate_key("value"))


def key_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of one column that share a 32-bit key."""
    landed = Landed(spark, root)
    snap_countries = canonicalize_values(landed.snapshots.select("country"), "country", landed.aliases).select(
        F.lit("country").alias("column_name"), F.col("country").alias("value")
    ).where(F.col("value").isNotNull())
    values = _keyed_values(landed.silver).unionByName(snap_countries).distinct()
    keyed = values.withColumn("key", surrogate_key("value"))
    out = keyed.groupBy("column_name", "key").agg(
        F.sort_array(F.collect_list("value")).alias("value_list"), F.count(F.lit(1)).alias("values")
    )
    return out.where(F.col("values") >= 2)


def price_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product and sale date: the list price in force and rows sold at other prices."""
    landed = Landed(spark, root)
    pairs = (
        landed.silver.where(F.col("date").isNotNull())
        .groupBy("product", "date", "manufacturing_price", "sale_price")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    looked = price_lookup(pairs, landed.prices)
    differs = ~(
        F.col("manufacturing_price").eqNullSafe(F.col("list_manufacturing_price"))
        & F.col("sale_price").eqNullSafe(F.col("list_sale_price"))
    ) | F.col("price_id").isNull()
    return looked.groupBy("product", "date").agg(
        F.first("price_id").alias("price_id"),
        F.first("list_manufacturing_price").alias("list_manufacturing_price"),
        F.first("list_sale_price").alias("list_sale_price"),
        F.sum("rows").alias("rows"),
        F.sum(F.when(differs, F.col("rows")).otherwise(0)).alias("rows_price_differs"),
    )


def country_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and country: attributes from the snapshot in effect for the batch."""
    landed = Landed(spark, root)
    per_batch = landed.silver.groupBy(F.col("_ingestion_date").alias("batch_date"), "country").agg(
        F.count(F.lit(1)).alias("rows")
    )
    attrs = (
        countries_for_batches(landed.batches, landed.snapshots, landed.aliases)
        .groupBy("batch_date", "country")
        .agg(F.max(F.struct("region", "official_language", "currency")).alias("a"))
    )
    joined = per_batch.join(attrs, ["batch_date", "country"], "left")
    return joined.select(
        "batch_date", "country", "a.region", "a.official_language", "a.currency", "rows"
    )


def batch_totals(silver: DataFrame) -> DataFrame:
    """Per processing date: fact rows, money totals, undated and late rows."""
    return silver.groupBy("_ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("units_sold").alias("total_units"),
        count_where(F.col("date").isNull()).alias("null_date_rows"),
        count_where(F.col("date") < F.col("_ingestion_date")).alias("late_rows"),
    )


def fact_batch_totals(fact: DataFrame) -> DataFrame:
    """``batch_totals`` computed from stored fact rows (date from ``date_key``)."""
    d = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return batch_totals(fact.withColumn("date", d))


def batch_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_totals(Landed(spark, root).silver)


def orphan_fact_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys with no dimension row, and NULL keys, per key column."""
    landed = Landed(spark, root)
    fact, gold = landed.fact, landed.dimensions(DIMENSIONS)
    used = fact.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).cast("bigint").alias("key")) for k in FACT_KEYS])).alias("p")
    ).groupBy("p.column_name", "p.key").agg(F.count(F.lit(1)).alias("rows"))
    known = None
    for name, (key, _, _) in DIMENSIONS.items():
        part = gold[name].select(F.lit(key).alias("column_name"), F.col(key).cast("bigint").alias("key"))
        known = part if known is None else known.unionByName(part)
    known = known.distinct()
    return used.join(known, ["column_name", "key"], "left_anti")


def dimension_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys stored with more than one attribute tuple across batches."""
    gold = Landed(spark, root).dimensions(DIMENSIONS)
    out = None
    for name, (key, _, attrs) in DIMENSIONS.items():
        part = (
            gold[name]
            .groupBy(key)
            .agg(
                F.count_distinct(F.struct(*attrs)).alias("versions"),
                F.min("_ingestion_date").alias("first_date"),
                F.max("_ingestion_date").alias("last_date"),
            )
            .where(F.col("versions") >= 2)
            .select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key"), "versions", "first_date", "last_date")
        )
        out = part if out is None else out.unionByName(part)
    return out


def product_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Price pairs of products sold at more than one pair, with their date ranges."""
    silver = Landed(spark, root).silver.where(F.col("date").isNotNull())
    pairs = silver.groupBy("product", "manufacturing_price", "sale_price").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("product"))
    return pairs.withColumn("__pairs", n).where(F.col("__pairs") >= 2).drop("__pairs")


def country_snapshot_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each country's population against the previous valid snapshot."""
    landed = Landed(spark, root)
    pops = mapped_snapshots(landed.snapshots, landed.aliases).groupBy("snapshot_date", "country").agg(
        F.max("population").alias("population")
    )
    dates = pops.select("snapshot_date").distinct()
    prev = dates.withColumn("previous_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    cur = pops.join(prev, "snapshot_date")
    before = pops.select(
        F.col("snapshot_date").alias("previous_date"), "country", F.col("population").alias("previous_population")
    )
    out = cur.join(before, ["previous_date", "country"], "left")
    return out.select(
        "snapshot_date",
        "country",
        "population",
        "previous_date",
        "previous_population",
        (F.col("population") - F.col("previous_population")).alias("change"),
    )


def approx_profit_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of profit per segment, in one pass.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so
    the estimate needs no sort or shuffle of the profit values; its rank
    error is at most ``1 / accuracy`` of the rows.
    """
    silver = Landed(spark, root).silver.where(F.col("segment").isNotNull())
    q = F.percentile_approx("profit", [0.5, 0.9, 0.99], accuracy)
    agg = silver.groupBy("segment").agg(F.count("profit").alias("rows"), q.alias("q"))
    return agg.select(
        "segment",
        "rows",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_distinct_products_by_country_job(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct products bought per country and month, estimated with HyperLogLog++."""
    silver = Landed(spark, root).silver.where(F.col("date").isNotNull())
    return silver.groupBy("country", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("product", rsd).alias("distinct_products")
    )


_S = with_(LATEST, SILVER)
_C = with_(LATEST, SILVER, COUNTRIES)
_G = with_(LATEST, SILVER, COUNTRIES, KEYS, GOLD)

NULL_COUNTS_SQL = (
    with_(LATEST)
    + f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE units_sold IS NULL) AS null_units,
       count(*) FILTER (WHERE discount_band IS NULL) AS null_band,
       count(*) FILTER (WHERE {sale_date("sale_date")} IS NULL) AS null_date
FROM latest"""
)

DISTINCT_CLEAN_VALUES_SQL = (
    _S
    + """
SELECT 'date' AS column_name, strftime(date, '%Y-%m-%d') AS value, count(*) AS rows FROM silver GROUP BY 2
UNION ALL
SELECT 'country', country, count(*) FROM silver GROUP BY 2"""
)

QUALITY_BY_FILE_SQL = (
    with_(LATEST)
    + f""",
n AS (SELECT source_file, count(DISTINCT landed_at) AS landings FROM sales_feed GROUP BY source_file),
t AS (
  SELECT l.*, {iso("l.sale_date")} AS d_iso, {day_first("l.sale_date")} AS d_first,
         a.alias IS NOT NULL AS aliased, {batch("l.source_file")} AS b
  FROM latest l LEFT JOIN country_aliases a ON l.country = a.alias
)
SELECT t.source_file, {system("t.source_file")} AS source_system, any_value(b) AS batch_date,
       max(landed_at) AS landed_at, any_value(n.landings) AS landings, count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE units_sold IS NULL) AS null_units,
       count(*) FILTER (WHERE aliased) AS aliased_country,
       count(*) FILTER (WHERE d_iso IS NULL AND d_first IS NOT NULL) AS day_first_dates,
       count(*) FILTER (WHERE coalesce(d_iso, d_first) IS NULL) AS bad_dates,
       count(*) FILTER (WHERE coalesce(d_iso, d_first) < b) AS late_rows,
       count(*) FILTER (WHERE country IS NOT NULL AND product IS NOT NULL) AS kept_rows
FROM t JOIN n ON t.source_file = n.source_file
GROUP BY t.source_file"""
)

QUARANTINE_REJECTED_ROWS_SQL = (
    with_(LATEST)
    + """
SELECT source_file, CASE WHEN country IS NULL THEN 'null_country' ELSE 'null_product' END AS reason,
       segment, country, product, discount_band, units_sold, sales, sale_date
FROM latest WHERE country IS NULL OR product IS NULL"""
)

LATE_SALE_ROWS_SQL = (
    _S
    + """
SELECT _ingestion_date AS batch_date, (_ingestion_date - date)::INTEGER AS days_late, count(*) AS rows,
       sum(sales) AS total_sales
FROM silver WHERE date < _ingestion_date GROUP BY 1, 2"""
)

UNMATCHED_COUNTRIES_SQL = (
    _C
    + """
SELECT s.country, count(*) AS rows, min(s._ingestion_date) AS first_batch, max(s._ingestion_date) AS last_batch
FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.batch_date = s._ingestion_date AND c.country = s.country)
GROUP BY s.country"""
)

SURROGATE_KEYS_SQL = (
    _S
    + f""",
v AS (
  SELECT DISTINCT 'segment' AS column_name, segment AS value FROM silver WHERE segment IS NOT NULL
  UNION SELECT 'country', country FROM silver WHERE country IS NOT NULL
  UNION SELECT 'product', product FROM silver WHERE product IS NOT NULL
  UNION SELECT 'discount_band', discount_band FROM silver WHERE discount_band IS NOT NULL
)
SELECT column_name, value, {crc32("value")} AS key FROM v"""
)

KEY_COLLISIONS_SQL = (
    _S
    + f""",
v AS (
  SELECT DISTINCT 'segment' AS column_name, segment AS value FROM silver WHERE segment IS NOT NULL
  UNION SELECT 'country', country FROM silver WHERE country IS NOT NULL
  UNION SELECT 'product', product FROM silver WHERE product IS NOT NULL
  UNION SELECT 'discount_band', discount_band FROM silver WHERE discount_band IS NOT NULL
  UNION SELECT 'country', coalesce(a.country, s.country) FROM country_snapshots s
        LEFT JOIN country_aliases a ON s.country = a.alias WHERE s.country IS NOT NULL
),
k AS (SELECT column_name, value, {crc32("value")} AS key FROM v)
SELECT column_name, key, list_sort(list(value)) AS value_list, count(*) AS values
FROM k GROUP BY column_name, key HAVING count(*) >= 2"""
)

PRICE_LOOKUP_SQL = (
    _S
    + """,
p AS (
  SELECT price_id, product, CAST(manufacturing_price AS DECIMAL(18,2)) AS lm, CAST(sale_price AS DECIMAL(18,2)) AS ls,
         valid_from, lead(valid_from) OVER (PARTITION BY product ORDER BY valid_from) AS until
  FROM price_list
),
j AS (
  SELECT s.product, s.date, s.manufacturing_price, s.sale_price, p.price_id, p.lm, p.ls
  FROM silver s LEFT JOIN p ON s.product = p.product AND s.date >= p.valid_from
       AND (p.until IS NULL OR s.date < p.until)
  WHERE s.date IS NOT NULL
)
SELECT product, date, any_value(price_id) AS price_id, any_value(lm) AS list_manufacturing_price,
       any_value(ls) AS list_sale_price, count(*) AS rows,
       count(*) FILTER (WHERE price_id IS NULL OR manufacturing_price IS DISTINCT FROM lm
                        OR sale_price IS DISTINCT FROM ls) AS rows_price_differs
FROM j GROUP BY product, date"""
)

COUNTRY_LOOKUP_SQL = (
    _C
    + """,
a AS (
  SELECT batch_date, country, region, official_language, currency FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, country
      ORDER BY region DESC NULLS LAST, official_language DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM countries) WHERE rn = 1
),
s AS (SELECT _ingestion_date AS batch_date, country, count(*) AS rows FROM silver GROUP BY 1, 2)
SELECT s.batch_date, s.country, a.region, a.official_language, a.currency, s.rows
FROM s LEFT JOIN a ON s.batch_date = a.batch_date AND s.country = a.country"""
)

BATCH_TOTALS_SQL = (
    _S
    + """
SELECT _ingestion_date, count(*) AS rows, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(units_sold) AS total_units, count(*) FILTER (WHERE date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE date < _ingestion_date) AS late_rows
FROM silver GROUP BY _ingestion_date"""
)

ORPHAN_FACT_KEYS_SQL = (
    _G
    + """,
used AS (
  SELECT 'date_key' AS column_name, date_key::BIGINT AS key FROM fact
  UNION ALL SELECT 'country_key', country_key FROM fact
  UNION ALL SELECT 'product_key', product_key FROM fact
  UNION ALL SELECT 'segment_key', segment_key FROM fact
  UNION ALL SELECT 'discount_band_key', discount_band_key FROM fact
),
known AS (
  SELECT 'date_key' AS column_name, date_key::BIGINT AS key FROM g_date
  UNION SELECT 'country_key', country_key FROM g_country
  UNION SELECT 'product_key', product_key FROM g_product
  UNION SELECT 'segment_key', segment_key FROM g_segment
  UNION SELECT 'discount_band_key', discount_band_key FROM g_band
)
SELECT u.column_name, u.key, count(*) AS rows FROM used u
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = u.column_name AND k.key = u.key)
GROUP BY u.column_name, u.key"""
)

DIMENSION_KEY_CONFLICTS_SQL = (
    _G
    + """,
v AS (
  SELECT 'dim_date' AS table_name, date_key::BIGINT AS key, _ingestion_date,
         row(date, day, month_number, month_name, year)::VARCHAR AS t FROM g_date
  UNION ALL SELECT 'dim_segment', segment_key, _ingestion_date, row(segment)::VARCHAR FROM g_segment
  UNION ALL SELECT 'dim_discount_band', discount_band_key, _ingestion_date, row(discount_band)::VARCHAR FROM g_band
  UNION ALL SELECT 'dim_country', country_key, _ingestion_date,
         row(country, region, official_language, currency, population)::VARCHAR FROM g_country
  UNION ALL SELECT 'dim_product', product_key, _ingestion_date,
         row(product, manufacturing_price, sale_price)::VARCHAR FROM g_product
)
SELECT table_name, key, count(DISTINCT t) AS versions, min(_ingestion_date) AS first_date,
       max(_ingestion_date) AS last_date
FROM v GROUP BY table_name, key HAVING count(DISTINCT t) >= 2"""
)

PRODUCT_PRICE_CHANGES_SQL = (
    _S
    + """,
p AS (
  SELECT product, manufacturing_price, sale_price, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
  FROM silver WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM p WHERE product IN (SELECT product FROM p GROUP BY product HAVING count(*) >= 2)"""
)

COUNTRY_SNAPSHOT_CHANGES_SQL = (
    with_(COUNTRIES.split("batches AS")[0].rstrip().rstrip(","))
    + """,
pops AS (SELECT snapshot_date, country, max(population) AS population FROM snap_mapped GROUP BY 1, 2),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM pops))
SELECT p.snapshot_date, p.country, p.population, d.previous_date, q.population AS previous_population,
       p.population - q.population AS change
FROM pops p JOIN d ON p.snapshot_date = d.snapshot_date
LEFT JOIN pops q ON q.snapshot_date = d.previous_date AND q.country = p.country"""
)
