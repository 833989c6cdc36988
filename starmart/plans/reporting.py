"""Jobs that build the star schema and the reports over all history.

Each takes a Spark session and the folder holding the landed tables and
returns a DataFrame whose plan reads the sales once: the dimensions they
join are small and stored beforehand.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import model, reports
from starmart.operators.joins import current_dimensions, merge_versions, star_join
from starmart.operators.reports import REPORT_DIMENSIONS
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import COUNTRIES, GOLD, KEYS, LATEST, SILVER, WITH_STAR, with_
from starmart.sources import storage

STAR_COLUMNS = (
    "date_key",
    "country_key",
    "product_key",
    "segment_key",
    "discount_band_key",
    "units_sold",
    "gross_sales",
    "discounts",
    "sales",
    "cogs",
    "profit",
    "country",
    "region",
    "official_language",
    "currency",
    "population",
    "product",
    "manufacturing_price",
    "sale_price",
    "segment",
    "discount_band",
    "date",
    "day",
    "month_number",
    "month_name",
    "year",
)


def report(landed: Landed, name: str) -> DataFrame:
    current = current_dimensions(landed.dimensions(REPORT_DIMENSIONS[name]))
    return reports.report_from_facts(name, landed.fact, current)


def star_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with the attributes of its five dimensions."""
    landed = Landed(spark, root)
    return star_join(landed.fact, landed.dimensions(model.DIMENSIONS)).select(*STAR_COLUMNS)


def report_country_product_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Landed(spark, root), "report_country_product")


def report_segment_discount_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Landed(spark, root), "report_segment_discount")


def report_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Landed(spark, root), "report_daily_sales")


def report_country_population_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return report(Landed(spark, root), "report_country_population_sales")


def current_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension key: the batch of its current version and its number of versions.

    Each dimension's current table is stored with all batches but the last, and the
    last batch is merged into it, as a daily run does.
    """
    landed = Landed(spark, root)
    last = F.lit(landed.max_batch_date())
    parts = []
    for name, rows in landed.dimensions(model.DIMENSIONS).items():
        current = storage.stored(merge_versions(None, rows.where(F.col(storage.BATCH) < last), name), name)
        current = storage.stored(merge_versions(current, rows.where(F.col(storage.BATCH) == last), name), name)
        key = F.col(model.DIMENSIONS[name][0]).cast("bigint").alias("key")
        parts.append(current.select(F.lit(name).alias("table_name"), key, F.col(storage.BATCH).alias("version_date"), F.size("versions").cast("bigint").alias("versions")))
    return reduce(DataFrame.unionByName, parts)


def dim_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        landed = Landed(spark, root)
        if name == "dim_country":
            return model.dim_country(landed.silver_countries)
        return getattr(model, name)(landed.silver)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The {name} dimension over all batches."
    return job


dim_date_job = dim_job("dim_date")
dim_segment_job = dim_job("dim_segment")
dim_discount_band_job = dim_job("dim_discount_band")
dim_country_job = dim_job("dim_country")
dim_product_job = dim_job("dim_product")


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).fact


# DuckDB statements of the same jobs, used by the tests as an independent check.

STAR_JOIN_SQL = WITH_STAR + "\nSELECT " + ", ".join(STAR_COLUMNS) + " FROM star"

REPORT_COUNTRY_PRODUCT_SQL = (
    WITH_STAR
    + """
SELECT country, region, product, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(units_sold) AS total_units
FROM star GROUP BY country, region, product"""
)

REPORT_SEGMENT_DISCOUNT_SQL = (
    WITH_STAR
    + """
SELECT segment, discount_band, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit
FROM star GROUP BY segment, discount_band"""
)

REPORT_DAILY_SALES_SQL = (
    WITH_STAR
    + """
SELECT date, year, month_name, day, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(units_sold) AS total_units
FROM star GROUP BY date, year, month_name, day"""
)

REPORT_COUNTRY_POPULATION_SALES_SQL = (
    WITH_STAR
    + """
SELECT country, population, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM star GROUP BY country, population"""
)

REPORT_COUNTRY_PRODUCT_FOR_BATCH_SQL = (
    WITH_STAR
    + """
SELECT country, region, product, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(units_sold) AS total_units
FROM star WHERE _ingestion_date = (SELECT max(batch_date) FROM batches)
GROUP BY country, region, product"""
)

_GOLD = with_(LATEST, SILVER, COUNTRIES, KEYS, GOLD)

DIM_DATE_SQL = _GOLD + "\nSELECT DISTINCT date_key, date, day, month_number, month_name, year FROM g_date"
DIM_SEGMENT_SQL = _GOLD + "\nSELECT DISTINCT segment, segment_key FROM g_segment"
DIM_DISCOUNT_BAND_SQL = _GOLD + "\nSELECT DISTINCT discount_band, discount_band_key FROM g_band"
DIM_COUNTRY_SQL = (
    _GOLD
    + "\nSELECT DISTINCT country, region, official_language, currency, population, country_key FROM g_country"
)
DIM_PRODUCT_SQL = (
    _GOLD + "\nSELECT DISTINCT product, manufacturing_price, sale_price, product_key FROM g_product"
)
FACT_SALES_SQL = _GOLD + "\nSELECT * FROM fact"

CURRENT_DIMENSIONS_SQL = (
    _GOLD
    + """,
versions AS (
  SELECT 'dim_date' AS table_name, date_key::BIGINT AS key, _ingestion_date,
         row(date, day, month_number, month_name, year)::VARCHAR AS t FROM g_date
  UNION ALL SELECT 'dim_segment', segment_key, _ingestion_date, row(segment)::VARCHAR FROM g_segment
  UNION ALL SELECT 'dim_discount_band', discount_band_key, _ingestion_date, row(discount_band)::VARCHAR FROM g_band
  UNION ALL SELECT 'dim_country', country_key, _ingestion_date,
         row(country, region, official_language, currency, population)::VARCHAR FROM g_country
  UNION ALL SELECT 'dim_product', product_key, _ingestion_date,
         row(product, manufacturing_price, sale_price)::VARCHAR FROM g_product
)
SELECT table_name, key, max(_ingestion_date) AS version_date, count(DISTINCT t) AS versions
FROM versions GROUP BY table_name, key"""
)


# The check that compares each report's sales.
SALES_CHECKS = {
    "report_country_product": "country_product_sales",
    "report_segment_discount": "segment_discount_sales",
    "report_daily_sales": "daily_sales_sales",
    "report_country_population_sales": "country_population_sales",
}


def reconcile_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Checks that the star and reports add up, as (expected, actual, ok) per check.

    The fact is stored once, and the rows, sales and profit of silver are recorded
    while it is written. They are compared with what the stored fact, its join with
    the dimensions and the reports built from it hold, one aggregate for each.
    """
    landed = Landed(spark, root)
    total = lambda column: F.sum(column).cast("decimal(38,2)")
    written = Observation()
    silver = landed.silver.observe(written, F.count(F.lit(1)).alias("rows"), total("sales").alias("sales"), total("profit").alias("profit"))
    fact = storage.stored(model.fact_sales(silver), "fact")
    dims = current_dimensions(landed.dimensions(model.DIMENSIONS))
    sums = storage.stored(reports.key_sums(fact), "report-sums")

    found = fact.agg(F.count(F.lit(1)).alias("rows"), total("sales").alias("sales"), total("profit").alias("profit")).first()
    joined = star_join(fact, dims, batch=None).count()
    checks = [("fact_rows", written.get["rows"], found.rows), ("join_rows", found.rows, joined)]
    for name, check in SALES_CHECKS.items():
        built = reports.build_report(name, sums, dims).agg(total("total_sales").alias("sales"), total("total_profit").alias("profit")).first()
        checks.append((check, written.get["sales"], built.sales))
        if name == "report_country_product":
            checks.append(("country_product_profit", written.get["profit"], built.profit))
    rows = [(name, *(None if v is None else Decimal(v) for v in sides)) for name, *sides in checks]
    sides = spark.createDataFrame(rows, "check_name string, expected decimal(38,2), actual decimal(38,2)")
    return sides.withColumn("ok", F.col("expected").eqNullSafe(F.col("actual")))


RECONCILE_TOTALS_SQL = (
    WITH_STAR
    + """,
n AS (SELECT (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM fact) AS fact_rows,
             (SELECT count(*) FROM star) AS star_rows, (SELECT sum(sales) FROM fact) AS sales,
             (SELECT sum(profit) FROM fact) AS profit),
c AS (
  SELECT 'fact_rows' AS check_name, silver_rows AS expected, fact_rows AS actual FROM n
  UNION ALL SELECT 'join_rows', fact_rows, star_rows FROM n
  UNION ALL SELECT 'country_product_sales', sales, sales FROM n
  UNION ALL SELECT 'segment_discount_sales', sales, sales FROM n
  UNION ALL SELECT 'daily_sales_sales', sales, sales FROM n
  UNION ALL SELECT 'country_population_sales', sales, sales FROM n
  UNION ALL SELECT 'country_product_profit', profit, profit FROM n
)
SELECT check_name, CAST(expected AS DECIMAL(38,2)) AS expected, CAST(actual AS DECIMAL(38,2)) AS actual,
       expected = actual AS ok
FROM c"""
)
