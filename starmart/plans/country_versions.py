"""Every version of a country's attributes, with the batch dates it was valid for.

The versions are a stored table. A batch leaves a version open while it lists the
country with the same attributes; otherwise it closes it, and opens a new one if it
lists the country at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.landed import Landed
from starmart.plans.silver import countries_for_batches
from starmart.plans.sql_parts import COUNTRIES, LATEST, SILVER, with_
from starmart.sources.storage import stored

ATTRIBUTES = ("region", "official_language", "currency", "population")
COLUMNS = ("country", "valid_from", "valid_to", *ATTRIBUTES)


def listed_countries(rows: DataFrame) -> DataFrame:
    """One row per batch and named country; a repeated country takes its greatest attributes."""
    best = rows.where("country is not null").groupBy("batch_date", "country").agg(F.max(F.struct(*ATTRIBUTES)).alias("a"))
    return best.select("batch_date", "country", "a.*")


def versions_of(listed: DataFrame, batches: DataFrame) -> DataFrame:
    """Versions over all ``batches`` at once: runs of successive ones that list a country alike."""
    order = Window.orderBy("batch_date")
    numbered = batches.select("batch_date", F.row_number().over(order).alias("n"), F.lead("batch_date").over(order).alias("next_date"))
    of_country = Window.partitionBy("country", F.struct(*ATTRIBUTES)).orderBy("n")
    runs = listed.join(numbered, "batch_date").withColumn("run", F.col("n") - F.row_number().over(of_country))
    runs = runs.groupBy("country", *ATTRIBUTES, "run").agg(F.min("batch_date").alias("valid_from"), F.max_by("next_date", "n").alias("valid_to"))
    return runs.select(*COLUMNS)


def add_batch(versions: DataFrame, listed: DataFrame, batch_date) -> DataFrame:
    """Versions after one more batch.

    Batches come in order. One that is repeated changes nothing, nor does one from
    before the newest change.
    """
    day = F.lit(str(batch_date)).cast("date")
    newest = versions.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if newest is not None and str(newest) > str(batch_date):
        return versions
    new = listed.where(F.col("batch_date") == day).select("country", F.struct(*ATTRIBUTES).alias("new"))
    known = versions.join(new, "country", "left")
    ends = F.col("valid_to").isNull() & ~F.struct(*ATTRIBUTES).eqNullSafe(F.col("new"))
    kept = known.withColumn("valid_to", F.when(ends, day).otherwise(F.col("valid_to"))).select(*COLUMNS)
    still_open = versions.where("valid_to is null").select("country", F.struct(*ATTRIBUTES).alias("new"))
    same = (new["country"] == still_open["country"]) & new["new"].eqNullSafe(still_open["new"])
    opened = new.join(still_open, same, "left_anti").select("country", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*")
    return kept.union(opened)


def country_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each country version with the sales made in its batches, counted by exact country name."""
    landed = Landed(spark, root)
    last = landed.max_batch_date()
    listed = stored(listed_countries(countries_for_batches(landed.batches, landed.snapshots, landed.aliases)), "listed-countries")
    earlier = F.col("batch_date") < F.lit(last)
    versions = stored(versions_of(listed.where(earlier), landed.batches.where(earlier)), "country-versions")
    versions = stored(add_batch(versions, listed, last), "country-versions")

    sales = landed.silver.groupBy(F.col("country").alias("sold_in"), "_ingestion_date").agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"))
    within = (F.col("country") == F.col("sold_in")) & (F.col("_ingestion_date") >= F.col("valid_from"))
    within = within & (F.col("valid_to").isNull() | (F.col("_ingestion_date") < F.col("valid_to")))
    totals = versions.join(sales, within, "left").groupBy(*COLUMNS)
    return totals.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.sum("s").cast("decimal(28,2)").alias("total_sales"))


COUNTRY_VERSIONS_SQL = (
    with_(LATEST, SILVER, COUNTRIES)
    + """,
b AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n, lead(batch_date) OVER (ORDER BY batch_date) AS next_date FROM batches),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, country ORDER BY region DESC NULLS LAST,
         official_language DESC NULLS LAST, currency DESC NULLS LAST, population DESC NULLS LAST) AS rn
  FROM countries WHERE country IS NOT NULL
),
runs AS (
  SELECT r.*, b.n, b.next_date, b.n - row_number() OVER (PARTITION BY country, region, official_language, currency, population ORDER BY b.n) AS run
  FROM ranked r JOIN b USING (batch_date) WHERE rn = 1
),
v AS (
  SELECT country, min(batch_date) AS valid_from, arg_max(coalesce(next_date, DATE '9999-12-31'), n) AS until, region, official_language, currency, population
  FROM runs GROUP BY country, region, official_language, currency, population, run
)
SELECT v.country, v.valid_from, nullif(v.until, DATE '9999-12-31') AS valid_to, v.region, v.official_language, v.currency, v.population,
       count(s.country) AS rows, sum(s.sales) AS total_sales
FROM v LEFT JOIN silver s ON s.country = v.country AND s._ingestion_date >= v.valid_from AND s._ingestion_date < v.until
GROUP BY ALL"""
)
