"""Countries meant by spellings that cleaning does not recognize."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.landed import Landed
from starmart.plans.silver import mapped_snapshots
from starmart.plans.sql_parts import COUNTRIES, LATEST, SILVER, with_


def _plain(text: str) -> Column:
    """Text without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def suggest_country_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    """For each unknown country spelling in the sales, the nearest known one's country.

    A known spelling (a canonical name or an alias) qualifies if at most a fifth of
    the longer text's characters must be edited; ``suggestion`` and ``edits`` are
    NULL if none does. Only the list of known spellings, as long as the list of
    countries, is brought to the driver.
    """
    landed = Landed(spark, root)
    names = landed.aliases.select("country").union(mapped_snapshots(landed.snapshots, landed.aliases).select("country"))
    names = names.where("country is not null").distinct()
    spellings = names.select(F.col("country").alias("spelling"), "country").union(landed.aliases.select("alias", "country"))
    known = sorted(spellings.select(_plain("spelling"), "country").distinct().collect())

    values = landed.silver.groupBy("country").agg(F.count("*").alias("rows")).join(names, "country", "left_anti")
    values = values.select(F.col("country").alias("value"), "rows", _plain("country").alias("text"))

    def candidate(spelling: str, country: str) -> Column:
        edits = F.levenshtein("text", F.lit(spelling))
        near = 5 * edits <= F.greatest(F.length("text"), F.lit(len(spelling)))
        return F.when(near, F.struct(edits.alias("edits"), F.lit(country).alias("suggestion")))

    best = F.array_min(F.array(*(candidate(*k) for k in known))) if known else F.expr("cast(null as struct<edits: int, suggestion: string>)")
    return values.withColumn("best", best).select("value", "rows", "best.suggestion", "best.edits")


SUGGEST_COUNTRY_ALIASES_SQL = (
    with_(LATEST, SILVER, COUNTRIES)
    + """,
names AS (
  SELECT country FROM country_aliases UNION SELECT country FROM snap_mapped WHERE country IS NOT NULL
),
known AS (SELECT country AS spelling, country FROM names UNION SELECT alias, country FROM country_aliases),
unknown AS (
  SELECT country AS value, count(*) AS rows FROM silver WHERE country NOT IN (SELECT country FROM names) GROUP BY 1
),
pairs AS (
  SELECT value, k.country, levenshtein(lower(trim(value, ' ')), lower(trim(spelling, ' '))) AS edits,
         greatest(length(trim(value, ' ')), length(trim(spelling, ' '))) AS longer
  FROM unknown, known k
),
best AS (
  SELECT value, country AS suggestion, edits FROM pairs WHERE 5 * edits <= longer
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY edits, country) = 1
)
SELECT value, rows, suggestion, edits FROM unknown LEFT JOIN best USING (value)"""
)
