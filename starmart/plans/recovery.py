"""Sales without a product, recovered through their prices.

Cleaning drops a sale that names no product. Its line still holds the unit cost and the
list price, and often only one listed product had those two prices on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.money import to_money
from starmart.operators.clean import canonicalize_values
from starmart.operators.joins import asof_periods
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import LATEST, sale_date, with_
from starmart.sources import storage
from starmart.sources.feed import batch_date

PRICES = ("manufacturing_price", "sale_price")


def products_by_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``candidates``, the number of listed products that fit, and ``product`` if it is one.

    ``sales`` has ``date`` and the two prices; a product fits if the version of it in
    force on that date has both. ``prices`` has one row per version; of versions with
    one start the greatest ``price_id`` counts. Lines without a date or price fit nothing.
    Products are looked up once for each date and pair of prices, however many sales share them.
    """
    in_force = F.max_by(F.struct(*(to_money(p).alias(p) for p in PRICES)), "price_id").alias("v")
    versions = prices.groupBy("product", "valid_from").agg(in_force)
    periods = asof_periods(versions, "product", "valid_from").select("product", "valid_from", "valid_until", "v.*")
    asked = sales.select("date", *PRICES).distinct().join(periods, [*PRICES])
    asked = asked.where("date >= valid_from and (valid_until is null or date < valid_until)")
    found = asked.groupBy("date", *PRICES).agg(F.count_distinct("product").alias("candidates"), F.min("product").alias("product"))
    out = sales.join(found, ["date", *PRICES], "left")
    return out.withColumns({"candidates": F.coalesce("candidates", F.lit(0)), "product": F.when(F.col("candidates") == 1, F.col("product"))})


def recover_missing_products_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the sales that cleaning drops for lack of a product, with the product their prices tell."""
    landed = Landed(spark, root)
    lines = landed.latest.where("product is null and country is not null")
    lines = canonicalize_values(lines, "country", landed.aliases).select(
        "source_file", parse_date("sale_date").alias("date"), "country", *(to_money(c).alias(c) for c in (*PRICES, "sales")), batch_date().alias(storage.BATCH)
    )
    path = store or storage.work_root(spark, "recovered")
    found = products_by_price(lines, landed.prices)
    storage.write_batches(found, path)
    back = storage.read_table(spark, path, schema=found.schema)
    return back.select("source_file", "date", "country", *PRICES, "sales", "candidates", "product")


RECOVER_MISSING_PRODUCTS_SQL = with_(LATEST) + f""",
l AS (
  SELECT row_number() OVER () AS id, source_file, {sale_date("sale_date")} AS date, coalesce(a.country, l.country) AS country,
         manufacturing_price::DECIMAL(18,2) AS manufacturing_price, sale_price::DECIMAL(18,2) AS sale_price, sales::DECIMAL(18,2) AS sales
  FROM latest l LEFT JOIN country_aliases a ON l.country = a.alias WHERE l.product IS NULL AND l.country IS NOT NULL
),
days AS (SELECT DISTINCT date FROM l WHERE date IS NOT NULL),
listed AS (
  SELECT d.date, p.product, arg_max(p, (p.valid_from, p.price_id)) AS p FROM days d JOIN price_list p ON p.valid_from <= d.date GROUP BY ALL
),
fits AS (
  SELECT l.id, count(DISTINCT x.product) AS n, min(x.product) AS product FROM l JOIN listed x ON l.date = x.date
    AND l.manufacturing_price = x.p.manufacturing_price::DECIMAL(18,2) AND l.sale_price = x.p.sale_price::DECIMAL(18,2)
  GROUP BY 1
)
SELECT l.* EXCLUDE (id), coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN product END AS product FROM l LEFT JOIN fits USING (id)"""
