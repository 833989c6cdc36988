"""How the units of a sale respond to the price paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.landed import Landed
from starmart.plans.sql_parts import WITH_SILVER

#: Least difference of prices within a month that tells anything about their effect.
LEAST_CHANGE = 0.01


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Per product, the change of units in percent for one percent more in price.

    ``sales`` has ``product``, ``date``, ``units_sold`` and ``sales``. A least-squares fit of
    log units on log price with a constant for each month, so growth and seasons don't
    pass for an effect of price. Such a fit needs only each month's squared deviations, which
    are partial sums: no product's sales are brought together. Rows without a date or
    with units or sales of 0 or less are left out. ``elasticity`` is NULL where the price
    never changes within a month, ``std_error`` also where too few sales remain.
    """
    price = F.col("sales").cast("double") / F.col("units_sold")
    rows = sales.where("date is not null and units_sold > 0 and sales > 0")
    rows = rows.select("product", F.trunc("date", "month").alias("month"), F.log("units_sold").alias("y"), F.log(price).alias("x"), price.alias("price"))
    months = rows.groupBy("product", "month").agg(
        F.count("*").alias("n"),
        F.regr_sxx("y", "x").alias("xx"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_syy("y", "x").alias("yy"),
        (F.max("price") - F.min("price")).alias("change"),
    )
    fits = months.groupBy("product").agg(
        F.sum("n").alias("rows"), (F.sum("n") - 1 - F.count("*")).alias("f"), *(F.sum(c).alias(c) for c in ("xx", "xy", "yy")), F.max("change").alias("change")
    )
    slope = F.when(F.col("change") >= LEAST_CHANGE, F.col("xy") / F.col("xx"))
    left = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when(slope.isNotNull() & (F.col("f") >= 1), F.sqrt(F.try_divide(left, F.col("f") * F.col("xx"))))
    return fits.select("product", "rows", F.round(slope, 6).alias("elasticity"), F.round(error, 6).alias("std_error"))


def price_elasticity_job(spark: SparkSession, root: str) -> DataFrame:
    """Price elasticity of every product over all cleaned sales."""
    return price_elasticity(Landed(spark, root).silver)


PRICE_ELASTICITY_SQL = WITH_SILVER + """,
p AS (
  SELECT product, date_trunc('month', date) AS m, units_sold AS u, sales::DOUBLE / units_sold AS p
  FROM silver WHERE date IS NOT NULL AND units_sold > 0 AND sales > 0
),
c AS (
  SELECT product, m, ln(u) - avg(ln(u)) OVER w AS y, ln(p) - avg(ln(p)) OVER w AS x, max(p) OVER w - min(p) OVER w AS change
  FROM p WINDOW w AS (PARTITION BY product, m)
),
b AS (
  SELECT product, count(*) AS rows, count(*) - 1 - count(DISTINCT m) AS f, CASE WHEN max(change) >= 0.01 THEN sum(x * y) / sum(x * x) END AS b
  FROM c GROUP BY product
),
e AS (SELECT b.product, sum((y - b * x) ** 2) AS ss, sum(x * x) AS xx FROM b JOIN c USING (product) GROUP BY 1)
SELECT product, rows, round(b, 6) AS elasticity, CASE WHEN b IS NOT NULL AND f >= 1 THEN round(sqrt(ss / f / xx), 6) END AS std_error
FROM b JOIN e USING (product)"""
