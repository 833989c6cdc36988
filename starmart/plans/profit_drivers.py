"""Why each product's profit changed against the same month a year earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import WITH_SILVER

#: Sums are kept as whole cents and billionths of a unit, so that quotients are exact.
WHOLE = "decimal(18,0)"
WHOLE_UNITS = "decimal(27,0)"
UNIT_PARTS = 1_000_000_000


def _quotient(numerator: Column, units: str) -> Column:
    """Cents from ``numerator`` / ``units`` (not 0), halves rounded away from zero, as money."""
    size = F.abs(F.col(units))
    cents = F.call_function("div", F.abs(numerator) * 2 + size, size * 2)
    return (F.when((numerator < 0) != (F.col(units) < 0), -cents).otherwise(cents).cast(TOTAL) / 100).cast(TOTAL)


def profit_change_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Profit change per product and month, split into volume, price, discounts and cost.

    Volume is valued at last year's profit a unit; the others compare this year's
    gross sales, discounts and cost with last year's at this year's units. Months
    without sales a year earlier, or with units that add up to 0 there, give no row, and lines that lack a date
    or a measure are left out.
    """
    return profit_changes(Landed(spark, root).silver)


def profit_changes(silver: DataFrame) -> DataFrame:
    sales = silver.dropna(subset=["date", "units_sold", "gross_sales", "discounts", "cogs"])
    sums = sales.groupBy("product", F.trunc("date", "month").alias("month")).agg(
        F.sum((F.col("units_sold").cast("decimal(27,9)") * UNIT_PARTS).cast(WHOLE_UNITS)).cast(WHOLE_UNITS).alias("u"),
        *((F.sum(c) * 100).cast(WHOLE).alias(c[0]) for c in ("gross_sales", "discounts", "cogs")),
    )
    sums = sums.withColumn("p", F.expr(f"cast(g - d - c as {WHOLE})"))
    before = sums.where("u <> 0").select("product", F.add_months("month", 12).alias("month"), *(F.col(c).alias(f"{c}0") for c in "ugdcp"))
    both = sums.join(before, ["product", "month"])
    return both.select(
        "product",
        "month",
        ((F.col("p") - F.col("p0")).cast(TOTAL) / 100).cast(TOTAL).alias("profit_change"),
        _quotient(F.expr("(u - u0) * p0"), "u0").alias("volume_effect"),
        _quotient(F.expr("g * u0 - u * g0"), "u0").alias("price_effect"),
        _quotient(F.expr("u * d0 - d * u0"), "u0").alias("discount_effect"),
        _quotient(F.expr("u * c0 - c * u0"), "u0").alias("cost_effect"),
    )


def _rounded(numerator: str) -> str:
    return f"CAST(sign({numerator}) * sign(b.u) * ((2 * abs({numerator}) + abs(b.u)) // (2 * abs(b.u))) AS DECIMAL(28,2)) / 100"


PROFIT_CHANGE_DRIVERS_SQL = (
    WITH_SILVER
    + f""",
sums AS (
  SELECT product, date_trunc('month', date)::DATE AS month, sum((units_sold::DECIMAL(27,9) * 1000000000)::HUGEINT)::HUGEINT AS u,
         (sum(gross_sales) * 100)::HUGEINT AS g, (sum(discounts) * 100)::HUGEINT AS d, (sum(cogs) * 100)::HUGEINT AS c
  FROM silver
  WHERE date IS NOT NULL AND units_sold IS NOT NULL AND gross_sales IS NOT NULL AND discounts IS NOT NULL AND cogs IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.product, a.month, ((a.g - a.d - a.c) - (b.g - b.d - b.c)) / 100 AS profit_change,
       {_rounded("((a.u - b.u) * (b.g - b.d - b.c))")} AS volume_effect, {_rounded("(a.g * b.u - a.u * b.g)")} AS price_effect,
       {_rounded("(a.u * b.d - a.d * b.u)")} AS discount_effect, {_rounded("(a.u * b.c - a.c * b.u)")} AS cost_effect
FROM sums a JOIN sums b ON a.product = b.product AND b.month = a.month - INTERVAL 1 YEAR WHERE b.u <> 0"""
)
