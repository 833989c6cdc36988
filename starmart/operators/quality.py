"""Data-quality audits: NULL counts, per-file scorecards, rejected rows.

Every audit is a single aggregate pass (conditional counts in one
``agg``), so a scorecard over any number of checks costs one scan and one
small shuffle of partial counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DAY_FIRST, ISO, parse_with
from starmart.functions.money import to_money
from starmart.sources.feed import batch_date, source_system


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def null_counts(df: DataFrame, columns, prefix: str = "null_") -> DataFrame:
    """One row: ``rows`` and a NULL count per column, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_where(F.col(c).isNull()).alias(f"{prefix}{c}") for c in columns],
    )


def reject_reason(country="country", product="product") -> Column:
    """Why cleaning drops a line: NULL country first, then NULL product."""
    return F.when(F.col(country).isNull(), F.lit("null_country")).when(
        F.col(product).isNull(), F.lit("null_product")
    )


def rejected_rows(latest: DataFrame) -> DataFrame:
    """Lines cleaning drops, with the reason and their raw values."""
    return latest.select(
        "source_file",
        reject_reason().alias("reason"),
        "segment",
        "country",
        "product",
        "discount_band",
        "units_sold",
        "sales",
        "sale_date",
        batch_date().alias("batch_date"),
    ).where(F.col("reason").isNotNull())


def file_scorecard(latest: DataFrame, aliases: DataFrame, landing_counts: DataFrame | None = None) -> DataFrame:
    """Defect counts per landed file (over the rows given, usually its latest landing).

    ``landing_counts`` (source_file, landings) adds how many times each
    file landed; without it the count comes from ``latest`` itself.
    """
    alias_set = aliases.select(F.col("alias").alias("__alias")).distinct()
    tagged = latest.join(alias_set, F.col("country") == F.col("__alias"), "left")
    iso = parse_with("sale_date", ISO)
    day_first = parse_with("sale_date", DAY_FIRST)
    parsed = F.coalesce(iso, day_first)
    bdate = batch_date()
    out = tagged.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_distinct("landed_at").alias("__landings"),
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("country").isNull()).alias("null_country"),
        count_where(F.col("product").isNull()).alias("null_product"),
        count_where(F.col("units_sold").isNull()).alias("null_units"),
        count_where(F.col("__alias").isNotNull()).alias("aliased_country"),
        count_where(iso.isNull() & day_first.isNotNull()).alias("day_first_dates"),
        count_where(parsed.isNull()).alias("bad_dates"),
        count_where(parsed < bdate).alias("late_rows"),
        count_where(F.col("country").isNotNull() & F.col("product").isNotNull()).alias("kept_rows"),
    )
    if landing_counts is not None:
        out = out.drop("__landings").join(landing_counts, "source_file", "left")
    else:
        out = out.withColumnRenamed("__landings", "landings")
    return out.select(
        "source_file",
        source_system().alias("source_system"),
        batch_date().alias("batch_date"),
        "landed_at",
        F.col("landings").cast("bigint").alias("landings"),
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


def measure_audit(latest: DataFrame) -> DataFrame:
    """Per file: lines whose money columns disagree with units, prices and band.

    Units are ``units_sold``, or gross / price when missing. Expected gross,
    sales, COGS and profit are recomputed in decimal arithmetic; a line is
    unchecked when a needed value is missing or the price is zero, and
    mismatched when any expected value is more than 0.01 off.
    """
    price = to_money("sale_price")
    cost = to_money("manufacturing_price")
    gross = to_money("gross_sales")
    disc = to_money("discounts")
    sales = to_money("sales")
    cogs = to_money("cogs")
    profit = to_money("profit")
    units = F.coalesce(
        F.col("units_sold").cast("decimal(18,2)"),
        F.try_divide(gross, F.when(price != 0, price)).cast("decimal(24,6)"),
    )
    needed = [units, price, cost, gross, disc, sales, cogs, profit]
    unchecked = F.lit(False)
    for c in needed:
        unchecked = unchecked | c.isNull()
    unchecked = unchecked | (price == 0)
    exp_gross = units * price
    exp_disc = F.when(F.col("discount_band") == "None", F.lit(0)).otherwise(disc)
    exp_sales = exp_gross - exp_disc
    exp_cogs = units * cost
    exp_profit = exp_sales - exp_cogs
    off = F.lit(False)
    for e, s in ((exp_gross, gross), (exp_disc, disc), (exp_sales, sales), (exp_cogs, cogs), (exp_profit, profit)):
        off = off | (F.abs(e - s) > F.lit(Decimal("0.01")))
    return latest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(unchecked).alias("unchecked"),
        count_where(~unchecked & off).alias("mismatched"),
    )
