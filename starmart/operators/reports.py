"""The four business reports over the star schema.

A report groups fact rows by dimension attributes. Instead of joining
every fact row to its dimensions and then grouping, the fact is first
summed by the dimension keys that reports need, the small sums are joined
to the current dimension versions, and the result is grouped again by
attributes (several keys may share attributes, for example all unmatched
keys share NULL). One pass over the facts gives the sums of all reports.
Sums can also be kept per batch and added up later, so that reports over
all history need no old facts.

Sums of two-decimal money are exact ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.model import DIMENSIONS

TOTAL = "decimal(28,2)"

# Dimensions each report reads, so no other dimension is touched.
REPORT_DIMENSIONS = {
    "report_country_product": ("dim_country", "dim_product"),
    "report_segment_discount": ("dim_segment", "dim_discount_band"),
    "report_daily_sales": ("dim_date",),
    "report_country_population_sales": ("dim_country",),
}


# What each report is sorted by: a measure, greatest first, then its groups; days are in order of date.
REPORT_ORDER = {
    "report_country_product": ("total_sales", "country", "region", "product"),
    "report_segment_discount": ("avg_profit", "segment", "discount_band"),
    "report_daily_sales": (None, "date"),
    "report_country_population_sales": ("total_sales", "country", "population"),
}


def report_order(name: str) -> list[Column]:
    """Sort order of report ``name``; NULL comes last everywhere."""
    measure, *groups = REPORT_ORDER[name]
    return ([F.desc_nulls_last(measure)] if measure else []) + [F.asc_nulls_last(c) for c in groups]


# Sets of keys that sums are kept for, and the set each report adds up.
SUM_KEYS = {
    "country_product": ("country_key", "product_key"),
    "segment_discount": ("segment_key", "discount_band_key"),
    "date": ("date_key",),
}
REPORT_SUMS = {
    "report_country_product": "country_product",
    "report_segment_discount": "segment_discount",
    "report_daily_sales": "date",
    "report_country_population_sales": "country_product",
}


def key_sums(fact: DataFrame, names=tuple(SUM_KEYS), batch: str | None = None) -> DataFrame:
    """Sums of the facts by each set of keys named, in one pass, per ``batch`` if given.

    ``keys`` names the set a row belongs to; keys outside it are NULL. ``s``, ``p``
    and ``u`` are the sums of sales, profit and units, ``n`` the facts with a profit,
    ``rows`` all facts.
    """
    extra = [batch] if batch else []
    columns = [k for n in names for k in SUM_KEYS[n]]
    named = F.coalesce(*[F.when(F.grouping(SUM_KEYS[n][0]) == 0, F.lit(n)) for n in names])
    sets = [[*map(F.col, extra), *map(F.col, SUM_KEYS[n])] for n in names]
    return fact.groupingSets(sets, *extra, *columns).agg(
        named.alias("keys"),
        F.sum("sales").alias("s"),
        F.sum("profit").alias("p"),
        F.sum("units_sold").alias("u"),
        F.count("profit").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )


def star_aggregate(sums: DataFrame, dims: dict[str, DataFrame], group_by) -> DataFrame:
    """Sales, profit, units and profit count per attribute group.

    ``sums`` holds one set of ``key_sums`` and ``dims`` maps dimension names
    to their current versions (one row per key). Returns ``group_by`` columns
    plus ``total_sales``, ``total_profit``, ``total_units`` and ``profit_rows``.
    """
    for name, dim in dims.items():
        key, _, attrs = DIMENSIONS[name]
        sums = sums.join(dim.select(key, *attrs), key, "left")
    return sums.groupBy(*group_by).agg(
        F.sum("s").cast(TOTAL).alias("total_sales"),
        F.sum("p").cast(TOTAL).alias("total_profit"),
        F.sum("u").alias("total_units"),
        F.sum("n").alias("profit_rows"),
    )


def report_country_product(sums: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    keys = ["country", "region", "product"]
    return star_aggregate(sums, dims, keys).select(*keys, "total_sales", "total_profit", "total_units")


def report_segment_discount(sums: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Average profit is the profit sum as double over the rows with a profit."""
    keys = ["segment", "discount_band"]
    return star_aggregate(sums, dims, keys).select(
        *keys,
        "total_sales",
        "total_profit",
        (F.col("total_profit").cast("double") / F.col("profit_rows")).alias("avg_profit"),
    )


def report_daily_sales(sums: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per sale day (derived from the date itself); undated facts form one NULL group."""
    keys = ["date", "year", "month_name", "day"]
    return star_aggregate(sums, dims, keys).select(*keys, "total_sales", "total_profit", "total_units")


def report_country_population_sales(sums: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    keys = ["country", "population"]
    return star_aggregate(sums, dims, keys).select(*keys, "total_sales", "total_profit")


REPORTS = {
    "report_country_product": report_country_product,
    "report_segment_discount": report_segment_discount,
    "report_daily_sales": report_daily_sales,
    "report_country_population_sales": report_country_population_sales,
}


def build_report(name: str, sums: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    """Report ``name`` from sums by keys and current dimension versions."""
    own = sums.where(F.col("keys") == REPORT_SUMS[name])
    return REPORTS[name](own, {d: current[d] for d in REPORT_DIMENSIONS[name]}).orderBy(*report_order(name))


def report_from_facts(name: str, fact: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    return build_report(name, key_sums(fact, [REPORT_SUMS[name]]), current)
