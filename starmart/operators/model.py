"""Dimensional modelling: dimensions and the sales fact.

Keys are computed from the natural key (``starmart.functions.keys``), the
same way in dimensions and in the fact, so the fact is a pure projection
of silver (no shuffle, no lookup). The distinct members of all dimensions
that come from sales are found in one pass and stored; each dimension is
then built from that small table.

With ``batch`` set (normally ``_ingestion_date``), dimensions are built
per batch so each batch can be stored and replaced on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, month_name
from starmart.functions.keys import surrogate_key
from starmart.sources.storage import stored

# Dimension name -> (key column, natural key column, attribute columns).
DIMENSIONS = {
    "dim_date": ("date_key", "date", ("date", "day", "month_number", "month_name", "year")),
    "dim_segment": ("segment_key", "segment", ("segment",)),
    "dim_discount_band": ("discount_band_key", "discount_band", ("discount_band",)),
    "dim_country": (
        "country_key",
        "country",
        ("country", "region", "official_language", "currency", "population"),
    ),
    "dim_product": ("product_key", "product", ("product", "manufacturing_price", "sale_price")),
}
FACT_KEYS = ("date_key", "country_key", "product_key", "segment_key", "discount_band_key")
FACT_MEASURES = ("units_sold", "gross_sales", "discounts", "sales", "cogs", "profit")


def _batch_cols(batch):
    return [batch] if batch else []


def dimension(
    df: DataFrame,
    natural_key: str,
    attributes,
    key_name: str,
    batch: str | None = None,
    method: str = "crc32",
    keep_missing: bool = False,
) -> DataFrame:
    """Distinct attribute tuples, plus the key.

    Rows without a natural key are left out, or kept with a NULL key, which
    no fact joins, if ``keep_missing`` is set.
    """
    cols = list(dict.fromkeys(attributes))
    rows = df if keep_missing else df.where(F.col(natural_key).isNotNull())
    out = rows.select(*cols, *_batch_cols(batch)).distinct()
    return out.select(*cols, surrogate_key(natural_key, method).alias(key_name), *_batch_cols(batch))


def dim_date(sales: DataFrame, batch: str | None = None) -> DataFrame:
    """One row per distinct sale date, attributes derived from the date."""
    dates = sales.where(F.col("date").isNotNull()).select("date", *_batch_cols(batch)).distinct()
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        F.year(d).alias("year"),
        *_batch_cols(batch),
    )


def dim_segment(sales: DataFrame, batch: str | None = None) -> DataFrame:
    return dimension(sales, "segment", ["segment"], "segment_key", batch)


def dim_discount_band(sales: DataFrame, batch: str | None = None) -> DataFrame:
    """Bands sold; the text ``None`` is a real band (no discount)."""
    return dimension(sales, "discount_band", ["discount_band"], "discount_band_key", batch)


def dim_product(sales: DataFrame, batch: str | None = None) -> DataFrame:
    """Product with its price pair; two price pairs give two rows under one key."""
    return dimension(
        sales, "product", ["product", "manufacturing_price", "sale_price"], "product_key", batch
    )


def dim_country(countries: DataFrame, batch: str | None = None) -> DataFrame:
    """Country attributes from the reference snapshot (GDP left out)."""
    return dimension(
        countries,
        "country",
        ["country", "region", "official_language", "currency", "population"],
        "country_key",
        batch,
        keep_missing=True,
    )


def fact_sales(sales: DataFrame, batch: str | None = "_ingestion_date") -> DataFrame:
    """One fact row per silver row: five keys and six additive measures."""
    return sales.select(
        date_key("date").alias("date_key"),
        surrogate_key("country").alias("country_key"),
        surrogate_key("product").alias("product_key"),
        surrogate_key("segment").alias("segment_key"),
        surrogate_key("discount_band").alias("discount_band_key"),
        *FACT_MEASURES,
        *_batch_cols(batch),
    )


# Dimensions built from sales, and the columns they take from them.
SALES_DIMENSIONS = {
    "dim_date": ("date",),
    "dim_segment": ("segment",),
    "dim_discount_band": ("discount_band",),
    "dim_product": ("product", "manufacturing_price", "sale_price"),
}
BUILDERS = {"dim_date": dim_date, "dim_segment": dim_segment, "dim_discount_band": dim_discount_band, "dim_product": dim_product}
GOLD_TABLES = ("dim_date", "dim_segment", "dim_discount_band", "dim_country", "dim_product", "fact_sales")


def dimension_members(sales: DataFrame, names, batch: str) -> DataFrame:
    """Distinct members per batch of the dimensions named, found in one pass over the sales.

    ``dimension`` names the dimension of a row; columns of the others are NULL.
    """
    columns = [SALES_DIMENSIONS[n] for n in names]
    named = F.coalesce(*[F.when(F.grouping(own[0]) == 0, F.lit(n)) for n, own in zip(names, columns)])
    sets = [[F.col(batch), *map(F.col, own)] for own in columns]
    return sales.groupingSets(sets, batch, *(c for own in columns for c in own)).agg(named.alias("dimension"))


def gold_tables(sales: DataFrame, countries: DataFrame, batch: str = "_ingestion_date", names=GOLD_TABLES) -> dict[str, DataFrame]:
    """The per-batch dimensions and the fact named, from silver sales and countries."""
    out = {}
    shared = [n for n in SALES_DIMENSIONS if n in names]
    if shared:
        members = stored(dimension_members(sales, shared, batch), "dimension-members")
    for name in names:
        if name == "dim_country":
            out[name] = dim_country(countries, batch)
        elif name == "fact_sales":
            out[name] = fact_sales(sales, batch)
        else:
            out[name] = BUILDERS[name](members.where(F.col("dimension") == name), batch)
    return out
