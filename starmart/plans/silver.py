"""Silver layer: cleaned sales and countries, stamped with lineage.

Sales cleaning is one scan stage: the alias mapping and (for the latest
landing) the per-file maximum are broadcast lookups, everything else is
projection and filter, so Spark runs it without a shuffle of sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import DATA_SOURCE
from starmart.functions.dates import iso_date, parse_date
from starmart.functions.money import ratio, to_money
from starmart.operators.clean import canonicalize_values, drop_incomplete
from starmart.sources.feed import MONEY_COLUMNS, batch_date
from starmart.sources.snapshots import snapshot_for_dates, valid_snapshots

SILVER_SALES_COLUMNS = (
    "segment",
    "country",
    "product",
    "discount_band",
    "units_sold",
    *MONEY_COLUMNS,
    "month_number",
    "month_name",
    "year",
    "date",
    "_ingestion_date",
    "_data_source",
)
SILVER_COUNTRIES_COLUMNS = (
    "country",
    "region",
    "official_language",
    "currency",
    "population",
    "gdp_billion_usd_",
    "date",
    "month_number",
    "month_name",
    "year",
    "last_updated",
    "_ingestion_date",
    "_data_source",
)


def silver_sales(latest: DataFrame, aliases: DataFrame, source: str = DATA_SOURCE, keep=(), batch: str | None = None) -> DataFrame:
    """Clean landed sales lines (already reduced to each file's latest landing).

    - ``date``: ``sale_date`` as yyyy-MM-dd, else dd/MM/yyyy, else NULL;
    - ``country``: exact alias rewrite;
    - rows without country or product are dropped (the filter runs on the
      raw columns, which is equivalent because aliases never map to NULL,
      and so reaches the Parquet scan);
    - ``units_sold`` = gross sales / sale price on every row, NULL for a
      zero or NULL price;
    - money as ``decimal(18,2)``; ``year`` from ``year_number``;
    - ``_ingestion_date`` is the file's batch date, never the sale date.

    ``keep`` names input columns to carry along (for example lineage). ``batch`` names
    the input column with the batch date; without it, the date is read from each line's file name.
    """
    kept = drop_incomplete(latest, ("country", "product"))
    mapped = canonicalize_values(kept, "country", aliases)
    return mapped.select(
        "segment",
        "country",
        "product",
        "discount_band",
        ratio("gross_sales", "sale_price").alias("units_sold"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS],
        "month_number",
        "month_name",
        F.col("year_number").alias("year"),
        parse_date("sale_date").alias("date"),
        (batch_date("source_file") if batch is None else F.col(batch)).alias("_ingestion_date"),
        F.lit(source).alias("_data_source"),
        *keep,
    )


def mapped_snapshots(snapshots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Valid snapshot rows with ``snapshot_date`` and country names canonicalized."""
    return canonicalize_values(valid_snapshots(snapshots), "country", aliases)


def countries_for_batches(batches: DataFrame, snapshots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows of the snapshot in effect for each ``batch_date`` of ``batches``.

    Output has ``batch_date``, ``snapshot_date`` and the snapshot columns,
    country canonicalized. Both inputs are bounded by calendar days and
    snapshot files, not by sales volume.
    """
    effective = snapshot_for_dates(batches.select("batch_date").distinct(), snapshots, "batch_date")
    rows = mapped_snapshots(snapshots, aliases)
    return effective.join(rows, "snapshot_date", "inner")


def silver_countries(
    batches: DataFrame, snapshots: DataFrame, aliases: DataFrame, source: str = DATA_SOURCE
) -> DataFrame:
    """Clean the snapshot in effect for each batch date into silver rows."""
    rows = countries_for_batches(batches, snapshots, aliases)
    return rows.select(
        "country",
        "region",
        "official_language",
        "currency",
        "population",
        to_money("gdp_billion_usd").alias("gdp_billion_usd_"),
        iso_date("as_of_date").alias("date"),
        "month_number",
        "month_name",
        F.col("year_number").alias("year"),
        iso_date("last_updated").alias("last_updated"),
        F.col("batch_date").alias("_ingestion_date"),
        F.lit(source).alias("_data_source"),
    )
