"""Applying a changed list of country aliases to stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.plans.lakehouse import Lakehouse, load_batches
from starmart.plans.silver import silver_countries, silver_sales
from starmart.sources import storage
from starmart.sources.landings import index_landings, latest_dated

#: What is derived from each silver table and holds its countries.
DEPENDENT = {"silver_sales": "fact_sales", "silver_countries": "dim_country"}


def changed_spellings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Spellings (``alias``) that the two lists turn into different countries."""
    both = old.select("alias", F.col("country").alias("before")).join(new.select("alias", F.col("country").alias("after")), "alias", "full")
    return both.where(F.coalesce("before", "alias") != F.coalesce("after", "alias")).select("alias")


def change_aliases(house: Lakehouse, feed: DataFrame, snapshots: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Bring a lakehouse cleaned with the list ``old`` to the list ``new``.

    Only batches with a row whose country changes are written again, and of those only
    the tables that hold countries: sales and facts, or country rows and their
    dimension. Returns ``table_name``, ``batch_date``, ``rows_changed`` and ``total_sales``
    for each. If a run stops part-way, run it again with the same lists.
    """
    changed = storage.stored(changed_spellings(old, new), "changed-spellings")
    index = index_landings(feed)
    batches = index.where("batch_date is not null").select("batch_date").distinct()
    as_typed = new.limit(0)
    silver = {
        "silver_sales": silver_sales(latest_dated(feed, index), as_typed, batch="batch_date").where(F.col(storage.BATCH).isNotNull()),
        "silver_countries": silver_countries(batches, snapshots, as_typed).withColumn("sales", F.lit(None).cast("decimal(18,2)")),
    }
    parts = []
    for name, rows in silver.items():
        hit = rows.join(changed, F.col("country") == F.col("alias"), "left_semi").groupBy(F.col(storage.BATCH).alias("batch_date"))
        parts.append(hit.agg(F.count("*").alias("rows_changed"), F.sum("sales").cast(TOTAL).alias("total_sales")).select(F.lit(name).alias("table_name"), "*"))
    found = storage.stored(parts[0].union(parts[1]), "changed-batches")
    dates = {name: [] for name in silver}
    for r in found.select("table_name", "batch_date").collect():
        dates[r.table_name].append(r.batch_date)
    for name, hit in dates.items():
        load_batches(house, feed, new, snapshots, hit, record=False, land=False, tables=(name, DEPENDENT[name]), reports=name == "silver_sales", landings=index)
    if dates["silver_countries"]:
        house.merge_dimensions({}, rebuild=True)
    return found
