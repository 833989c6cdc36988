"""Cleaning jobs: each shows one silver rule applied to the landed feed.

All read each file's latest landing and aggregate to a small result, so
the heavy part is one scan stage with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import DATA_SOURCE
from starmart.functions.dates import calendar_parts, parse_date, parsed_format
from starmart.functions.money import ratio, to_money
from starmart.operators.clean import canonicalize_values, repair_by_ratio, sql_step
from starmart.operators.quality import count_where, measure_audit
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import LATEST, SILVER, batch, day_first, iso, sale_date, with_
from starmart.sources.feed import batch_date


def parse_sale_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct sale-date text: the date it parses to, the format used, and its lines."""
    latest = Landed(spark, root).latest
    texts = latest.groupBy(F.col("sale_date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
    return texts.select(
        "date_text",
        parse_date("date_text").alias("date"),
        parsed_format("date_text").alias("format"),
        "rows",
    )


def canonicalize_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct raw country: its canonical name and lines.

    Lines are counted per raw value first, so the alias lookup runs on the
    small distinct set rather than on every line.
    """
    landed = Landed(spark, root)
    counts = landed.latest.groupBy(F.col("country").alias("country_raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    mapped = canonicalize_values(counts.withColumn("country", F.col("country_raw")), "country", landed.aliases)
    return mapped.select("country_raw", "country", "rows")


def drop_incomplete_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines in, lines kept, and lines dropped for a missing country or product."""
    latest = Landed(spark, root).latest
    return latest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_in"),
        count_where(F.col("country").isNotNull() & F.col("product").isNotNull()).alias("rows_kept"),
        count_where(F.col("country").isNull()).alias("dropped_country"),
        count_where(F.col("country").isNotNull() & F.col("product").isNull()).alias("dropped_product"),
    )


def missing_units_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines whose units are missing, with the values that repair them."""
    landed = Landed(spark, root)
    kept = canonicalize_values(
        landed.latest.where(F.col("product").isNotNull() & F.col("country").isNotNull()),
        "country",
        landed.aliases,
    )
    return kept.where(F.col("units_sold").isNull() & F.col("country").isNotNull()).select(
        "source_file",
        to_money("gross_sales").alias("gross_sales"),
        to_money("sale_price").alias("sale_price"),
        ratio("gross_sales", "sale_price").alias("units_repaired"),
    )


def repair_units_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file and repair setting: NULL units before and after, and total units.

    Both settings are computed in one pass and unpivoted afterwards.
    """
    latest = Landed(spark, root).latest
    all_rows = repair_by_ratio(latest.withColumn("__before", F.col("units_sold")), "units_sold")
    repaired_all = F.col("units_sold")
    repaired_missing = F.coalesce(F.col("__before"), repaired_all)
    agg = all_rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("__before").isNull()).alias("units_null_before"),
        count_where(repaired_all.isNull()).alias("after_all"),
        F.sum(repaired_all).alias("total_all"),
        count_where(repaired_missing.isNull()).alias("after_missing"),
        F.sum(repaired_missing).alias("total_missing"),
    )
    settings = F.explode(
        F.array(
            F.struct(F.lit(False).alias("only_missing"), F.col("after_all").alias("after"), F.col("total_all").alias("total")),
            F.struct(F.lit(True).alias("only_missing"), F.col("after_missing").alias("after"), F.col("total_missing").alias("total")),
        )
    ).alias("s")
    return agg.select("source_file", "rows", "units_null_before", settings).select(
        "source_file",
        "s.only_missing",
        "rows",
        "units_null_before",
        F.col("s.after").alias("units_null_after"),
        F.col("s.total").alias("total_units"),
    )


def add_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file: the processing date and source label its lines are stamped with."""
    latest = Landed(spark, root).latest
    return latest.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file",
        batch_date().alias("_ingestion_date"),
        F.lit(DATA_SOURCE).alias("_data_source"),
        "rows",
    )


# A cleaning step written as SQL: the sale-date rule over the latest landings.
# Braces are doubled because the text is a template where {sales} names the table.
SALE_DATE_STEP_SQL = """
SELECT source_file, segment, country, product, sale_date,
       coalesce(
         CASE WHEN sale_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date(sale_date, 'yyyy-MM-dd') END,
         CASE WHEN sale_date RLIKE '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$' THEN try_to_date(sale_date, 'dd/MM/yyyy') END
       ) AS date
FROM {sales}
"""


def sql_transform_job(spark: SparkSession, root: str, query: str = SALE_DATE_STEP_SQL) -> DataFrame:
    """Run a SQL cleaning step over the latest landings exposed as ``sales``."""
    return sql_step(spark, Landed(spark, root).latest, query, "sales")


def audit_sales_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines unchecked and lines whose money columns disagree."""
    return measure_audit(Landed(spark, root).latest)


def calendar_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed sale date: its calendar parts and lines whose stored month or year differ."""
    latest = Landed(spark, root).latest.withColumn("date", parse_date("sale_date"))
    parts = calendar_parts("date")
    stale = ~F.col("month_number").eqNullSafe(parts["month_number"]) | ~F.col("year_number").eqNullSafe(
        parts["year"]
    )
    agg = (
        latest.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"), count_where(stale).alias("rows_stale"))
    )
    parts = calendar_parts("date")
    return agg.select(
        "date",
        parts["date_text"].alias("date_text"),
        parts["month_number"].alias("month_number"),
        parts["month_name"].alias("month_name"),
        parts["year"].alias("year"),
        "rows",
        "rows_stale",
    )


_L = with_(LATEST)
_S = with_(LATEST, SILVER)

PARSE_SALE_DATES_SQL = (
    _L
    + f"""
SELECT sale_date AS date_text, {sale_date("sale_date")} AS date,
       CASE WHEN {iso("sale_date")} IS NOT NULL THEN 'iso'
            WHEN {day_first("sale_date")} IS NOT NULL THEN 'day_first' END AS format,
       count(*) AS rows
FROM latest GROUP BY sale_date"""
)

CANONICALIZE_COUNTRIES_SQL = (
    _L
    + """
SELECT l.country AS country_raw, coalesce(a.country, l.country) AS country, count(*) AS rows
FROM latest l LEFT JOIN country_aliases a ON l.country = a.alias
GROUP BY l.country, a.country"""
)

DROP_INCOMPLETE_SALES_SQL = (
    _L
    + """
SELECT source_file, count(*) AS rows_in,
       count(*) FILTER (WHERE country IS NOT NULL AND product IS NOT NULL) AS rows_kept,
       count(*) FILTER (WHERE country IS NULL) AS dropped_country,
       count(*) FILTER (WHERE country IS NOT NULL AND product IS NULL) AS dropped_product
FROM latest GROUP BY source_file"""
)

MISSING_UNITS_ROWS_SQL = (
    _L
    + """
SELECT l.source_file, CAST(l.gross_sales AS DECIMAL(18,2)) AS gross_sales,
       CAST(l.sale_price AS DECIMAL(18,2)) AS sale_price,
       l.gross_sales / nullif(l.sale_price, 0) AS units_repaired
FROM latest l LEFT JOIN country_aliases a ON l.country = a.alias
WHERE coalesce(a.country, l.country) IS NOT NULL AND l.product IS NOT NULL AND l.units_sold IS NULL"""
)

REPAIR_UNITS_SQL = (
    _L
    + """,
r AS (SELECT source_file, units_sold AS before, gross_sales / nullif(sale_price, 0) AS fixed FROM latest),
s AS (SELECT source_file, false AS only_missing, before, fixed AS after FROM r
      UNION ALL SELECT source_file, true, before, coalesce(before, fixed) FROM r)
SELECT source_file, only_missing, count(*) AS rows, count(*) FILTER (WHERE before IS NULL) AS units_null_before,
       count(*) FILTER (WHERE after IS NULL) AS units_null_after, sum(after) AS total_units
FROM s GROUP BY source_file, only_missing"""
)

ADD_LINEAGE_SQL = (
    _L
    + f"""
SELECT source_file, {batch("source_file")} AS _ingestion_date,
       'ERP Global - Sales System' AS _data_source, count(*) AS rows
FROM latest GROUP BY source_file"""
)

AUDIT_SALES_MEASURES_SQL = (
    _L
    + """,
m AS (
  SELECT source_file, discount_band,
         CAST(sale_price AS DECIMAL(18,2)) AS price, CAST(manufacturing_price AS DECIMAL(18,2)) AS cost,
         CAST(gross_sales AS DECIMAL(18,2)) AS gross, CAST(discounts AS DECIMAL(18,2)) AS disc,
         CAST(sales AS DECIMAL(18,2)) AS sales, CAST(cogs AS DECIMAL(18,2)) AS cogs,
         CAST(profit AS DECIMAL(18,2)) AS profit, units_sold
  FROM latest
),
u AS (
  SELECT *, coalesce(CAST(units_sold AS DECIMAL(18,2)),
                     CAST(gross / nullif(price, 0) AS DECIMAL(24,6))) AS units FROM m
),
c AS (
  SELECT source_file,
         (units IS NULL OR price IS NULL OR cost IS NULL OR gross IS NULL OR disc IS NULL OR sales IS NULL
          OR cogs IS NULL OR profit IS NULL OR price = 0) AS unchecked,
         units * price AS eg, CASE WHEN discount_band = 'None' THEN 0 ELSE disc END AS ed,
         units * cost AS ec, gross, disc, sales, cogs, profit
  FROM u
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE unchecked) AS unchecked,
       count(*) FILTER (WHERE NOT unchecked AND (abs(eg - gross) > 0.01 OR abs(ed - disc) > 0.01
           OR abs(eg - ed - sales) > 0.01 OR abs(ec - cogs) > 0.01 OR abs(eg - ed - ec - profit) > 0.01)) AS mismatched
FROM c GROUP BY source_file"""
)

CALENDAR_COLUMNS_SQL = (
    _L
    + f""",
d AS (SELECT {sale_date("sale_date")} AS date, month_number, year_number FROM latest)
SELECT date, strftime(date, '%Y-%m-%d') AS date_text, month(date)::INTEGER AS month_number,
       strftime(date, '%B') AS month_name, year(date)::INTEGER AS year, count(*) AS rows,
       count(*) FILTER (WHERE month_number IS DISTINCT FROM month(date) OR year_number IS DISTINCT FROM year(date))
         AS rows_stale
FROM d WHERE date IS NOT NULL GROUP BY date"""
)
