"""DuckDB SQL building blocks for the statements that check the jobs.

The jobs are written with Spark's DataFrame API; these fragments state the
same rules independently in plain SQL over the landed tables (registered
as views under their own names), so tests can compare the two results.
"""

from __future__ import annotations


def iso(s: str) -> str:
    """Strict yyyy-MM-dd text to date."""
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d')::DATE END"
    )


def day_first(s: str) -> str:
    """Strict dd/MM/yyyy text to date."""
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime({s}, '%d/%m/%Y')::DATE END"
    )


def sale_date(s: str) -> str:
    return f"coalesce({iso(s)}, {day_first(s)})"


def batch(s: str) -> str:
    """Batch date from a sales file name."""
    return iso(f"regexp_extract({s}, 'sales-data-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1)")


def system(s: str) -> str:
    return f"regexp_extract({s}, '([^/]+)/[^/]+$', 1)"


def snap_date(s: str) -> str:
    return iso(f"regexp_extract({s}, '^countries-data-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1)")


def crc32(s: str) -> str:
    """CRC-32 (IEEE) of the UTF-8 bytes of text ``s``, bit by bit; NULL stays NULL.

    Slow per value: apply it to distinct values and join back.
    """
    return (
        f"CASE WHEN {s} IS NOT NULL THEN xor(list_reduce(list_prepend(4294967295::BIGINT, "
        f"flatten(list_transform(range(strlen({s})), lambda i: list_transform(range(8), "
        f"lambda b: (('0x' || substr(hex({s}), 2*i+1, 2))::BIGINT >> b) & 1)))), "
        f"lambda c, x: xor(c >> 1, (xor(c, x) & 1) * 3988292384)), 4294967295) END"
    )


MONEY = ("manufacturing_price", "sale_price", "gross_sales", "discounts", "sales", "cogs", "profit")

# Each file's latest landing.
LATEST = """
latest AS (
  SELECT f.* FROM sales_feed f
  JOIN (SELECT source_file, max(landed_at) AS m FROM sales_feed GROUP BY source_file) x
    ON f.source_file = x.source_file AND f.landed_at = x.m
)"""

# Silver sales over all batches (needs LATEST).
SILVER = f"""
silver AS (
  SELECT l.segment, coalesce(a.country, l.country) AS country, l.product, l.discount_band,
         l.gross_sales / nullif(l.sale_price, 0) AS units_sold,
         {", ".join(f"CAST(l.{m} AS DECIMAL(18,2)) AS {m}" for m in MONEY)},
         l.month_number, l.month_name, l.year_number AS year,
         {sale_date("l.sale_date")} AS date,
         {batch("l.source_file")} AS _ingestion_date,
         'ERP Global - Sales System' AS _data_source
  FROM latest l LEFT JOIN country_aliases a ON l.country = a.alias
  WHERE l.country IS NOT NULL AND l.product IS NOT NULL
)"""

# Snapshot rows in effect per batch date, countries canonicalized.
COUNTRIES = f"""
snap AS (
  SELECT s.*, {snap_date("s.source_file")} AS snapshot_date FROM country_snapshots s
),
snap_mapped AS (
  SELECT s.snapshot_date, coalesce(a.country, s.country) AS country, s.region, s.official_language,
         s.currency, s.population, s.gdp_billion_usd, s.as_of_date, s.month_number, s.month_name,
         s.year_number, s.last_updated
  FROM snap s LEFT JOIN country_aliases a ON s.country = a.alias
  WHERE s.snapshot_date IS NOT NULL
),
batches AS (
  SELECT DISTINCT {batch("source_file")} AS batch_date FROM sales_feed
  WHERE {batch("source_file")} IS NOT NULL
),
effective AS (
  SELECT b.batch_date, max(d.snapshot_date) AS snapshot_date
  FROM batches b JOIN (SELECT DISTINCT snapshot_date FROM snap_mapped) d ON d.snapshot_date <= b.batch_date
  GROUP BY b.batch_date
),
countries AS (
  SELECT e.batch_date, m.* FROM effective e JOIN snap_mapped m ON e.snapshot_date = m.snapshot_date
)"""

# Keys of every text a dimension or fact hashes (needs SILVER and COUNTRIES).
KEYS = f"""
texts AS (
  SELECT segment AS v FROM silver UNION SELECT country FROM silver UNION SELECT product FROM silver
  UNION SELECT discount_band FROM silver UNION SELECT country FROM countries
),
keys AS (SELECT v, {crc32("v")} AS k FROM texts WHERE v IS NOT NULL)"""

# Per-batch gold tables (needs SILVER, COUNTRIES, KEYS).
GOLD = """
g_date AS (
  SELECT DISTINCT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, date,
         day(date)::INTEGER AS day, month(date)::INTEGER AS month_number, strftime(date, '%B') AS month_name,
         year(date)::INTEGER AS year, _ingestion_date
  FROM silver WHERE date IS NOT NULL
),
g_segment AS (
  SELECT DISTINCT s.segment, k.k AS segment_key, s._ingestion_date
  FROM silver s JOIN keys k ON s.segment = k.v
),
g_band AS (
  SELECT DISTINCT s.discount_band, k.k AS discount_band_key, s._ingestion_date
  FROM silver s JOIN keys k ON s.discount_band = k.v
),
g_product AS (
  SELECT DISTINCT s.product, s.manufacturing_price, s.sale_price, k.k AS product_key, s._ingestion_date
  FROM silver s JOIN keys k ON s.product = k.v
),
g_country AS (
  SELECT DISTINCT c.country, c.region, c.official_language, c.currency, c.population,
         k.k AS country_key, c.batch_date AS _ingestion_date
  FROM countries c LEFT JOIN keys k ON c.country = k.v
),
fact AS (
  SELECT (year(s.date) * 10000 + month(s.date) * 100 + day(s.date))::INTEGER AS date_key,
         kc.k AS country_key, kp.k AS product_key, ks.k AS segment_key, kb.k AS discount_band_key,
         s.units_sold, s.gross_sales, s.discounts, s.sales, s.cogs, s.profit, s._ingestion_date
  FROM silver s
  LEFT JOIN keys kc ON s.country = kc.v LEFT JOIN keys kp ON s.product = kp.v
  LEFT JOIN keys ks ON s.segment = ks.v LEFT JOIN keys kb ON s.discount_band = kb.v
)"""


def current(table: str, key: str, attrs: str) -> str:
    """Current version per key: latest batch, ties by greatest attribute tuple (NULL smallest)."""
    order = ", ".join(f"{a.strip()} DESC NULLS LAST" for a in attrs.split(","))
    return f"""
c_{table} AS (
  SELECT {key}, {attrs} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _ingestion_date DESC, {order}) AS rn
    FROM g_{table}) WHERE rn = 1
)"""


CURRENT = ",".join(
    [
        current("date", "date_key", "date, day, month_number, month_name, year"),
        current("segment", "segment_key", "segment"),
        current("band", "discount_band_key", "discount_band"),
        current("product", "product_key", "product, manufacturing_price, sale_price"),
        current("country", "country_key", "country, region, official_language, currency, population"),
    ]
)

STAR = """
star AS (
  SELECT f.*, c.country, c.region, c.official_language, c.currency, c.population,
         p.product, p.manufacturing_price, p.sale_price, s.segment, b.discount_band,
         d.date, d.day, d.month_number, d.month_name, d.year
  FROM fact f
  LEFT JOIN c_country c ON f.country_key = c.country_key
  LEFT JOIN c_product p ON f.product_key = p.product_key
  LEFT JOIN c_segment s ON f.segment_key = s.segment_key
  LEFT JOIN c_band b ON f.discount_band_key = b.discount_band_key
  LEFT JOIN c_date d ON f.date_key = d.date_key
)"""


def with_(*parts: str) -> str:
    return "WITH " + ",".join(parts)


WITH_SILVER = with_(LATEST, SILVER)
WITH_STAR = with_(LATEST, SILVER, COUNTRIES, KEYS, GOLD, CURRENT, STAR)
