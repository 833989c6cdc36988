"""Jobs that watch deliveries and sales over time.

File delays and unusual days are judged from one row per landed file, and the
sales trends from sums per month, so only the first aggregate reads sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.money import TOTAL, ratio, to_money
from starmart.operators.clean import drop_incomplete
from starmart.operators.joins import current_dimensions
from starmart.plans.landed import Landed
from starmart.plans.sql_parts import LATEST, WITH_STAR, batch, sale_date, system, with_

DAY_SECONDS = 86_400
#: Day of the month on which a month's books close, at 00:00 UTC.
CLOSING_DAY = 6


def report_monthly_margin_job(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, profit and margin per country and month of sale.

    Sales without a date form the NULL month, and those whose country has no
    dimension row the NULL country. ``margin`` is profit / sales as a fraction.
    """
    landed = Landed(spark, root)
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    sums = landed.fact.groupBy("country_key", month.alias("month")).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    countries = current_dimensions(landed.dimensions(["dim_country"]))["dim_country"].select("country_key", "country")
    totals = sums.join(countries, "country_key", "left").groupBy("country", "month")
    totals = totals.agg(F.sum("sales").cast(TOTAL).alias("total_sales"), F.sum("profit").cast(TOTAL).alias("total_profit"))
    return totals.withColumn("margin", ratio("total_profit", "total_sales"))


def late_file_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Files that first landed more than 24 hours after the end of their batch date.

    Later copies of a file do not count, nor do files without a date in their name.
    """
    files = Landed(spark, root).landings.where("first").select("source_file", "source_system", "batch_date", F.col("landed_at").alias("arrived_at"))
    due = (F.unix_date("batch_date") + 1).cast("long") * DAY_SECONDS * 1_000_000
    delay = (F.unix_micros("arrived_at") - due) / F.lit(3_600_000_000.0)
    return files.withColumn("delay_hours", delay).where("delay_hours > 24")


def unusual_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a source system sent no file, or unusually few or many lines.

    A day is compared with the median of the same weekday in the eight weeks before
    it, if at least four of them have a file: under half of it is ``low``, over
    twice ``high``. Days without a file are ``missing``.
    """
    days = Landed(spark, root).landings.where("latest").groupBy("source_system", "batch_date").agg(F.sum("rows").alias("rows"))
    days = days.where("batch_date is not null")
    later = F.explode(F.expr("transform(sequence(1, 8), week -> date_add(batch_date, 7 * week))"))
    usual = days.select("source_system", later.alias("batch_date"), "rows").groupBy("source_system", "batch_date")
    usual = usual.agg(F.median("rows").alias("usual_rows"), F.count("*").alias("weeks")).where("weeks >= 4").drop("weeks")
    span = days.groupBy("source_system").agg(F.expr("sequence(min(batch_date), max(batch_date))").alias("dates"))
    span = span.select("source_system", F.explode("dates").alias("batch_date"))
    judged = span.join(days, ["source_system", "batch_date"], "left").join(usual, ["source_system", "batch_date"], "left")
    status = F.expr("case when rows is null then 'missing' when 2 * rows < usual_rows then 'low' when rows > 2 * usual_rows then 'high' end")
    judged = judged.select("source_system", "batch_date", status.alias("status"), F.coalesce("rows", F.lit(0)).alias("rows"), "usual_rows")
    return judged.where("status is not null")


def first_closing(landed_at: str) -> Column:
    """Date of the first closing after a landing."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(landed_at) / (DAY_SECONDS * 1_000_000)).cast("int"))
    return F.date_add(F.trunc(F.add_months(day, F.when(F.dayofmonth(day) < CLOSING_DAY, 0).otherwise(1)), "month"), CLOSING_DAY - 1)


def sales_as_known_job(spark: SparkSession, root: str) -> DataFrame:
    """Each month's sales as known at every later monthly closing.

    A file's landing adds its sales at the first closing after it, and takes them
    away again at the first closing after the file's next landing; running sums of
    these changes give what was known. ``change`` is the difference from the closing
    before, NULL if either total is missing.
    """
    landed = Landed(spark, root)
    feed, landings = landed.feed, landed.landings
    last = landings.agg(F.max("landed_at").alias("landed_at")).select(first_closing("landed_at")).first()[0]
    following = F.lead("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at"))
    copies = landings.select("source_file", "landed_at", following.alias("next_at"))
    month = F.trunc(parse_date("sale_date"), "month").alias("month")
    sums = drop_incomplete(feed).groupBy("source_file", "landed_at", month)
    sums = sums.agg(F.count("*").alias("rows"), F.count("sales").alias("priced"), F.sum(to_money("sales")).alias("sales")).where("month is not null")

    earliest = F.date_add(F.add_months("month", 1), CLOSING_DAY - 1)
    added = F.struct(F.greatest(earliest, first_closing("landed_at")).alias("closing"), "rows", "priced", "sales")
    removed = F.struct(F.greatest(earliest, first_closing("next_at")).alias("closing"), *((-F.col(c)).alias(c) for c in ("rows", "priced", "sales")))
    steps = F.explode(F.when(F.col("next_at").isNull(), F.array(added)).otherwise(F.array(added, removed)))
    changes = sums.join(copies, ["source_file", "landed_at"]).select("month", steps.alias("step")).select("month", "step.*")
    changes = changes.where(F.col("closing") <= F.lit(last)).groupBy("month", "closing")
    changes = changes.agg(*(F.sum(c).alias(c) for c in ("rows", "priced", "sales")))

    closings = changes.groupBy("month").agg(F.min("closing").alias("first"))
    closings = closings.select("month", F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("closing"))
    so_far = Window.partitionBy("month").orderBy("closing")
    known = closings.join(changes, ["month", "closing"], "left")
    known = known.select("month", "closing", *(F.sum(c).over(so_far).alias(c) for c in ("rows", "priced", "sales")))
    known = known.withColumn("total_sales", F.when(F.col("priced") > 0, F.col("sales")).cast(TOTAL))
    known = known.withColumn("change", (F.col("total_sales") - F.lag("total_sales").over(so_far)).cast(TOTAL))
    return known.where("rows > 0").select("month", "closing", "rows", "total_sales", "change")


REPORT_MONTHLY_MARGIN_SQL = (
    WITH_STAR
    + """
SELECT country, date_trunc('month', date)::DATE AS month, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(profit)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS margin
FROM star GROUP BY 1, 2"""
)

LATE_FILE_ARRIVALS_SQL = f"""
WITH files AS (
  SELECT source_file, {system("source_file")} AS source_system, {batch("source_file")} AS batch_date,
         min(landed_at) AS arrived_at
  FROM sales_feed GROUP BY source_file
)
SELECT *, (epoch_us(arrived_at) - epoch_us((batch_date + 1)::TIMESTAMP)) / 3600000000 AS delay_hours
FROM files WHERE epoch_us(arrived_at) - epoch_us((batch_date + 1)::TIMESTAMP) > 86400000000"""

UNUSUAL_BATCHES_SQL = (
    with_(LATEST)
    + f""",
files AS (
  SELECT {system("source_file")} AS source_system, {batch("source_file")} AS batch_date, count(*) AS rows
  FROM latest WHERE {batch("source_file")} IS NOT NULL GROUP BY 1, 2
),
days AS (
  SELECT source_system, unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
  FROM files GROUP BY source_system
),
usual AS (
  SELECT d.source_system, d.batch_date, median(f.rows) AS usual_rows
  FROM days d JOIN files f ON f.source_system = d.source_system
       AND d.batch_date - f.batch_date BETWEEN 7 AND 56 AND (d.batch_date - f.batch_date) % 7 = 0
  GROUP BY 1, 2 HAVING count(*) >= 4
),
judged AS (
  SELECT source_system, batch_date,
         CASE WHEN rows IS NULL THEN 'missing' WHEN rows < usual_rows / 2 THEN 'low'
              WHEN rows > usual_rows * 2 THEN 'high' END AS status,
         coalesce(rows, 0) AS rows, usual_rows
  FROM days LEFT JOIN files USING (source_system, batch_date) LEFT JOIN usual USING (source_system, batch_date)
)
SELECT * FROM judged WHERE status IS NOT NULL"""
)

SALES_AS_KNOWN_SQL = f"""
WITH copies AS (SELECT DISTINCT source_file, landed_at FROM sales_feed),
months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min({sale_date("sale_date")})) FROM sales_feed),
         (SELECT max(landed_at)::TIMESTAMP + INTERVAL 1 MONTH FROM copies), INTERVAL 1 MONTH))::DATE + 5 AS closing
),
closings AS (
  SELECT closing FROM months WHERE closing <= (
    SELECT min(closing) FROM months WHERE epoch_us(closing::TIMESTAMP) > (SELECT max(epoch_us(landed_at)) FROM copies))
),
current AS (
  SELECT closing, source_file, max(landed_at) AS landed_at
  FROM closings JOIN copies ON epoch_us(landed_at) < epoch_us(closing::TIMESTAMP) GROUP BY 1, 2
),
sums AS (
  SELECT source_file, landed_at, date_trunc('month', {sale_date("sale_date")})::DATE AS month, count(*) AS rows,
         sum(CAST(sales AS DECIMAL(18,2))) AS sales
  FROM sales_feed WHERE country IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2, 3
),
known AS (
  SELECT month, closing, sum(rows) AS rows, sum(sales) AS total_sales
  FROM sums JOIN current USING (source_file, landed_at) WHERE closing >= month + INTERVAL 1 MONTH GROUP BY 1, 2
)
SELECT k.month, k.closing, k.rows, k.total_sales, k.total_sales - b.total_sales AS change
FROM known k LEFT JOIN known b ON b.month = k.month AND b.closing = k.closing - INTERVAL 1 MONTH"""
