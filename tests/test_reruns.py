"""Runs that are repeated, and files whose lines are all rejected."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import measure_audit
from starmart.plans import audits, reporting, runs
from starmart.sources.feed import batch_date
from starmart.sources.tables import sales_feed
from starmart.streaming import jobs


@pytest.fixture
def landed_folder(spark, data_dir, tmp_path):
    """Write a feed beside the reference tables and return the folder."""

    def write(feed, name):
        root = str(tmp_path / name)
        feed.write.parquet(f"{root}/sales_feed.parquet")
        for table in ("country_snapshots", "country_aliases", "price_list"):
            spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
        return root

    return write


def five_dates(spark, data_dir):
    feed = sales_feed(spark, f"{data_dir}/sf0.001")
    dates = [r[0] for r in feed.select(batch_date().alias("d")).distinct().orderBy("d").limit(5).collect()]
    return feed.where(batch_date().isin(dates))


def test_runs_by_date_end_like_one_load(spark, data_dir, landed_folder):
    root = landed_folder(five_dates(spark, data_dir), "five")
    assert runs.replay_all_runs_job(spark, root).collect() == reporting.report_country_product_job(spark, root).collect()


def test_quarantine_is_emptied_by_a_clean_rerun(spark, data_dir, landed_folder, tmp_path):
    feed, store = five_dates(spark, data_dir), str(tmp_path / "quarantine")
    dirty = feed.withColumn("country", F.lit(None).cast("string"))
    clean = feed.withColumns({"country": F.lit("Canada"), "product": F.lit("Kestrel One")})
    assert audits.quarantine_rejected_rows_job(spark, landed_folder(dirty, "dirty"), store).count() > 0
    assert audits.quarantine_rejected_rows_job(spark, landed_folder(clean, "clean"), store).count() == 0
    assert audits.quarantine_rejected_rows_job(spark, landed_folder(clean, "new"), str(tmp_path / "new-store")).count() == 0


def test_rejected_files_move_the_watermark(spark, data_dir, landed_folder):
    line = sales_feed(spark, f"{data_dir}/sf0.001").limit(1)

    def landing(day, at, sold, country):
        return line.withColumns({
            "source_file": F.lit(f"landing/sales/a/sales-data-{day}.csv"), "landed_at": F.lit(at).cast("timestamp"),
            "sale_date": F.lit(sold), "country": F.lit(country).cast("string"), "product": F.lit("Kestrel One"),
        })

    feed = landing("2025-03-30", "2025-03-31 01:00:00", "2025-03-30", None).union(landing("2025-04-01", "2025-04-02 01:00:00", "2025-03-10", "Canada"))
    got = jobs.stream_daily_sales_watermark_job(spark, landed_folder(feed, "late")).collect()
    assert [(r.date, r.rows, r.dropped_late) for r in got] == [(dt.date(2025, 4, 1), 0, 1)]


def test_a_missing_band_is_checked_with_the_stored_discount(spark):
    columns = ["source_file", "discount_band", "units_sold", "sale_price", "manufacturing_price", "gross_sales", "discounts", "sales", "cogs", "profit"]
    rows = [("f", None, 10.0, 5.0, 2.0, 50.0, 5.0, 45.0, 20.0, 25.0), ("f", None, 10.0, 5.0, 2.0, 50.0, 5.0, 50.0, 20.0, 30.0), ("f", "None", 10.0, 5.0, 2.0, 50.0, 5.0, 45.0, 20.0, 25.0)]
    assert tuple(measure_audit(spark.createDataFrame(rows, columns)).first()) == ("f", 3, 0, 2)
