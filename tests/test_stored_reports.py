"""Stored report sums, current dimensions and write totals, and plans that read the feed once."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import current_dimensions, merge_versions
from starmart.operators.model import DIMENSIONS
from starmart.operators.reports import REPORTS, report_from_facts
from starmart.plans import reporting, runs
from starmart.plans.lakehouse import DIMENSION_TABLES, Lakehouse, StopRequested, load_batches, run_batch, run_batches
from starmart.plans.landed import Landed
from starmart.sources.csv import scan_csv, write_single_csv


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def landed(spark, data_dir):
    return Landed(spark, f"{data_dir}/sf0.001")


def some_dates(landed, n):
    return [r[0] for r in landed.batches.orderBy("batch_date").limit(n).collect()]


def check_reports(house):
    """The reports from stored sums equal those computed from all stored facts and dimensions."""
    gold = house.gold()
    current = current_dimensions({d: gold[d] for d in DIMENSION_TABLES})
    for name, report in house.reports().items():
        assert report.collect() == report_from_facts(name, gold["fact_sales"], current).collect(), name


def test_sales_lines_are_not_shuffled_for_their_latest_landing(spark, data_dir):
    landed = Landed(spark, f"{data_dir}/sf0.01")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # less than the feed, more than its index
    try:
        _, physical = plan(landed.latest)
        assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [reporting.star_join_job, reporting.report_country_product_job, reporting.report_daily_sales_job, reporting.report_segment_discount_job])
def test_plans_read_the_feed_once(spark, data_dir, job):
    optimized, _ = plan(job(spark, f"{data_dir}/sf0.001"))
    assert sum("Relation" in line and "sale_date" in line for line in optimized.splitlines()) == 1


def test_daily_runs_need_no_old_facts(spark, landed, tmp_path):
    house = Lakehouse(spark, str(tmp_path / "house"))
    dates = some_dates(landed, 4)
    tables = (landed.feed, landed.aliases, landed.snapshots)
    load_batches(house, *tables, dates[:2], land=False)
    check_reports(house)
    run_batches(house, *tables, dates[2:])
    check_reports(house)
    for report in house.reports().values():
        assert "fact_sales" not in str(report.inputFiles())

    # A rerun with fewer lines replaces its batch's sums and loses the products only it had.
    own = landed.feed.where(F.col("source_file").endswith(f"{dates[2]}.csv"))
    changed = own.where("segment is not null").limit(3).withColumns({"country": F.lit("Canada"), "product": F.lit("Only here")})
    run_batch(house, changed, *tables[1:], dates[2])
    check_reports(house)
    assert house.current_dimensions()["dim_product"].where("product = 'Only here'").count() == 1
    run_batch(house, *tables, dates[2])
    check_reports(house)
    assert house.current_dimensions()["dim_product"].where("product = 'Only here'").count() == 0


def test_batches_merge_in_any_order(spark):
    rows = [("a", 1.0, 2.0, "2025-01-01"), ("a", 1.0, 3.0, "2025-01-02"), ("a", None, 9.0, "2025-01-02"), ("a", 1.0, 2.0, "2025-01-03"), ("b", None, None, "2025-01-02")]
    df = spark.createDataFrame(rows, "product string, manufacturing_price double, sale_price double, day string")
    df = df.select("*", F.crc32("product").alias("product_key"), F.col("day").cast("date").alias("_ingestion_date"))
    results = set()
    for days in itertools.permutations(["2025-01-01", "2025-01-02", "2025-01-03"]):
        current = None
        for day in days:
            current = merge_versions(current, df.where(F.col("day") == day), "dim_product")
        results.add(tuple(sorted((r.product, r.sale_price, r._ingestion_date, len(r.versions)) for r in current.collect())))
    assert results == {(("a", 2.0, dt.date(2025, 1, 3), 3), ("b", None, dt.date(2025, 1, 2), 1))}


@pytest.mark.parametrize("step", ["silver_sales", "dim_country", "fact_sales"])
def test_runs_resume_after_any_step(spark, landed, tmp_path, step):
    house = Lakehouse(spark, str(tmp_path / "house"))
    dates, tables = some_dates(landed, 3), (landed.feed, landed.aliases, landed.snapshots)
    load_batches(house, *tables, dates[:1], land=False)

    def stop(run_date, name):
        if (run_date, name) == (dates[1], step):
            raise StopRequested

    with pytest.raises(StopRequested):
        run_batches(house, *tables, dates, on_step=stop, resume=True)
    assert run_batches(house, *tables, dates, resume=True) == dates[1:]
    want = landed.fact.where(F.col("_ingestion_date").isin(dates))
    assert sorted(house.table("fact_sales").select(want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    check_reports(house)


def test_damaged_batches_are_found(spark, landed, tmp_path):
    house = Lakehouse(spark, str(tmp_path / "house"))
    dates, tables = some_dates(landed, 5), (landed.feed, landed.aliases, landed.snapshots)
    load_batches(house, *tables, dates, land=False)
    assert house.damaged_batches().collect() == []
    full = [r[0] for r in house.table("fact_sales").select("_ingestion_date").distinct().orderBy("_ingestion_date").collect()]
    rows = house.batch("fact_sales", full[0])
    doubled = spark.createDataFrame(rows.union(rows).collect(), rows.schema)
    house.write(doubled, "fact_sales", full[0])
    house.write(rows.limit(0), "fact_sales", full[-1])
    found = {r.batch_date: r for r in house.damaged_batches().collect()}
    assert set(found) == {full[0], full[-1]}
    assert found[full[0]].rows_found == 2 * found[full[0]].rows_recorded and found[full[-1]].sales_found is None


@pytest.mark.parametrize("name", list(REPORTS))
def test_report_files_keep_their_order(spark, landed, tmp_path, name):
    from starmart.operators.reports import report_order

    report = reporting.report(landed, name)
    write_single_csv(report.repartition(7), str(tmp_path / name), report_order(name))
    rows = report.collect()
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path / name), report.schema).collect()] == [tuple(r) for r in rows]
    measure = {"report_segment_discount": "avg_profit", "report_daily_sales": "date"}.get(name, "total_sales")
    values = [r[measure] for r in rows]
    known = [v for v in values if v is not None]
    assert known == sorted(known, reverse=name != "report_daily_sales") and values[: len(known)] == known
