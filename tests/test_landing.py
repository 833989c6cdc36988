import datetime as dt

import pytest

from starmart.plans import landing
from tests.oracle import assert_same, duck

CASES = [
    ("scan_latest_snapshot", landing.scan_latest_snapshot_job, landing.SCAN_LATEST_SNAPSHOT_SQL),
    ("refresh_country_snapshot", landing.refresh_country_snapshot_job, landing.REFRESH_COUNTRY_SNAPSHOT_SQL),
    ("scan_dated_batch", landing.scan_dated_batch_job, landing.SCAN_DATED_BATCH_SQL),
    ("merge_redelivered_files", landing.merge_redelivered_files_job, landing.MERGE_REDELIVERED_FILES_SQL),
    ("land_sales_files", landing.land_sales_files_job, landing.LAND_SALES_FILES_SQL),
    ("scan_sales_csv", landing.scan_sales_csv_job, landing.SCAN_SALES_CSV_SQL),
    ("redelivery_diff", landing.redelivery_diff_job, landing.REDELIVERY_DIFF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


def test_dated_batch_without_file_fails(spark, data_dir):
    with pytest.raises(FileNotFoundError):
        landing.scan_dated_batch_job(spark, f"{data_dir}/sf0.001", run_date="2030-01-01")


def test_snapshot_before_any_fails(spark, data_dir):
    with pytest.raises(FileNotFoundError):
        landing.scan_latest_snapshot_job(spark, f"{data_dir}/sf0.001", run_date="2020-01-01")


def test_snapshot_refresh_age_rule(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    latest = dt.date(2026, 12, 7)
    kept = landing.refresh_country_snapshot_job(spark, root, run_date=latest + dt.timedelta(days=180))
    assert {r.refreshed for r in kept.collect()} == {False}
    renewed = landing.refresh_country_snapshot_job(spark, root, run_date=latest + dt.timedelta(days=181)).collect()
    assert renewed and {r.refreshed for r in renewed} == {True}
    day = latest + dt.timedelta(days=181)
    assert {r.as_of_date for r in renewed} == {day.isoformat()}
    assert {r.snapshot_date for r in renewed} == {day}
    assert {r.month_name for r in renewed} == {"June"}
