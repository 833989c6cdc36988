"""Streams replayed wave by wave must end in the same state as the batch jobs."""

import pytest

from starmart.plans import audits, reporting, runs
from starmart.streaming import jobs
from tests.oracle import assert_same, duck, rows_of_spark, _key


@pytest.mark.parametrize(
    "stream,batch",
    [
        (jobs.stream_sales_to_silver_job, runs.silver_sales_job),
        (jobs.stream_quality_counts_job, audits.quality_by_file_job),
        (jobs.stream_report_country_product_job, reporting.report_country_product_job),
    ],
    ids=["silver", "quality", "report"],
)
def test_stream_equals_batch(spark, data_dir, stream, batch):
    root = f"{data_dir}/odd"
    got = sorted(rows_of_spark(stream(spark, root)), key=_key)
    want = sorted(rows_of_spark(batch(spark, root)), key=_key)
    assert got == want


def test_watermark_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same(jobs.stream_daily_sales_watermark_job(spark, root), duck(root), jobs.STREAM_DAILY_SALES_WATERMARK_SQL)


def test_restart_does_not_double(spark, data_dir, tmp_path):
    """Running the same stream again from its checkpoint adds nothing."""
    root = f"{data_dir}/sf0.001"
    store = str(tmp_path / "s")
    first = rows_of_spark(jobs.stream_sales_to_silver_job(spark, root, store=store))
    again = rows_of_spark(jobs.stream_sales_to_silver_job(spark, root, store=store))
    assert sorted(first, key=_key) == sorted(again, key=_key)
