"""Dates in the names of sales files."""

import datetime as dt

from starmart.sources.feed import batch_date


def test_name_is_searched_once(spark):
    days = ["2026-02-28", "2026-02-30", "2026-2-1", "2026-01-01\n"]
    files = spark.createDataFrame([(f"landing/sales/erp/sales-data-{d}.csv",) for d in days], "source_file string")
    dates = files.repartition(2).select("source_file", batch_date().alias("d"))
    assert {r.d for r in dates.collect() if "28" in r.source_file} == {dt.date(2026, 2, 28)}
    assert {r.d for r in dates.collect() if "28" not in r.source_file} == {None}
    assert dates._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
