"""Waves of a landing log."""

import datetime as dt

from starmart.streaming.landing_log import landing_waves, wave_rows


def test_a_wave_is_read_by_its_bounds(spark, tmp_path):
    days = spark.range(400).selectExpr("id", "timestamp'2025-01-01 12:00:00' + make_dt_interval(int(id)) AS landed_at")
    days.write.parquet(f"{tmp_path}/feed")
    feed = spark.read.parquet(f"{tmp_path}/feed")
    waves = landing_waves(feed, "quarter")
    assert [w.date() for w in waves] == [dt.date(2025, m, 1) for m in (1, 4, 7, 10)] + [dt.date(2026, 1, 1)]
    parts = [wave_rows(feed, *pair) for pair in zip(waves, [*waves[1:], None])]
    assert [p.count() for p in parts] == [90, 91, 92, 92, 35]
    plan = parts[1]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(landed_at" in plan and "LessThan(landed_at" in plan
