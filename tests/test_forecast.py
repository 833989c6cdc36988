import datetime as dt

import pytest

from starmart.plans.forecast import forecast_country_sales_job, forecast_days
from starmart.plans.sql_parts import LATEST, SILVER, with_
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_a_repeated_week(spark, data_dir, scale):
    got = forecast_country_sales_job(spark, f"{data_dir}/{scale}").collect()
    sales = duck(f"{data_dir}/{scale}").execute(with_(LATEST, SILVER) + " SELECT country, date, _ingestion_date, sum(sales)::DOUBLE FROM silver WHERE date IS NOT NULL GROUP BY ALL").fetchall()
    first, countries = min(r.date for r in got), {r.country for r in got}
    assert len(got) == 28 * len(countries) and max(r.date for r in got) == first + dt.timedelta(days=27) == max(s[2] for s in sales)
    actual, earlier = {}, {}
    for country, date, batch, total in sales:
        actual[country, date] = actual.get((country, date), 0) + (total or 0)
        if batch < first:
            earlier[country, date] = earlier.get((country, date), 0) + (total or 0)
    error = repeated = 0
    for r in got:
        assert float(r.actual) == pytest.approx(actual.get((r.country, r.date), 0))
        same_weekday = r.date - dt.timedelta(days=7 * ((r.date - first).days // 7 + 1))
        error += abs(r.forecast - float(r.actual))
        repeated += abs(earlier.get((r.country, same_weekday), 0) - float(r.actual))
    assert error <= 0.8 * repeated


def test_weekly_profile_and_empty_history(spark):
    first = dt.date(2025, 3, 3)
    rows = [(c, first - dt.timedelta(days=i), float(n * (1 + (first - dt.timedelta(days=i)).weekday()))) for c, n in (("A", 10), ("B", 70)) for i in range(1, 141)]
    history = spark.createDataFrame(rows, "country string, date date, sales double")
    got = {(r.country, r.date): r.forecast for r in forecast_days(history, first).collect()}
    assert got == {(c, first + dt.timedelta(days=i)): pytest.approx(n * (1 + i % 7)) for c, n in (("A", 10), ("B", 70)) for i in range(28)}
    assert forecast_days(history.limit(0), first).collect() == []
    old = spark.createDataFrame([("A", dt.date(2020, 1, 1), 5.0)], history.schema)
    assert {r.forecast for r in forecast_days(old, first).collect()} == {0.0}
