import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans.country_versions import COUNTRY_VERSIONS_SQL, add_batch, country_versions_job, versions_of
from tests.oracle import assert_same, duck

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 5, 6, 9)]
# Population of each country on each day; it isn't listed where there is none.
LISTED = {"A": [1, 1, 1, 1, 1], "B": [1, 2, 2, 1, 1], "C": [None, 3, None, None, 3], "D": [7, 7, 7, 7, None]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale):
    assert_same(country_versions_job(spark, f"{data_dir}/{scale}"), duck(f"{data_dir}/{scale}"), COUNTRY_VERSIONS_SQL)


def test_batches_open_and_close_versions(spark):
    rows = [(day, c, None, "x", "y", p) for c, people in LISTED.items() for day, p in zip(DAYS, people) if p]
    listed = spark.createDataFrame(rows, "batch_date date, country string, region string, official_language string, currency string, population long")
    want = {("A", 0, None, 1), ("B", 0, 1, 1), ("B", 1, 3, 2), ("B", 3, None, 1), ("C", 1, 2, 3), ("C", 4, None, 3), ("D", 0, 4, 7)}
    want = {(c, DAYS[a], None if b is None else DAYS[b], p) for c, a, b, p in want}
    found = lambda versions: [(r.country, r.valid_from, r.valid_to, r.population) for r in versions.collect()]

    versions = versions_of(listed, spark.createDataFrame([(d,) for d in DAYS], "batch_date date"))
    assert sorted(found(versions), key=str) == sorted(want, key=str)

    versions = versions.limit(0)
    for day in [*DAYS[:3], DAYS[2], DAYS[0], *DAYS[3:], DAYS[4], DAYS[1]]:  # some are repeated
        versions = spark.createDataFrame(add_batch(versions, listed, day).collect(), versions.schema)
    assert sorted(found(versions), key=str) == sorted(want, key=str)
    assert versions.where(F.col("valid_to") <= F.col("valid_from")).isEmpty()
