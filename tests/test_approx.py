"""The estimates must fall within their stated error of the exact values."""

import bisect

from pyspark.sql import functions as F

from starmart.plans import audits
from starmart.plans.landed import Landed


def test_profit_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    est = {r.segment: r for r in audits.approx_profit_quantiles_job(spark, root).collect()}
    silver = Landed(spark, root).silver.where("segment IS NOT NULL AND profit IS NOT NULL")
    by_segment = {}
    for r in silver.select("segment", "profit").collect():
        by_segment.setdefault(r.segment, []).append(r.profit)
    assert set(est) == set(by_segment)
    for seg, values in by_segment.items():
        values.sort()
        n = len(values)
        assert est[seg].rows == n
        for q, v in ((0.5, est[seg].p50), (0.9, est[seg].p90), (0.99, est[seg].p99)):
            assert v in values
            rank = bisect.bisect_right(values, v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_distinct_products_within_error(spark, data_dir):
    root = f"{data_dir}/odd"
    est = {(r.country, r.month): r for r in audits.approx_distinct_products_by_country_job(spark, root).collect()}
    exact = (
        Landed(spark, root).silver.where("date IS NOT NULL")
        .groupBy("country", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.country, r.month)]
        assert e.rows == r.rows
        assert abs(e.distinct_products - r.n) <= max(1, 0.05 * r.n)
