import pytest

from starmart.plans import trends
from tests.oracle import assert_same, duck

CASES = [
    (n, getattr(trends, f"{n}_job"), getattr(trends, f"{n.upper()}_SQL"))
    for n in ["report_monthly_margin", "late_file_arrivals", "unusual_batches", "sales_as_known"]
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize(
    "landed_at,closing",
    [("2025-03-05 23:59:59", "2025-03-06"), ("2025-03-06 00:00:00", "2025-04-06"), ("2025-12-31 10:00:00", "2026-01-06")],
)
def test_first_closing_is_after_the_landing(spark, landed_at, closing):
    row = spark.sql(f"select timestamp'{landed_at}' as landed_at").select(trends.first_closing("landed_at").cast("string"))
    assert row.first()[0] == closing
