import pytest

from starmart.plans import audits
from tests.oracle import assert_same, duck

CASES = [
    (n, getattr(audits, f"{n}_job"), getattr(audits, f"{n.upper()}_SQL"))
    for n in [
        "null_counts",
        "distinct_clean_values",
        "quality_by_file",
        "quarantine_rejected_rows",
        "late_sale_rows",
        "unmatched_countries",
        "surrogate_keys",
        "key_collisions",
        "price_lookup",
        "country_lookup",
        "batch_totals",
        "orphan_fact_keys",
        "dimension_key_conflicts",
        "product_price_changes",
        "country_snapshot_changes",
    ]
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)
