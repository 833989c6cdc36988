import pytest

from starmart.plans import reporting, runs
from tests.oracle import assert_same, duck

CASES = [
    ("report_country_product", reporting.report_country_product_job, reporting.REPORT_COUNTRY_PRODUCT_SQL),
    ("report_segment_discount", reporting.report_segment_discount_job, reporting.REPORT_SEGMENT_DISCOUNT_SQL),
    ("report_daily_sales", reporting.report_daily_sales_job, reporting.REPORT_DAILY_SALES_SQL),
    (
        "report_country_population_sales",
        reporting.report_country_population_sales_job,
        reporting.REPORT_COUNTRY_POPULATION_SALES_SQL,
    ),
    (
        "report_country_product_for_batch",
        runs.report_country_product_for_batch_job,
        reporting.REPORT_COUNTRY_PRODUCT_FOR_BATCH_SQL,
    ),
    ("dim_date", reporting.dim_date_job, reporting.DIM_DATE_SQL),
    ("dim_segment", reporting.dim_segment_job, reporting.DIM_SEGMENT_SQL),
    ("dim_discount_band", reporting.dim_discount_band_job, reporting.DIM_DISCOUNT_BAND_SQL),
    ("dim_country", reporting.dim_country_job, reporting.DIM_COUNTRY_SQL),
    ("dim_product", reporting.dim_product_job, reporting.DIM_PRODUCT_SQL),
    ("fact_sales", reporting.fact_sales_job, reporting.FACT_SALES_SQL),
    ("current_dimensions", reporting.current_dimensions_job, reporting.CURRENT_DIMENSIONS_SQL),
    ("reconcile_totals", reporting.reconcile_totals_job, reporting.RECONCILE_TOTALS_SQL),
    ("star_join", reporting.star_join_job, reporting.STAR_JOIN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


def test_report_order(spark, data_dir):
    rows = reporting.report_country_product_job(spark, f"{data_dir}/sf0.001").collect()
    sales = [r.total_sales for r in rows if r.total_sales is not None]
    assert sales == sorted(sales, reverse=True)
