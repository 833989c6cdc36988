import datetime as dt

import pytest

from starmart.plans.elasticity import PRICE_ELASTICITY_SQL, price_elasticity, price_elasticity_job
from starmart.plans.recovery import RECOVER_MISSING_PRODUCTS_SQL, products_by_price, recover_missing_products_job
from tests.oracle import assert_same, duck

CASES = [(recover_missing_products_job, RECOVER_MISSING_PRODUCTS_SQL), (price_elasticity_job, PRICE_ELASTICITY_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["products", "elasticity"])
def test_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


def test_products_by_price(spark):
    day = dt.date(2025, 5, 1)
    versions = [(1, "A", 1.0, 2.0, day), (2, "A", 3.0, 4.0, day), (3, "A", 1.0, 2.0, day + dt.timedelta(9)), (4, "B", 3.0, 4.0, day), (5, "C", 3.0, 5.0, day)]
    prices = spark.createDataFrame(versions, "price_id long, product string, manufacturing_price double, sale_price double, valid_from date")
    asked = [(1, day, 3, 4), (2, day, 3, 5), (3, day, 1, 2), (4, day + dt.timedelta(9), 3, 4), (5, day - dt.timedelta(1), 3, 4), (6, None, 3, 4), (7, day, None, 4), (2, day, 3, 5)]
    sales = spark.createDataFrame(asked, "id int, date date, manufacturing_price int, sale_price int")
    sales = sales.withColumns({c: sales[c].cast("decimal(18,2)") for c in ("manufacturing_price", "sale_price")})
    got = sorted((r.id, r.candidates, r.product) for r in products_by_price(sales, prices).collect())
    assert got == [(1, 2, None), (2, 1, "C"), (2, 1, "C"), (3, 0, None), (4, 1, "B"), (5, 0, None), (6, 0, None), (7, 0, None)]


def test_elasticity_is_free_of_monthly_growth(spark):
    rows = [("A", dt.date(2025, m, d), 1000.0 * 2**m * p**-1.5, p) for m in (1, 2, 3) for d, p in enumerate((2.0, 2.5, 3.0), 1)]
    rows += [("B", dt.date(2025, 1, d), 5.0, 2.0) for d in (1, 2)] + [("C", dt.date(2025, 1, d), 5.0 * d, 2.0 * d) for d in (1, 2)] + [("D", None, 1.0, 1.0), ("D", dt.date(2025, 1, 1), 0.0, 1.0)]
    sales = spark.createDataFrame([(p, d, u, u * price) for p, d, u, price in rows], "product string, date date, units_sold double, sales double")
    got = {r["product"]: (r.rows, r.elasticity, r.std_error) for r in price_elasticity(sales).collect()}
    assert got == {"A": (9, -1.5, 0.0), "B": (2, None, None), "C": (2, 1.0, None)}
