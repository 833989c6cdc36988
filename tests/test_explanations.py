import pytest

from starmart.plans import alias_suggestions, profit_drivers
from tests.oracle import assert_same, duck

CASES = [
    ("profit_change_drivers", profit_drivers.profit_change_drivers_job, profit_drivers.PROFIT_CHANGE_DRIVERS_SQL),
    ("suggest_country_aliases", alias_suggestions.suggest_country_aliases_job, alias_suggestions.SUGGEST_COUNTRY_ALIASES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


def test_profit_effects_add_up(spark, data_dir):
    rows = profit_drivers.profit_change_drivers_job(spark, f"{data_dir}/sf0.001").collect()
    assert rows
    for r in rows:
        effects = r.volume_effect + r.price_effect + r.discount_effect + r.cost_effect
        assert abs(float(effects - r.profit_change)) <= 0.02


def test_returned_and_fractional_units(spark):
    """Returns can outweigh a month's sales, and units need not be whole. The rows are made up."""
    rows = [("A", "2024-05-03", -3.0, -30.0, 0.0, -12.0), ("A", "2025-05-09", 4.0, 44.0, 4.0, 20.0), ("B", "2024-05-03", 1 / 3, 10.0, 1.0, 2.0), ("B", "2025-05-09", 7.0, 100.0, 0.0, 9.0)]
    rows += [("C", "2024-05-03", 5.0, 1.0, 0.0, 0.0), ("C", "2024-05-04", -5.0, 1.0, 0.0, 0.0), ("C", "2025-05-09", 1.0, 1.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "product string, day string, units_sold double, gross_sales double, discounts double, cogs double")
    money = {c: df[c].cast("decimal(18,2)") for c in ("gross_sales", "discounts", "cogs")}
    got = {r.product: r for r in profit_drivers.profit_changes(df.withColumns(money | {"date": df.day.cast("date")})).collect()}
    assert set(got) == {"A", "B"}
    for product, u0, g0, d0, c0, u1, g1, d1, c1 in [("A", -3, -30, 0, -12, 4, 44, 4, 20), ("B", 1 / 3, 10, 1, 2, 7, 100, 0, 9)]:
        p0, r = g0 - d0 - c0, got[product]
        want = [(u1 - u0) * p0 / u0, g1 - u1 * g0 / u0, u1 * d0 / u0 - d1, u1 * c0 / u0 - c1]
        assert [float(x) for x in (r.volume_effect, r.price_effect, r.discount_effect, r.cost_effect)] == pytest.approx(want, abs=0.006)
