from starmart.plans.arrivals import LAST_RUN, LOAD_NEW_ARRIVALS_SQL, load_arrivals, load_new_arrivals_job
from starmart.plans.lakehouse import Lakehouse
from starmart.plans.landed import Landed
from tests.oracle import assert_same, duck


def test_only_batches_with_arrivals_change(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    assert_same(load_new_arrivals_job(spark, root, store=store), duck(root), LOAD_NEW_ARRIVALS_SQL)

    landed, house = Landed(spark, root), Lakehouse(spark, store)
    for stored, built in ((house.table("silver_sales"), landed.silver), (house.table("fact_sales"), landed.fact)):
        assert sorted(map(str, stored.select(built.columns).collect())) == sorted(map(str, built.collect()))
    again = load_arrivals(house, landed.feed, landed.aliases, landed.snapshots, LAST_RUN).collect()
    assert again and all((r.rows_before, r.sales_before) == (r.rows_after, r.sales_after) for r in again)
    assert house.damaged_batches().isEmpty()
