from starmart.operators.model import fact_sales
from starmart.plans import lakehouse
from starmart.plans.alias_changes import change_aliases
from starmart.plans.silver import silver_sales
from starmart.sources.landings import latest_landing
from starmart.sources.tables import country_aliases, country_snapshots
from tests.test_reruns import five_dates


def test_landings_are_indexed_once(spark, data_dir, tmp_path, monkeypatch):
    """The index tells which batches to clean again; looking for landings anew reads all sales lines each time."""
    root = f"{data_dir}/sf0.001"
    feed, snapshots, aliases = five_dates(spark, data_dir), country_snapshots(spark, root), country_aliases(spark, root)
    feed = feed.union(feed.limit(40))  # some lines twice
    house = lakehouse.Lakehouse(spark, str(tmp_path))
    lakehouse.load_batches(house, feed, aliases.limit(0), snapshots, land=False)
    monkeypatch.setattr(lakehouse, "index_landings", None)
    assert {r.table_name for r in change_aliases(house, feed, snapshots, aliases.limit(0), aliases).collect()} == {"silver_sales", "silver_countries"}
    sales = silver_sales(latest_landing(feed), aliases)
    for name, built in (("silver_sales", sales), ("fact_sales", fact_sales(sales))):
        assert sorted(map(str, house.table(name).select(built.columns).collect())) == sorted(map(str, built.collect()))
