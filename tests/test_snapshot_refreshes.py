"""Stored country snapshots against a walk over the run dates."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from starmart.plans.lakehouse import Lakehouse, run_batch
from starmart.plans.landed import Landed
from starmart.plans.runs import replay_snapshot_refreshes_job


def files(landed):
    out = defaultdict(list)
    for r in landed.snapshots.collect():
        name = re.fullmatch(r"countries-data-(\d{4}-\d\d-\d\d)\.csv", r.source_file)
        try:
            out[dt.date.fromisoformat(name[1])].append(r.population)
        except (TypeError, ValueError):
            continue
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay(spark, data_dir, tmp_path, scale):
    landed = Landed(spark, f"{data_dir}/{scale}")
    source, stored, want = files(landed), {}, []
    for d in sorted(r[0] for r in landed.batches.collect()):
        newest = max((s for s in stored if s <= d), default=None)
        if newest is None or (d - newest).days > 180:
            newest, stored[d] = d, max(s for s in source if s <= d)
        people = source[stored[newest]]
        known = [p for p in people if p is not None]
        want.append((d, newest, stored[newest], newest == d, len(people), sum(known) if known else None))
    for _ in range(2):  # the second time nothing changes
        got = replay_snapshot_refreshes_job(spark, f"{data_dir}/{scale}", str(tmp_path / "store"))
        assert sorted(map(tuple, got.collect())) == want
    assert len(stored) > 2


def test_daily_runs_use_what_earlier_ones_stored(spark, data_dir, tmp_path):
    landed = Landed(spark, f"{data_dir}/sf0.001")
    house = Lakehouse(spark, str(tmp_path / "house"))
    first, second = (r[0] for r in landed.batches.orderBy("batch_date").limit(2).collect())
    run_batch(house, landed.feed, landed.aliases, landed.snapshots, first, export=False, refresh=True)
    run_batch(house, landed.feed, landed.aliases, landed.snapshots, second, export=False, refresh=True)
    rows = house.table("silver_countries").select("_ingestion_date", "date").distinct().collect()
    assert sorted(map(tuple, rows)) == [(first, first), (second, first)]
