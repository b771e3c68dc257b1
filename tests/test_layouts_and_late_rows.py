"""Stored layouts, appended batches and what late ticks change, against plain computations."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlake.functions.sizes import pretty_size
from chainlake.operators import conform, rollups
from chainlake.plans import maintenance, refresh, stored
from chainlake.plans.table import ACCESS_ORDERS, TickTable, write_clustered
from chainlake.schema import CONTRACT_COLUMNS, CONTRACT_KEY, TABLE_COLUMNS
from chainlake.sources.tables import LATE_TICKS, read_ticks
from chainlake.sources.workspace import new_run_folder


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def ticks(spark, odd):
    return conform.valid_rows(read_ticks(spark, odd))


@pytest.fixture(scope="module")
def late(spark, odd):
    return conform.valid_rows(read_ticks(spark, odd, LATE_TICKS))


def test_appended_batches_keep_every_row(spark, odd, ticks, late):
    both = ticks.unionByName(late)
    assert same(stored.bulk_append(spark, odd), both)
    assert same(stored.late_batch_ingest(spark, odd, now=dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc)), both)


def test_partitioned_layout_gives_each_fund_one_bucket(spark, odd, ticks):
    found = stored.partitioned_layout(spark, odd)
    assert same(found.select(*TABLE_COLUMNS), ticks)
    assert found.where(F.col("day") != F.to_date("time")).count() == 0
    buckets = found.select("fund", "fund_bucket").distinct()
    assert buckets.count() == ticks.select("fund").distinct().count() and buckets.where("fund_bucket NOT BETWEEN 0 AND 15").count() == 0


@pytest.mark.parametrize("order", list(ACCESS_ORDERS))
def test_clustered_files_are_sorted(spark, ticks, order):
    path = f"{new_run_folder(spark, 'clustered')}/copy"
    assert same(write_clustered(ticks, path, order), ticks)
    files = glob.glob(f"{path}/day=*/*.parquet")
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(columns=[c.lstrip("-") for c in ACCESS_ORDERS[order]]).to_pylist()
        keys = [tuple(-r[c[1:]].timestamp() if c.startswith("-") else r[c] for c in ACCESS_ORDERS[order]) for r in rows]
        assert keys == sorted(keys)


def test_realtime_opening_rows_join_stored_and_live_days(spark, ticks, late):
    """Days before the mark come from the store, so their late ticks don't count yet; later days are live."""
    run = new_run_folder(spark, "realtime")
    table = TickTable(spark, f"{run}/ticks")
    table.append(ticks)
    store = refresh.RollupStore(spark, f"{run}/opens", refresh.DAILY_OPEN_DATA)
    now = dt.datetime(2026, 2, 20, 12, tzinfo=dt.timezone.utc)
    mark = F.lit(dt.datetime(2026, 2, 19, tzinfo=dt.timezone.utc))
    refresh.backfill(store, table, now)
    table.append(late)
    counted = ticks.unionByName(late.where(F.col("time") >= mark))
    key = ["bucket", *CONTRACT_KEY, "time"]
    found = refresh.realtime(store, table)
    assert same(found.select(key), rollups.opening_rows(counted).select(key))
    # Opening rows are whole rows of the table, not mixed from several.
    assert found.select(*TABLE_COLUMNS).join(counted.distinct(), TABLE_COLUMNS, "left_anti").count() == 0
    before = refresh.realtime(store, table, mode="stored_only")
    assert same(before.select(key), rollups.opening_rows(ticks.where(F.col("time") < mark)).select(key))


def test_view_sizes_count_the_data_files(spark, ticks):
    run = new_run_folder(spark, "sizes")
    stores = [refresh.RollupStore(spark, f"{run}/{kind}", kind) for kind in (refresh.DAILY_OHLC, refresh.DAILY_OPEN_DATA)]
    for store in stores:
        refresh.backfill(store, ticks, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    found = {r.view_name: (r.bytes, r.size) for r in maintenance.view_sizes(stores).collect()}
    for store in stores:
        size = sum(os.path.getsize(f) for f in glob.glob(f"{store.path}/bucket_date=*/*.parquet"))
        text = spark.range(1).select(pretty_size(F.lit(size))).first()[0]
        assert found.pop(store.kind) == (size, text) and size > 0
    assert not found


def test_impact_of_late_rows_equals_a_plain_count(spark, odd, ticks, late):
    now = dt.datetime(2026, 3, 20, 15, tzinfo=dt.timezone.utc)
    day = lambda t: t.astimezone(dt.timezone.utc).date()
    known, first = {}, {}
    for r in ticks.collect():
        known.setdefault((r.fund, day(r.time)), set()).add(str(r))
        contract = (r.fund, day(r.time), *[r[c] for c in CONTRACT_COLUMNS])
        first[contract] = min(first.get(contract, r.time), r.time)
    expected, changed = {}, {}
    for r in late.collect():
        slot = (r.fund, day(r.time))
        counts = expected.setdefault(slot, [0, 0])
        counts[0] += 1
        counts[1] += str(r) not in known.get(slot, ())
        contract = (*slot, *[r[c] for c in CONTRACT_COLUMNS])
        if contract not in first or r.time < first[contract]:
            changed.setdefault(slot, set()).add(contract)
    found = stored.late_row_impact(spark, odd, now).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        slot = (r.fund, day(r.bucket))
        assert [r.late_rows, r.new_rows, r.changed_open_rows] == [*expected[slot], len(changed.get(slot, ()))]
        assert r.in_ohlc_window == (dt.date(2026, 3, 7) <= slot[1] <= dt.date(2026, 3, 18))
        assert r.in_open_window == (slot[1] <= dt.date(2026, 3, 18))
