"""Stored tick table, rollup stores, refresh windows and compaction."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chainlake.operators import conform, rollups
from chainlake.plans import maintenance, refresh
from chainlake.plans.refresh import DAILY_OHLC, DAILY_OPEN_DATA, RollupStore
from chainlake.plans.table import TickTable, with_layout
from chainlake.sources.workspace import new_run_folder
from chainlake.schema import TABLE_COLUMNS
from tests.boundary import UTC, frame, tick
from chainlake.schema import pricing_schema


def multiset(df):
    return sorted(tuple(r) for r in df.select(*TABLE_COLUMNS).collect())


def same_multiset(a, b) -> bool:
    """Equal as multisets; Spark's set operations group NaN with NaN."""
    a, b = a.select(*TABLE_COLUMNS), b.select(*TABLE_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loading_twice_changes_nothing_and_keeps_other_funds(spark):
    table = TickTable(spark, new_run_folder(spark, "t") + "/pricing", buckets=2)
    table.load_days(frame(spark))
    first = multiset(table.read())
    table.load_days(frame(spark))
    assert multiset(table.read()) == first
    # Reload fund A on 2023-01-03 with one row: B and the other day of A stay.
    reload = frame(spark, [("A", dt.datetime(2023, 1, 3, 15, 0, tzinfo=UTC), 100.0, "call", 1.0, 99.0)])
    table.load_days(reload)
    got = table.read()
    assert sorted(float(r[0]) for r in got.select("price").collect()) == [15, 16, 17, 99]


def test_every_row_of_a_fund_has_one_bucket(spark, sf001):
    from chainlake.sources.tables import read_ticks

    laid = with_layout(conform.valid_rows(read_ticks(spark, sf001)))
    assert laid.groupBy("fund").agg(F.countDistinct("fund_bucket").alias("n")).where("n > 1").count() == 0


def test_stored_plus_quarantined_equals_input(spark, odd):
    from chainlake.sources.tables import read_ticks

    raw = read_ticks(spark, odd)
    valid, rejected = conform.conform(raw)
    assert valid.count() + rejected.count() == raw.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_scan_of_stored_table_prunes_day_partitions(spark):
    from chainlake.operators import lookups

    table = TickTable(spark, new_run_folder(spark, "t") + "/pricing", buckets=2)
    table.load_days(frame(spark))
    plan = lookups.day_data(table.read(with_layout_columns=True), "A", "2023-01-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_refresh_window_takes_late_rows_inside_only(spark):
    base = dt.datetime(2024, 1, 1, 15, 0, tzinfo=UTC)
    rows = [("A", base + dt.timedelta(days=d), 100.0, "call", 3000.0 + d, float(d)) for d in range(0, 19)]
    run = new_run_folder(spark, "r")
    table = TickTable(spark, f"{run}/pricing", buckets=2)
    table.load_days(frame(spark, rows))
    now = dt.datetime(2024, 1, 20, 12, 0, tzinfo=UTC)
    bars = RollupStore(spark, f"{run}/bars", DAILY_OHLC)
    opens = RollupStore(spark, f"{run}/opens", DAILY_OPEN_DATA)
    refresh.backfill(bars, table, now)
    refresh.backfill(opens, table, now)
    # Late rows that are the earliest of 2024-01-03 (outside the bar window) and of 2024-01-10 (inside).
    late = frame(spark, [("A", dt.datetime(2024, 1, 3, 9, 0, tzinfo=UTC), 100.0, "call", 1.0, 103.0),
                         ("A", dt.datetime(2024, 1, 10, 9, 0, tzinfo=UTC), 100.0, "call", 2.0, 110.0)])
    table.append(late)
    got = {r["bucket"].date(): r for r in refresh.refresh_window(bars, table, now).collect()}
    assert got[dt.date(2024, 1, 3)]["observations"] == 1
    assert got[dt.date(2024, 1, 10)]["observations"] == 2 and got[dt.date(2024, 1, 10)]["open"] == 2.0
    opened = {r["bucket"].date(): float(r["price"]) for r in refresh.refresh_open_data(opens, table, now).collect()}
    assert opened[dt.date(2024, 1, 3)] == 103.0 and opened[dt.date(2024, 1, 10)] == 110.0
    assert max(opened) == dt.date(2024, 1, 18)
    last = opens.log().orderBy(F.col("run_at").desc()).first()
    assert last["days"] == 2
    # Repeating with the same now changes nothing.
    again = refresh.refresh_open_data(opens, table, now)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, opens.read().collect()))
    assert opens.log().orderBy(F.col("run_at").desc()).first()["days"] == 0


def test_refresh_removes_bars_that_lost_their_ticks(spark):
    base = dt.datetime(2024, 1, 10, 15, 0, tzinfo=UTC)
    run = new_run_folder(spark, "r")
    table = TickTable(spark, f"{run}/pricing", buckets=2)
    table.load_days(frame(spark, [("A", base, 100.0, "call", 1.0, 1.0)]))
    bars = RollupStore(spark, f"{run}/bars", DAILY_OHLC)
    now = dt.datetime(2024, 1, 20, 12, 0, tzinfo=UTC)
    refresh.backfill(bars, table, now)
    assert bars.read().count() == 1
    empty = TickTable(spark, f"{run}/other", buckets=2)
    empty.load_days(frame(spark, [("Z", base - dt.timedelta(days=30), 100.0, "call", 1.0, 1.0)]))
    assert refresh.refresh_window(bars, empty, now).count() == 0


def test_realtime_after_backfill_equals_full_rollup(spark, sf001):
    from chainlake.sources.tables import latest_valid_time, read_ticks

    run = new_run_folder(spark, "rt")
    table = TickTable(spark, f"{run}/pricing")
    valid = conform.valid_rows(read_ticks(spark, sf001))
    table.load_days(valid)
    now = latest_valid_time(read_ticks(spark, sf001)) - dt.timedelta(days=20)
    bars = RollupStore(spark, f"{run}/bars", DAILY_OHLC)
    refresh.backfill(bars, table, now)
    live = refresh.realtime(bars, table)
    full = rollups.daily_ohlc(valid)
    cols = ["fund", "bucket", "open_time", "close_time", "observations", "high", "low"]
    assert sorted(map(tuple, live.select(cols).collect())) == sorted(map(tuple, full.select(cols).collect()))
    assert refresh.realtime(bars, table, mode="stored_only").count() == bars.read().count()


def test_compaction_keeps_rows_and_is_safe_to_repeat(spark, sf001):
    from chainlake.sources.tables import read_ticks

    run = new_run_folder(spark, "c")
    table = TickTable(spark, f"{run}/pricing")
    valid = conform.valid_rows(read_ticks(spark, sf001))
    table.load_days(valid)
    before = valid.count()
    now = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    log = maintenance.compact_cold(table, now).collect()
    assert log and all(r["day"] < dt.date(2026, 2, 22) for r in log)
    assert same_multiset(table.read(), valid)
    assert maintenance.compact_cold(table, now).count() == 0
    stats = maintenance.compression_stats(table).collect()
    assert all(r["compressed"] == (r["day"] < dt.date(2026, 2, 22)) for r in stats)
    assert sum(r["rows"] for r in stats) == before


def test_table_size_counts_data_files(spark):
    run = new_run_folder(spark, "s")
    table = TickTable(spark, f"{run}/pricing", buckets=2)
    table.load_days(frame(spark))
    row = maintenance.table_size(spark, table.path).first()
    local = table.path.replace("file:", "")
    on_disk = sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(local) for f in fs
                  if f.endswith(".parquet") and "/_" not in d and "/." not in d)
    assert row["bytes"] == on_disk
    assert row["size"].endswith("kB") or row["size"].endswith("bytes")


def test_a_slice_with_only_rejected_rows_is_emptied(spark):
    day = dt.datetime(2024, 1, 3, 15, 0, tzinfo=UTC)
    table = TickTable(spark, new_run_folder(spark, "t") + "/pricing", buckets=1)
    table.load_days(frame(spark, [("A", day, 100.0, "call", 1.0, 1.0), ("B", day, 100.0, "call", 1.0, 2.0),
                                  ("A", day + dt.timedelta(days=1), 100.0, "call", 1.0, 3.0)]))
    # A second delivery holds fund A on both days, without a valid row: B shares a partition with it.
    bad = frame(spark, [("A", day, 100.0, "future", 1.0, 8.0), ("A", day + dt.timedelta(days=1), 100.0, "future", 1.0, 9.0)])
    for _ in range(2):
        table.load_days(conform.valid_rows(bad), delivered=bad)
        assert [(r["fund"], float(r["price"])) for r in table.read().collect()] == [("B", 2.0)]


def test_compacted_bars_are_sorted_by_fund_and_left_alone_later(spark):
    base = dt.datetime(2024, 1, 3, 15, 0, tzinfo=UTC)
    run = new_run_folder(spark, "c")
    table = TickTable(spark, f"{run}/pricing", buckets=2)
    table.load_days(frame(spark, [(fund, base + dt.timedelta(days=d), 100.0, "call", 1.0, 1.0) for fund in "DBCA" for d in (0, 1, 15)]))
    now = base + dt.timedelta(days=17)
    bars = RollupStore(spark, f"{run}/bars", DAILY_OHLC)
    refresh.backfill(bars, table, now)
    expected = sorted(map(tuple, bars.read().collect()))
    young = {r["path"] for r in bars.files().collect() if "2024-01-18" in r["path"]}
    maintenance.compact_cold(table, now, bars)
    files = {r["path"] for r in bars.files().collect()}
    assert sorted(map(tuple, bars.read().collect())) == expected and young and young <= files
    for path in files:
        funds = [r["fund"] for r in spark.read.parquet(path).coalesce(1).collect()]
        assert funds == list("ABCD")
    maintenance.compact_cold(table, now, bars)
    assert {r["path"] for r in bars.files().collect()} == files
