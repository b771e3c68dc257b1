"""Stored tables: pruned lookups, refreshes that miss nothing, request rules, and streams cut into batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlake.operators import calendars, conform, lookups, requests, rollups
from chainlake.plans import refresh, table
from chainlake.sources.tables import LATE_TICKS, TICKS, read_ticks, table_path
from chainlake.sources.workspace import new_run_folder
from chainlake.streaming import bars as streamed

UTC = dt.timezone.utc
REQUEST = "request_id long, fund string, start_date date, end_date date, session_open string, session_close string, freq_minutes int, tz string, num_expiries int, num_strikes int"


@pytest.fixture(scope="module")
def stored(spark, odd):
    out = table.TickTable(spark, new_run_folder(spark, "stored"))
    out.append(conform.valid_rows(read_ticks(spark, odd)))
    return out


def test_fund_lookup_opens_only_its_day_and_bucket(stored):
    start = stored.read().select(F.date_trunc("day", F.min("time"))).first()[0].replace(tzinfo=UTC)
    found = lookups.day_data(stored, "KESTREL", start.date())
    assert found.exceptAll(lookups.day_data(stored.read(), "KESTREL", start.date())).count() == 0
    query = found._jdf.queryExecution()
    scan = query.executedPlan().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "fund_bucket" in scan and "day" in scan
    # The end of the day is midnight, which belongs to the next folder.
    assert f"<= {start.date()}" in query.optimizedPlan().toString()


def test_rows_appended_during_a_backfill_are_picked_up(spark, odd, monkeypatch):
    ticks = table.TickTable(spark, new_run_folder(spark, "ticks"))
    valid = conform.valid_rows(read_ticks(spark, odd))
    ticks.append(valid)
    day = valid.select(F.to_date(F.min("time"))).first()[0]
    earlier = valid.where(F.to_date("time") == day).withColumn("time", F.col("time") - F.expr("INTERVAL 1 HOUR"))
    store = refresh.RollupStore(spark, new_run_folder(spark, "open"), refresh.DAILY_OPEN_DATA)
    write = store.write_days

    def slow_write(rows, days):
        write(rows, days)
        ticks.append(earlier)

    monkeypatch.setattr(store, "write_days", slow_write)
    now = dt.datetime(2026, 5, 1, tzinfo=UTC)
    refresh.backfill(store, ticks, now)
    monkeypatch.undo()
    found = refresh.refresh_open_data(store, ticks, now)
    assert found.agg(F.min("time")).first() == earlier.agg(F.min("time")).first()


def request_rows(spark, **changes):
    row = dict(request_id=1, fund="A", start_date=dt.date(2026, 2, 10), end_date=dt.date(2026, 2, 10), session_open="08:30",
               session_close="15:00", freq_minutes=5, tz="America/Chicago", num_expiries=12, num_strikes=24) | changes
    return spark.createDataFrame([tuple(row.values())], REQUEST)


def test_session_grid_ignores_the_number_of_expiries(spark):
    assert calendars.session_grid(request_rows(spark, num_expiries=0)).count() == 79


@pytest.mark.parametrize("change, reason", [
    ({"session_open": "08:30:00"}, "session"), ({"tz": "Factory"}, "tz"), ({"tz": "localtime"}, "tz"), ({"tz": "america/chicago"}, "tz"),
    ({"num_expiries": 0}, "expiries"), ({}, None)])
def test_request_rules(spark, change, reason):
    assert requests.checked_requests(request_rows(spark, **change)).first().reason == reason


def test_clustered_layout_of_no_rows_is_empty(spark, odd):
    none = conform.valid_rows(read_ticks(spark, odd)).where("false")
    assert table.write_clustered(none, new_run_folder(spark, "clustered")).count() == 0


@pytest.mark.parametrize("files", [1, 4])
def test_stream_bars_do_not_depend_on_the_files_of_a_delivery(spark, odd, files):
    run = new_run_folder(spark, "batches")
    store = streamed.BarStore(spark, f"{run}/store")
    for name in (TICKS, LATE_TICKS):
        spark.read.parquet(table_path(odd, name)).repartitionByRange(files, "time").write.mode("append").parquet(f"{run}/inbox")
        found = streamed.run_bars(spark, f"{run}/inbox", store, f"{run}/checkpoint")
    ticks, late = conform.valid_rows(read_ticks(spark, odd)), conform.valid_rows(read_ticks(spark, odd, LATE_TICKS))
    bound = ticks.agg(F.max("time") - F.expr("INTERVAL 14 DAYS")).first()[0]
    expected = rollups.daily_ohlc(ticks.unionByName(late.where(F.col("time") >= F.lit(bound))))
    assert found.agg(F.sum("observations")).first() == expected.agg(F.sum("observations")).first()
