"""Rollups and lookups on the hand-sized boundary table."""

import datetime as dt

from pyspark.sql import functions as F

from chainlake.operators import lookups, rollups
from tests.boundary import UTC, frame, prices


def test_daily_bars(spark):
    bars = {(r["fund"], r["bucket"].date() if hasattr(r["bucket"], "date") else r["bucket"]): r
            for r in rollups.daily_ohlc(frame(spark)).collect()}
    a3 = bars[("A", dt.date(2023, 1, 3))]
    assert (a3["open"], a3["high"], a3["low"], a3["close"], a3["observations"]) == (3000, 3100, 2950, 2950, 5)
    a4 = bars[("A", dt.date(2023, 1, 4))]
    assert (a4["open"], a4["high"], a4["low"], a4["close"], a4["observations"]) == (3050, 3200, 3050, 3200, 2)
    b3 = bars[("B", dt.date(2023, 1, 3))]
    assert (b3["open"], b3["high"], b3["low"], b3["close"], b3["observations"]) == (500, 500, 500, 500, 1)


def test_open_data_daily_closed_end(spark):
    rows = lookups.open_data_daily(frame(spark), "A", "2023-01-03", "2023-01-04")
    assert prices(rows) == [10, 11, 13, 15]


def test_expiry_pricing_rows(spark):
    assert rollups.expiry_pricing(frame(spark)).count() == 6


def test_snapshots_take_one_instant_for_the_fund(spark):
    start, end = dt.datetime(2023, 1, 3, 14, 30, tzinfo=UTC), dt.datetime(2023, 1, 3, 21, 0, tzinfo=UTC)
    assert prices(lookups.snapshot(frame(spark), "A", start, end, "desc")) == [12, 13]
    assert prices(lookups.snapshot(frame(spark), "A", start, end, "asc")) == [10, 11]
    empty_end = dt.datetime(2023, 1, 3, 14, 30, tzinfo=UTC)
    assert lookups.snapshot(frame(spark), "A", start, empty_end, "desc").count() == 0


def test_naive_instants_are_read_in_chicago(spark):
    local = dt.datetime(2023, 1, 3, 8, 35)  # 14:35 UTC
    assert prices(lookups.exact_snapshot(frame(spark), "A", local)) == [12, 13]


def test_day_data_newest_first(spark):
    rows = [float(r["price"]) for r in lookups.day_data(frame(spark), "A", "2023-01-03").collect()]
    assert rows[0] == 14 and sorted(rows[1:3]) == [12, 13] and sorted(rows[3:]) == [10, 11]


def test_exact_snapshot_between_ticks_is_empty(spark):
    ts = dt.datetime(2023, 1, 3, 14, 40, tzinfo=UTC)
    assert lookups.exact_snapshot(frame(spark), "A", ts).count() == 0


def test_one_strike_series_both_kinds_newest_first(spark):
    rows = [float(r["price"]) for r in lookups.one_strike_series(frame(spark), "A", "2023-01-13", 100).collect()]
    assert rows[:4] == [16, 15, 14, 12] and sorted(rows[4:]) == [10, 11]


def test_strike_is_compared_as_float32(spark):
    from tests.boundary import tick
    from chainlake.schema import pricing_schema

    df = spark.createDataFrame([tick("A", dt.datetime(2023, 1, 3, 14, 30, tzinfo=UTC), 100.1, "call", 1.0, 1.0)],
                               pricing_schema())
    assert lookups.one_strike_series(df, "A", "2023-01-13", 100.1).count() == 1


def test_asof_has_no_lower_bound(spark):
    ts = dt.datetime(2023, 1, 10, tzinfo=UTC)
    got = lookups.snapshot_asof(frame(spark), ts)
    assert prices(got.where(F.col("fund") == "A")) == [16]
    assert prices(got.where(F.col("fund") == "B")) == [17]


def test_local_day_bars_follow_the_exchange_zone(spark):
    bars = rollups.daily_ohlc_local_day(frame(spark), "America/Chicago").where(F.col("fund") == "A")
    # 21:00 UTC is 15:00 in Chicago and 00:00 UTC on the 4th is 18:00 on the 3rd.
    first = bars.orderBy("bucket").first()
    assert first["observations"] == 6
    assert first["bucket"].replace(tzinfo=None) == dt.datetime(2023, 1, 3, 6, 0)


def test_results_do_not_change_with_session_zone(spark):
    base = sorted(rollups.daily_ohlc(frame(spark)).select(F.unix_micros("bucket"), "observations").collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = sorted(rollups.daily_ohlc(frame(spark)).select(F.unix_micros("bucket"), "observations").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_param_query_binds_values_not_text(spark, sf001):
    from chainlake.plans import batch

    hostile = "KESTREL' OR '1'='1"  # made up for the test: a value that would break pasted SQL
    assert batch.param_query(spark, sf001, args={"fund": hostile, "start": dt.datetime(2020, 1, 1, tzinfo=UTC),
                                                 "end": dt.datetime(2030, 1, 1, tzinfo=UTC)}).count() == 0
    got = batch.param_query(spark, sf001, args={"fund": "KESTREL", "start": dt.datetime(2020, 1, 1, tzinfo=UTC),
                                                "end": dt.datetime(2030, 1, 1, tzinfo=UTC)})
    assert got.count() == batch.valid_ticks(spark, sf001).where(F.col("fund") == "KESTREL").count()


def test_missing_snapshots_on_a_regular_grid(spark):
    from chainlake.operators import quality
    from tests.boundary import tick
    from chainlake.schema import pricing_schema

    # Ticks at 08:30, 09:30 and 11:30 Chicago (UTC - 6 in January): an hourly cadence.
    times = [dt.datetime(2023, 1, 3, h, 30, tzinfo=UTC) for h in (14, 15, 17)]
    df = spark.createDataFrame([tick("A", t, 100.0, "call", 1.0, 1.0) for t in times], pricing_schema())
    got = sorted(r["time"].replace(tzinfo=None) for r in quality.missing_snapshots(df).collect())
    assert got == [dt.datetime(2023, 1, 3, h, 30) for h in (16, 18, 19, 20)]
    assert quality.missing_snapshots(df).columns == ["fund", "trade_date", "time"]
