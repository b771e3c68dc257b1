"""Hand-computed calendar and formula cases."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlake.functions import calendar, sizes, timecols
from chainlake.operators import calendars, requests


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_next_friday_is_strictly_after(spark):
    assert one(spark, calendar.next_friday(F.lit(dt.date(2023, 1, 6)))) == dt.date(2023, 1, 13)
    assert one(spark, calendar.next_friday(F.lit(dt.date(2023, 1, 5)))) == dt.date(2023, 1, 6)


def test_federal_holidays_of_2021_include_observed_dates(spark):
    days = calendars.federal_holidays(spark, "2021-01-01", "2021-12-31").toPandas()["date"].tolist()
    for d in (dt.date(2021, 6, 18), dt.date(2021, 7, 5), dt.date(2021, 12, 24), dt.date(2021, 12, 31)):
        assert d in days
    assert len(days) == 12


def _rule_holidays(start: dt.date, end: dt.date) -> set:
    """Observed federal holidays computed independently with pandas date offsets."""
    out = set()

    def observed(d):
        if d.weekday() == 5:
            return d - dt.timedelta(days=1)
        if d.weekday() == 6:
            return d + dt.timedelta(days=1)
        return d

    for y in range(start.year - 1, end.year + 2):
        fixed = [(1, 1), (7, 4), (11, 11), (12, 25)] + ([(6, 19)] if y >= 2021 else [])
        for m, d in fixed:
            o = observed(dt.date(y, m, d))
            if not (m == 6 and o < dt.date(2021, 6, 18)):
                out.add(o)
        mondays = lambda m: [x.date() for x in pd.date_range(dt.date(y, m, 1), periods=31) if x.month == m and x.weekday() == 0]
        if y >= 1986:
            out.add(mondays(1)[2])
        out.add(mondays(2)[2])
        out.add(mondays(5)[-1])
        out.add(mondays(9)[0])
        out.add(mondays(10)[1])
        thursdays = [x.date() for x in pd.date_range(dt.date(y, 11, 1), periods=30) if x.weekday() == 3]
        out.add(thursdays[3])
    return {d for d in out if start <= d <= end}


def test_holiday_expression_matches_rules_over_decades(spark):
    start, end = dt.date(1980, 1, 1), dt.date(2045, 12, 31)
    got = set(calendars.federal_holidays(spark, start, end).toPandas()["date"].tolist())
    assert got == _rule_holidays(start, end)


def test_trading_days_skip_weekend_and_new_year(spark):
    req = spark.createDataFrame([(1, dt.date(2023, 1, 1), dt.date(2023, 1, 8))], "request_id long, start_date date, end_date date")
    days = [r[0] for r in calendars.trading_days(req).orderBy("trade_date").select("trade_date").collect()]
    assert days == [dt.date(2023, 1, 3), dt.date(2023, 1, 4), dt.date(2023, 1, 5), dt.date(2023, 1, 6)]


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, fund string, start_date date, end_date date, "
                                       "session_open string, session_close string, freq_minutes int, tz string, "
                                       "num_expiries int, num_strikes int, requested_at timestamp")


def test_session_grid_has_79_ticks_from_1430_to_2100_utc(spark):
    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    req = _requests(spark, [(1, "F", dt.date(2023, 1, 3), dt.date(2023, 1, 3), "08:30", "15:00", 5, "America/Chicago", 12, 500, at)])
    grid = calendars.session_grid(req).select(F.unix_micros("time").alias("us")).toPandas()["us"]
    assert len(grid) == 79
    first = dt.datetime(2023, 1, 3, 14, 30, tzinfo=dt.timezone.utc)
    assert grid.min() == int(first.timestamp() * 1e6)
    assert grid.max() == int((first + dt.timedelta(hours=6, minutes=30)).timestamp() * 1e6)


def test_expiry_ladder_skips_holiday_friday(spark):
    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    req = _requests(spark, [(1, "F", dt.date(2023, 11, 2), dt.date(2023, 11, 2), "08:30", "15:00", 5, "America/Chicago", 3, 500, at)])
    got = [r[0] for r in calendars.expiry_ladder(req).orderBy("expiry_rank").select("expiry_date").collect()]
    assert got == [dt.date(2023, 11, 3), dt.date(2023, 11, 17), dt.date(2023, 11, 24)]


def test_long_ladder_is_exact_across_consecutive_holiday_fridays(spark):
    # Christmas 2020 and New Year 2021 are both Fridays.
    got = one(spark, calendar.expiry_fridays(F.lit(dt.date(2020, 12, 20)), 2))
    assert got == [dt.date(2021, 1, 8), dt.date(2021, 1, 15)]


def test_pretty_size(spark):
    cases = {0: "0 bytes", 10239: "10239 bytes", 10240: "10 kB", 10485759: "10 MB", 10485247: "10239 kB",
             20 * 1024 * 1024: "20 MB", 5 * 1024 ** 4: "5120 GB"}
    for n, text in cases.items():
        assert one(spark, sizes.pretty_size(F.lit(n))) == text


def test_time_bucket_floors_from_an_origin(spark):
    ts = F.lit(dt.datetime(2024, 1, 3, 5, 0, tzinfo=dt.timezone.utc))
    week = 7 * timecols.DAY_MICROS
    origin = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert one(spark, F.unix_micros(timecols.floor_to_width(ts, week, origin))) == origin
    before = F.lit(dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc))
    assert one(spark, F.unix_micros(timecols.utc_day_start(before))) == -timecols.DAY_MICROS


def test_request_validation_order_and_duplicates(spark):
    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(hours=1)
    rows = [
        (1, "F", dt.date(2023, 1, 2), dt.date(2023, 1, 6), "08:30", "15:00", 5, "America/Chicago", 12, 500, at),
        (2, "F", dt.date(2023, 1, 2), dt.date(2023, 1, 6), "08:30", "15:00", 5, "America/Chicago", 12, 500, later),
        (3, "F", dt.date(2023, 1, 2), dt.date(2023, 1, 6), "08:30", "15:00", None, "bad/zone", 12, 500, at),
        (4, "F", dt.date(2023, 1, 2), dt.date(2023, 1, 6), "08:30", "15:00", 5, "america/chicago", 12, 500, at),
        (5, "F", dt.date(2023, 1, 9), dt.date(2023, 1, 6), "08:30", "15:00", 5, "America/Chicago", 12, 500, at),
        (6, "F", dt.date(2023, 1, 2), dt.date(2023, 1, 6), "16:00", "15:00", 5, "America/Chicago", 12, 500, at),
        (7, "F", dt.date(2023, 1, 2), dt.date(2023, 1, 6), "08:30", "15:00", 5, "America/Chicago", 0, 500, at),
    ]
    got = {r["request_id"]: r for r in requests.validate_requests(_requests(spark, rows)).collect()}
    assert got[1]["valid"] and got[1]["duplicate_of"] is None
    assert got[2]["duplicate_of"] == 1
    assert [got[i]["reason"] for i in (3, 4, 5, 6, 7)] == ["freq", "tz", "range", "session", "expiries"]


def test_row_estimate_of_one_default_day(spark):
    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    req = _requests(spark, [(1, "F", dt.date(2023, 1, 3), dt.date(2023, 1, 3), "08:30", "15:00", 5, "America/Chicago", 12, 500, at)])
    r = requests.row_estimate(req).first()
    assert (r["trading_days"], r["ticks_per_day"], r["strikes"], r["rows"]) == (1, 79, 481, 911976)


def test_dates_of_far_instants_are_exact(spark):
    """The last microsecond of a day stays on that day, thousands of years from now too."""
    last = spark.sql("SELECT explode(array(0, 20000, 2500000, -300000)) AS n").select(
        "n", F.timestamp_micros(F.col("n").cast("long") * 86_400_000_000 + 86_399_999_999).alias("t"))
    found = last.select("n", F.unix_date(timecols.utc_date("t")), F.unix_date(timecols.local_date("t", "UTC"))).collect()
    assert len(found) == 4 and all(r[0] == r[1] == r[2] for r in found)
