"""Read-only jobs over the tick and chain-input tables of one data folder.

Each function reads ``<data_dir>/<table>.parquet``, keeps the valid ticks
where the job is defined on them, and returns the operator's DataFrame.
Defaults are the parameters a daily run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.calendar import next_friday
from chainlake.functions.timecols import floor_to_width, interval_micros, to_instant
from chainlake.operators import (analytics, calendars, chain, conform, level_grid, lookups, quality, reconciliation, requests, rollups,
                                 smile)
from chainlake.sources.tables import CLOSURES, MARKS, QUOTES, REQUESTS, read_table, read_ticks

UTC = dt.timezone.utc
# Window of the checked snapshot queries: 2026-02-10 14:00 to 2026-02-11 14:00 UTC.
SNAPSHOT_START = dt.datetime(2026, 2, 10, 14, 0, tzinfo=UTC)
SNAPSHOT_END = dt.datetime(2026, 2, 11, 14, 0, tzinfo=UTC)
HOT_FUND = "KESTREL"


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.valid_rows(read_ticks(spark, data_dir))


# ---- rollups -----------------------------------------------------------------

def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_ohlc(valid_ticks(spark, data_dir))


def daily_open_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.opening_rows(valid_ticks(spark, data_dir))


def expiry_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.expiry_pricing(valid_ticks(spark, data_dir))


def ohlc_bars(spark: SparkSession, data_dir: str, width="1 hour", origin=None) -> DataFrame:
    return rollups.ohlc_bars(valid_ticks(spark, data_dir), width, origin)


def daily_ohlc_local_day(spark: SparkSession, data_dir: str, zone: str = "America/Chicago") -> DataFrame:
    return rollups.daily_ohlc_local_day(valid_ticks(spark, data_dir), zone)


def time_bucket(spark: SparkSession, data_dir: str, width="1 day", origin=None) -> DataFrame:
    """Every distinct tick instant (valid or not) with its bucket ``origin + k * width``."""
    origin_us = 0
    if origin is not None:
        o = to_instant(origin, "UTC")
        origin_us = int((o - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    times = read_ticks(spark, data_dir).select("time").where(F.col("time").isNotNull()).distinct()
    return times.select("time", floor_to_width("time", interval_micros(width), origin_us).alias("bucket"))


# ---- lookups -----------------------------------------------------------------

def day_data(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, day="2026-02-10") -> DataFrame:
    return lookups.day_data(valid_ticks(spark, data_dir), fund, day)


def snapshot_latest(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, start=SNAPSHOT_START,
                    end=SNAPSHOT_END) -> DataFrame:
    return lookups.snapshot(valid_ticks(spark, data_dir), fund, start, end, "desc")


def snapshot_earliest(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, start=SNAPSHOT_START,
                      end=SNAPSHOT_END) -> DataFrame:
    return lookups.snapshot(valid_ticks(spark, data_dir), fund, start, end, "asc")


def exact_snapshot(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, ts=None) -> DataFrame:
    """Ticks of a fund at exactly ``ts``; without ``ts``, at the fund's first valid instant."""
    ticks = valid_ticks(spark, data_dir)
    if ts is None:
        first = ticks.where(F.col("fund") == fund).select(F.min("time")).scalar()
        return ticks.where((F.col("fund") == fund) & (F.col("time") == first))
    return lookups.exact_snapshot(ticks, fund, ts)


def one_strike_series(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, expiry="2026-03-20",
                      strike: float = 105.0, start=None, end=None) -> DataFrame:
    return lookups.one_strike_series(valid_ticks(spark, data_dir), fund, expiry, strike, start, end)


def expiry_series(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, expiry="2026-03-20",
                  start=None, end=None) -> DataFrame:
    return lookups.expiry_series(valid_ticks(spark, data_dir), fund, expiry, start, end)


def moneyness_range_series(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, m_lo: float = 2.0,
                           m_hi: float = 4.0, v_lo: float = 0.0, v_hi: float = 0.001, start=None,
                           end=None) -> DataFrame:
    return lookups.moneyness_range_series(valid_ticks(spark, data_dir), fund, m_lo, m_hi, v_lo, v_hi, start, end)


def snapshot_latest_all_funds(spark: SparkSession, data_dir: str, start=SNAPSHOT_START,
                              end=SNAPSHOT_END) -> DataFrame:
    return lookups.snapshot_latest_all_funds(valid_ticks(spark, data_dir), start, end)


def snapshot_asof(spark: SparkSession, data_dir: str,
                  ts=dt.datetime(2026, 3, 2, 18, 7, tzinfo=UTC)) -> DataFrame:
    return lookups.snapshot_asof(valid_ticks(spark, data_dir), ts)


def term_structure_latest(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, start=SNAPSHOT_START,
                          end=SNAPSHOT_END) -> DataFrame:
    return lookups.term_structure_latest(valid_ticks(spark, data_dir), fund, start, end)


def strike_open_history(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, expiry="2026-03-20",
                        strike: float = 105.0) -> DataFrame:
    return lookups.strike_open_history(valid_ticks(spark, data_dir), fund, expiry, strike)


def open_data_daily(spark: SparkSession, data_dir: str, fund: str = HOT_FUND, start="2026-03-02",
                    end="2026-03-06") -> DataFrame:
    return lookups.open_data_daily(valid_ticks(spark, data_dir), fund, start, end)


# ---- analytics ---------------------------------------------------------------

def strike_surface_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.strike_surface_latest(valid_ticks(spark, data_dir))


def constant_maturity_volatility(spark: SparkSession, data_dir: str, tenors=(7, 30, 60)) -> DataFrame:
    return analytics.constant_maturity_volatility(valid_ticks(spark, data_dir), tenors)


def price_move_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_move_attribution(valid_ticks(spark, data_dir))


def realized_vs_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.realized_vs_implied_volatility(valid_ticks(spark, data_dir))


def remark_chain_at_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.remark_chain_at_quotes(read_table(spark, data_dir, QUOTES), valid_ticks(spark, data_dir))


def regular_level_grid(spark: SparkSession, data_dir: str, freq="5 minutes") -> DataFrame:
    return level_grid.regular_level_grid(read_table(spark, data_dir, QUOTES), freq)


def volatility_smile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return smile.volatility_smile_fit(valid_ticks(spark, data_dir))


# ---- formulas ----------------------------------------------------------------

def time_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.recomputed_time_to_expiry(valid_ticks(spark, data_dir))


def strike_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.recomputed_strike_moneyness(valid_ticks(spark, data_dir))


def basevol_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.recomputed_basevol_moneyness(valid_ticks(spark, data_dir))


def vola_time_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.vola_times(read_table(spark, data_dir, QUOTES), read_table(spark, data_dir, MARKS))


def forward_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.forward_prices(read_table(spark, data_dir, QUOTES), read_table(spark, data_dir, MARKS))


def next_friday_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first Friday strictly after each distinct request start date."""
    starts = read_table(spark, data_dir, REQUESTS).select("start_date").where(F.col("start_date").isNotNull()).distinct()
    return starts.select("start_date", next_friday("start_date").alias("next_friday"))


# ---- calendars and chains ------------------------------------------------------

def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.trading_days(read_table(spark, data_dir, REQUESTS))


def session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.session_grid(read_table(spark, data_dir, REQUESTS))


def expiry_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.expiry_ladder(read_table(spark, data_dir, REQUESTS))


def closed_days(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-12-31") -> DataFrame:
    return calendars.closed_days(read_table(spark, data_dir, CLOSURES), start, end)


def exchange_trading_days(spark: SparkSession, data_dir: str, market: str = "CENTRAL", start="2026-01-05",
                          end="2026-03-27") -> DataFrame:
    return calendars.exchange_trading_days(read_table(spark, data_dir, CLOSURES), market, start, end)


def chain_grid(spark: SparkSession, data_dir: str, num_expiries: int = 12, num_strikes: int = 500) -> DataFrame:
    return chain.chain_grid(read_table(spark, data_dir, QUOTES), num_expiries, num_strikes)


def enrich_chain(spark: SparkSession, data_dir: str, num_strikes: int = 500) -> DataFrame:
    return chain.enrich_chain(read_table(spark, data_dir, QUOTES), read_table(spark, data_dir, MARKS), num_strikes)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.latest_quotes(read_table(spark, data_dir, QUOTES))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, data_dir, REQUESTS))


def request_row_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.row_estimate(read_table(spark, data_dir, REQUESTS))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.load_reconciliation(read_table(spark, data_dir, REQUESTS), valid_ticks(spark, data_dir))


# ---- quality checks ------------------------------------------------------------

def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ticks(valid_ticks(spark, data_dir))


def snapshot_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_invariant_violations(valid_ticks(spark, data_dir))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_snapshots(valid_ticks(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_completeness(valid_ticks(spark, data_dir))


def ticks_on_closed_days(spark: SparkSession, data_dir: str, market: str = "CENTRAL") -> DataFrame:
    return quality.ticks_on_closed_days(valid_ticks(spark, data_dir), read_table(spark, data_dir, CLOSURES), market)


def expiry_off_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expiry_off_ladder(valid_ticks(spark, data_dir))


def derived_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.derived_column_drift(valid_ticks(spark, data_dir))


def fund_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fund_day_summary(read_ticks(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.quarantine_summary(read_ticks(spark, data_dir))


def pricing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tick table as stored, fixed schema, table order, nothing filtered."""
    return read_ticks(spark, data_dir)


def conform_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows after casting and ordering; the rejects are in :func:`quarantine_summary`."""
    valid, _rejected = conform.conform(read_ticks(spark, data_dir))
    return valid


# ---- DuckDB SQL stating what the jobs above return with their defaults ----------
# Views are named after the tables; instants are TIMESTAMPTZ, read in UTC.

_VALID = f"({conform.VALID_PRICING_SQL})"
_COLS = ", ".join(conform.TABLE_COLUMNS)
_UTC_DAY = "to_timestamp((epoch_us(time) // 86400000000) * 86400)"
_CONTRACT = "fund, expiry_date, expiry_time, expiry_cycle, contract_type, option_kind, strike"
_WINDOW = "time >= TIMESTAMPTZ '2026-02-10 14:00:00+00' AND time < TIMESTAMPTZ '2026-02-11 14:00:00+00'"

DAILY_OHLC_SQL = f"""
SELECT fund, {_UTC_DAY} AS bucket, min(time) AS open_time, arg_min(base_price, time) AS open,
       max(time) AS close_time, arg_max(base_price, time) AS close, count(*) AS observations,
       max(base_price) AS high, min(base_price) AS low
FROM {_VALID} GROUP BY 1, 2
"""

HOURLY_OHLC_SQL = f"""
SELECT fund, to_timestamp((epoch_us(time) // 3600000000) * 3600) AS bucket, min(time) AS open_time,
       arg_min(base_price, time) AS open, max(time) AS close_time, arg_max(base_price, time) AS close,
       count(*) AS observations, max(base_price) AS high, min(base_price) AS low
FROM {_VALID} GROUP BY 1, 2
"""

DAILY_OPEN_DATA_SQL = f"""
SELECT bucket, {_COLS} FROM (
  SELECT {_UTC_DAY} AS bucket, *,
         row_number() OVER (PARTITION BY {_UTC_DAY}, {_CONTRACT} ORDER BY time) AS rn
  FROM {_VALID}) WHERE rn = 1
"""

EXPIRY_PRICING_SQL = f"""
SELECT time, fund, expiry_date, expiry_time, expiry_cycle,
       max(additional_event_variance) AS additional_event_variance, max(forward) AS forward,
       max(base_price) AS base_price, max(rho) AS rho, max(time_to_expiry) AS time_to_expiry,
       max(vola_time_to_expiry) AS vola_time_to_expiry, max(base_volatility) AS base_volatility
FROM {_VALID} GROUP BY 1, 2, 3, 4, 5
"""

TIME_BUCKET_SQL = f"SELECT DISTINCT time, {_UTC_DAY} AS bucket FROM pricing_ticks WHERE time IS NOT NULL"

DAY_DATA_SQL = f"""
SELECT {_COLS} FROM {_VALID}
WHERE fund = 'KESTREL' AND time >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND time < TIMESTAMPTZ '2026-02-11 00:00:00+00'
ORDER BY time DESC
"""

SNAPSHOT_LATEST_SQL = f"""
SELECT {_COLS} FROM {_VALID} WHERE fund = 'KESTREL'
  AND time = (SELECT max(time) FROM {_VALID} WHERE fund = 'KESTREL' AND {_WINDOW})
"""

SNAPSHOT_EARLIEST_SQL = f"""
SELECT {_COLS} FROM {_VALID} WHERE fund = 'KESTREL'
  AND time = (SELECT min(time) FROM {_VALID} WHERE fund = 'KESTREL' AND {_WINDOW})
"""

EXACT_SNAPSHOT_SQL = f"""
SELECT {_COLS} FROM {_VALID} WHERE fund = 'KESTREL'
  AND time = (SELECT min(time) FROM {_VALID} WHERE fund = 'KESTREL')
"""

ONE_STRIKE_SERIES_SQL = f"""
SELECT {_COLS} FROM {_VALID}
WHERE fund = 'KESTREL' AND expiry_date = DATE '2026-03-20' AND strike = CAST(105 AS FLOAT)
ORDER BY time DESC
"""

EXPIRY_SERIES_SQL = f"""
SELECT {_COLS} FROM {_VALID} WHERE fund = 'KESTREL' AND expiry_date = DATE '2026-03-20' ORDER BY time DESC
"""

MONEYNESS_RANGE_SERIES_SQL = f"""
SELECT {_COLS} FROM {_VALID}
WHERE fund = 'KESTREL' AND basevol_moneyness BETWEEN CAST(2 AS FLOAT) AND CAST(4 AS FLOAT)
  AND vola_time_to_expiry BETWEEN CAST(0 AS FLOAT) AND CAST(0.001 AS FLOAT)
ORDER BY time DESC
"""

SNAPSHOT_LATEST_ALL_FUNDS_SQL = f"""
SELECT {_COLS} FROM {_VALID} v
WHERE time = (SELECT max(time) FROM {_VALID} w WHERE w.fund = v.fund AND {_WINDOW}) AND {_WINDOW}
"""

SNAPSHOT_ASOF_SQL = f"""
SELECT {_COLS} FROM {_VALID} v
WHERE time = (SELECT max(time) FROM {_VALID} w
              WHERE w.fund = v.fund AND w.time <= TIMESTAMPTZ '2026-03-02 18:07:00+00')
"""

TERM_STRUCTURE_LATEST_SQL = f"""
SELECT time, fund, expiry_date, expiry_time, expiry_cycle,
       max(additional_event_variance) AS additional_event_variance, max(forward) AS forward,
       max(base_price) AS base_price, max(rho) AS rho, max(time_to_expiry) AS time_to_expiry,
       max(vola_time_to_expiry) AS vola_time_to_expiry, max(base_volatility) AS base_volatility
FROM {_VALID} WHERE fund = 'KESTREL'
  AND time = (SELECT max(time) FROM {_VALID} WHERE fund = 'KESTREL' AND {_WINDOW})
GROUP BY 1, 2, 3, 4, 5
"""

OPEN_DATA_DAILY_SQL = f"""
SELECT bucket, {_COLS} FROM (
  SELECT {_UTC_DAY} AS bucket, *,
         row_number() OVER (PARTITION BY {_UTC_DAY}, {_CONTRACT} ORDER BY time) AS rn
  FROM {_VALID} WHERE fund = 'KESTREL'
    AND time BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-06 00:00:00+00') WHERE rn = 1
"""

STRIKE_OPEN_HISTORY_SQL = f"""
SELECT bucket, {_COLS} FROM (
  SELECT {_UTC_DAY} AS bucket, *,
         row_number() OVER (PARTITION BY {_UTC_DAY}, {_CONTRACT} ORDER BY time) AS rn
  FROM {_VALID} WHERE fund = 'KESTREL' AND expiry_date = DATE '2026-03-20' AND strike = CAST(105 AS FLOAT))
WHERE rn = 1
"""

NEXT_FRIDAY_SQL = """
SELECT DISTINCT start_date, CAST(start_date + CAST((11 - isodow(start_date)) % 7 + 1 AS INTEGER) AS DATE) AS next_friday
FROM load_requests WHERE start_date IS NOT NULL
"""

LATEST_QUOTES_SQL = """
SELECT quote_id, fund, time, base_price, received_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY fund, time) AS versions,
         row_number() OVER (PARTITION BY fund, time ORDER BY received_at DESC, quote_id DESC) AS rn
  FROM underlying_quotes) WHERE rn = 1
"""

DUPLICATE_TICKS_SQL = f"""
SELECT time, {_CONTRACT}, sum(n) AS copies, count(*) AS versions FROM (
  SELECT {_COLS}, count(*) AS n FROM {_VALID} GROUP BY ALL)
GROUP BY time, {_CONTRACT} HAVING sum(n) > 1
"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH s AS (
  SELECT fund, time, count(*) AS contracts FROM (
    SELECT DISTINCT fund, time, expiry_date, expiry_time, expiry_cycle, contract_type, option_kind, strike
    FROM {_VALID}) GROUP BY 1, 2),
e AS (SELECT fund, max(contracts) AS expected FROM s GROUP BY 1)
SELECT s.fund, s.time, s.contracts, e.expected FROM s JOIN e USING (fund) WHERE s.contracts < e.expected
"""

FUND_DAY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, CAST({_UTC_DAY} AS DATE) AS day,
         ({" AND ".join(f"{c} IS NOT NULL" for c in conform.TABLE_COLUMNS)} AND option_kind IN ('call', 'put')) AS ok
  FROM pricing_ticks),
v AS (SELECT * FROM t WHERE ok)
SELECT c.fund, c.day, c.rows, c.valid_rows, c.rows - c.valid_rows AS invalid_rows,
       coalesce(s.snapshots, 0) AS snapshots, coalesce(k.contracts, 0) AS contracts,
       c.valid_rows - coalesce(d.distinct_rows, 0) AS repeated_rows
FROM (SELECT fund, day, count(*) AS rows, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS valid_rows FROM t GROUP BY 1, 2) c
LEFT JOIN (SELECT fund, day, count(DISTINCT time) AS snapshots FROM v GROUP BY 1, 2) s USING (fund, day)
LEFT JOIN (SELECT fund, day, count(*) AS contracts FROM (
    SELECT DISTINCT fund, day, expiry_date, expiry_time, expiry_cycle, contract_type, option_kind, strike FROM v)
    GROUP BY 1, 2) k USING (fund, day)
LEFT JOIN (SELECT fund, day, count(*) AS distinct_rows FROM (SELECT DISTINCT {_COLS}, day FROM v) GROUP BY 1, 2) d
  USING (fund, day)
"""

PRICING_SCAN_SQL = f"SELECT {_COLS} FROM pricing_ticks"

CONFORM_PRICING_SQL = conform.VALID_PRICING_SQL


# ---- caller-supplied SQL ---------------------------------------------------------

# A parameterised lookup used when no SQL is supplied: one fund's ticks in a half-open range.
DEFAULT_PARAM_SQL = (
    "SELECT * FROM pricing_ticks WHERE fund = :fund AND time >= :start AND time < :end ORDER BY time DESC"
)


def param_query(spark: SparkSession, data_dir: str, sql: str = DEFAULT_PARAM_SQL, args: dict | None = None,
                view: str = "pricing_ticks") -> DataFrame:
    """Run caller SQL over the valid ticks, exposed as a temporary view, with named parameters.

    Values are bound by Spark as typed literals through ``:name`` markers,
    never pasted into the SQL text.
    """
    if args is None:
        args = {"fund": HOT_FUND, "start": SNAPSHOT_START, "end": SNAPSHOT_END}
    valid_ticks(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(sql, args=args)
