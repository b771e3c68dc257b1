"""Batch jobs against DuckDB SQL stating the same result over the same tables."""

import pytest

from chainlake.operators import analytics, conform
from chainlake.plans import batch
from tests.helpers import assert_same_rows, duck

from chainlake.schema import TABLE_COLUMNS

# Columns that may hold any of several tied values: bar prices at a shared
# first or last instant, and whole opening rows tied on the earliest time.
OHLC_TIES = ["open", "close"]
OPEN_TIES = [c for c in TABLE_COLUMNS if c not in
             ("time", "fund", "expiry_date", "expiry_time", "expiry_cycle", "contract_type", "option_kind", "strike")]

CASES = [
    ("daily_ohlc", batch.daily_ohlc, batch.DAILY_OHLC_SQL, OHLC_TIES),
    ("ohlc_bars", batch.ohlc_bars, batch.HOURLY_OHLC_SQL, OHLC_TIES),
    ("daily_open_data", batch.daily_open_data, batch.DAILY_OPEN_DATA_SQL, OPEN_TIES),
    ("expiry_pricing", batch.expiry_pricing, batch.EXPIRY_PRICING_SQL, None),
    ("time_bucket", batch.time_bucket, batch.TIME_BUCKET_SQL, None),
    ("day_data", batch.day_data, batch.DAY_DATA_SQL, None),
    ("snapshot_latest", batch.snapshot_latest, batch.SNAPSHOT_LATEST_SQL, None),
    ("snapshot_earliest", batch.snapshot_earliest, batch.SNAPSHOT_EARLIEST_SQL, None),
    ("exact_snapshot", batch.exact_snapshot, batch.EXACT_SNAPSHOT_SQL, None),
    ("one_strike_series", batch.one_strike_series, batch.ONE_STRIKE_SERIES_SQL, None),
    ("expiry_series", batch.expiry_series, batch.EXPIRY_SERIES_SQL, None),
    ("moneyness_range_series", batch.moneyness_range_series, batch.MONEYNESS_RANGE_SERIES_SQL, None),
    ("snapshot_latest_all_funds", batch.snapshot_latest_all_funds, batch.SNAPSHOT_LATEST_ALL_FUNDS_SQL, None),
    ("snapshot_asof", batch.snapshot_asof, batch.SNAPSHOT_ASOF_SQL, None),
    ("term_structure_latest", batch.term_structure_latest, batch.TERM_STRUCTURE_LATEST_SQL, None),
    ("open_data_daily", batch.open_data_daily, batch.OPEN_DATA_DAILY_SQL, OPEN_TIES),
    ("strike_open_history", batch.strike_open_history, batch.STRIKE_OPEN_HISTORY_SQL, OPEN_TIES),
    ("next_friday", batch.next_friday_of_requests, batch.NEXT_FRIDAY_SQL, None),
    ("latest_quotes", batch.latest_quotes, batch.LATEST_QUOTES_SQL, None),
    ("duplicate_ticks", batch.duplicate_ticks, batch.DUPLICATE_TICKS_SQL, None),
    ("snapshot_completeness", batch.snapshot_completeness, batch.SNAPSHOT_COMPLETENESS_SQL, None),
    ("fund_day_summary", batch.fund_day_summary, batch.FUND_DAY_SUMMARY_SQL, None),
    ("quarantine_summary", batch.quarantine_summary, conform.QUARANTINE_SUMMARY_SQL, None),
    ("pricing_scan", batch.pricing_scan, batch.PRICING_SCAN_SQL, None),
    ("conform_pricing", batch.conform_pricing, batch.CONFORM_PRICING_SQL, None),
    ("strike_surface_latest", batch.strike_surface_latest, analytics.STRIKE_SURFACE_LATEST_SQL, None),
    ("constant_maturity_volatility", batch.constant_maturity_volatility, analytics.CONSTANT_MATURITY_VOLATILITY_SQL, None),
    ("price_move_attribution", batch.price_move_attribution, analytics.PRICE_MOVE_ATTRIBUTION_SQL, None),
    ("realized_vs_implied_volatility", batch.realized_vs_implied_volatility, analytics.REALIZED_VS_IMPLIED_VOLATILITY_SQL, None),
    ("remark_chain_at_quotes", batch.remark_chain_at_quotes, analytics.REMARK_CHAIN_AT_QUOTES_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ties", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, ties, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    expected = duck(data_dir).execute(sql).df()
    assert_same_rows(job(spark, data_dir), expected, ignore=ties)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bar_prices_are_prices_at_the_first_and_last_instant(spark, folder):
    from pyspark.sql import functions as F

    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    ticks = batch.valid_ticks(spark, data_dir)
    bars = batch.daily_ohlc(spark, data_dir)
    for when, price in (("open_time", "open"), ("close_time", "close")):
        hits = bars.join(
            ticks.select("fund", F.col("time").alias(when), F.col("base_price").alias(price)),
            ["fund", when, price], "left_semi",
        )
        assert hits.count() == bars.count()
    assert bars.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                      | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high"))).count() == 0
    assert bars.agg(F.sum("observations")).first()[0] == ticks.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_opening_rows_are_whole_input_rows(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    rows = batch.daily_open_data(spark, data_dir).drop("bucket")
    assert rows.join(batch.valid_ticks(spark, data_dir).distinct(), TABLE_COLUMNS, "left_anti").count() == 0
