"""Calendar tables: trading days, session ticks, expiry ladders and closed days.

Dates are generated with ``sequence`` inside each row, so a request's
calendar is built where the request lives; holiday tests are expressions,
not joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.calendar import date_range, expiry_fridays, is_federal_holiday, is_trading_day
from chainlake.functions.timecols import SECOND_MICROS, clock_seconds, date_micros, wall_instant
from chainlake.operators.requests import checked_requests


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def trading_days(requests: DataFrame) -> DataFrame:
    """Weekdays in each request's closed range that are not federal holidays."""
    return (
        requests.where(F.col("start_date") <= F.col("end_date"))
        .select("request_id", F.explode(date_range("start_date", "end_date")).alias("trade_date"))
        .where(is_trading_day("trade_date"))
    )


def session_grid(requests: DataFrame) -> DataFrame:
    """Session tick instants of each valid request and trading day; the number of expiries plays no part.

    Local times open, open + freq, ... up to close (both ends when on the
    grid) are turned into instants in the request's zone.
    """
    valid = checked_requests(requests).where(F.col("valid") | (F.col("reason") == "expiries"))
    days = valid.select(
        "request_id", "tz", "session_open", "session_close", "freq_minutes",
        F.explode(date_range("start_date", "end_date")).alias("trade_date"),
    ).where(is_trading_day("trade_date"))
    minutes = F.sequence(
        (clock_seconds("session_open") / 60).cast("int"),
        (clock_seconds("session_close") / 60).cast("int"),
        F.col("freq_minutes"),
    )
    ticks = days.select("request_id", "trade_date", "tz", F.explode(minutes).alias("minute"))
    wall = date_micros("trade_date") + F.col("minute").cast("long") * F.lit(60 * SECOND_MICROS)
    return ticks.select("request_id", "trade_date", wall_instant(wall, F.col("tz")).alias("time"))


def expiry_ladder(requests: DataFrame) -> DataFrame:
    """The next ``num_expiries`` non-holiday Fridays after each trading day of each request."""
    usable = requests.where((F.col("start_date") <= F.col("end_date")) & (F.col("num_expiries") >= 1))
    days = usable.select(
        "request_id", "num_expiries", F.explode(date_range("start_date", "end_date")).alias("trade_date")
    ).where(is_trading_day("trade_date"))
    return days.select(
        "request_id", "trade_date",
        F.posexplode(expiry_fridays("trade_date", F.col("num_expiries"))).alias("expiry_rank", "expiry_date"),
    ).select("request_id", "trade_date", F.col("expiry_rank").cast("int"), "expiry_date")


def federal_holidays(spark: SparkSession, start, end) -> DataFrame:
    """Observed US federal holidays in ``[start, end]``."""
    s, e = _as_date(start), _as_date(end)
    bounds = spark.createDataFrame([(s, e)], "start date, end date")
    return bounds.select(F.explode(date_range("start", "end")).alias("date")).where(is_federal_holiday("date"))


def _listed(closures: DataFrame) -> DataFrame:
    return closures.select(
        F.upper(F.trim("market")).alias("market"), F.col("closure_date")
    ).where(F.col("closure_date").isNotNull() & F.col("market").isNotNull()).distinct()


def closed_days(closures: DataFrame, start="2026-01-01", end="2026-12-31") -> DataFrame:
    """Per market, the dates in ``[start, end]`` that are federal holidays or listed closures.

    ``source`` is 'federal', 'exchange' or 'both'.  Markets are those listed,
    trimmed and upper-cased; a listed weekend date counts as listed.
    """
    s, e = _as_date(start), _as_date(end)
    listed = _listed(closures)
    in_range = listed.where(F.col("closure_date").between(F.lit(s), F.lit(e))).withColumn("listed", F.lit(True))
    markets = listed.select("market").distinct()
    federal = markets.select(
        "market", F.explode(date_range(F.lit(s), F.lit(e))).alias("closure_date")
    ).where(is_federal_holiday("closure_date")).withColumn("federal", F.lit(True))
    both = federal.join(in_range, ["market", "closure_date"], "full_outer")
    fed = F.coalesce(F.col("federal"), F.lit(False))
    lst = F.coalesce(F.col("listed"), F.lit(False))
    source = F.when(fed & lst, "both").when(fed, "federal").otherwise("exchange")
    return both.select("market", "closure_date", source.alias("source"))


def exchange_trading_days(closures: DataFrame, market: str = "CENTRAL", start="2026-01-05",
                          end="2026-03-27") -> DataFrame:
    """Weekdays in ``[start, end]`` that are neither federal holidays nor listed closures of ``market``."""
    s, e = _as_date(start), _as_date(end)
    spark = closures.sparkSession
    bounds = spark.createDataFrame([(s, e)], "start date, end date")
    days = bounds.select(F.explode(date_range("start", "end")).alias("trade_date")).where(is_trading_day("trade_date"))
    listed = _listed(closures).where(F.col("market") == F.lit(market.strip().upper())).select(
        F.col("closure_date").alias("trade_date")
    )
    return days.join(listed, "trade_date", "left_anti")
