"""Checks and capacity estimates for chain load requests."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.calendar import date_range, is_trading_day
from chainlake.functions.pricing import strike_count
from chainlake.functions.timecols import clock_seconds

# Columns that make two submissions the same request.
REQUEST_FIELDS = [
    "fund", "start_date", "end_date", "session_open", "session_close", "freq_minutes", "tz",
    "num_expiries", "num_strikes",
]


@cache
def zone_names() -> list[str]:
    """The zone names that Spark itself can resolve, compared exactly (case matters)."""
    return sorted(SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds())


def session_seconds(clock: str) -> Column:
    """Seconds after midnight of an ``HH:mm`` text; null for anything else."""
    return F.when(F.length(clock) == 5, clock_seconds(clock))


def failed_check() -> Column:
    """The first failing rule of a request: freq, tz, range, session, expiries; null when valid."""
    open_s, close_s = session_seconds("session_open"), session_seconds("session_close")
    return (
        F.when(F.col("freq_minutes").isNull() | (F.col("freq_minutes") <= 0), "freq")
        .when(F.col("tz").isNull() | ~F.col("tz").isin(*zone_names()), "tz")
        .when(F.col("end_date") < F.col("start_date"), "range")
        .when(open_s.isNull() | close_s.isNull() | (open_s > close_s), "session")
        .when(F.col("num_expiries").isNull() | (F.col("num_expiries") < 1), "expiries")
    )


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``reason`` (first failing rule) and ``valid``."""
    return requests.withColumn("reason", failed_check()).withColumn("valid", F.col("reason").isNull())


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: valid, the first rule it breaks, and the earlier copy it repeats.

    ``duplicate_of`` is the first-submitted request (by requested_at, then
    request_id) equal in every field but the id and submission time.
    """
    w = Window.partitionBy(*REQUEST_FIELDS).orderBy("requested_at", "request_id")
    first = F.first("request_id").over(w)
    checked = checked_requests(requests).withColumn("first_id", first)
    return checked.select(
        "request_id", "valid", "reason",
        F.when(F.col("first_id") != F.col("request_id"), F.col("first_id")).alias("duplicate_of"),
    )


def row_estimate(requests: DataFrame) -> DataFrame:
    """Expected chain rows of each valid request: days x ticks x expiries x strikes x 2."""
    valid = checked_requests(requests).where(F.col("valid"))
    days = F.size(F.filter(date_range("start_date", "end_date"), lambda d: is_trading_day(d)))
    minutes = (clock_seconds("session_close") - clock_seconds("session_open")) / 60
    ticks = F.floor(minutes / F.col("freq_minutes")) + 1
    out = valid.select(
        "request_id",
        days.cast("int").alias("trading_days"),
        ticks.cast("int").alias("ticks_per_day"),
        strike_count("num_strikes").alias("strikes"),
        "num_expiries",
    )
    rows = (
        F.col("trading_days").cast("long") * F.col("ticks_per_day") * F.col("num_expiries")
        * F.col("strikes") * F.lit(2)
    )
    return out.select("request_id", "trading_days", "ticks_per_day", "strikes", rows.cast("long").alias("rows"))
