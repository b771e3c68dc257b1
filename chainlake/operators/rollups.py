"""Rollups of tick tables: OHLC bars, opening rows and per-expiry values.

``min_by``/``max_by`` pick the value at the earliest/latest instant, which
does not depend on row order the way ``first``/``last`` would.  All three
rollups aggregate partially before the shuffle, so a hot fund does not send
its raw rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.timecols import (
    floor_to_width,
    interval_micros,
    local_date,
    local_midnight,
    to_instant,
    utc_date,
    utc_day_start,
)
from chainlake.schema import CONTRACT_KEY, EXPIRY_KEY, EXPIRY_VALUES, OHLC_COLUMNS, TABLE_COLUMNS

OPEN_COLUMNS = ["bucket", *TABLE_COLUMNS]


def ohlc_by(ticks: DataFrame, bucket: Column, price: str = "base_price") -> DataFrame:
    """Bars per fund and ``bucket``: first and last instant, the price at each, count, high, low."""
    return (
        ticks.select("fund", "time", price, bucket.alias("bucket"))
        .groupBy("fund", "bucket")
        .agg(
            F.min("time").alias("open_time"),
            F.min_by(price, "time").alias("open"),
            F.max("time").alias("close_time"),
            F.max_by(price, "time").alias("close"),
            F.count(F.lit(1)).alias("observations"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
        )
        .select(*OHLC_COLUMNS)
    )


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Daily bars of base_price per fund and UTC day; ``bucket`` is the day's 00:00 UTC."""
    return ohlc_by(ticks, utc_day_start("time"))


def ohlc_bars(ticks: DataFrame, width="1 hour", origin=None) -> DataFrame:
    """Bars for any fixed width, buckets counted from ``origin`` (default 1970-01-01 UTC)."""
    origin_us = 0
    if origin is not None:
        o = to_instant(origin, "UTC")
        origin_us = int((o - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return ohlc_by(ticks, floor_to_width("time", interval_micros(width), origin_us))


def daily_ohlc_local_day(ticks: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Daily bars with days taken in ``zone``; ``bucket`` is local midnight as an instant."""
    return ohlc_by(ticks, local_midnight(local_date("time", zone), zone))


def merge_ohlc(bars: DataFrame) -> DataFrame:
    """Combine partial bars of the same fund and bucket into one bar."""
    return (
        bars.groupBy("fund", "bucket")
        .agg(
            F.min("open_time").alias("open_time"),
            F.min_by("open", "open_time").alias("open"),
            F.max("close_time").alias("close_time"),
            F.max_by("close", "close_time").alias("close"),
            F.sum("observations").cast("long").alias("observations"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .select(*OHLC_COLUMNS)
    )


def opening_rows(ticks: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The first whole row of each contract in each UTC day, preceded by ``bucket``.

    A contract first quoted at noon opens at noon; this is per contract, not
    the day's first snapshot.  Among rows tied on the earliest time any one
    is returned whole.
    """
    b = utc_day_start("time") if bucket is None else bucket
    return (
        ticks.select(b.alias("bucket"), *TABLE_COLUMNS)
        .groupBy("bucket", *CONTRACT_KEY)
        .agg(F.min_by(F.struct(*TABLE_COLUMNS), "time").alias("row"))
        .select("bucket", "row.*")
    )


def merge_opening_rows(rows: DataFrame) -> DataFrame:
    """Keep the earliest of several candidate opening rows per bucket and contract."""
    return opening_rows(rows.drop("bucket") if "bucket" in rows.columns else rows)


def expiry_pricing(ticks: DataFrame) -> DataFrame:
    """Per snapshot and expiry, the largest of each value meant constant across strikes."""
    return (
        ticks.groupBy(*EXPIRY_KEY)
        .agg(*[F.max(c).alias(c) for c in EXPIRY_VALUES])
        .select(*EXPIRY_KEY, *EXPIRY_VALUES)
    )


def bucket_date(bucket: str = "bucket") -> Column:
    """UTC date of a bucket instant; the partition column of the rollup stores."""
    return utc_date(bucket)
