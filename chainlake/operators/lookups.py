"""Point-in-time and history lookups over a tick table.

Each takes the valid ticks and returns rows in table order.  Time ranges are
half-open ``[start, end)`` unless stated.  The input is a DataFrame or a stored
``TickTable``; for the latter, the matching day and fund-bucket filters are
added, so the scan opens only the folders that can hold the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.timecols import DEFAULT_ZONE, to_instant, utc_midnight
from chainlake.operators.rollups import EXPIRY_KEY, EXPIRY_VALUES, opening_rows
from chainlake.schema import TABLE_COLUMNS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
FAR_FUTURE = dt.datetime(3000, 1, 1, tzinfo=dt.timezone.utc)


def _in_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None, closed_end: bool = False) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start))
    if end is not None:
        cond = cond & ((F.col("time") <= F.lit(end)) if closed_end else (F.col("time") < F.lit(end)))
    if "day" in df.columns:
        if start is not None:
            cond = cond & (F.col("day") >= F.lit(start.astimezone(dt.timezone.utc).date()))
        if end is not None and end < FAR_FUTURE:
            last = end if closed_end else end - dt.timedelta(microseconds=1)
            cond = cond & (F.col("day") <= F.lit(last.astimezone(dt.timezone.utc).date()))
    return df.where(cond)


def _rows(ticks) -> DataFrame:
    return ticks if isinstance(ticks, DataFrame) else ticks.read(with_layout_columns=True)


def _fund(ticks, fund: str) -> DataFrame:
    rows = _rows(ticks).where(F.col("fund") == F.lit(fund))
    if isinstance(ticks, DataFrame):
        return rows
    return rows.where(F.col("fund_bucket") == F.pmod(F.xxhash64(F.lit(fund)), F.lit(ticks.buckets)).cast("int"))


def day_data(ticks: DataFrame, fund: str, day) -> DataFrame:
    """Every tick of a fund in ``[day 00:00 UTC, next day 00:00 UTC)``, newest first."""
    start = utc_midnight(day)
    rows = _in_range(_fund(ticks, fund), start, start + dt.timedelta(days=1))
    return rows.select(*TABLE_COLUMNS).orderBy(F.col("time").desc())


def exact_snapshot(ticks: DataFrame, fund: str, ts, zone: str = DEFAULT_ZONE) -> DataFrame:
    """All ticks of a fund at exactly ``ts``; an instant between ticks gives no rows."""
    t = to_instant(ts, zone)
    rows = _in_range(_fund(ticks, fund), t, t, closed_end=True)
    return rows.select(*TABLE_COLUMNS)


def snapshot(ticks: DataFrame, fund: str, start, end, direction: str = "desc", zone: str = DEFAULT_ZONE) -> DataFrame:
    """The whole chain of a fund at its last (``desc``) or first (``asc``) tick in ``[start, end)``.

    One instant for the whole fund, found by an uncorrelated scalar subquery
    whose value Spark pushes into the scan.  An empty range gives no rows.
    """
    s, e = to_instant(start, zone), to_instant(end, zone)
    in_range = _in_range(_fund(ticks, fund), s, e)
    pick = F.max("time") if direction == "desc" else F.min("time")
    instant = in_range.select(pick).scalar()
    return in_range.where(F.col("time") == instant).select(*TABLE_COLUMNS)


def snapshot_latest_all_funds(ticks: DataFrame, start, end, zone: str = DEFAULT_ZONE) -> DataFrame:
    """For every fund with ticks in ``[start, end)``, its whole chain at its own last tick there."""
    in_range = _in_range(_rows(ticks), to_instant(start, zone), to_instant(end, zone))
    last = in_range.groupBy("fund").agg(F.max("time").alias("time"))
    return in_range.join(last, ["fund", "time"], "left_semi").select(*TABLE_COLUMNS)


def snapshot_asof(ticks: DataFrame, ts, zone: str = DEFAULT_ZONE) -> DataFrame:
    """For every fund, the whole snapshot in force at ``ts``: its latest at or before it, however old."""
    t = to_instant(ts, zone)
    upto = _in_range(_rows(ticks), None, t, closed_end=True)
    last = upto.groupBy("fund").agg(F.max("time").alias("time"))
    return upto.join(last, ["fund", "time"], "left_semi").select(*TABLE_COLUMNS)


def one_strike_series(ticks: DataFrame, fund: str, expiry, strike: float, start=None, end=None,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """History of one fund, expiry and strike (calls and puts), newest first.

    The strike argument is taken as a 32-bit float, the column's type, so
    100.1 matches a stored 100.1.
    """
    s = to_instant(start, zone) if start is not None else EPOCH
    e = to_instant(end, zone) if end is not None else FAR_FUTURE
    rows = _in_range(_fund(ticks, fund), s, e).where(
        (F.col("expiry_date") == F.lit(_date(expiry))) & (F.col("strike") == F.lit(float(strike)).cast("float"))
    )
    return rows.select(*TABLE_COLUMNS).orderBy(F.col("time").desc())


def expiry_series(ticks: DataFrame, fund: str, expiry, start=None, end=None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """History of one fund and expiry across all strikes and kinds, newest first."""
    s = to_instant(start, zone) if start is not None else EPOCH
    e = to_instant(end, zone) if end is not None else FAR_FUTURE
    rows = _in_range(_fund(ticks, fund), s, e).where(F.col("expiry_date") == F.lit(_date(expiry)))
    return rows.select(*TABLE_COLUMNS).orderBy(F.col("time").desc())


def moneyness_range_series(ticks: DataFrame, fund: str, m_lo: float, m_hi: float, v_lo: float, v_hi: float,
                           start=None, end=None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Ticks of a fund inside a band of basevol moneyness and volatility time, newest first.

    Bounds are closed and taken as 32-bit floats, like the columns.
    """
    s = to_instant(start, zone) if start is not None else EPOCH
    e = to_instant(end, zone) if end is not None else FAR_FUTURE

    def f32(x):
        return F.lit(float(x)).cast("float")

    rows = _in_range(_fund(ticks, fund), s, e).where(
        F.col("basevol_moneyness").between(f32(m_lo), f32(m_hi))
        & F.col("vola_time_to_expiry").between(f32(v_lo), f32(v_hi))
    )
    return rows.select(*TABLE_COLUMNS).orderBy(F.col("time").desc())


def term_structure_latest(ticks: DataFrame, fund: str, start, end, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per-expiry values of a fund at its latest snapshot in ``[start, end)``."""
    chain = snapshot(ticks, fund, start, end, "desc", zone)
    return chain.groupBy(*EXPIRY_KEY).agg(*[F.max(c).alias(c) for c in EXPIRY_VALUES]).select(*EXPIRY_KEY, *EXPIRY_VALUES)


def strike_open_history(ticks: DataFrame, fund: str, expiry, strike: float) -> DataFrame:
    """Daily opening rows of one fund, expiry and strike, calls and puts."""
    rows = _fund(ticks, fund).where(
        (F.col("expiry_date") == F.lit(_date(expiry))) & (F.col("strike") == F.lit(float(strike)).cast("float"))
    )
    return opening_rows(rows)


def open_data_daily(ticks: DataFrame, fund: str, start, end) -> DataFrame:
    """Opening rows of one fund for ``start 00:00 <= time <= end 00:00`` UTC.

    Both ends are included, so the end day adds only rows at exactly midnight.
    """
    s, e = utc_midnight(start), utc_midnight(end)
    return opening_rows(_in_range(_fund(ticks, fund), s, e, closed_end=True))


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
