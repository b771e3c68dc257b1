"""Instant, bucket and local-clock expressions that ignore the session time zone.

Instants are handled as UTC microseconds.  Local clock readings are taken
with ``from_utc_timestamp``/``to_utc_timestamp``, which shift by the offset of
the named zone only, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
SECOND_MICROS = 1_000_000
DEFAULT_ZONE = "America/Chicago"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_width(ts, width_micros: int, origin_micros: int = 0) -> Column:
    """Latest instant ``origin + k * width`` (k whole, possibly negative) not after ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us - F.lit(origin_micros), F.lit(width_micros)))


def utc_day_start(ts) -> Column:
    """UTC midnight at or before ``ts``."""
    return floor_to_width(ts, DAY_MICROS)


def day_number(micros: Column) -> Column:
    """Whole days since 1970-01-01 of a microsecond count, as the date; exact however far off."""
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, F.lit(DAY_MICROS)), F.lit(DAY_MICROS)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return day_number(F.unix_micros(_col(ts)))


def wall_micros(ts, zone) -> Column:
    """Local clock reading of an instant in ``zone``, as microseconds since 1970-01-01 00:00."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.unix_micros(F.from_utc_timestamp(_col(ts), z))


def local_date(ts, zone=DEFAULT_ZONE) -> Column:
    """Local calendar date of an instant in ``zone``."""
    return day_number(wall_micros(ts, zone))


def date_micros(d) -> Column:
    """Midnight of a date as microseconds of clock reading."""
    return F.unix_date(_col(d)).cast("long") * F.lit(DAY_MICROS)


def wall_instant(wall_us, zone) -> Column:
    """Instant at which the clock in ``zone`` reads ``wall_us``.

    A reading inside a daylight-saving gap moves forward by the gap; an
    ambiguous reading takes the earlier instant.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_utc_timestamp(F.timestamp_micros(wall_us), z)


def local_midnight(d, zone) -> Column:
    """Instant of local midnight of date ``d`` in ``zone``."""
    return wall_instant(date_micros(d), zone)


def clock_seconds(hms) -> Column:
    """Seconds after midnight of an ``HH:mm`` or ``HH:mm:ss`` text; null when malformed."""
    c = _col(hms)
    ok = c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$")
    parts = F.split(c, ":")
    secs = (
        F.get(parts, 0).cast("int") * 3600
        + F.get(parts, 1).cast("int") * 60
        + F.coalesce(F.get(parts, 2).cast("int"), F.lit(0))
    )
    return F.when(ok, secs)


def wall_micros_to_expiry(ts, expiry_date, expiry_time="expiry_time", zone=DEFAULT_ZONE) -> Column:
    """Microseconds from the local reading of ``ts`` to ``expiry_date`` at ``expiry_time``.

    A plain difference of two clock readings in ``zone``: daylight-saving
    shifts between them are ignored, and the value is negative after expiry.
    """
    if isinstance(expiry_time, int):
        et = F.lit(expiry_time)
    elif isinstance(expiry_time, str) and ":" in expiry_time:
        et = clock_seconds(F.lit(expiry_time))
    else:
        et = clock_seconds(expiry_time)
    expiry_wall = date_micros(expiry_date) + et.cast("long") * F.lit(SECOND_MICROS)
    return expiry_wall - wall_micros(ts, zone)


def to_instant(value, zone: str = DEFAULT_ZONE) -> dt.datetime:
    """An aware UTC datetime from an instant argument.

    Accepts an aware or naive ``datetime``, a ``date`` (its midnight), or ISO
    text.  A value without a zone is read as a local time in ``zone``.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if ("T" in text or " " in text or ":" in text) else dt.date.fromisoformat(text)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(zone))
    return value.astimezone(dt.timezone.utc)


def utc_midnight(value) -> dt.datetime:
    """UTC midnight of a date argument, as an aware datetime."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        # A naive datetime stands for its own date, whatever the machine's zone.
        value = (value.astimezone(dt.timezone.utc) if value.tzinfo else value).date()
    return dt.datetime.combine(value, dt.time(), tzinfo=dt.timezone.utc)


def floor_day(instant: dt.datetime) -> dt.datetime:
    """UTC midnight at or before an aware instant."""
    u = instant.astimezone(dt.timezone.utc)
    return dt.datetime(u.year, u.month, u.day, tzinfo=dt.timezone.utc)


def ceil_day(instant: dt.datetime) -> dt.datetime:
    """UTC midnight at or after an aware instant."""
    f = floor_day(instant)
    return f if f == instant.astimezone(dt.timezone.utc) else f + dt.timedelta(days=1)


def interval_micros(width) -> int:
    """Microseconds of a fixed width given as ``timedelta``, seconds, or text like '1 hour'."""
    if isinstance(width, dt.timedelta):
        return int(width / dt.timedelta(microseconds=1))
    if isinstance(width, (int, float)):
        return int(width * SECOND_MICROS)
    amount, unit = str(width).split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * seconds * SECOND_MICROS)
