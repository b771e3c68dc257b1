"""Underlying levels on one regular session grid, with gaps filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.calendar import date_range, is_trading_day
from chainlake.functions.timecols import DEFAULT_ZONE, SECOND_MICROS, clock_seconds, date_micros, interval_micros, local_date, wall_instant
from chainlake.operators.analytics import is_positive
from chainlake.operators.chain import latest_quotes
from chainlake.operators.nearest import with_nearest


def regular_level_grid(quotes: DataFrame, freq="5 minutes", session_open: str = "08:30", session_close: str = "15:00",
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each fund's level at every session instant between its first and last quote.

    The latest version of a quote counts, if its price is a finite number above
    0.  ``carried_price`` repeats the last known level, also from earlier days;
    ``interpolated_price`` lies on the straight line to the next one.
    """
    known = latest_quotes(quotes).where(is_positive("base_price")).select("fund", "time", F.col("base_price").cast("double").alias("price"))
    spans = known.groupBy("fund").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    days = spans.withColumn("day", F.explode(date_range(local_date("first", zone), local_date("last", zone)))).where(is_trading_day("day"))
    clock = F.sequence(*[(clock_seconds(F.lit(t)).cast("long") * SECOND_MICROS) for t in (session_open, session_close)],
                       F.lit(interval_micros(freq)).cast("long"))
    # Days are dealt out before they are expanded, so that a long history is not expanded in one task.
    grid = days.repartition("fund", "day").withColumn("clock", F.explode(clock)).withColumn(
        "time", wall_instant(date_micros("day") + F.col("clock"), zone)).where("time BETWEEN first AND last").select("fund", "time")

    found = with_nearest(grid, known, ["fund"])
    start, end, now = (F.unix_micros(F.col(c)) for c in ("before.time", "after.time", "time"))
    low, high = F.col("before.price"), F.col("after.price")
    line = low + (high - low) * F.try_divide(now - start, end - start)
    # Rounding must not carry the result past its neighbours.
    between = F.greatest(F.least(low, high), F.least(F.greatest(low, high), line))
    return found.select("fund", "time", F.col("before.time").alias("quoted_at"), low.alias("carried_price"),
                        F.when(start == now, low).otherwise(between).alias("interpolated_price"))
