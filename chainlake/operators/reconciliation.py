"""What load requests should have written, against the ticks that are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.calendar import date_range, expiry_fridays, is_trading_day
from chainlake.functions.pricing import CONTRACT_TYPE, EXPIRY_CYCLE, EXPIRY_TIME, FIRST_STRIKE, STRIKE_STEP, strike_count
from chainlake.functions.timecols import SECOND_MICROS, clock_seconds, date_micros, wall_instant
from chainlake.operators.requests import checked_requests
from chainlake.schema import OPTION_KINDS


def load_reconciliation(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per valid request and trading day: expected and found ticks and rows, and whether to load the day again.

    ``ticks`` are the valid rows of the tick table; repeats count once.  The
    expected chain (see :func:`chainlake.operators.chain.request_chain_layout`)
    is never written out: stored rows are tested against each request's ladder
    and counted.  Repeated requests each give rows.
    """
    fields = ["request_id", "fund", "tz", "session_open", "session_close", "freq_minutes", "num_expiries", "num_strikes", "trade_date"]
    valid = checked_requests(requests).where("valid").withColumn("trade_date", F.explode(date_range("start_date", "end_date")))
    days = valid.where(is_trading_day("trade_date")).groupBy(*fields).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    minutes = F.sequence((clock_seconds("session_open") / 60).cast("int"), (clock_seconds("session_close") / 60).cast("int"), F.col("freq_minutes"))
    keys = ["request_id", "fund", "trade_date", "num_expiries", "num_strikes", "tz", "session_open", "session_close", "freq_minutes", "copies"]
    wall = date_micros("trade_date") + F.col("minute").cast("long") * F.lit(60 * SECOND_MICROS)
    per_tick = F.coalesce(F.col("num_expiries").cast("long") * strike_count("num_strikes") * len(OPTION_KINDS), F.lit(0).cast("long"))
    grid = days.select(*keys, F.explode(minutes).alias("minute"), expiry_fridays("trade_date", F.col("num_expiries")).alias("expiries"),
                       per_tick.alias("expected")).withColumn("time", wall_instant(wall, F.col("tz")))

    on_ladder = (F.col("strike") >= FIRST_STRIKE) & (F.col("strike") % STRIKE_STEP == 0)
    stored = ticks.where(
        (F.col("expiry_time") == EXPIRY_TIME) & (F.col("expiry_cycle") == EXPIRY_CYCLE) & (F.col("contract_type") == CONTRACT_TYPE) & on_ladder
    ).select("fund", "time", "expiry_date", "option_kind", "strike").distinct()
    asked = F.array_contains("expiries", F.col("expiry_date")) & (F.col("strike") <= F.col("num_strikes") * STRIKE_STEP)
    # Counts are taken per instant before joining back, so a grid row without any stored tick stays with 0.
    found = grid.join(stored, ["fund", "time"]).where(asked).groupBy(*keys, "minute").agg(F.count(F.lit(1)).alias("found"))
    both = grid.select(*keys, "minute", "expected", F.lit(0).cast("long").alias("found")).unionByName(
        found.withColumn("expected", F.lit(0).cast("long")))
    by_tick = both.groupBy(*keys, "minute").agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    by_day = by_tick.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("expected_ticks"), F.count_if(F.col("found") >= F.col("expected")).alias("complete_ticks"),
        F.sum("expected").alias("expected_rows"), F.sum("found").alias("found_rows"))
    return by_day.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "request_id", "fund", "trade_date", "expected_ticks", "complete_ticks", "expected_rows", "found_rows",
        (F.col("found_rows") < F.col("expected_rows")).alias("reload"))
