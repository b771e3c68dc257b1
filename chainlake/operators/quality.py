"""Data-quality checks over tick tables.

Each check reduces the ticks with a partial aggregate first, so only small
per-group results cross the network; calendar tests are expressions on the
reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.calendar import expiry_fridays, is_federal_holiday, is_weekend
from chainlake.functions.pricing import strike_moneyness, time_to_expiry
from chainlake.functions.timecols import (
    DEFAULT_ZONE,
    SECOND_MICROS,
    date_micros,
    local_date,
    utc_date,
    wall_instant,
)
from chainlake.operators.conform import is_valid
from chainlake.schema import CONTRACT_COLUMNS, CONTRACT_KEY, TABLE_COLUMNS

TICK_KEY = ["time", *CONTRACT_KEY]


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Instants and contracts stored more than once: copies and distinct versions among them.

    Rows are counted on the key columns alone, reduced before the shuffle;
    whole rows are compared only for repeated keys.  Grouping treats NaN as
    equal to NaN.
    """
    repeated = ticks.groupBy(*TICK_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*TICK_KEY)
    versions = ticks.join(repeated, TICK_KEY, "left_semi").groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy(*TICK_KEY).agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))


def snapshot_invariant_violations(ticks: DataFrame) -> DataFrame:
    """Groups where a value meant to be shared has more than one distinct stored value.

    base_price per (fund, time); forward, base_volatility, both times to
    expiry, event variance and rho per (fund, time, expiry_date); both
    moneyness columns per (fund, time, expiry_date, strike).
    """
    snapshot_cols = ["base_price"]
    expiry_cols = ["forward", "base_volatility", "time_to_expiry", "vola_time_to_expiry",
                   "additional_event_variance", "rho"]
    strike_cols = ["strike_moneyness", "basevol_moneyness"]
    null_date = F.lit(None).cast("date")
    null_strike = F.lit(None).cast("float")
    entries = (
        [F.struct(F.lit(c).alias("column_name"), null_date.alias("expiry_date"), null_strike.alias("strike"),
                  F.col(c).alias("value")) for c in snapshot_cols]
        + [F.struct(F.lit(c).alias("column_name"), F.col("expiry_date").alias("expiry_date"),
                    null_strike.alias("strike"), F.col(c).alias("value")) for c in expiry_cols]
        + [F.struct(F.lit(c).alias("column_name"), F.col("expiry_date").alias("expiry_date"),
                    F.col("strike").alias("strike"), F.col(c).alias("value")) for c in strike_cols]
    )
    long = ticks.select("fund", "time", F.explode(F.array(*entries)).alias("e")).select("fund", "time", "e.*")
    keys = ["fund", "time", "expiry_date", "strike", "column_name"]
    distinct_values = long.groupBy(*keys, "value").agg(F.lit(1).alias("one"))
    return (
        distinct_values.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
    )


def missing_snapshots(ticks: DataFrame, zone: str = DEFAULT_ZONE, session_open: str = "08:30",
                      session_close: str = "15:00") -> DataFrame:
    """Session ticks at which a fund has no snapshot, on local trade dates it was quoted.

    The fund's cadence is its smallest positive gap between consecutive
    distinct instants of one trade date; the expected ticks are open, open +
    cadence, ... up to close.
    """
    instants = ticks.select("fund", "time").distinct().withColumn("trade_date", local_date("time", zone))
    prev = F.lag("time").over(Window.partitionBy("fund", "trade_date").orderBy("time"))
    gaps = instants.withColumn("gap", F.unix_micros("time") - F.unix_micros(prev))
    cadence = gaps.where(F.col("gap") > 0).groupBy("fund").agg(F.min("gap").alias("cadence"))
    days = instants.select("fund", "trade_date").distinct().join(cadence, "fund")
    open_us = F.lit(int(_clock(session_open) * SECOND_MICROS))
    close_us = F.lit(int(_clock(session_close) * SECOND_MICROS))
    offsets = F.sequence(F.lit(0).cast("long"), close_us - open_us, F.col("cadence"))
    expected = days.select("fund", "trade_date", F.explode(offsets).alias("offset")).select(
        "fund", "trade_date", wall_instant(date_micros("trade_date") + open_us + F.col("offset"), zone).alias("time")
    )
    return expected.join(instants.select("fund", "time"), ["fund", "time"], "left_anti").select(
        "fund", "trade_date", "time"
    )


def _clock(hm: str) -> int:
    parts = [int(p) for p in hm.split(":")]
    return parts[0] * 3600 + parts[1] * 60 + (parts[2] if len(parts) > 2 else 0)


def snapshot_completeness(ticks: DataFrame) -> DataFrame:
    """Snapshots carrying fewer distinct contracts than the fund's fullest snapshot."""
    per_snapshot = (
        ticks.select("fund", "time", *CONTRACT_COLUMNS).distinct()
        .groupBy("fund", "time").agg(F.count(F.lit(1)).alias("contracts"))
    )
    expected = per_snapshot.groupBy("fund").agg(F.max("contracts").alias("expected"))
    return (
        per_snapshot.join(expected, "fund")
        .where(F.col("contracts") < F.col("expected"))
        .select("fund", "time", "contracts", "expected")
    )


def ticks_on_closed_days(ticks: DataFrame, closures: DataFrame, market: str = "CENTRAL",
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per fund and local trade date on a weekend, federal holiday or listed closure: rows and reason."""
    per_day = ticks.groupBy("fund", local_date("time", zone).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    listed = (
        closures.where(F.upper(F.trim("market")) == F.lit(market.strip().upper()))
        .select(F.col("closure_date").alias("trade_date")).distinct().withColumn("listed", F.lit(True))
    )
    reason = (
        F.when(is_weekend("trade_date"), "weekend")
        .when(is_federal_holiday("trade_date"), "federal")
        .when(F.col("listed"), "exchange")
    )
    return (
        per_day.join(listed, "trade_date", "left")
        .select("fund", "trade_date", "rows", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def expiry_off_ladder(ticks: DataFrame, num_expiries: int = 12, zone: str = DEFAULT_ZONE) -> DataFrame:
    """(fund, time, expiry) whose expiry is not among the next weekly non-holiday Fridays of the trade date."""
    counted = ticks.groupBy("fund", "time", "expiry_date").agg(F.count(F.lit(1)).alias("rows"))
    ladder = expiry_fridays(local_date("time", zone), num_expiries)
    return counted.where(~F.array_contains(ladder, F.col("expiry_date"))).select("fund", "time", "expiry_date", "rows")


def derived_column_drift(ticks: DataFrame, zone: str = DEFAULT_ZONE, tolerance: float = 1e-4) -> DataFrame:
    """Per fund, UTC day and derived column: rows checked and rows whose stored value drifts.

    A value drifts when ``|stored - recomputed| > tolerance * max(1, |recomputed|)``
    or when exactly one of the two is null.
    """
    tte = time_to_expiry("time", "expiry_date", "expiry_time", zone)
    sm = strike_moneyness("forward", "strike", "vola_time_to_expiry")
    bm = F.try_divide(sm, F.col("base_volatility").cast("double"))

    def drifts(stored: str, recomputed):
        s = F.col(stored).cast("double")
        far = F.abs(s - recomputed) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(recomputed))
        one_null = s.isNull() != recomputed.isNull()
        return F.when(one_null | F.coalesce(far, F.lit(False)), 1).otherwise(0)

    names = ["time_to_expiry", "strike_moneyness", "basevol_moneyness"]
    per_day = ticks.groupBy("fund", utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(drifts("time_to_expiry", tte)).alias("d0"),
        F.sum(drifts("strike_moneyness", sm)).alias("d1"),
        F.sum(drifts("basevol_moneyness", bm)).alias("d2"),
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"d{i}").cast("long").alias("drifting"))
        for i, n in enumerate(names)
    ]))
    return per_day.select("fund", "day", "rows", stacked.alias("s")).select(
        "fund", "day", "s.column_name", "rows", "s.drifting"
    )


def fund_day_summary(ticks: DataFrame) -> DataFrame:
    """Per fund (as stored) and UTC day: raw, valid, invalid and repeated rows, snapshots, contracts."""
    flagged = ticks.select(*TABLE_COLUMNS, utc_date("time").alias("day"), is_valid().alias("ok"))
    counts = flagged.groupBy("fund", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("ok").cast("long")).alias("valid_rows"),
    )
    valid = flagged.where("ok")
    whole = valid.groupBy(*TABLE_COLUMNS, "day").agg(F.count(F.lit(1)).alias("n"))
    distinct_rows = whole.groupBy("fund", "day").agg(F.count(F.lit(1)).alias("distinct_rows"))
    snapshots = valid.select("fund", "day", "time").distinct().groupBy("fund", "day").agg(
        F.count(F.lit(1)).alias("snapshots")
    )
    contracts = valid.select("fund", "day", *CONTRACT_COLUMNS).distinct().groupBy("fund", "day").agg(
        F.count(F.lit(1)).alias("contracts")
    )
    out = counts.join(distinct_rows, ["fund", "day"], "left").join(snapshots, ["fund", "day"], "left").join(
        contracts, ["fund", "day"], "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "fund", "day", "rows",
        F.coalesce("valid_rows", zero).alias("valid_rows"),
        (F.col("rows") - F.coalesce("valid_rows", zero)).alias("invalid_rows"),
        F.coalesce("snapshots", zero).alias("snapshots"),
        F.coalesce("contracts", zero).alias("contracts"),
        (F.coalesce("valid_rows", zero) - F.coalesce("distinct_rows", zero)).alias("repeated_rows"),
    )
