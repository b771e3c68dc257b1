"""Market analytics on valid ticks: surfaces, volatility at fixed maturities, price moves and marks.

Where several rows tie on a key, each measure is the largest among them, and
NaN ranks highest.  So repeated rows change no result.  Everything aggregates
partially before the shuffle; windows run over one row per instant or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.timecols import DEFAULT_ZONE, local_date, utc_day_start
from chainlake.operators.chain import latest_quotes
from chainlake.operators.conform import VALID_PRICING_SQL
from chainlake.operators.nearest import with_nearest
from chainlake.schema import CONTRACT_COLUMNS, CONTRACT_KEY

YEAR_DAYS = 365
SESSIONS_PER_YEAR = 252


def largest_at_first(value: str, key: str) -> Column:
    """Aggregate: the largest ``value``, as double, among the rows with the smallest ``key``."""
    number = F.col(value).cast("double")
    return -F.min(F.struct(F.col(key), ~F.isnan(number), -number)).getField("col3")


def is_positive(value: str) -> Column:
    """Whether a value is a finite number above 0 (NaN compares as the largest)."""
    return (F.col(value) > 0) & (F.col(value) < F.lit(float("inf")))


def strike_surface_latest(ticks: DataFrame) -> DataFrame:
    """Call and put price and volatility by expiry and strike at each fund's latest instant."""
    latest = ticks.groupBy("fund").agg(F.max("time").alias("time"))
    keys = ["fund", "time", "expiry_date", "expiry_time", "expiry_cycle", "contract_type", "strike"]
    values = [
        F.max(F.when(F.col("option_kind") == kind, F.col(measure))).alias(f"{kind}_{measure}")
        for kind in ("call", "put") for measure in ("price", "volatility")
    ]
    return ticks.join(latest, ["fund", "time"]).groupBy(*keys).agg(*values)


def constant_maturity_volatility(ticks: DataFrame, tenors: Sequence[int] = (7, 30, 60)) -> DataFrame:
    """Base volatility of each snapshot at fixed days to expiry, linear in total variance.

    A tenor outside the snapshot's own expiries gives no row.
    """
    usable = ticks.where(is_positive("time_to_expiry") & is_positive("base_volatility")).select(
        "fund", "time", F.col("time_to_expiry").cast("double").alias("t"), F.col("base_volatility").cast("double").alias("v"))
    # The largest volatility counts at each time to expiry: it sorts last among points below, and negated first above.
    sides = [
        F.struct(
            F.lit(d).alias("tenor_days"),
            F.max(F.when(F.col("t") <= d / YEAR_DAYS, F.struct("t", "v"))).alias("below"),
            F.min(F.when(F.col("t") >= d / YEAR_DAYS, F.struct("t", (-F.col("v")).alias("v")))).alias("above"),
        ) for d in tenors
    ]
    found = usable.groupBy("fund", "time").agg(F.array(*sides).alias("sides")).select("fund", "time", F.inline("sides"))
    points = found.where("below IS NOT NULL AND above IS NOT NULL").select(
        "fund", "time", "tenor_days", (F.col("tenor_days") / YEAR_DAYS).alias("t"),
        F.col("below.t").alias("t1"), F.col("below.v").alias("v1"), F.col("above.t").alias("t2"), (-F.col("above.v")).alias("v2"))
    w1, w2 = F.col("v1") * F.col("v1") * F.col("t1"), F.col("v2") * F.col("v2") * F.col("t2")
    between = F.sqrt((w1 + (w2 - w1) * F.try_divide(F.col("t") - F.col("t1"), F.col("t2") - F.col("t1"))) / F.col("t"))
    # Rounding must not carry the result past its neighbours.
    bounded = F.greatest(F.least("v1", "v2"), F.least(F.greatest("v1", "v2"), between))
    return points.select("fund", "time", "tenor_days", F.when(F.col("t1") == F.col("t2"), F.col("v1")).otherwise(bounded).alias("volatility"))


def price_move_attribution(ticks: DataFrame) -> DataFrame:
    """Each contract's price change between daily openings, split into the underlying's effect and the rest.

    The effect takes delta and gamma of the previous day with opening values.
    """
    measures = ["price", "base_price", "delta", "gamma"]
    opens = ticks.withColumn("bucket", utc_day_start("time")).groupBy("bucket", *CONTRACT_KEY).agg(
        *[largest_at_first(m, "time").alias(m) for m in measures])
    by_day = Window.partitionBy(*CONTRACT_KEY).orderBy("bucket")
    moves = opens.withColumn("before", F.lag(F.struct("bucket", *measures)).over(by_day)).where("before IS NOT NULL")
    moves = moves.withColumn("price_change", F.col("price") - F.col("before.price")).withColumn(
        "base_change", F.col("base_price") - F.col("before.base_price"))
    effect = F.col("before.delta") * F.col("base_change") + 0.5 * F.col("before.gamma") * F.col("base_change") * F.col("base_change")
    return moves.withColumn("underlying_effect", effect).select(
        "bucket", F.col("before.bucket").alias("previous_bucket"), *CONTRACT_KEY, "price_change", "base_change",
        "underlying_effect", (F.col("price_change") - F.col("underlying_effect")).alias("residual"))


def realized_vs_implied_volatility(ticks: DataFrame) -> DataFrame:
    """Per fund and UTC day, the yearly volatility of the underlying's moves against that of the nearest expiry.

    A day with a single snapshot has no realized volatility.
    """
    snapshots = ticks.groupBy("fund", "time").agg(
        F.max("base_price").cast("double").alias("level"), largest_at_first("base_volatility", "expiry_date").alias("implied"))
    days = snapshots.where(is_positive("level")).withColumn("bucket", utc_day_start("time"))
    move = F.log(F.col("level") / F.lag("level").over(Window.partitionBy("fund", "bucket").orderBy("time")))
    found = days.withColumn("move", move).groupBy("fund", "bucket").agg(
        F.count(F.lit(1)).alias("snapshots"),
        (100 * F.sqrt(SESSIONS_PER_YEAR * F.sum(F.col("move") * F.col("move")))).alias("realized_volatility"),
        F.max_by("implied", "time").alias("implied_volatility"))
    return found.withColumn("spread", F.col("implied_volatility") - F.col("realized_volatility"))


def remark_chain_at_quotes(quotes: DataFrame, ticks: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each fund's last known option prices carried to every new underlying quote by delta and gamma.

    The latest version of a quote counts, if its price is a number above 0.
    Contracts that expired before the quote's local date are left out.
    """
    usable = latest_quotes(quotes).where((F.col("base_price") > 0) & ~F.isnan("base_price")).select(
        "fund", "time", "quote_id", F.col("base_price").cast("double").alias("level"))
    matched = with_nearest(usable, ticks.select("fund", "time").distinct(), ["fund"], later=False).where("before IS NOT NULL").withColumn(
        "snapshot_time", F.col("before.time")).drop("before")
    needed = matched.select("fund", "snapshot_time").distinct()
    chain = ticks.withColumnRenamed("time", "snapshot_time").join(needed, ["fund", "snapshot_time"], "left_semi").groupBy(
        "fund", "snapshot_time", *CONTRACT_COLUMNS).agg(*[F.max(m).alias(m) for m in ("price", "delta", "gamma", "base_price")])
    rows = matched.join(chain, ["fund", "snapshot_time"]).where(F.col("expiry_date") >= local_date("time", zone))
    move = F.col("level") - F.col("base_price").cast("double")
    marked = F.col("price").cast("double") + F.col("delta").cast("double") * move + 0.5 * F.col("gamma").cast("double") * move * move
    return rows.select("quote_id", "fund", "time", "snapshot_time", *CONTRACT_COLUMNS, "price", marked.alias("marked_price"))


# ---- the same results as DuckDB SQL --------------------------------------------

STRIKE_SURFACE_LATEST_SQL = f"""
WITH v AS ({VALID_PRICING_SQL})
SELECT fund, time, expiry_date, expiry_time, expiry_cycle, contract_type, strike,
       max(price) FILTER (option_kind = 'call') AS call_price, max(volatility) FILTER (option_kind = 'call') AS call_volatility,
       max(price) FILTER (option_kind = 'put') AS put_price, max(volatility) FILTER (option_kind = 'put') AS put_volatility
FROM v WHERE time = (SELECT max(w.time) FROM v w WHERE w.fund = v.fund) GROUP BY ALL
"""

CONSTANT_MATURITY_VOLATILITY_SQL = f"""
WITH p AS (
  SELECT fund, time, time_to_expiry::DOUBLE AS t, max(base_volatility)::DOUBLE AS v FROM ({VALID_PRICING_SQL})
  WHERE isfinite(time_to_expiry) AND time_to_expiry > 0 AND isfinite(base_volatility) AND base_volatility > 0 GROUP BY ALL),
s AS (SELECT DISTINCT fund, time, d::INT AS tenor_days, d / 365.0::DOUBLE AS x FROM p, (SELECT unnest([7, 30, 60]) AS d)),
lo AS (SELECT s.*, max(t) AS t1, arg_max(v, t) AS v1 FROM s JOIN p USING (fund, time) WHERE t <= x GROUP BY ALL),
hi AS (SELECT s.*, min(t) AS t2, arg_min(v, t) AS v2 FROM s JOIN p USING (fund, time) WHERE t >= x GROUP BY ALL)
SELECT fund, time, tenor_days, CASE WHEN t1 = t2 THEN v1
  ELSE sqrt((v1 * v1 * t1 * (t2 - x) + v2 * v2 * t2 * (x - t1)) / (t2 - t1) / x) END AS volatility
FROM lo JOIN hi USING (fund, time, tenor_days, x)
"""

_KEY = ", ".join(CONTRACT_KEY)

PRICE_MOVE_ATTRIBUTION_SQL = f"""
WITH v AS (SELECT *, date_trunc('day', time) AS bucket FROM ({VALID_PRICING_SQL})),
f AS (SELECT *, min(time) OVER (PARTITION BY bucket, {_KEY}) AS first_time FROM v),
o AS (SELECT bucket, {_KEY}, max(price)::DOUBLE AS p, max(base_price)::DOUBLE AS b, max(delta)::DOUBLE AS d, max(gamma)::DOUBLE AS g
      FROM f WHERE time = first_time GROUP BY ALL),
l AS (SELECT *, lag(bucket) OVER w AS previous_bucket, p - lag(p) OVER w AS price_change, b - lag(b) OVER w AS base_change,
             lag(d) OVER w AS d0, lag(g) OVER w AS g0 FROM o WINDOW w AS (PARTITION BY {_KEY} ORDER BY bucket))
SELECT bucket, previous_bucket, {_KEY}, price_change, base_change, d0 * base_change + g0 * base_change ** 2 / 2 AS underlying_effect,
       price_change - (d0 * base_change + g0 * base_change ** 2 / 2) AS residual
FROM l WHERE previous_bucket IS NOT NULL
"""

REALIZED_VS_IMPLIED_VOLATILITY_SQL = f"""
WITH v AS (SELECT *, min(expiry_date) OVER (PARTITION BY fund, time) AS nearest FROM ({VALID_PRICING_SQL})),
s AS (SELECT fund, time, date_trunc('day', time) AS bucket, max(base_price)::DOUBLE AS level,
             max(base_volatility) FILTER (expiry_date = nearest)::DOUBLE AS implied FROM v GROUP BY ALL),
m AS (SELECT *, ln(level / lag(level) OVER (PARTITION BY fund, bucket ORDER BY time)) AS move FROM s WHERE isfinite(level) AND level > 0),
r AS (SELECT fund, bucket, count(*) AS snapshots, 100 * sqrt(252 * sum(move * move)) AS realized_volatility,
             arg_max(implied, time) AS implied_volatility FROM m GROUP BY ALL)
SELECT *, implied_volatility - realized_volatility AS spread FROM r
"""

REMARK_CHAIN_AT_QUOTES_SQL = f"""
WITH q AS (SELECT * FROM underlying_quotes
           QUALIFY row_number() OVER (PARTITION BY fund, time ORDER BY received_at DESC, quote_id DESC) = 1),
c AS (SELECT fund, time AS snapshot_time, {", ".join(CONTRACT_COLUMNS)}, max(price) AS price, max(delta)::DOUBLE AS d,
             max(gamma)::DOUBLE AS g, max(base_price)::DOUBLE AS b FROM ({VALID_PRICING_SQL}) GROUP BY ALL),
a AS (SELECT q.*, s.snapshot_time FROM q ASOF JOIN (SELECT DISTINCT fund, snapshot_time FROM c) s
      ON q.fund = s.fund AND q.time >= s.snapshot_time WHERE q.base_price > 0 AND NOT isnan(q.base_price))
SELECT quote_id, fund, time, snapshot_time, {", ".join(CONTRACT_COLUMNS)}, price,
       price::DOUBLE + d * (base_price - b) + g * (base_price - b) ** 2 / 2 AS marked_price
FROM a JOIN c USING (fund, snapshot_time) WHERE expiry_date >= (time::TIMESTAMPTZ AT TIME ZONE 'America/Chicago')::DATE
"""
