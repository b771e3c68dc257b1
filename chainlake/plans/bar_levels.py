"""Hourly, daily and monthly price bars, each level rolled up from the one below.

A tick that arrives late changes one hour of its fund, and with it one day and
one month.  Only these bars are computed again: the hour from the ticks, the day
from its hours and the month from its days.  Each level is stored by a longer
period than its bars cover, so few files are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timecols import date_micros, floor_to_width, interval_micros, utc_date, utc_day_start
from chainlake.operators.conform import VALID_LATE_SQL, VALID_PRICING_SQL
from chainlake.operators.rollups import merge_ohlc
from chainlake.plans.refresh import DAILY_OHLC, rollup_schema
from chainlake.plans.table import TickTable, prepare_writes
from chainlake.schema import OHLC_COLUMNS

PERIOD = "period"


def _start_of(unit: str, instant: str) -> Column:
    return F.timestamp_micros(date_micros(F.trunc(utc_date(instant), unit)))


#: The first instant of the bar an instant falls into, and the first day of the partition that holds it.
LEVELS = {
    "hour": (lambda t: floor_to_width(t, interval_micros("1 hour")), utc_date),
    "day": (utc_day_start, lambda t: F.trunc(utc_date(t), "month")),
    "month": (lambda t: _start_of("month", t), lambda t: F.trunc(utc_date(t), "year")),
}


def price_bars(ticks: DataFrame, bucket: Column) -> DataFrame:
    """Bars of base_price; where ticks share the first or last instant, the largest price there counts."""
    instants = ticks.groupBy("fund", "time").agg(
        F.max("base_price").alias("price"), F.min("base_price").alias("least"), F.count(F.lit(1)).alias("rows"))
    return instants.withColumn("bucket", bucket).groupBy("fund", "bucket").agg(
        F.min("time").alias("open_time"), F.min_by("price", "time").alias("open"),
        F.max("time").alias("close_time"), F.max_by("price", "time").alias("close"),
        F.sum("rows").alias("observations"), F.max("price").alias("high"), F.min("least").alias("low")).select(*OHLC_COLUMNS)


class BarLevels:
    """Stored bars of all levels under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self, level: str) -> DataFrame:
        return self.spark.read.schema(rollup_schema(DAILY_OHLC).add(PERIOD, "date")).parquet(f"{self.path}/{level}")

    def _write(self, level: str, bars: DataFrame) -> None:
        prepare_writes(self.spark)
        placed = bars.select(*OHLC_COLUMNS, LEVELS[level][1]("bucket").alias(PERIOD))
        placed.hint("rebalance", PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(
            f"{self.path}/{level}")

    def fill(self, ticks: DataFrame) -> None:
        """Store all bars of ``ticks``."""
        self._write("hour", price_bars(ticks, LEVELS["hour"][0]("time")))
        for lower, level in (("hour", "day"), ("day", "month")):
            self._write(level, merge_ohlc(self.read(lower).withColumn("bucket", LEVELS[level][0]("bucket"))))

    def revise(self, table: TickTable, arrived: DataFrame) -> None:
        """Compute the bars again that rows of ``arrived(fund, time)`` fall into, once the table holds these rows.

        Doing so twice changes nothing, so a job that failed half-way can run again.
        """
        hours = arrived.select("fund", LEVELS["hour"][0]("time").alias("bucket")).distinct().persist()
        days = [r[0] for r in hours.select(utc_date("bucket")).distinct().collect()]
        ticks = table.read(with_layout_columns=True).where(F.col("day").isin(days)).withColumn("bucket", LEVELS["hour"][0]("time"))
        self._replace("hour", hours, price_bars(ticks.join(hours, ["fund", "bucket"], "left_semi"), LEVELS["hour"][0]("time")))
        for lower, level in (("hour", "day"), ("day", "month")):
            start = LEVELS[level][0]
            touched = hours.select("fund", start("bucket").alias("bucket")).distinct()
            below = self._touched_periods(lower, hours).withColumn("bucket", start("bucket")).join(touched, ["fund", "bucket"], "left_semi")
            self._replace(level, touched, merge_ohlc(below))
        hours.unpersist()

    def _touched_periods(self, level: str, touched: DataFrame) -> DataFrame:
        """The stored bars in the partitions that hold ``touched`` instants."""
        periods = [r[0] for r in touched.select(LEVELS[level][1]("bucket")).distinct().collect()]
        return self.read(level).where(F.col(PERIOD).isin(periods))

    def _replace(self, level: str, touched: DataFrame, bars: DataFrame) -> None:
        kept = self._touched_periods(level, touched).join(touched, ["fund", "bucket"], "left_anti")
        self._write(level, kept.select(*OHLC_COLUMNS).unionByName(bars))


#: Bars of all levels over ``pricing_ticks`` and ``pricing_late``, as DuckDB SQL.
ROLLED_UP_BARS_SQL = f"""
WITH late AS ({VALID_LATE_SQL}),
i AS (SELECT fund, time, max(base_price) AS p, min(base_price) AS low, count(*) AS n FROM (({VALID_PRICING_SQL}) UNION ALL FROM late) GROUP BY ALL),
l AS (SELECT unnest(['hour', 'day', 'month']) AS level),
r AS (SELECT DISTINCT level, fund, date_trunc(level, time) AS bucket, true AS revised FROM late, l)
SELECT level, fund, bucket, min(time) AS open_time, arg_min(p, time) AS open, max(time) AS close_time, arg_max(p, time) AS close,
       sum(n)::BIGINT AS observations, max(p) AS high, min(low) AS low, coalesce(any_value(revised), false) AS revised
FROM (SELECT *, date_trunc(level, time) AS bucket FROM i, l) LEFT JOIN r USING (level, fund, bucket) GROUP BY level, fund, bucket
"""
