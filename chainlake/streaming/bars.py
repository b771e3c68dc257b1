"""Daily bars from tick files as they arrive, with the recent instants held in Spark's state store.

The state keeps a count and the price range of every fund and instant.  Its
watermark follows the latest tick by the lateness bound: later rows are dropped,
and older instants leave the state.  Each batch puts the instants it changed
into a store by UTC day and rolls these days up again.  The state gives whole
values, not changes, so a batch that is repeated after a failure leaves the same
bars.  Spark's checkpoint holds state and watermark together, so that nothing
else has to be remembered over a restart.

A batch is held against the ticks of the batches before it.  So one batch reads
all files that have arrived, whatever order their ticks are in, and there is no
limit of files per batch that the bars could depend on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timecols import utc_date, utc_day_start
from chainlake.operators.conform import is_valid
from chainlake.operators.rollups import bucket_date
from chainlake.plans.files import exists
from chainlake.plans.table import prepare_writes
from chainlake.schema import OHLC_COLUMNS
from chainlake.streaming.ingest import tick_stream

LATENESS = dt.timedelta(days=14)
INSTANTS = "fund string, time timestamp, price float, low float, rows long, day date"
BARS = ("fund string, bucket timestamp, open_time timestamp, open float, close_time timestamp, close float, "
        "observations long, high float, low float, bucket_date date")


def instants(ticks: DataFrame) -> DataFrame:
    """``fund, time`` with the largest and smallest base_price there and the number of rows."""
    return ticks.groupBy("fund", "time").agg(
        F.max("base_price").alias("price"), F.min("base_price").alias("low"), F.count(F.lit(1)).alias("rows"))


class BarStore:
    """Instants and daily bars under ``path``, both by UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, partition: str) -> None:
        rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(
            f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """The current bars; none before the first valid tick."""
        return self._read("bars", BARS).select(*OHLC_COLUMNS)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Put in the new values of changed instants and roll up their days; other days stay as they are."""
        prepare_writes(self.spark)
        changed = changed.withColumn("day", utc_date("time")).persist()
        days = [r[0] for r in changed.select("day").distinct().collect()]
        if days:
            known = self._read("instants", INSTANTS).where(F.col("day").isin(days))
            self._write("instants", known.join(changed, ["fund", "time"], "left_anti").unionByName(changed), "day")
            bars = self._read("instants", INSTANTS).where(F.col("day").isin(days)).groupBy("fund", utc_day_start("time").alias("bucket")).agg(
                F.min("time").alias("open_time"), F.min_by("price", "time").alias("open"),
                F.max("time").alias("close_time"), F.max_by("price", "time").alias("close"),
                F.sum("rows").alias("observations"), F.max("price").alias("high"), F.min("low").alias("low"))
            self._write("bars", bars.select(*OHLC_COLUMNS, bucket_date().alias("bucket_date")), "bucket_date")
        changed.unpersist()


def start_bars(spark: SparkSession, inbox: str, store: BarStore, checkpoint: str, lateness: dt.timedelta = LATENESS,
               available_now: bool = True):
    """Start a query that feeds the tick files of ``inbox`` into ``store``.

    A row counts if it is at most ``lateness`` older than the latest valid tick
    of earlier batches, to the millisecond.
    """
    # Spark drops rows at the watermark itself, which still count here: hence the millisecond.
    delay = f"{int(lateness / dt.timedelta(milliseconds=1)) + 1} milliseconds"
    ticks = tick_stream(spark, inbox).where(is_valid()).select("fund", "time", "base_price")
    writer = instants(ticks.withWatermark("time", delay)).writeStream.outputMode("update").foreachBatch(store.upsert).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def run_bars(spark: SparkSession, inbox: str, store: BarStore, checkpoint: str, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Process every file now in the inbox and return the bars."""
    start_bars(spark, inbox, store, checkpoint, lateness).awaitTermination()
    return store.read()
