"""Streaming upsert of underlying quotes into a table keyed by (fund, time).

A quote replaces the stored one only when it was received later, or at the
same instant with a larger quote id, so an old version arriving last never
wins.  Each batch rewrites only the UTC days of the instants it carries; the
merge keeps the maximum, so a replayed batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions.timecols import utc_date
from chainlake.plans.files import exists
from chainlake.plans.table import prepare_writes

QUOTE_COLUMNS = ["quote_id", "fund", "time", "base_price", "received_at"]
QUOTE_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()), T.StructField("fund", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("base_price", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])


def newest(quotes: DataFrame) -> DataFrame:
    """The newest version per (fund, time): latest received_at, then larger quote_id."""
    pick = F.max_by(F.struct(*QUOTE_COLUMNS), F.struct("received_at", "quote_id"))
    return quotes.groupBy("fund", "time").agg(pick.alias("q")).select("q.*")


class QuoteTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """The current quotes; none before the first arrival."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], QUOTE_SCHEMA)
        return self.spark.read.schema(QUOTE_SCHEMA).parquet(self.path).select(*QUOTE_COLUMNS)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        prepare_writes(self.spark)
        incoming = newest(batch.select(*QUOTE_COLUMNS)).withColumn("day", utc_date("time")).persist()
        days = [r[0] for r in incoming.select("day").distinct().collect()]
        if days:
            candidates = incoming
            if exists(self.spark, self.path):
                stored = self.spark.read.parquet(self.path).where(F.col("day").isin(days))
                candidates = stored.unionByName(incoming)
            merged = newest(candidates.drop("day")).withColumn("day", utc_date("time"))
            (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(self.path))
        incoming.unpersist()


def start_upsert(spark: SparkSession, inbox: str, table: QuoteTable, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(inbox).writeStream.foreachBatch(table.upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_upsert(spark: SparkSession, inbox: str, table: QuoteTable, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    start_upsert(spark, inbox, table, checkpoint, max_files_per_trigger).awaitTermination()
    return table.read()
