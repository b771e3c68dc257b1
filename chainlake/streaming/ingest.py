"""Streaming ingest of tick files into a landing table, with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timecols import utc_date
from chainlake.operators.conform import REASON, cast_to_table, is_valid, reject_reason
from chainlake.plans.files import exists
from chainlake.plans.table import prepare_writes
from chainlake.schema import LOADER_COLUMNS, TABLE_COLUMNS, pricing_schema


FILES_PER_DAY = 4


def tick_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tick files arriving in ``inbox`` as a stream, with the fixed schema, columns in table order."""
    reader = spark.readStream.schema(pricing_schema(LOADER_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return cast_to_table(reader.parquet(inbox).select(*TABLE_COLUMNS))


def start_ingest(spark: SparkSession, inbox: str, landing: str, quarantine: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start two file-sink queries: valid rows to ``landing`` by UTC day, the rest to ``quarantine``.

    File sinks record each committed batch in ``_spark_metadata``, so a
    restart from ``checkpoint`` neither loses nor repeats rows.
    """
    prepare_writes(spark)
    ticks = tick_stream(spark, inbox, max_files_per_trigger)
    # A day's rows come together in a few tasks, so that not every task writes a file for every day.
    valid = ticks.where(is_valid()).withColumn("day", utc_date("time")).repartition("day", F.pmod(F.xxhash64("fund"), F.lit(FILES_PER_DAY)))
    rejected = ticks.where(~is_valid()).withColumn(REASON, reject_reason())

    def _start(df: DataFrame, path: str, name: str, partition: list[str]):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        if partition:
            w = w.partitionBy(*partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start(path)

    return [_start(valid, landing, "landing", ["day"]), _start(rejected, quarantine, "quarantine", [])]


def run_ingest(spark: SparkSession, inbox: str, landing: str, quarantine: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in the inbox, then return the landing table in table order."""
    for q in start_ingest(spark, inbox, landing, quarantine, checkpoint, max_files_per_trigger):
        q.awaitTermination()
    return read_landing(spark, landing)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The rows that have landed; none before the first arrival."""
    if not exists(spark, landing):
        return spark.createDataFrame([], pricing_schema())
    return spark.read.schema(pricing_schema()).parquet(landing).select(*TABLE_COLUMNS)
