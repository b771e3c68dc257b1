"""Opening rows and expiry values kept current as tick files arrive, upserted into day-partitioned stores.

Each micro-batch is reduced to partial rollups, and only the UTC days it touches
are rewritten (dynamic partition overwrite): the stored rows of these days are
merged with the batch's partials by ``min_by`` or ``max``.  Merging the same rows
again changes nothing, so a replayed batch leaves the same store.  Late rows of
any age count.  Daily bars also count rows and are kept by
:mod:`chainlake.streaming.bars`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timecols import utc_date
from chainlake.operators import rollups
from chainlake.operators.conform import valid_rows
from chainlake.plans.files import exists
from chainlake.plans.table import prepare_writes
from chainlake.schema import EXPIRY_KEY, EXPIRY_VALUES, pricing_schema
from chainlake.streaming.ingest import tick_stream

DAILY_OPEN_DATA = "daily_open_data"
EXPIRY_PRICING = "expiry_pricing"
PARTITION = "bucket_date"


def _partials(kind: str, ticks: DataFrame) -> DataFrame:
    if kind == DAILY_OPEN_DATA:
        return rollups.opening_rows(ticks).withColumn(PARTITION, rollups.bucket_date())
    return rollups.expiry_pricing(ticks).withColumn(PARTITION, utc_date("time"))


def _merge(kind: str, rows: DataFrame) -> DataFrame:
    if kind == DAILY_OPEN_DATA:
        return rollups.merge_opening_rows(rows.drop(PARTITION)).withColumn(PARTITION, rollups.bucket_date())
    merged = rows.groupBy(*EXPIRY_KEY).agg(*[F.max(c).alias(c) for c in EXPIRY_VALUES])
    return merged.select(*EXPIRY_KEY, *EXPIRY_VALUES).withColumn(PARTITION, utc_date("time"))


def _columns(kind: str) -> list[str]:
    if kind == DAILY_OPEN_DATA:
        return rollups.OPEN_COLUMNS
    return [*EXPIRY_KEY, *EXPIRY_VALUES]


class StreamingRollup:
    """A rollup store at ``path`` fed by micro-batches of tick rows."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kind = kind

    @property
    def store_path(self) -> str:
        return f"{self.path}/store"

    def read(self) -> DataFrame:
        if not exists(self.spark, self.store_path):
            # No valid row has arrived yet.
            return _partials(self.kind, self.spark.createDataFrame([], pricing_schema())).select(*_columns(self.kind))
        return self.spark.read.parquet(self.store_path).select(*_columns(self.kind))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch: rewrite only the days it touches."""
        prepare_writes(self.spark)
        partial = _partials(self.kind, valid_rows(batch)).persist()
        days = [r[0] for r in partial.select(PARTITION).distinct().collect()]
        if days:
            candidates = partial
            if exists(self.spark, self.store_path):
                stored = self.spark.read.parquet(self.store_path).where(F.col(PARTITION).isin(days))
                candidates = stored.unionByName(partial)
            self._write(_merge(self.kind, candidates.drop(PARTITION)))
        partial.unpersist()

    def _write(self, rows: DataFrame) -> None:
        (rows.hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.store_path))


def start_rollup(spark: SparkSession, inbox: str, store: StreamingRollup, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start a query that feeds the tick files of ``inbox`` into ``store``."""
    w = tick_stream(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(store.process).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_rollup(spark: SparkSession, inbox: str, store: StreamingRollup, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in the inbox and return the store."""
    start_rollup(spark, inbox, store, checkpoint, max_files_per_trigger).awaitTermination()
    return store.read()
