"""Compaction of cold days and size reports over stored tables.

Compaction rewrites whole day partitions older than seven days, sorted by
fund, expiry and newest time first and compressed with zstd, and appends a
line per day to the table's ``_compaction_log`` with the bytes before and
after and the fingerprint of the files it left.  A day counts as compressed
while its files still carry that fingerprint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions.sizes import pretty_size
from chainlake.functions.timecols import floor_day
from chainlake.operators.rollups import bucket_date
from chainlake.plans.files import exists, fingerprint
from chainlake.plans.refresh import PARTITION, RollupStore, _utc
from chainlake.plans.table import COMPACT_ORDER, TickTable

COLD_AFTER = dt.timedelta(days=7)

_LOG_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bytes_before", T.LongType()),
    T.StructField("bytes_after", T.LongType()),
    T.StructField("fingerprint", T.LongType()),
    T.StructField("compacted_at", T.TimestampType()),
])


def _log_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_compaction_log"


def compaction_log(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest compaction record per day of a stored table."""
    path = _log_path(table_path)
    if not exists(spark, path):
        return spark.createDataFrame([], _LOG_SCHEMA)
    log = spark.read.schema(_LOG_SCHEMA).parquet(path)
    latest = F.max_by(F.struct(*[c for c in log.columns if c != "day"]), "compacted_at")
    return log.groupBy("day").agg(latest.alias("r")).select("day", "r.*")


def cold_days_limit(now) -> dt.date:
    """Days before this date end at or before ``now - 7 days``."""
    return floor_day(_utc(now) - COLD_AFTER).date()


def _compact(store: TickTable | RollupStore, column: str, limit: dt.date, rewrite: Callable[[list[dt.date]], None],
             row_days: Callable[[], DataFrame]) -> list[dt.date]:
    """Rewrite the days before ``limit`` whose files changed since their last compaction, and log them.

    ``column`` is the store's day partition column and ``row_days`` gives the ``day`` of every stored row.
    """
    spark = store.spark

    def stored_days() -> DataFrame:
        return fingerprint(store.files().withColumnRenamed(column, "day"), "day")

    done = compaction_log(spark, store.path).select("day", "fingerprint")
    changed = stored_days().where(F.col("day") < F.lit(limit)).join(done, ["day", "fingerprint"], "left_anti")
    todo = changed.select("day", "bytes").collect()
    days = [r["day"] for r in todo]
    if not days:
        return []
    rewrite(days)
    rows = row_days().where(F.col("day").isin(days)).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    sizes = spark.createDataFrame([tuple(r) for r in todo], "day date, bytes_before long")
    entry = sizes.join(stored_days(), "day").join(rows, "day", "left").select(
        "day", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "bytes_before",
        F.col("bytes").alias("bytes_after"), "fingerprint", F.current_timestamp().alias("compacted_at"),
    )
    entry.write.mode("append").parquet(_log_path(store.path))
    return days


def compact_cold(table: TickTable, now, ohlc_store: RollupStore | None = None) -> DataFrame:
    """Rewrite tick days ending by ``now - 7 days``; return one log row per rewritten day.

    Days already compacted and untouched since are skipped, so a second run
    with the same ``now`` rewrites nothing.  Stored daily OHLC bars older than
    seven days are compacted the same way when a store is given.
    """
    limit = cold_days_limit(now)
    days = _compact(table, "day", limit, lambda days: table.rewrite_days(days, COMPACT_ORDER),
                    lambda: table.read(with_layout_columns=True).select("day"))
    if ohlc_store is not None and ohlc_store.exists():
        _compact(ohlc_store, PARTITION, limit, lambda days: ohlc_store.write_days(ohlc_store.read(days), [], compression="zstd"),
                 lambda: ohlc_store.read().select(bucket_date().alias("day")))
    log = compaction_log(table.spark, table.path)
    return log.where(F.col("day").isin(days)).select("day", "rows", "bytes_before", "bytes_after")


def compression_stats(table: TickTable) -> DataFrame:
    """Per stored day: compacted and untouched since, rows, bytes before compaction and bytes now."""
    spark = table.spark
    current = fingerprint(table.files(), "day")
    rows = table.read(with_layout_columns=True).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    log = compaction_log(spark, table.path).select(
        "day", F.col("fingerprint").alias("logged"), F.col("bytes_before").alias("logged_before")
    )
    joined = current.join(log, "day", "left").join(rows, "day", "left")
    compressed = F.coalesce(F.col("logged") == F.col("fingerprint"), F.lit(False))
    return joined.select(
        "day", compressed.alias("compressed"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.when(compressed, F.col("logged_before")).alias("bytes_before"),
        F.col("bytes").alias("bytes_after"),
    )


def table_size(spark: SparkSession, path: str) -> DataFrame:
    """Total bytes of a stored table's data files, and the same as text."""
    from chainlake.plans.files import data_files

    total = data_files(spark, path).agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
    return total.select(pretty_size("bytes").alias("size"), "bytes")


def view_sizes(stores: list[RollupStore]) -> DataFrame:
    """One row per stored rollup: its name, size as text and total data-file bytes."""
    frames = []
    for store in stores:
        files = store.files() if exists(store.spark, store.path) else None
        if files is None:
            total = store.spark.createDataFrame([(0,)], "bytes long")
        else:
            total = files.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
        frames.append(total.select(F.lit(store.kind).alias("view_name"), "bytes"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("view_name", pretty_size("bytes").alias("size"), "bytes")


__all__ = ["PARTITION", "compact_cold", "compression_stats", "table_size", "view_sizes"]
