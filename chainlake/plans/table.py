"""The stored tick table: Parquet partitioned by UTC day and fund hash bucket.

* ``day`` is the UTC date of ``time``; ``fund_bucket`` is ``pmod(xxhash64(fund), buckets)``,
  so every row of a fund lands in one bucket and a day's funds spread over
  ``buckets`` folders.
* Writes use Spark's ``REBALANCE`` hint on the partition columns: adaptive
  execution then splits a partition held by one hot fund over several tasks
  instead of funnelling it through one.
* Timestamps are written as ``TIMESTAMP_MICROS`` so row-group statistics on
  ``time`` can skip data.
* A (day, fund) slice is replaced as a whole with a dynamic partition
  overwrite; funds that share a bucket are carried along unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions.timecols import utc_date
from chainlake.plans.files import data_files, exists
from chainlake.schema import TABLE_COLUMNS, pricing_schema

DEFAULT_BUCKETS = 16
LAYOUT_COLUMNS = ["day", "fund_bucket"]

# The three access orders of the table: by moneyness band, by expiry, and by time.
ACCESS_ORDERS = {
    "moneyness": ["fund", "basevol_moneyness", "vola_time_to_expiry", "-time"],
    "expiry": ["fund", "expiry_date", "-time"],
    "time": ["-time"],
}
# Sort order of compacted files: segments of fund and expiry, newest first.
COMPACT_ORDER = ["fund", "expiry_date", "-time"]


def sort_columns(order: list[str]):
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in order]


def with_layout(df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``day`` (UTC date of time) and ``fund_bucket`` (0 .. buckets-1, from the fund only)."""
    return df.withColumn("day", utc_date("time")).withColumn(
        "fund_bucket", F.pmod(F.xxhash64("fund"), F.lit(buckets)).cast("int")
    )


def stored_schema() -> T.StructType:
    base = pricing_schema()
    return T.StructType(base.fields + [
        T.StructField("day", T.DateType(), True),
        T.StructField("fund_bucket", T.IntegerType(), True),
    ])


def prepare_writes(spark: SparkSession) -> None:
    """Write timestamps as TIMESTAMP_MICROS so Parquet statistics on time are usable."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


class TickTable:
    """A stored tick table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    # -- reading ------------------------------------------------------------------
    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self, with_layout_columns: bool = False) -> DataFrame:
        """Stored rows in table order; with the layout columns when asked."""
        if not self.exists():
            empty = self.spark.createDataFrame([], stored_schema())
            return empty if with_layout_columns else empty.select(*TABLE_COLUMNS)
        df = self.spark.read.schema(stored_schema()).option("basePath", self.path).parquet(self.path)
        return df.select(*TABLE_COLUMNS, *LAYOUT_COLUMNS) if with_layout_columns else df.select(*TABLE_COLUMNS)

    def files(self) -> DataFrame:
        return data_files(self.spark, self.path)

    # -- writing ------------------------------------------------------------------
    def _write(self, laid_out: DataFrame, mode: str, order: list[str] | None = None,
               compression: str | None = None) -> None:
        prepare_writes(self.spark)
        ordered = laid_out.hint("rebalance", *LAYOUT_COLUMNS).sortWithinPartitions(
            *LAYOUT_COLUMNS, *sort_columns(order or ACCESS_ORDERS["expiry"])
        )
        writer = ordered.select(*TABLE_COLUMNS, *LAYOUT_COLUMNS).write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*LAYOUT_COLUMNS)
        if compression:
            writer = writer.option("compression", compression)
        writer.parquet(self.path)

    def append(self, valid: DataFrame) -> None:
        """Add rows as new files in their day partitions; existing files are left as they are."""
        self._write(with_layout(valid.select(*TABLE_COLUMNS), self.buckets), "append")

    def load_days(self, valid: DataFrame, delivered: DataFrame | None = None) -> None:
        """Replace every (UTC day, fund) slice of a delivery; other slices stay unchanged.

        ``delivered`` holds all rows of the delivery, rejected ones included,
        and defaults to ``valid``.  A slice whose rows were all rejected ends
        up empty.  Rows without a time or fund belong to no slice.

        Only the touched (day, bucket) partitions are read back: the rows of
        other funds in them are carried along and the partitions are
        overwritten dynamically, so loading the same input twice yields the
        same table.
        """
        incoming = with_layout(valid.select(*TABLE_COLUMNS), self.buckets)
        if not self.exists():
            self._write(incoming, "overwrite")
            return
        rows = (valid if delivered is None else delivered).select("time", "fund").dropna()
        slices = with_layout(rows, self.buckets).select(*LAYOUT_COLUMNS, "fund").distinct().persist()
        touched = slices.select(*LAYOUT_COLUMNS).distinct()
        days = [r[0] for r in touched.select("day").distinct().collect()]
        existing = self.read(with_layout_columns=True).where(F.col("day").isin(days))
        kept = existing.join(touched, LAYOUT_COLUMNS, "left_semi").join(slices, ["day", "fund"], "left_anti")
        old_files = self.files().join(touched, LAYOUT_COLUMNS, "left_semi").select("path").collect()
        self._write(kept.unionByName(incoming), "overwrite")
        slices.unpersist()
        self._empty_partitions([r[0] for r in old_files], days)

    def _empty_partitions(self, old_files: list[str], days: list[dt.date]) -> None:
        """Empty the partitions of ``days`` that still hold one of ``old_files``: a dynamic overwrite skips partitions without rows."""
        old = set(old_files)
        listed = self.files().where(F.col("day").isin(days)).select("path", *LAYOUT_COLUMNS).collect()
        self._empty({(r["day"], r["fund_bucket"]) for r in listed if r["path"] in old})

    def empty_days(self, days: list[dt.date]) -> None:
        """Leave the given days without rows."""
        if days:
            listed = self.files().select(*LAYOUT_COLUMNS).where(F.col("day").isin(days)).distinct().collect()
            self._empty({(r["day"], r["fund_bucket"]) for r in listed})

    def _empty(self, partitions: set[tuple[dt.date, int]]) -> None:
        empty = self.spark.createDataFrame([], stored_schema()).select(*TABLE_COLUMNS)
        for day, bucket in sorted(partitions):
            empty.write.mode("overwrite").parquet(f"{self.path}/day={day.isoformat()}/fund_bucket={bucket}")

    def rewrite_days(self, days: list[dt.date], order: list[str], compression: str = "zstd") -> None:
        """Rewrite whole day partitions sorted by ``order``; the multiset of rows is unchanged.

        Rows are range-partitioned on the layout and sort columns, so a day
        held mostly by one fund is split over many tasks, and each output
        file is sorted.
        """
        if not days:
            return
        prepare_writes(self.spark)
        rows = self.read(with_layout_columns=True).where(F.col("day").isin(days))
        keys = [F.col(c) for c in LAYOUT_COLUMNS] + sort_columns(order)
        ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        (
            ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("compression", compression).partitionBy(*LAYOUT_COLUMNS).parquet(self.path)
        )


def write_partitioned(valid: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Write valid ticks split by UTC day and fund bucket; return the table read back with both columns."""
    table = TickTable(valid.sparkSession, path, buckets)
    table._write(with_layout(valid.select(*TABLE_COLUMNS), buckets), "overwrite")
    return table.read(with_layout_columns=True)


def write_clustered(valid: DataFrame, path: str, order: str = "expiry") -> DataFrame:
    """Write valid ticks partitioned by UTC day, each file sorted in one of the three access orders."""
    spark = valid.sparkSession
    prepare_writes(spark)
    keys = [F.col("day")] + sort_columns(ACCESS_ORDERS[order])
    laid_out = valid.select(*TABLE_COLUMNS).withColumn("day", utc_date("time"))
    laid_out.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(
        "day"
    ).parquet(path)
    return spark.read.schema(laid_out.schema).parquet(path).select(*TABLE_COLUMNS)
