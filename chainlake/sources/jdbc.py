"""Round trip of ticks through an external SQL database over JDBC.

Writes go out in batches of ``batch_size`` rows per statement from every
partition in parallel; reads are split into ``partitions`` parallel range
reads on ``time``.  Bounds of the range split come from the data written, so
each read covers a similar slice of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.schema import TABLE_COLUMNS


def write_ticks(valid: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, mode: str = "append") -> None:
    """Write ticks to ``table`` in batches; ``properties`` carry user, password and driver."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    valid.select(*TABLE_COLUMNS).write.jdbc(url, table, mode=mode, properties=props)


def read_ticks(spark: SparkSession, url: str, table: str, lower, upper, partitions: int = 16,
               properties: dict | None = None) -> DataFrame:
    """Read ticks back with ``partitions`` parallel range reads on ``time`` between ``lower`` and ``upper``."""
    df = spark.read.jdbc(url, table, column="time", lowerBound=str(lower), upperBound=str(upper),
                         numPartitions=partitions, properties=dict(properties or {}))
    return df.select(*[F.col(c) for c in TABLE_COLUMNS])


def round_trip(valid: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000, partitions: int = 16) -> DataFrame:
    """Write the valid ticks, then read them back split by time ranges."""
    bounds = valid.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    write_ticks(valid, url, table, properties, batch_size)
    return read_ticks(valid.sparkSession, url, table, bounds["lo"], bounds["hi"], partitions, properties)
