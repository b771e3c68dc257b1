"""Reading the tick table and the chain-input tables.

Input tables are Parquet files or folders named after the table inside one
data folder: ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.schema import LOADER_COLUMNS, TABLE_COLUMNS, pricing_schema

TICKS = "pricing_ticks"
LATE_TICKS = "pricing_late"
QUOTES = "underlying_quotes"
MARKS = "expiry_marks"
REQUESTS = "load_requests"
CLOSURES = "exchange_closures"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pricing(spark: SparkSession, path: str) -> DataFrame:
    """Raw ticks read with the fixed 35-column schema, columns matched by name.

    Columns come back in table order; nothing is filtered or trimmed.  The
    Parquet reader matches by name, so loader-order files read correctly.
    """
    return spark.read.schema(pricing_schema(LOADER_COLUMNS)).parquet(path).select(*TABLE_COLUMNS)


def read_ticks(spark: SparkSession, data_dir: str, name: str = TICKS) -> DataFrame:
    return read_pricing(spark, table_path(data_dir, name))


def latest_valid_time(ticks: DataFrame):
    """Latest instant among the valid rows of ``ticks`` as an aware UTC datetime (a one-value aggregate)."""
    import datetime as dt

    from chainlake.operators.conform import valid_rows

    micros = valid_rows(ticks).agg(F.max(F.unix_micros("time"))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))
