"""File-level facts about stored tables, read with Spark's ``binaryFile`` source.

Only the path, size and modification time are selected, so no file content
is read; partition values come from the folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has been written at ``path``."""
    try:
        spark.read.format("binaryFile").load(path).limit(1).count()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet data file of a table: path, bytes, modification time and partition columns.

    Metadata folders (names starting with ``_`` or ``.``) are skipped.
    """
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        .drop("content")
        .withColumnRenamed("length", "bytes")
    )


def fingerprint(files: DataFrame, *keys: str) -> DataFrame:
    """Per partition key: file count, total bytes and an order-free hash of file names, sizes and times."""
    return files.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "bytes", "modificationTime")).alias("fingerprint"),
    )
