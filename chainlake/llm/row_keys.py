"""A key for document rows that also tells rows with a repeated or missing doc_id apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A 64-bit hash of ``doc_id`` and ``text``; only exact repeats share it."""
    return F.xxhash64("doc_id", "text")


def keep_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys(row_key)``, exact repeats once."""
    keyed = documents.withColumn("_row_key", row_key())
    kept = keyed.join(keys.select(F.col("row_key").alias("_row_key")).distinct(), "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).select(*documents.columns)


def drop_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not in ``keys(row_key)``."""
    keyed = documents.withColumn("_row_key", row_key())
    return keyed.join(keys.select(F.col("row_key").alias("_row_key")).distinct(), "_row_key", "left_anti").select(*documents.columns)
