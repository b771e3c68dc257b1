"""Intermediate tables of multi-step jobs, kept as Parquet in the cluster's shared folder.

Writing a step down cuts its lineage: when an executor is lost, later steps
read the files again instead of recomputing everything before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chainlake.sources.workspace import new_run_folder


#: Whole documents differ in size a thousandfold, so what a Python worker is handed at once is bounded by bytes and not by rows alone.
BATCH_BYTES = 4 << 20


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers in batches of about ``BATCH_BYTES`` for the jobs started inside."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Workspace:
    """A fresh folder for one run of a job.  ``drop`` removes only tables that this object wrote."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self.paths: dict[str, str] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a reader of the written files with the same columns."""
        path = f"{self.folder}/{len(self.paths)}-{name}"
        with bounded_batches(self.spark):
            df.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete finished intermediate tables of this run from the shared folder."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
