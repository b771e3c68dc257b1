"""Folders for the stores that stateful jobs keep.

Stores live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Where the session names none, one is set under
the SQL warehouse folder so that ``checkpoint()`` and the stores agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "chainlake"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{shared_root(spark)}/{WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"
