"""Materialising intermediate results so later steps read a fixed copy.

A result that feeds several later steps, or whose row numbering must not
change if a task is retried, is *pinned*: written once to reliable storage
and read back, which also cuts its lineage.  The storage is the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster names
shared storage.  A local-mode session without one uses a fresh local
folder, since there the local disk is all the cluster has.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's intermediate files, checkpoints and outputs."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if base:
        return f"{base.rstrip('/')}/iplens-{purpose}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"iplens-{purpose}-")
    raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate results")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a reader of that copy."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pin(df: DataFrame, purpose: str = "pinned") -> DataFrame:
    """Write ``df`` once and return a DataFrame reading that copy."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    folder = work_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
