"""Plumbing shared by the streaming jobs: sources, work folders, change logs.

Results of stateful streaming aggregations are published as *change logs*:
every micro-batch writes the rows it changed under ``batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so each batch
is written exactly once however often it runs.  The current table is the
latest row per key over all batches, which :func:`read_latest` computes with
one partial-then-final aggregate.

Checkpoints and outputs live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage.  Only a
local-mode session without one falls back to a fresh local folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from iplens.operators.lineage import work_folder

__all__ = [
    "change_log_writer",
    "newest_version",
    "publish_version",
    "read_change_log",
    "read_latest",
    "read_version",
    "run_until_drained",
    "start_change_log",
    "stream_files",
    "stream_table",
    "work_folder",
    "write_version",
]


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``.

    ``glob`` restricts it to matching file names; ``max_files_per_trigger``
    bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the standard table ``<root>/<name>.parquet``, a single file or a folder of part files.

    The path is written as a pattern that only the table itself fits: a stream
    takes a plain path for a folder, and a pattern for either.
    """
    base = f"{root.rstrip('/')}/{name}"
    schema = spark.read.parquet(f"{base}.parquet").schema
    return stream_files(spark, f"{base}[.]parquet", schema, max_files_per_trigger=max_files_per_trigger)


def change_log_writer(path: str) -> Callable[[DataFrame, int], DataFrame]:
    """A ``foreachBatch`` function writing each batch under ``path/batch_id=<n>``.

    It returns a reader of the written rows, so what follows in the same batch
    does not run the stream's state operators again.
    """

    def write(batch: DataFrame, batch_id: int) -> DataFrame:
        folder = f"{path.rstrip('/')}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        return batch.sparkSession.read.schema(batch.schema).parquet(folder)

    return write


def start_change_log(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty change log with the rows' schema, so it can be read before any batch ran."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id=-1")


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """All batches of a change log, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest value of every key in a change log: ``*keys, *values``."""
    log = read_change_log(spark, path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest completely written version under ``path``, of those below ``before`` if given."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    versions = [int(status.getPath().getParent().getName().partition("=")[2]) for status in found]
    return max((v for v in versions if before is None or v < before), default=None)


def read_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of a published table; no rows before the first."""
    version = newest_version(spark, path, before)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={version}")


def write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as the whole version ``batch_id`` of a published table."""
    rows.write.mode("overwrite").parquet(f"{path}/version={batch_id}")


def publish_version(changed: DataFrame, rows: DataFrame, keys: Sequence[str], path: str, batch_id: int, schema: str) -> None:
    """Write version ``batch_id``: the version before it with all rows of the ``changed`` keys replaced by ``rows``.

    Other versions are never touched, so readers always find a complete table and
    a replayed batch gives the same version again.
    """
    before = read_version(rows.sparkSession, path, schema, batch_id)
    kept = before.join(changed.select(*keys).distinct(), list(keys), "left_anti")
    write_version(kept.unionByName(rows), path, batch_id)


def run_until_drained(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop.

    Progress and state are checkpointed, so running it again later picks up
    only files that arrived in between.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    query.stop()
