"""Top-k reports, previews and dense positions over a total order.

Top-k and preview use ``orderBy(...).limit(k)``, which Spark runs as a
distributed take-ordered: every task keeps its own best k and only those
reach the final merge, so the limit is the feature, not a row cap on the
input.  Numbering the few kept rows needs no shuffle of the input.

Dense positions over a whole sorted table (``1..N`` without gaps) are found
without a single-task window: the table is range-partitioned by the sort
key, rows are numbered within each partition, and each partition's offset is
the number of rows in the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iplens.functions.strings import cut_cell
from iplens.operators.lineage import pin


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (all if fewer), numbered 1.. in ``rank``.

    ``order`` must be a total order for the result to be unique.
    """
    kept = df.orderBy(*order).limit(k)
    # Numbering runs over the k kept rows only.
    return kept.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, order: Sequence[Column], n: int, width: int | None, cut: Sequence[str],
            pos: str = "pos") -> DataFrame:
    """First ``n`` rows in ``order`` with the ``cut`` columns shortened to ``width``."""
    shown = top_k(df, order, n, pos)
    if width is not None:
        for c in cut:
            shown = shown.withColumn(c, cut_cell(c, width))
    return shown


def dense_positions(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number all rows of ``df`` 1..N in ``order``; ties are numbered in any order.

    The sorted, locally numbered rows are pinned (see
    :mod:`iplens.operators.lineage`), so the per-partition counts and the
    numbering come from the same materialised copy even if tasks are retried.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    pinned = pin(sorted_rows, "positions")
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so the running offset is over a handful of rows.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        pinned.join(F.broadcast(offsets), "_part")
        .withColumn(pos, (F.col("_offset") + within + 1).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
