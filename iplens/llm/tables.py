"""Vocabulary files, comparable ids and pairs of blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOWEST_ID = -(2**63)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, whose size is bounded, read by Spark or from the caller's own disk."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def order_id(column: str | Column) -> Column:
    """An id that can be compared and joined: null counts as the lowest id."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(LOWEST_ID)).cast("bigint")


def given_id(column: str | Column) -> Column:
    """The id that :func:`order_id` came from."""
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column != LOWEST_ID, column)


def in_block_pairs(rows: DataFrame, row_id: str, group_rows: str, block_rows: int) -> DataFrame:
    """Copies of the rows of each group, such that any two rows meet in one pair of blocks.

    A group of ``group_rows`` rows is cut into blocks of about ``block_rows`` by
    the hash of ``row_id``.  Each row goes to every pair of blocks that holds its
    own (``block``): columns ``left`` and ``right``, with ``left <= right``.
    """
    blocks = F.ceil(F.col(group_rows) / block_rows).cast("int")
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .drop("other")
    )
