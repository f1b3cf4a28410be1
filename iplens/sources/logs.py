"""Readers for the Parquet logs: whole tables, one month, binary-string files.

Two layouts are supported for a month scan:

* a table that carries the directory name in a column (``log_dir``), where the
  month rule becomes a filter Parquet pushes down to row-group statistics;
* a root folder with one child directory per day (``<root>/yyyy_MM_dd``),
  where the month rule becomes a path glob, so other months are never listed
  or opened.

Both read only the month's data and keep every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from iplens.functions.dirs import in_month, month_prefix


class EmptyMonthError(LookupError):
    """Raised when the month rule selects no directory."""


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet paths as one table."""
    return spark.read.parquet(*paths)


def select_month(log: DataFrame, year: int, month: int, dir_col: str = "log_dir") -> DataFrame:
    """Rows of ``log`` whose directory name the month rule selects."""
    return log.where(in_month(dir_col, year, month))


def scan_month(
    spark: SparkSession,
    path: str,
    year: int,
    month: int,
    dir_col: str = "log_dir",
    require_rows: bool = False,
) -> DataFrame:
    """One month of a log table whose rows name their daily directory.

    The month rule is an equality-or-prefix filter on ``dir_col``: Parquet
    skips row groups whose statistics exclude it, and a table partitioned by
    ``dir_col`` (``.../log_dir=2018_07_01/``) skips whole partitions.  With
    ``require_rows`` an empty month raises :class:`EmptyMonthError`; the
    check reads only the directory column and stops at the first row found.
    """
    rows = select_month(spark.read.parquet(path), year, month, dir_col)
    if require_rows and rows.select(dir_col).isEmpty():
        raise EmptyMonthError(f"no {month_prefix(year, month)} directory in {path}")
    return rows


def scan_month_dirs(spark: SparkSession, root: str, year: int, month: int, dir_col: str = "log_dir") -> DataFrame:
    """One month of a log stored as ``<root>/yyyy_MM_dd`` directories.

    Only the month's children are listed: ``yyyy_MM`` itself and every
    ``yyyy_MM_*``.  The name of the directory each row came from is added as
    ``dir_col``.  A month without any directory fails with Spark's
    path-not-found error.
    """
    prefix = month_prefix(year, month)
    pattern = f"{root.rstrip('/')}/{{{prefix},{prefix}_*}}"
    rows = spark.read.parquet(pattern)
    return rows.withColumn(dir_col, F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))


def decode_binary_strings(df: DataFrame) -> DataFrame:
    """Turn every binary column into a UTF-8 string column.

    Invalid byte sequences become U+FFFD; nulls stay null; other columns are
    unchanged.  This is what ``spark.sql.parquet.binaryAsString`` does for
    files written without string annotations, but per DataFrame rather than
    per session.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, BinaryType):
            cols.append(F.make_valid_utf8(F.col(field.name).cast("string")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_binary_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log whose strings are stored as plain binary, as text."""
    return decode_binary_strings(spark.read.parquet(path))


def read_month(spark: SparkSession, path: str, year: int, month: int, daily_dirs: bool = False,
               dir_col: str = "log_dir") -> DataFrame:
    """One month of a log in either layout; an empty month is an error.

    ``daily_dirs`` selects the ``<path>/yyyy_MM_dd`` layout (a path glob);
    otherwise ``path`` is one table whose rows name their directory in
    ``dir_col`` (a pushed-down filter).
    """
    if daily_dirs:
        return scan_month_dirs(spark, path, year, month, dir_col)
    return scan_month(spark, path, year, month, dir_col, require_rows=True)
