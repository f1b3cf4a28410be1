"""Writers for the job outputs: unknown-IP text folders, dated location CSVs,
quarantine tables.

Every writer runs one distributed write; nothing is collected to the Spark
driver.  Write errors are raised, never swallowed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# English month names, upper case, as used in the dated CSV file names.
MONTH_NAMES = (
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
)

LOCATION_HEADER = ("ip", "city_name", "region_name")


def write_numbers_as_text(df: DataFrame, col: str, path: str) -> None:
    """Write one decimal number per line into a new text folder.

    Fails if ``path`` already exists, so an earlier result is never replaced.
    """
    df.select(F.col(col).cast("string").alias("value")).write.mode("errorifexists").text(path)


def dated_csv_name(run_date: _dt.date, prefix: str = "ipgoogle") -> str:
    """``<prefix>_<day>_<MONTH>_<year>.csv`` with an unpadded day."""
    return f"{prefix}_{run_date.day}_{MONTH_NAMES[run_date.month - 1]}_{run_date.year}.csv"


def write_location_csv(df: DataFrame, root: str, run_date: _dt.date, prefix: str = "ipgoogle") -> str:
    """Write ``ip, city_name, region_name`` as CSV under the dated name and return its path.

    The output has a header, CRLF line ends, double quotes escaped by
    doubling and values written untrimmed; an existing output of the same
    name is replaced.  Spark writes it as a folder of part files.
    """
    path = f"{root.rstrip('/')}/{dated_csv_name(run_date, prefix)}"
    (
        df.select(*LOCATION_HEADER)
        .write.mode("overwrite")
        .option("header", True)
        .option("lineSep", "\r\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_location_csv(spark, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_location_csv`."""
    return (
        spark.read.option("header", True)
        .option("lineSep", "\r\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("ip STRING, city_name STRING, region_name STRING")
        .csv(path)
    )


def write_daily_folders(df: DataFrame, path: str, dir_col: str = "log_dir") -> None:
    """Write a log with one folder ``day=<name>`` per directory name, a large day as several files.

    The files keep ``dir_col`` too, so every name reads back exactly as it was.
    """
    df.withColumn("day", F.col(dir_col)).hint("rebalance", "day").write.partitionBy("day").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a quarantine or result table as Parquet."""
    df.write.mode(mode).parquet(path)
