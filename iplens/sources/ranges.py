"""The IP range file: ``ip_from,ip_to[,city_name,region_name,country_code...]``.

The file is read as text lines.  A line is valid when, split at ``,`` with
trailing empty fields dropped, it has at least two fields and the first two
are each an optional sign followed by ASCII digits, within the signed 64-bit
range.  Nothing is trimmed, so blank lines, the header, quoted or padded
bounds and single numbers are invalid.  Later fields never affect validity.

Invalid lines are not silently skipped: :func:`split_range_lines` returns
them as a quarantine table beside the valid ranges.  Reversed ranges
(``ip_from > ip_to``) are valid lines that cover no address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.strings import csv_field



def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in a ``value`` column."""
    return spark.read.text(path)


def _bound(field: Column) -> tuple[Column, Column]:
    """(is a valid bound, its value): optional sign, ASCII digits, fits in 64 bits."""
    value = field.try_cast("bigint")
    shaped = F.translate(field, "+-0123456789", "") == ""
    return value.isNotNull() & shaped, value


def parse_range_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Annotate each line with ``is_valid``, ``ip_from``, ``ip_to`` and ``region_name``.

    Only the first two fields decide validity, and a non-empty second field
    always survives the dropping of trailing empty fields, so the line is
    split at most twice.  The checks use a cast and a character filter, no
    regular expression, which keeps them cheap wherever Spark inlines them.

    ``region_name`` is the fourth field of the line read as CSV with double
    quotes, so a quoted city holding a comma does not shift it; it is empty
    when the field is empty and null when the line has fewer fields.
    """
    head = F.split(F.col(col), ",", 3)
    ok_from, lo = _bound(F.get(head, 0))
    ok_to, hi = _bound(F.get(head, 1))
    valid = F.coalesce(ok_from & ok_to, F.lit(False))
    return lines.select(
        F.col(col).alias("value"),
        valid.alias("is_valid"),
        F.when(valid, lo).alias("ip_from"),
        F.when(valid, hi).alias("ip_to"),
        csv_field(col, 4).alias("region_name"),
    )


def split_range_lines(lines: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid ranges ``ip_from, ip_to, region_name``, rejected lines ``value``)."""
    parsed = parse_range_lines(lines, col)
    ranges = parsed.where("is_valid").select("ip_from", "ip_to", "region_name")
    rejects = parsed.where(~F.col("is_valid")).select("value")
    return ranges, rejects


def ranges_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Valid ranges ``ip_from, ip_to`` of a table of range-file lines, repeats kept."""
    return split_range_lines(lines, col)[0].select("ip_from", "ip_to")


def range_line_rejects(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines of the range file that fail validation, unchanged."""
    return split_range_lines(lines, col)[1]


def load_ip_ranges(spark: SparkSession, path: str, quarantine_out: str | None = None) -> DataFrame:
    """Read a range file as text and return its valid ranges ``ip_from, ip_to``.

    With ``quarantine_out`` the invalid lines are first written there as
    Parquet (the write fails if the folder exists).
    """
    ranges, rejects = split_range_lines(read_lines(spark, path))
    if quarantine_out:
        rejects.write.mode("errorifexists").parquet(quarantine_out)
    return ranges.select("ip_from", "ip_to")
