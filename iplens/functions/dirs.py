"""Daily log directory names and the month rule.

Logs are stored in one directory per day, named ``yyyy_MM_dd``.  A month is
selected by splitting the name at ``_`` (trailing empty parts dropped) and
comparing part 1 with the four-digit year and part 2 with the zero-padded
month, as exact strings; the day is ignored.  ``2018_07``, ``2018_07_01`` and
``2018_07_3`` are July 2018, while ``2018_7_02`` and ``2018_070_1`` are not.

That rule is the same as "the name equals ``yyyy_MM`` or starts with
``yyyy_MM_``", which is what :func:`in_month` writes, because Parquet can
push an equality or prefix test down to row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from iplens.functions.strings import part, split_keep_inner


def month_prefix(year: int, month: int) -> str:
    """``yyyy_MM`` for a year and month."""
    if not (0 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"bad year/month: {year}/{month}")
    return f"{year:04d}_{month:02d}"


def in_month(log_dir: Column | str, year: int, month: int) -> Column:
    """True for directory names that the month rule selects."""
    c = F.col(log_dir) if isinstance(log_dir, str) else log_dir
    prefix = month_prefix(year, month)
    return (c == F.lit(prefix)) | c.startswith(prefix + "_")


def month_glob(root: str, year: int, month: int) -> list[str]:
    """Path globs matching exactly the month's daily directories under ``root``."""
    prefix = month_prefix(year, month)
    base = root.rstrip("/")
    return [f"{base}/{prefix}", f"{base}/{prefix}_*"]


def dir_year_part(log_dir: Column | str) -> Column:
    """Part 1 of the directory name, null when the name has fewer than two parts."""
    parts = split_keep_inner(log_dir, "_")
    return F.when(F.size(parts) >= 2, part(parts, 1))


def dir_month_part(log_dir: Column | str) -> Column:
    """Part 2 of the directory name, null when the name has fewer than two parts."""
    parts = split_keep_inner(log_dir, "_")
    return F.when(F.size(parts) >= 2, part(parts, 2))
