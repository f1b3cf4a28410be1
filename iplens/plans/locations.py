"""Derive a clean IP -> (city, region) table from noisy ad logs, and check it.

The job: take a month of ad-log rows, drop exact repeats (comparing every
column, so rows that differ only in an unrelated column stay separate), keep
rows passing the IP and location checks, drop every row of an IP string with
more than ``cap`` such rows, read city and region from the location, and keep
the ``(ip, region)`` keys without a conflict.

Shuffles: one for the whole-row ``distinct`` (with map-side deduplication;
the validity filter runs before it) and one aggregation by IP that yields
both the cap count and the surviving rows.  The per-key grouping that follows
reuses the IP partitioning.  A hot IP is aggregated map-side, never buffered
whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long
from iplens.operators.keys import count_by_key
from iplens.operators.locations import (
    capped_entries,
    check_ad_rows,
    location_table,
    resolve_locations,
    rows_within_cap,
    valid_ad_rows,
)
from iplens.operators.lineage import pin
from iplens.operators.ordering import dense_positions
from iplens.operators.ranges import RangeIndex, best_covering_range, coverage_totals
from iplens.sinks.files import write_location_csv, write_table
from iplens.sources.logs import read_binary_log, read_month


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows with exact repeats removed, comparing every column (nulls equal)."""
    return rows.distinct()


def valid_distinct_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows that pass the IP and location checks, plus ``ip_long``."""
    return valid_ad_rows(distinct_rows(rows))


def valid_location_rows(rows: DataFrame, copy_key: str | None = None) -> DataFrame:
    """The distinct valid rows the location job needs: ``ip, location, ip_long``, one per distinct row.

    Without ``copy_key`` this is :func:`valid_distinct_rows`, deduplicating
    on every column.  When the log guarantees that rows sharing
    ``copy_key`` are copies (a re-delivered request repeats its whole row),
    deduplicating ``(ip, location, copy_key)`` keeps exactly one row per
    distinct row while the shuffle carries three columns instead of all.
    """
    if copy_key is None:
        return valid_distinct_rows(rows).select("ip", "location", "ip_long")
    return valid_ad_rows(rows.select("ip", "location", copy_key).distinct()).select("ip", "location", "ip_long")


def rejects_by_reason(rows: DataFrame) -> DataFrame:
    """Distinct rows counted by the first check they fail: ``reason, n_rows``."""
    checked = check_ad_rows(distinct_rows(rows))
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows that fail a check, with all columns and their ``reason``."""
    return check_ad_rows(distinct_rows(rows)).where(F.col("reason") != "valid").drop("ip_long")


def ip_row_counts(valid: DataFrame) -> DataFrame:
    """Valid distinct rows per IP string: ``ip, n_rows``."""
    return count_by_key(valid, "ip", "n_rows")


def noisy_ips(valid: DataFrame, cap: int = 2) -> DataFrame:
    """IP strings with more than ``cap`` valid distinct rows: ``ip, n_rows``."""
    return ip_row_counts(valid).where(F.col("n_rows") > cap)


def once_seen_ips(valid: DataFrame) -> DataFrame:
    """IP strings with exactly one valid distinct row: ``ip``."""
    return ip_row_counts(valid).where(F.col("n_rows") == 1).select("ip")


def capped_rows(valid: DataFrame, cap: int = 2) -> DataFrame:
    """Valid rows of IPs with at most ``cap`` rows, each with its ``n_rows``."""
    return rows_within_cap(valid, cap, "ip", "n_rows")


def rows_sorted_by_ip(capped: DataFrame) -> DataFrame:
    """Capped rows numbered 1..N in ascending IP string order: ``pos, ip, src, location, request_id``."""
    numbered = dense_positions(capped.select("ip", "src", "location", "request_id"), [F.col("ip").asc()])
    return numbered.select("pos", "ip", "src", "location", "request_id")


def resolved_keys(valid: DataFrame, cap: int = 2) -> DataFrame:
    """Every ``(ip, region_name)`` key of the capped rows with its counts and flags."""
    return resolve_locations(capped_entries(valid, cap))


def ip_location_table(valid: DataFrame, cap: int = 2, conflict: str = "any_repeat") -> DataFrame:
    """``ip, city_name, region_name`` from valid distinct rows."""
    return location_table(resolved_keys(valid, cap), conflict)


def location_conflicts(valid: DataFrame, cap: int = 2) -> DataFrame:
    """Conflicting keys with the cities seen: ``ip, region_name, n_rows, cities``."""
    return resolved_keys(valid, cap).where("is_conflict").select("ip", "region_name", "n_rows", "cities")


def location_key_count(valid: DataFrame, cap: int = 2) -> DataFrame:
    """One row: ``keys``, ``conflicts``, ``output_rows`` and ``noisy_ips``."""
    resolved = resolved_keys(valid, cap)
    noisy = noisy_ips(valid, cap).select(F.count(F.lit(1))).scalar()
    return resolved.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if("is_conflict").cast("bigint").alias("conflicts"),
        F.count_if(~F.col("is_conflict")).cast("bigint").alias("output_rows"),
    ).withColumn("noisy_ips", noisy)


def location_table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or with a changed city between two location tables.

    Returns ``ip, region_name, change, old_city, new_city``.
    """
    o = old.select("ip", "region_name", F.col("city_name").alias("old_city"), F.lit(True).alias("_in_old"))
    n = new.select("ip", "region_name", F.col("city_name").alias("new_city"), F.lit(True).alias("_in_new"))
    both = o.join(n, ["ip", "region_name"], "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~F.col("old_city").eqNullSafe(F.col("new_city")), "changed")
    )
    return both.select("ip", "region_name", change.alias("change"), "old_city", "new_city").where(
        F.col("change").isNotNull()
    )


def ad_ip_coverage(valid: DataFrame, ranges: DataFrame | RangeIndex) -> DataFrame:
    """Coverage of valid ad rows by range: one row of totals.

    ``total_rows, covered_rows, distinct_ips, unknown_ips, coverage_pct``;
    IP strings are the keys, so two spellings of one address count apart.
    """
    index = ranges if isinstance(ranges, RangeIndex) else RangeIndex.build(ranges)
    per_ip = valid.groupBy("ip", "ip_long").agg(F.count(F.lit(1)).alias("views"))
    flagged = index.flag(per_ip, "ip_long")
    return flagged.agg(*coverage_totals("ip", "views"), F.count(F.lit(1)).alias("distinct_ips")).select(
        "total_rows", "covered_rows", "distinct_ips", "unknown_ips", "coverage_pct"
    )


def location_range_agreement(table: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compare the location table's regions with the range file's, per region.

    Returns ``region_name, rows, in_range_rows, agree_rows``.  Each row's
    range is chosen as in the coverage jobs (greatest start, smallest end,
    smallest region).
    """
    keyed = table.select("ip", "region_name", ipv4_to_long("ip").alias("ip_long"))
    index = RangeIndex.build(ranges.select("ip_from", "ip_to", F.col("region_name").alias("range_region")))
    placed = best_covering_range(keyed, "ip_long", index, "range_region", keep=("ip", "region_name"),
                                 found="in_range")
    return placed.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("in_range").cast("bigint").alias("in_range_rows"),
        F.count_if(F.col("range_region") == F.col("region_name")).cast("bigint").alias("agree_rows"),
    )


def run_ip_location_table(
    spark: SparkSession,
    log_path: str,
    year: int,
    month: int,
    run_date: _dt.date,
    out_root: str,
    cap: int = 2,
    conflict: str = "any_repeat",
    quarantine_out: str | None = None,
    copy_key: str | None = None,
    daily_dirs: bool = False,
) -> str:
    """Monthly location job from files to files; returns the CSV path written.

    Reads only the month's rows, optionally writes rejected rows with their
    reason to ``quarantine_out``, and writes the dated CSV under ``out_root``.
    ``copy_key`` names a column that identifies copies, if the log has one
    (see :func:`valid_location_rows`); ``daily_dirs`` reads
    ``<log_path>/yyyy_MM_dd`` folders instead of one table.
    """
    rows = read_month(spark, log_path, year, month, daily_dirs)
    if quarantine_out:
        write_table(rejected_rows(rows), quarantine_out)
    table = ip_location_table(valid_location_rows(rows, copy_key), cap, conflict)
    return write_location_csv(table, out_root, run_date)


def run_binary_day_location_table(
    spark: SparkSession,
    path: str,
    run_date: _dt.date,
    out_root: str,
    cap: int = 2,
    conflict: str = "any_repeat",
    copy_key: str | None = None,
) -> str:
    """Location job over one day's file with binary strings; returns the CSV path."""
    rows = read_binary_log(spark, path)
    table = ip_location_table(valid_location_rows(rows, copy_key), cap, conflict)
    return write_location_csv(table, out_root, run_date)


def run_ad_rejects(
    spark: SparkSession,
    log_path: str,
    year: int,
    month: int,
    quarantine_out: str,
    daily_dirs: bool = False,
) -> dict[str, int]:
    """Check a month of ad rows: write rejected rows with their reason, return counts by reason.

    The checked rows are pinned once, so the quarantine write and the counts
    read the log a single time.
    """
    rows = read_month(spark, log_path, year, month, daily_dirs)
    checked = pin(check_ad_rows(distinct_rows(rows)), "ad-checks")
    write_table(checked.where(F.col("reason") != "valid").drop("ip_long"), quarantine_out)
    counts = checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    return {r["reason"]: r["n_rows"] for r in counts.collect()}
