"""Each building block of the jobs as a report over the standard tables.

These expose one step at a time (a filter, a keyed count, a join, a sink) on
July 2018 of the standard tables, so each can be inspected and tested on its
own.  Sink reports write to a new folder under the session's checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long, is_public_ipv4
from iplens.functions.locations import location_parts
from iplens.operators import keys, text
from iplens.operators.lineage import work_folder
from iplens.operators.locations import counted_entries
from iplens.plans import coverage as cov
from iplens.plans import locations as loc
from iplens.plans.standard import CAP, MONTH, YEAR, _location_rows, _month_views, _ranges, _valid_ads, table
from iplens.sinks.files import read_location_csv, write_location_csv, write_numbers_as_text
from iplens.sources.logs import select_month


def _month_ads(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    return select_month(table(spark, root, "dsp_log"), year, month)


def project_ip(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The month's page-view IPs as numbers and the ad log's as strings, one row each: ``ip, ip_text``."""
    views = _month_views(spark, root, year, month).select(F.col("ip"), F.lit(None).cast("string").alias("ip_text"))
    ads = _month_ads(spark, root, year, month).select(F.lit(None).cast("bigint").alias("ip"), F.col("ip").alias("ip_text"))
    return views.unionByName(ads)


def filter_nonempty_ip(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The month's ad rows whose IP is present and not empty."""
    return _month_ads(spark, root, year, month).where(F.col("ip").isNotNull() & (F.col("ip") != ""))


def filter_location_parts(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The month's ad rows whose location does not have exactly one part."""
    return _month_ads(spark, root, year, month).where(F.size(location_parts("location")) != 1)


def filter_public_ip(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The month's ad rows whose IP encodes to an address outside the private blocks, with ``ip_long``."""
    ads = _month_ads(spark, root, year, month)
    return ads.where(is_public_ipv4(ipv4_to_long("ip"))).withColumn("ip_long", ipv4_to_long("ip"))


def split_by_multiplicity(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Valid distinct ad rows of IPs seen once or twice, labelled: ``ip, location, request_id, multiplicity``."""
    capped = loc.capped_rows(_valid_ads(spark, root, year, month), 2)
    once = capped.where(F.col("n_rows") == 1).select("ip", "location", "request_id", F.lit("once").alias("multiplicity"))
    twice = capped.where(F.col("n_rows") == 2).select("ip", "location", "request_id", F.lit("twice").alias("multiplicity"))
    return once.unionByName(twice)


def range_semi_join(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Distinct page-view IPs of the month inside at least one range: ``ip``."""
    return cov.covered_ip_views(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root)).select("ip")


def exclude_frequent_keys(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                          cap: int = CAP) -> DataFrame:
    """Valid distinct ad rows of IPs with at most ``cap`` rows, by counting and joining back."""
    return keys.exclude_frequent_keys(_valid_ads(spark, root, year, month), "ip", cap)


def attach_key_count(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Every valid distinct ad row with its IP's number of rows, ``n_rows``."""
    return keys.attach_key_count(_valid_ads(spark, root, year, month), "ip")


def count_rows(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The month's page views: ``rows`` and ``rows_with_ip``."""
    return keys.count_rows(_month_views(spark, root, year, month), rows_with_ip=F.col("ip").isNotNull())


def distinct_keys(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Distinct page-view IPs of the month, null included once: ``ip``."""
    return _month_views(spark, root, year, month).select("ip").distinct()


def sql_count_by_key(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """``SELECT ip, count(ip) AS count ... GROUP BY ip`` over the valid distinct ad rows, in SQL."""
    return keys.count_non_null_by_key(_location_rows(spark, root, year, month), "ip", "count")


def count_keys(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, cap: int = CAP) -> DataFrame:
    """Exact distinct-key totals: ``words``, ``unknown_ips`` of the month and ``location_keys`` before conflicts."""
    words = text.vocabulary(table(spark, root, "text_lines")).select(F.col("vocabulary").alias("words"))
    unknown = cov.coverage_summary(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root))
    location_keys = loc.resolved_keys(_location_rows(spark, root, year, month), cap).agg(
        F.count(F.lit(1)).alias("location_keys")
    )
    return words.select(
        "words",
        unknown.select("unknown_ips").scalar().alias("unknown_ips"),
        location_keys.select("location_keys").scalar().alias("location_keys"),
    )


def union_location_classes(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Placeable location entries of IPs seen once and of IPs seen twice, merged.

    Returns ``ip, city_name, region_name, seen``.  One count per IP yields both
    classes with their entries, so nothing is split, joined or united again.
    """
    placeable = F.col("region_name").isNotNull() & (F.col("region_name") != "")
    entries = counted_entries(_location_rows(spark, root, year, month), 2).where(placeable)
    return entries.select("ip", "city_name", "region_name", F.col("n_rows").alias("seen"))


def write_unknown_ips(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Write the month's unknown IPs as a text folder and read them back: ``ip``."""
    out = f"{work_folder(spark, 'unknown-ips')}/unknown"
    write_numbers_as_text(cov.unknown_ips(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root)),
                          "ip", out)
    return spark.read.text(out).select(F.col("value").cast("bigint").alias("ip"))


def write_location_csv_report(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                              run_date: _dt.date = _dt.date(2018, 8, 5)) -> DataFrame:
    """Write the month's location table as the dated CSV and read it back: ``ip, city_name, region_name``."""
    table_rows = loc.ip_location_table(_location_rows(spark, root, year, month))
    path = write_location_csv(table_rows, work_folder(spark, "location-csv"), run_date)
    return read_location_csv(spark, path)
