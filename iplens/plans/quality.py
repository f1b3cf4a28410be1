"""Reach and delivery-quality reports built on the coverage and location jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long
from iplens.plans import locations as loc
from iplens.plans.coverage import ip_view_counts
from iplens.operators.ranges import RangeIndex
from iplens.plans.standard import CAP, MONTH, YEAR, _location_rows, _month_views, _ranges, table
from iplens.sources.logs import select_month


def location_table_reach(views: DataFrame, location_table: DataFrame, ip: str = "ip") -> DataFrame:
    """How much page-view traffic a derived location table can place.

    A view is placed when its numeric IP equals the lenient encoding of some
    IP string of the table.  Returns one row: ``total_rows``,
    ``placed_rows``, ``distinct_ips`` (non-null), ``placed_ips`` and
    ``placed_pct = 100 * placed_rows / total_rows`` (null without rows).
    Both sides are reduced to distinct IPs before the join.
    """
    counts = ip_view_counts(views.select(ip), ip)
    placed = location_table.select(ipv4_to_long("ip").alias("_placed")).where("_placed IS NOT NULL").distinct()
    joined = counts.join(placed, counts[ip] == placed["_placed"], "left")
    hit = F.col("_placed").isNotNull()
    total = F.coalesce(F.sum("views"), F.lit(0)).cast("bigint")
    placed_rows = F.coalesce(F.sum(F.when(hit, F.col("views"))), F.lit(0)).cast("bigint")
    return joined.agg(
        total.alias("total_rows"),
        placed_rows.alias("placed_rows"),
        F.count(ip).alias("distinct_ips"),
        F.count_if(hit).cast("bigint").alias("placed_ips"),
        F.try_divide(F.lit(100.0) * placed_rows, total.cast("double")).alias("placed_pct"),
    )


def lateness_by_dir(log: DataFrame, ts: str = "view_time", dir_col: str = "log_dir") -> DataFrame:
    """Rows per daily directory that arrived after their day.

    A directory named exactly ``yyyy_MM_dd`` with a real date has that date;
    other names have none.  Returns ``log_dir, rows, timed_rows`` (with a
    timestamp), ``late_rows`` (UTC day of the timestamp before the directory
    date) and ``max_late_days``; the last two are null for undated
    directories.
    """
    def dir_date(c):
        return F.when(c.rlike(r"^[0-9]{4}_[0-9]{2}_[0-9]{2}\z"), F.try_to_date(c, "yyyy_MM_dd"))

    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
    late_days = F.datediff(dir_date(F.col(dir_col)), day)
    per_dir = log.select(dir_col, late_days.alias("_late"), F.col(ts).isNotNull().alias("_timed")).groupBy(dir_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_timed").cast("bigint").alias("timed_rows"),
        F.count_if(F.col("_late") > 0).cast("bigint").alias("_late_rows"),
        F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("_max_late"),
    )
    dated = dir_date(F.col(dir_col)).isNotNull()
    return per_dir.select(
        dir_col,
        "rows",
        "timed_rows",
        F.when(dated, F.col("_late_rows")).alias("late_rows"),
        F.when(dated, F.coalesce(F.col("_max_late"), F.lit(0))).cast("int").alias("max_late_days"),
    )


def location_table_reach_report(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                                cap: int = CAP) -> DataFrame:
    """Share of the month's page views whose IP the month's location table places."""
    table_rows = loc.ip_location_table(_location_rows(spark, root, year, month), cap)
    return location_table_reach(_month_views(spark, root, year, month), table_rows)


def late_page_views_by_dir(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving page views per daily directory, over the whole log."""
    return lateness_by_dir(table(spark, root, "page_views"))


def unknown_ad_ips_by_source(valid: DataFrame, ranges: DataFrame | RangeIndex) -> DataFrame:
    """Per exchange, valid ad rows and distinct IP strings that no range covers.

    Returns ``src, rows, unknown_rows, unknown_ips``; a null exchange is its
    own group.  Rows are reduced to one per ``(src, ip)`` before the range
    test, so a busy IP is tested once per exchange.
    """
    index = ranges if isinstance(ranges, RangeIndex) else RangeIndex.build(ranges)
    per_ip = valid.groupBy("src", "ip", "ip_long").agg(F.count(F.lit(1)).alias("n"))
    flagged = index.flag(per_ip, "ip_long")
    unknown = ~F.col("covered")
    return flagged.groupBy("src").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_rows"),
        F.count_if(unknown).alias("unknown_ips"),
    )


def unknown_ad_ips_by_source_report(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Unknown ad traffic of the month per exchange, from the valid distinct ad rows."""
    rows = select_month(table(spark, root, "dsp_log"), year, month)
    valid = loc.valid_ad_rows(rows.select("ip", "src", "location", "request_id").distinct())
    return unknown_ad_ips_by_source(valid, _ranges(spark, root))
