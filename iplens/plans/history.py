"""Reports on the ad log over months and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.locations import location_parts, region_of
from iplens.operators.locations import capped_entries, location_table, resolve_locations, valid_ad_rows
from iplens.plans.standard import CAP, MONTH, YEAR, table
from iplens.sources.logs import select_month

# A directory of any month: yyyy_MM, alone or followed by "_" and more.
MONTH_OF_DIRECTORY = r"^([0-9]{4}_(?:0[1-9]|1[0-2]))(?:_|\z)"


def location_history(log: DataFrame, cap: int = 2, copy_key: str | None = None, dir_col: str = "log_dir") -> DataFrame:
    """For each ``(ip, region_name)``, the months whose location table holds it: ``months``, ``city_changed``.

    The location table's rules apply within each month, for all months in one
    pass: an IP of one month is the key that they count by.  ``copy_key`` names a
    column shared only by copies of a row, so that fewer columns are shuffled.
    """
    rows = log.withColumn("_month", F.regexp_extract(dir_col, MONTH_OF_DIRECTORY, 1)).where("_month != ''")
    if copy_key:
        rows = rows.select("_month", "ip", "location", copy_key)
    valid = valid_ad_rows(rows.distinct()).select(F.struct("_month", "ip").alias("month_ip"), "location")
    held = location_table(resolve_locations(capped_entries(valid, cap, ip="month_ip")))
    return (
        held.select("ip.ip", "ip._month", "region_name", "city_name")
        .groupBy("ip", "region_name")
        .agg(
            F.array_sort(F.collect_set("_month")).alias("months"),
            (~F.min("city_name").eqNullSafe(F.max("city_name"))).alias("city_changed"),
        )
    )


def campaign_regions(rows: DataFrame, copy_key: str | None = None) -> DataFrame:
    """Requests, distinct IPs and mean bid per campaign and region, and per campaign with ``is_total``.

    Rows without a usable region form the null region; empty IPs are not counted.
    """
    if copy_key:
        rows = rows.select("campaign_id", "ip", "location", "bid_price", copy_key)
    parts = location_parts("location")
    region = F.when(F.size(parts) >= 2, F.nullif(region_of(parts), F.lit("")))
    placed = rows.distinct().select("campaign_id", region.alias("region_name"), F.nullif("ip", F.lit("")).alias("ip"), "bid_price")
    campaign, area = F.col("campaign_id"), F.col("region_name")
    return (
        placed.groupingSets([[campaign, area], [campaign]], campaign, area)
        .agg(
            (F.grouping("region_name") == 1).alias("is_total"),
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("distinct_ips"),
            F.avg("bid_price").alias("avg_bid"),
        )
    )


def ip_location_history(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """In which months each IP and region stood in the location table, over the whole ad log."""
    # The ad log promises that rows sharing a request_id are copies of one row.
    return location_history(table(spark, root, "dsp_log"), cap, copy_key="request_id")


def campaign_region_report(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """One month's requests, distinct IPs and mean bid of each campaign by region."""
    return campaign_regions(select_month(table(spark, root, "dsp_log"), year, month), copy_key="request_id")
