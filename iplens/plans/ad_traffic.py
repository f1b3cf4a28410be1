"""Requests of the ad log over time: bursts per IP, the reach of campaigns, and missing locations filled in.

Copies of a request share its ``request_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long, is_public_ipv4
from iplens.functions.locations import city_of, location_parts, region_of
from iplens.plans.standard import table

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
SPREAD = 4096


def request_bursts(log: DataFrame, minutes: int = 60) -> DataFrame:
    """For each IP its ``requests``, the most of them within ``minutes``, and when that window opens.

    Every request opens a window.  Time is cut into slots of one window's length, so a window covers the
    rest of its own slot and the beginning of the next; both counts come from running sums within
    slots.  No task sees more of a busy IP than the requests of two slots.
    """
    length = minutes * MINUTE
    times = (
        log.where("ip <> ''").select("ip", F.unix_micros("event_time").alias("at"), "request_id").distinct()
        .groupBy("ip", "at").agg(F.count(F.lit(1)).alias("n"))
    )
    slot = F.floor(F.col("at") / length)
    arrival = F.struct(slot.alias("slot"), F.col("at").alias("place"), F.col("n").alias("n"))
    window_end = F.struct((slot + 1).alias("slot"), (F.col("at") + length).alias("place"), F.lit(0).cast("bigint").alias("n"))
    events = times.select("ip", "at", F.explode(F.array(arrival, window_end)).alias("event")).select("ip", "at", "event.*")
    in_slot = Window.partitionBy("ip", "slot")
    # A window's end comes before arrivals at the same time, which it leaves out.
    before = F.coalesce(F.sum("n").over(in_slot.orderBy("place", "n").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.when(F.col("n") > 0, F.sum("n").over(in_slot) - before).otherwise(before)
    windows = events.withColumn("inside", inside).groupBy("ip", "at").agg(F.sum("inside").alias("inside"), F.sum("n").alias("n"))
    fullest = F.max(F.struct("inside", (-F.col("at")).alias("earliest")))
    return windows.groupBy("ip").agg(F.sum("n").alias("requests"), fullest.alias("peak")).select(
        "ip", "requests", F.col("peak.inside").alias("peak_requests"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start")
    )


def daily_reach(log: DataFrame) -> DataFrame:
    """Per campaign and UTC day its requests, the IPs it meets for the first time and all met so far.

    Null and empty IPs count as requests only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / DAY).cast("int"))
    requests = log.select("campaign_id", F.nullif("ip", F.lit("")).alias("ip"), day.alias("day"), "request_id").distinct()
    met = requests.groupBy("campaign_id", "ip", "day").agg(F.count(F.lit(1)).alias("n"))
    # One row per day, so even the null IP is a short partition.
    first_day = F.min("day").over(Window.partitionBy("campaign_id", "ip"))
    days = met.withColumn("is_new", F.col("ip").isNotNull() & (F.col("day") == first_day)).groupBy("campaign_id", "day").agg(
        F.sum("n").alias("requests"), F.count_if("is_new").alias("new_ips")
    )
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("reach", F.sum("new_ips").over(so_far))


def filled_locations(log: DataFrame) -> DataFrame:
    """Every request once, with ``city_name``, ``region_name`` and ``location_source``: ``own``, ``same_ip`` or null.

    A request without a usable location takes that of the same IP's latest located request up to its own
    time, else of the earliest after it; of several at one time, the smallest ``request_id`` counts.  Private and
    unreadable IPs are shared by many, so their requests keep only what they say themselves.

    The log is cut by IP and day.  Each day also gets the nearest located request before and after it, found
    through one row per IP and day, so a busy IP is spread over as many tasks as it has days.
    """
    parts = location_parts("location")
    region = F.nullif(region_of(parts), F.lit(""))
    place = F.when((F.size(parts) >= 2) & region.isNotNull(), F.struct(city_of(parts).alias("city_name"), region.alias("region_name")))
    at = F.unix_micros("event_time")
    # Requests that take nothing from others are dealt out evenly.
    spread = F.when(is_public_ipv4(ipv4_to_long("ip")), F.lit(-1)).otherwise(F.pmod(F.xxhash64("request_id"), F.lit(SPREAD)))
    marked = log.withColumns({"_at": at, "_day": F.floor(at / DAY), "_place": place, "_spread": spread.cast("int")})

    latest = F.min(F.when(F.col("_place").isNotNull(), F.struct((-F.col("_at")).alias("back"), "request_id", "_at", "_place")))
    earliest = F.min(F.when(F.col("_place").isNotNull(), F.struct("_at", "request_id", "_place")))
    days = marked.where("_spread = -1").groupBy("ip", "_day").agg(
        latest.alias("latest"), earliest.alias("earliest"), F.bool_or(F.col("_place").isNull()).alias("lacks")
    )
    others = lambda order: Window.partitionBy("ip").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before, after = F.last("latest", True).over(others(F.asc("_day"))), F.last("earliest", True).over(others(F.desc("_day")))
    guest = lambda name: F.when(F.col(name).isNotNull(), F.struct(f"{name}._at", f"{name}.request_id", f"{name}._place"))
    guests = (
        days.withColumns({"before": before, "after": after}).where("lacks")
        .select("ip", "_day", F.explode(F.array_compact(F.array(guest("before"), guest("after")))).alias("near"))
        .select("ip", "_day", "near.*", F.lit(-1).alias("_spread"), F.lit(True).alias("_guest"))
    )

    together = marked.withColumn("_guest", F.lit(False)).unionByName(guests, allowMissingColumns=True)
    one_day = Window.partitionBy("ip", "_day", "_spread")
    unplaced, last_first = F.col("_place").isNull(), F.desc("request_id")
    earlier = F.last("_place", True).over(one_day.orderBy("_at", unplaced, last_first))
    later = F.last("_place", True).over(one_day.orderBy(F.desc("_at"), unplaced, last_first))
    found = (
        together.repartition("ip", "_day", "_spread").distinct()
        .withColumn("_near", F.when(F.col("_spread") == -1, F.coalesce(earlier, later))).where("NOT _guest")
        .withColumn("_taken", F.coalesce("_place", "_near"))
    )
    source = F.when(~unplaced, "own").when(F.col("_near").isNotNull(), "same_ip")
    return found.select(*log.columns, "_taken.city_name", "_taken.region_name", source.alias("location_source"))


def ad_request_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The busiest 60 minutes of every IP in the ad log."""
    return request_bursts(table(spark, root, "dsp_log"))


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """How the reach of each ad campaign builds up day by day."""
    return daily_reach(table(spark, root, "dsp_log"))
