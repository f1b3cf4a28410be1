"""Visitors of the page-view log: their sessions, their households, and views that can be shared.

A visitor is a browser cookie (``guid``).  Repeated rows of the log count once,
except in the shareable copy, which keeps every row.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iplens.functions.ipv4 import block24_start
from iplens.operators.components import connected_components
from iplens.operators.keys import attach_key_count, exclude_frequent_keys
from iplens.operators.lineage import pin
from iplens.plans.standard import table

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _begins(start: Column, end_before: Column, minutes: int) -> Column:
    """1 where more than ``minutes`` lie between a view and the one before it, or there is none."""
    gap = F.unix_micros(start) - F.unix_micros(end_before)
    return F.coalesce((gap > minutes * MINUTE).cast("int"), F.lit(1))


def sessions(views: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits of each ``guid``: a view later than ``minutes`` after the one before it opens a new one.

    Views without a guid or time are left out.  Visits are first built within clock hours, so a
    cookie with very many views is spread over many tasks; then the few pieces of each guid are joined.
    """
    rows = (
        views.where("guid IS NOT NULL AND view_time IS NOT NULL")
        .select("guid", F.floor(F.unix_micros("view_time") / HOUR).alias("hour"), "view_time", "view_id", "ip", "url")
        .repartition("guid", "hour").distinct()
    )
    in_hour = Window.partitionBy("guid", "hour").orderBy("view_time", "view_id")
    view = F.struct("view_time", "view_id", "url")
    pieces = (
        rows.withColumn("opens", _begins(F.col("view_time"), F.lag("view_time").over(in_hour), minutes))
        .withColumn("piece", F.sum("opens").over(in_hour))
        .groupBy("guid", "hour", "piece")
        .agg(F.min(view).alias("entry"), F.max(view).alias("exit"), F.count(F.lit(1)).alias("views"), F.collect_set("ip").alias("ips"))
    )
    in_order = Window.partitionBy("guid").orderBy("entry.view_time")
    whole = (
        pieces.withColumn("opens", _begins(F.col("entry.view_time"), F.lag("exit.view_time").over(in_order), minutes))
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("guid", "session")
        .agg(
            F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("views").alias("views"),
            F.size(F.array_distinct(F.flatten(F.collect_list("ips")))).cast("bigint").alias("distinct_ips"),
        )
    )
    return whole.select(
        "guid", F.col("entry.view_time").alias("session_start"), F.col("exit.view_time").alias("session_end"), "views", "distinct_ips",
        F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"),
    )


def households(views: DataFrame, cap: int = 2) -> DataFrame:
    """``guid, household_id, n_guids``: cookies linked, however indirectly, by IPs that at most ``cap`` cookies used.

    Busier IPs are gateways and link nobody.  ``household_id`` is the smallest guid of the household.
    """
    seen = pin(views.where("guid IS NOT NULL").select("guid", "ip").distinct(), "seen-guids")
    quiet = exclude_frequent_keys(seen.where("ip IS NOT NULL"), "ip", cap)
    links = quiet.select(F.col("guid").alias("node"), F.min("guid").over(Window.partitionBy("ip")).alias("near"))
    homes = connected_components(links).select(F.col("node").alias("guid"), F.col("component").alias("household_id"))
    named = seen.select("guid").distinct().join(homes, "guid", "left").withColumn("household_id", F.coalesce("household_id", "guid"))
    return attach_key_count(pin(named, "households"), "household_id", "n_guids").select("guid", "household_id", "n_guids")


def shareable_views(views: DataFrame, secret: bytes) -> DataFrame:
    """Every row of ``views`` without full IP, cookie, query strings and browser.

    ``visitor`` stands in for the cookie: an HMAC under ``secret``, equal in every delivery made with the same
    secret.  It is computed in Python workers, as the secret would show up in plans and event logs if it were part of
    a Spark expression.  Each guid of a batch is hashed once.
    """

    @F.pandas_udf("string")
    def stand_in(guids: pd.Series) -> pd.Series:
        known = {guid: hmac.digest(secret, guid.encode(), "sha256").hex() for guid in guids.dropna().unique()}
        return pd.Series([known.get(guid) for guid in guids], dtype=object)

    address = lambda column: F.regexp_extract(column, r"\A[^?#]*", 0)
    return views.select(
        "view_id", "log_dir", "view_time", block24_start("ip").alias("ip_block"), stand_in(F.col("guid").cast("string")).alias("visitor"),
        address("url").alias("page"), address("referrer").alias("referring_page"), "duration_ms",
    )


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every browser cookie over the whole page-view log."""
    return sessions(table(spark, root, "page_views"))


def visitor_households(spark: SparkSession, root: str) -> DataFrame:
    """Households of browser cookies over the whole page-view log."""
    return households(table(spark, root, "page_views"))
