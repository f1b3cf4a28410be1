"""From ad-log rows to an IP location table.

The steps, each a DataFrame-to-DataFrame function:

1. :func:`check_ad_rows` gives every row the first check it fails
   (``null_ip``, ``null_location``, ``one_part_location``, ``empty_ip``,
   ``bad_ip``, ``private_ip``) or ``valid``, plus the numeric ``ip_long``.
2. The cap: an IP string with more than ``cap`` distinct valid rows is noisy
   and all its rows go, even when they agree.
3. City and region come from the location parts; rows with no parts or an
   empty region count toward the cap but are not placed.
4. :func:`resolve_locations` groups by ``(ip, region_name)``; a key with more
   than one row is a conflict (``any_repeat``), or, under the
   ``city_differs`` rule, only a key whose rows name different cities.

Strings are compared exactly: nothing is trimmed, case and Unicode form are
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long, is_private_ipv4, is_public_ipv4
from iplens.functions.locations import city_of, location_parts, region_of
from iplens.operators.keys import exclude_frequent_keys

REASONS = ("null_ip", "null_location", "one_part_location", "empty_ip", "bad_ip", "private_ip", "valid")
CONFLICT_RULES = ("any_repeat", "city_differs")


def reject_reason(ip: Column, location: Column, ip_long: Column) -> Column:
    """The first failed check of an ad-log row, or ``valid``."""
    return (
        F.when(ip.isNull(), "null_ip")
        .when(location.isNull(), "null_location")
        .when(F.size(location_parts(location)) == 1, "one_part_location")
        .when(ip == "", "empty_ip")
        .when(ip_long.isNull(), "bad_ip")
        .when(is_private_ipv4(ip_long), "private_ip")
        .otherwise("valid")
    )


def check_ad_rows(rows: DataFrame, ip: str = "ip", location: str = "location") -> DataFrame:
    """Add ``ip_long`` and ``reason`` to every row."""
    with_long = rows.withColumn("ip_long", ipv4_to_long(ip))
    return with_long.withColumn("reason", reject_reason(F.col(ip), F.col(location), F.col("ip_long")))


def valid_ad_rows(rows: DataFrame, ip: str = "ip", location: str = "location") -> DataFrame:
    """Rows passing every check, with all their columns plus ``ip_long``.

    The filter mentions the IPv4 encoding once, so it stays cheap when Spark
    pushes it below a shuffle; ``ip_long`` is computed again only for the
    rows that pass.
    """
    ip_c, loc_c = F.col(ip), F.col(location)
    passes = (
        ip_c.isNotNull()
        & loc_c.isNotNull()
        & (F.size(location_parts(loc_c)) != 1)
        & (ip_c != "")
        & is_public_ipv4(ipv4_to_long(ip_c))
    )
    return rows.where(passes).withColumn("ip_long", ipv4_to_long(ip_c))


def with_city_region(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``n_parts``, ``city_name`` and ``region_name`` read from the location."""
    parts = location_parts(location)
    return df.select(
        "*",
        F.size(parts).cast("int").alias("n_parts"),
        city_of(parts).alias("city_name"),
        region_of(parts).alias("region_name"),
    )


def _placeable() -> Column:
    return F.col("region_name").isNotNull() & (F.col("region_name") != "")


def rows_within_cap(valid: DataFrame, cap: int = 2, ip: str = "ip", name: str = "n_rows") -> DataFrame:
    """Every row whose IP has at most ``cap`` rows, with all its columns and the IP's count.

    With ``cap <= 2`` the rows of an IP are recovered from one aggregation by
    IP: its count and the smallest and largest whole row (as a struct) are
    all of its rows when there are at most two.  A hot IP is thus reduced by
    partial aggregation in every task instead of being shuffled whole to one
    reducer for a join.  A larger cap counts per IP and joins the counts back.
    """
    if cap > 2:
        return exclude_frequent_keys(valid, ip, cap, name)
    columns = valid.columns
    whole = F.struct(*[F.col(c) for c in columns])
    per_ip = valid.groupBy(ip).agg(F.count(F.lit(1)).alias(name), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    rows = per_ip.where(F.col(name) <= cap).select(
        F.col(name), F.explode(F.when(F.col(name) == 1, F.array("_lo")).otherwise(F.array("_lo", "_hi"))).alias("_row")
    )
    return rows.select(*[F.col("_row")[c].alias(c) for c in columns], name)


def capped_entries(valid: DataFrame, cap: int = 2, ip: str = "ip", location: str = "location") -> DataFrame:
    """``(ip, city_name, region_name)`` of every valid row whose IP has at most ``cap`` rows.

    With ``cap <= 2`` one aggregation by IP is enough: an IP with at most two
    rows is fully described by the smallest and largest of its
    ``(region, city)`` pairs, so the count and the surviving pairs come out
    of the same partial-then-final aggregate and no row is joined back.  A
    larger cap counts per IP and joins the counts back to the rows.
    Placeable or not, every row counts toward the cap.
    """
    return counted_entries(valid, cap, ip, location).drop("n_rows")


def counted_entries(valid: DataFrame, cap: int = 2, ip: str = "ip", location: str = "location") -> DataFrame:
    """:func:`capped_entries`, each with the ``n_rows`` of its IP."""
    parts = location_parts(location)
    keyed = valid.select(
        F.col(ip).alias("ip"),
        F.struct(region_of(parts).alias("region_name"), city_of(parts).alias("city_name")).alias("loc"),
    )
    if cap <= 2:
        per_ip = keyed.groupBy("ip").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("loc").alias("lo"), F.max("loc").alias("hi")
        )
        pairs = F.when(F.col("n_rows") == 1, F.array("lo")).otherwise(F.array("lo", "hi"))
        rows = per_ip.where(F.col("n_rows") <= cap).select("ip", "n_rows", F.explode(pairs).alias("loc"))
    else:
        rows = exclude_frequent_keys(keyed, "ip", cap)
    return rows.select("ip", "loc.city_name", "loc.region_name", "n_rows")


def resolve_locations(entries: DataFrame) -> DataFrame:
    """Group placeable entries by ``(ip, region_name)``.

    Returns ``ip, region_name, city_name`` (smallest by code point),
    ``n_rows``, ``n_cities``, ``cities`` (distinct, ascending),
    ``is_conflict`` (more than one row) and ``cities_differ`` (more than one
    city).  Entries come from capped IPs, so each key has at most ``cap``
    rows and the city list stays small.
    """
    keys = entries.where(_placeable()).groupBy("ip", "region_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("city_name")).alias("cities"),
        F.min("city_name").alias("city_name"),
    )
    return keys.select(
        "ip",
        "region_name",
        "city_name",
        "n_rows",
        F.size("cities").cast("bigint").alias("n_cities"),
        "cities",
        (F.col("n_rows") > 1).alias("is_conflict"),
        (F.size("cities") > 1).alias("cities_differ"),
    )


def location_table(resolved: DataFrame, conflict: str = "any_repeat") -> DataFrame:
    """Non-conflicting keys of :func:`resolve_locations` as ``ip, city_name, region_name``."""
    if conflict not in CONFLICT_RULES:
        raise ValueError(f"conflict must be one of {CONFLICT_RULES}, not {conflict!r}")
    flag = "is_conflict" if conflict == "any_repeat" else "cities_differ"
    return resolved.where(~F.col(flag)).select("ip", "city_name", "region_name")
