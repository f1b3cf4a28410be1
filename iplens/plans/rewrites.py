"""The range file and both logs written anew, corrected or with what the others know.

* :func:`extended_ranges` adds to the range file the single addresses that it
  lacks and the ad log locates without contradiction.
* :func:`located_views` gives every page view the city and region of its range.
* :func:`views_by_own_day` puts every page view once into the daily directory of
  the day it happened.
* :func:`publish_disjoint_ranges` writes a range file whose ranges don't overlap.
* The ad log with missing locations filled in, and a page-view log for outside
  readers, come from :mod:`iplens.plans.ad_traffic` and :mod:`iplens.plans.visitors`.

The reports at the end write their result to a new folder under the session's
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long_strict
from iplens.functions.strings import csv_field
from iplens.operators.lineage import pin, work_folder
from iplens.operators.ranges import RangeIndex, best_covering_range, disjoint_ranges
from iplens.plans.ad_traffic import filled_locations
from iplens.plans.coverage import ip_view_counts
from iplens.plans.standard import CAP, MONTH, YEAR, ip_location_table, scan_month_rows, table
from iplens.plans.visitors import shareable_views
from iplens.sinks.files import write_daily_folders, write_table
from iplens.sources.ranges import parse_range_lines, range_line_rejects

SPREAD = 4096


def _csv_value(name: str) -> Column:
    """A CSV field, quoted where needed.  A line break would end the line, so it becomes a space."""
    value = F.regexp_replace(F.coalesce(F.col(name), F.lit("")), r"[\r\n]+", " ")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[",]'), quoted).otherwise(value)


def extended_ranges(lines: DataFrame, located: DataFrame, col: str = "value") -> DataFrame:
    """The valid range lines and a new line for each address that only ``located`` knows.

    ``located (ip, city_name, region_name)`` is an IP location table.  An address
    is added if no range covers it and all its spellings name the same city and
    region.  Returns ``line, ip_from, ip_to, city_name, region_name, is_new``;
    repeated lines count once, and reversed ranges stay although they cover nothing.
    """
    kept = parse_range_lines(lines.select(F.col(col).alias("value")).distinct()).where("is_valid").select(
        F.col("value").alias("line"), "ip_from", "ip_to", csv_field("value", 3).alias("city_name"), "region_name",
        F.lit(False).alias("is_new"),
    )
    names = F.struct("city_name", "region_name")
    addresses = (
        located.select(ipv4_to_long_strict("ip").alias("ip_from"), names.alias("names"))
        .where(F.col("ip_from").isNotNull())
        .groupBy("ip_from").agg(F.min("names").alias("names"), F.max("names").alias("other"))
        .where(F.col("names").eqNullSafe(F.col("other")))
    )
    lacking = RangeIndex.build(kept.select("ip_from", "ip_to")).flag(addresses, "ip_from").where(~F.col("covered"))
    new = lacking.select("ip_from", F.col("ip_from").alias("ip_to"), "names.city_name", "names.region_name")
    line = F.concat_ws(",", F.col("ip_from").cast("string"), F.col("ip_to").cast("string"), _csv_value("city_name"), _csv_value("region_name"))
    return kept.unionByName(new.withColumns({"line": line, "is_new": F.lit(True)}))


def publish_ranges(lines: DataFrame, located: DataFrame, out_root: str, col: str = "value") -> DataFrame:
    """Write the extended range file to ``<out_root>/ranges`` as text and the invalid lines to ``<out_root>/rejected``.

    Returns :func:`extended_ranges`, computed once for the file and the caller.
    """
    extended = pin(extended_ranges(lines, located, col), "extended-ranges")
    extended.select(F.col("line").alias("value")).write.mode("errorifexists").text(f"{out_root}/ranges")
    write_table(range_line_rejects(lines, col), f"{out_root}/rejected")
    return extended


def publish_disjoint_ranges(lines: DataFrame, out_root: str, col: str = "value") -> DataFrame:
    """Write the range file without overlaps to ``<out_root>/ranges`` and the invalid lines to ``<out_root>/rejected``.

    Each address keeps the city and region that a lookup gives it (:func:`disjoint_ranges`).  Lines are
    ``ip_from,ip_to,city_name,region_name``, without the names that are null.  Returns the new ranges.
    """
    valid = parse_range_lines(lines, col).where("is_valid").select("ip_from", "ip_to", csv_field("value", 3).alias("city_name"), "region_name")
    ranges = pin(disjoint_ranges(valid, ("region_name", "city_name")), "disjoint-ranges")
    names = [F.when(F.col(name).isNotNull(), _csv_value(name)) for name in ("city_name", "region_name")]
    line = F.concat_ws(",", F.col("ip_from").cast("string"), F.col("ip_to").cast("string"), *names)
    ranges.select(line.alias("value")).write.mode("errorifexists").text(f"{out_root}/ranges")
    write_table(range_line_rejects(lines, col), f"{out_root}/rejected")
    return ranges.select("ip_from", "ip_to", "city_name", "region_name")


def located_views(views: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Every row of ``views`` with ``city_name``, ``region_name`` and ``location_source`` of its range.

    ``ranges`` comes from :func:`extended_ranges`.  Of several ranges that cover an
    address, the one with the greatest start wins, then the smallest end, region
    and city.  Ranges are looked up once for each distinct address.  The places of
    very frequent addresses are broadcast, at most a thousand, and their views
    spread over all tasks, as are views without an address.
    """
    place = F.struct(
        F.col("region_name").isNull().alias("no_region"), "region_name", F.col("city_name").isNull().alias("no_city"), "city_name", "is_new"
    )
    index = RangeIndex.build(ranges.select("ip_from", "ip_to", place.alias("place")))
    counts = ip_view_counts(views, ip).where(F.col(ip).isNotNull())
    found = pin(best_covering_range(counts, ip, index, "place", keep=("views",)), "located-ips")
    total = found.agg(F.sum("views")).first()[0] or 0
    is_hot = F.col("views") * 1000 > total
    hot = F.broadcast(found.where(is_hot).select(ip, F.col("place").alias("_hot_place"), F.lit(True).alias("_is_hot")))
    rest = found.where(~is_hot).select(ip, "place", F.lit(0).alias("_spread"))
    apart = F.col("_is_hot").isNotNull() | F.col(ip).isNull()
    spread = F.when(apart, F.pmod(F.xxhash64(*views.columns), F.lit(SPREAD)).cast("int") + 1).otherwise(0)
    joined = views.join(hot, ip, "left").withColumn("_spread", spread).join(rest, [ip, "_spread"], "left")
    chosen = joined.withColumn("_place", F.coalesce("_hot_place", "place"))
    source = F.when(F.col("_place.is_new"), "ad_log").when(~F.col("_place.is_new"), "range_file")
    return chosen.select(*views.columns, "_place.city_name", "_place.region_name", source.alias("location_source"))


def views_by_own_day(views: DataFrame, ts: str = "view_time", dir_col: str = "log_dir") -> DataFrame:
    """Every view once, with the directory name of its UTC day; views without a time keep their directory."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    name = F.translate(day.cast("string"), "-", "_")
    return views.withColumn(dir_col, F.coalesce(name, F.col(dir_col))).distinct()


def _in_folders(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` in one folder per directory name and read them back."""
    out = f"{work_folder(rows.sparkSession, purpose)}/log"
    write_daily_folders(rows, out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)


def extended_ip_ranges(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, cap: int = CAP) -> DataFrame:
    """The range file with the addresses that the month's ad log adds."""
    located = ip_location_table(spark, root, year, month, cap)
    return publish_ranges(table(spark, root, "ip_range_lines"), located, work_folder(spark, "range-file")).drop("line")


def located_page_views(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, cap: int = CAP) -> DataFrame:
    """The month's page views, each with its city and region from the range file or else the ad log."""
    ranges = pin(extended_ranges(table(spark, root, "ip_range_lines"), ip_location_table(spark, root, year, month, cap)), "extended-ranges")
    return _in_folders(located_views(scan_month_rows(spark, root, year, month), ranges), "located-views")


def rebuilt_daily_log(spark: SparkSession, root: str) -> DataFrame:
    """The page-view log with each view once, in the directory of the day it happened."""
    return _in_folders(views_by_own_day(table(spark, root, "page_views")), "rebuilt-log")


def disjoint_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The range file without overlaps, each address with the one location that a lookup gives it."""
    return publish_disjoint_ranges(table(spark, root, "ip_range_lines"), work_folder(spark, "disjoint-ranges"))


def filled_ad_locations(spark: SparkSession, root: str) -> DataFrame:
    """The ad log with a city and region on each request, as far as its IP was ever located."""
    return _in_folders(filled_locations(table(spark, root, "dsp_log")), "filled-ads")


def shareable_page_views(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """A copy of the page-view log for outside readers.

    Visitors can be followed from one delivery to the next if the caller gives both the same ``secret``.
    Without one, a new secret is drawn for this delivery and forgotten.
    """
    return _in_folders(shareable_views(table(spark, root, "page_views"), secret or secrets.token_bytes(32)), "shareable-views")
