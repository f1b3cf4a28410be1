"""How much page-view traffic comes from known IP ranges, and which IPs are unknown.

Every job starts from a log table (one month of it, or all of it) and the
valid ranges of the range file.  The log is aggregated to one row per
distinct IP before any range logic, with a map-side partial count, so a
gateway IP that carries a tenth of the traffic is one row by the time the
range join sees it.  Coverage is an existence join against the bucketed
range index (see :mod:`iplens.operators.ranges`): a row counts once however
many ranges cover its IP, and reversed ranges cover nothing.

Conventions shared by all jobs:

* ``total_rows`` counts every row, null IP included;
* ``covered_rows`` counts rows whose non-null IP lies in a range;
* ``unknown_ips`` counts distinct non-null IPs in no range;
* ``coverage_pct`` is ``100 * covered_rows / total_rows``, null with no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.dirs import dir_month_part, dir_year_part
from iplens.functions.ipv4 import block24_start
from iplens.operators.lineage import pin
from iplens.operators.ordering import preview, top_k
from iplens.operators.ranges import RangeIndex, best_covering_range, coverage_totals, nearest_ranges
from iplens.sinks.files import write_numbers_as_text, write_table
from iplens.sources.logs import read_month
from iplens.sources.ranges import read_lines, split_range_lines


def ip_view_counts(rows: DataFrame, ip: str = "ip", by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct IP (null IPs form one group): ``*by, ip, views``."""
    return rows.groupBy(*by, ip).agg(F.count(F.lit(1)).alias("views"))


def flag_ip_views(rows: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip",
                  by: Sequence[str] = ()) -> DataFrame:
    """``*by, ip, views, covered``: per-IP views with the coverage flag."""
    index = ranges if isinstance(ranges, RangeIndex) else RangeIndex.build(ranges)
    return index.flag(ip_view_counts(rows, ip, by), ip)


def coverage_summary(rows: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip",
                     by: Sequence[str] = ()) -> DataFrame:
    """Coverage totals, one row per group of ``by`` (one row overall without)."""
    flagged = flag_ip_views(rows, ranges, ip, by)
    totals = coverage_totals(ip, "views")
    return flagged.groupBy(*by).agg(*totals) if by else flagged.agg(*totals)


def coverage_by_dir_month(log: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip",
                          dir_col: str = "log_dir") -> DataFrame:
    """Coverage per ``(year_part, month_part)`` read from directory names.

    Names with fewer than two ``_``-separated parts are left out; parts are
    compared as strings, so ``7`` and ``07`` are different months.
    """
    tagged = log.select(
        dir_year_part(dir_col).alias("year_part"), dir_month_part(dir_col).alias("month_part"), ip
    ).where(F.col("year_part").isNotNull())
    return coverage_summary(tagged, ranges, ip, ("year_part", "month_part"))


def unknown_ip_views(rows: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip") -> DataFrame:
    """Distinct non-null IPs in no range, with their views: ``ip, views``."""
    flagged = flag_ip_views(rows, ranges, ip)
    return flagged.where(~F.col("covered") & F.col(ip).isNotNull()).select(ip, "views")


def covered_ip_views(rows: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip") -> DataFrame:
    """Distinct IPs inside at least one range, with their views: ``ip, views``."""
    return flag_ip_views(rows, ranges, ip).where("covered").select(ip, "views")


def unknown_ips(rows: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip") -> DataFrame:
    """Distinct non-null IPs in no range: ``ip``."""
    return unknown_ip_views(rows, ranges, ip).select(ip)


def unknown_ip_blocks(rows: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip") -> DataFrame:
    """Unknown IPs grouped by /24 block: ``block_start, unknown_ips, views``."""
    unknown = unknown_ip_views(rows, ranges, ip)
    return unknown.groupBy(block24_start(ip).alias("block_start")).agg(
        F.count(F.lit(1)).alias("unknown_ips"), F.sum("views").cast("bigint").alias("views")
    )


def top_ips_by_views(rows: DataFrame, k: int = 20, ip: str = "ip") -> DataFrame:
    """The ``k`` non-null IPs with most views: ``rank, ip, views, share``.

    Ties are broken by the smaller IP; ``share`` divides by all rows, null
    IPs included.
    """
    counts = ip_view_counts(rows, ip)
    # Counted from the rows, so the total needs no second count by IP.
    total = rows.select(F.count(F.lit(1))).scalar()
    best = top_k(counts.where(F.col(ip).isNotNull()), [F.col("views").desc(), F.col(ip).asc()], k)
    return best.select("rank", ip, "views", (F.col("views") / total).alias("share"))


def top_unknown_ips(rows: DataFrame, ranges: DataFrame | RangeIndex, k: int = 100, ip: str = "ip") -> DataFrame:
    """The ``k`` unknown IPs with most views: ``rank, ip, views``."""
    unknown = unknown_ip_views(rows, ranges, ip)
    return top_k(unknown, [F.col("views").desc(), F.col(ip).asc()], k).select("rank", ip, "views")


def views_by_range_region(rows: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Views and distinct IPs per region of the covering range: ``region_name, views, distinct_ips``.

    ``ranges`` carries ``ip_from, ip_to, region_name``.  A row's range is the
    covering one with the greatest start, then the smallest end, then the
    smallest region (nulls last); uncovered and null-IP rows fall in the
    null region.
    """
    counts = ip_view_counts(rows, ip)
    index = RangeIndex.build(ranges.select("ip_from", "ip_to", "region_name"))
    placed = best_covering_range(counts, ip, index, "region_name", keep=("views",))
    return placed.groupBy("region_name").agg(
        F.sum("views").cast("bigint").alias("views"), F.count(ip).alias("distinct_ips")
    )


def unknown_ip_nearest_range(rows: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Each unknown IP with the nearest range end below and start above it."""
    index = RangeIndex.build(ranges)
    unknown = unknown_ips(rows, index, ip)
    near = nearest_ranges(unknown, ip, ranges)
    return near.select(
        ip,
        "below_to",
        "above_from",
        (F.col(ip) - F.col("below_to")).alias("gap_below"),
        (F.col("above_from") - F.col(ip)).alias("gap_above"),
    )


def month_dirs(rows: DataFrame, dir_col: str = "log_dir") -> DataFrame:
    """Rows per selected directory: ``log_dir, n_rows``."""
    return rows.groupBy(dir_col).agg(F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_ips_by_dir(log: DataFrame, ip: str = "ip", dir_col: str = "log_dir",
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null IPs per directory."""
    return log.groupBy(dir_col).agg(F.approx_count_distinct(ip, rsd).cast("bigint").alias("approx_distinct_ips"))


def approx_unknown_ips_by_dir(log: DataFrame, ranges: DataFrame | RangeIndex, ip: str = "ip",
                              dir_col: str = "log_dir", rsd: float = 0.01) -> DataFrame:
    """Estimate of distinct unknown IPs per directory; coverage is decided exactly."""
    index = ranges if isinstance(ranges, RangeIndex) else RangeIndex.build(ranges)
    if index.broadcast:
        # Flag raw rows map-side against the broadcast index: no row shuffle at all.
        points = log.select(dir_col, ip)
    else:
        # A shuffled index join needs one row per (directory, IP) to stay skew-free.
        points = log.select(dir_col, ip).distinct()
    flagged = index.flag(points, ip)
    return flagged.groupBy(dir_col).agg(
        F.approx_count_distinct(F.when(~F.col("covered"), F.col(ip)), rsd).cast("bigint").alias("approx_unknown_ips")
    )


def heavy_ips(rows: DataFrame, share: float = 0.01, ip: str = "ip") -> DataFrame:
    """IPs carrying at least ``share`` of all rows: ``ip, approx_views``.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    IP and task), so every reported figure is within any error bound.
    """
    counts = ip_view_counts(rows, ip)
    # Counted from the rows, so the total needs no second count by IP.
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col(ip).isNotNull() & (F.col("views") >= F.lit(share) * total)).select(
        ip, F.col("views").alias("approx_views")
    )


def ip_view_quantiles(rows: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999), ip: str = "ip",
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of views per non-null IP: ``q, views``."""
    counts = ip_view_counts(rows, ip).where(F.col(ip).isNotNull())
    est = counts.agg(F.percentile_approx("views", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("views"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.views").cast("bigint").alias("views")
    )


def preview_rows(rows: DataFrame, n: int = 20, width: int = 100, order: str = "view_id",
                 columns: Sequence[str] = ("view_id", "log_dir", "ip", "url"), cut: Sequence[str] = ("url",)) -> DataFrame:
    """First ``n`` rows by ``order`` with long cells cut: ``pos, *columns``."""
    shown = preview(rows.select(*columns), [F.col(order).asc()], n, width, cut)
    return shown.select("pos", *columns)


def run_ip_coverage(
    spark: SparkSession,
    range_path: str,
    log_path: str,
    year: int,
    month: int,
    unknown_out: str | None = None,
    quarantine_out: str | None = None,
    daily_dirs: bool = False,
) -> dict:
    """Monthly coverage job from files to files.

    Reads the range file as text, writes its invalid lines to
    ``quarantine_out``, reads only the month's rows of the page-view log,
    and returns the totals; ``daily_dirs`` reads ``<log_path>/yyyy_MM_dd``
    folders instead of one table.  With ``unknown_out`` the unknown IPs are written
    there as text, one number per line; the per-IP table is pinned first, so
    the log is read once for both outputs.
    """
    ranges, rejects = split_range_lines(read_lines(spark, range_path))
    if quarantine_out:
        write_table(rejects, quarantine_out)
    rows = read_month(spark, log_path, year, month, daily_dirs)
    flagged = flag_ip_views(rows.select("ip"), ranges.select("ip_from", "ip_to"))
    if unknown_out:
        flagged = pin(flagged, "ip-views")
        write_numbers_as_text(flagged.where(~F.col("covered") & F.col("ip").isNotNull()), "ip", unknown_out)
    return flagged.agg(*coverage_totals("ip", "views")).first().asDict()
