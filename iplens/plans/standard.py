"""Standard reports over a folder holding the standard tables.

The folder holds one Parquet table per name: ``page_views``, ``dsp_log``,
``dsp_day_binary``, ``ip_range_lines`` (the range file, one line per row in
``value``) and ``text_lines`` (``file_name, line_no, value``).  Each report
is a function of ``(spark, root)`` returning a lazy DataFrame, with the
usual parameters as keyword defaults: July 2018, a cap of two rows per IP,
top-k sizes of the operations dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.functions.ipv4 import ipv4_to_long, ipv4_to_long_strict
from iplens.operators import ranges as rng
from iplens.operators import text
from iplens.operators.locations import with_city_region
from iplens.plans import coverage as cov
from iplens.plans import locations as loc
from iplens.plans.text import DEFAULT_NEEDLES, top_words
from iplens.sources.logs import decode_binary_strings, scan_month, select_month
from iplens.sources.ranges import range_line_rejects as _rejects
from iplens.sources.ranges import split_range_lines

YEAR, MONTH, CAP = 2018, 7, 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the standard table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _ranges(spark: SparkSession, root: str, with_region: bool = False) -> DataFrame:
    valid, _ = split_range_lines(table(spark, root, "ip_range_lines"))
    return valid if with_region else valid.select("ip_from", "ip_to")


def _month_views(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    return select_month(table(spark, root, "page_views"), year, month)


def _valid_ads(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    return loc.valid_distinct_rows(select_month(table(spark, root, "dsp_log"), year, month))


def _location_rows(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    # The ad log promises that rows sharing a request_id are copies of one row.
    return loc.valid_location_rows(select_month(table(spark, root, "dsp_log"), year, month), copy_key="request_id")


def _binary_day(spark: SparkSession, root: str) -> DataFrame:
    return decode_binary_strings(table(spark, root, "dsp_day_binary"))


# --- range file ---------------------------------------------------------------------------

def load_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _ranges(spark, root)


def range_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _rejects(table(spark, root, "ip_range_lines"))


def merged_ranges(spark: SparkSession, root: str) -> DataFrame:
    return rng.merge_ranges(_ranges(spark, root))


def range_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return rng.overlapping_pairs(_ranges(spark, root))


# --- page-view coverage -------------------------------------------------------------------

def month_dirs(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.month_dirs(_month_views(spark, root, year, month))


def scan_month_rows(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return scan_month(spark, f"{root.rstrip('/')}/page_views.parquet", year, month, require_rows=True)


def page_view_ip_counts(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.ip_view_counts(_month_views(spark, root, year, month))


def ip_coverage_month(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.coverage_summary(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root))


def ip_coverage_all_dirs(spark: SparkSession, root: str) -> DataFrame:
    return cov.coverage_summary(table(spark, root, "page_views").select("ip"), _ranges(spark, root))


def ip_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    log = table(spark, root, "page_views").select("log_dir", "ip")
    return cov.coverage_summary(log, _ranges(spark, root), by=("log_dir",))


def ip_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return cov.coverage_by_dir_month(table(spark, root, "page_views"), _ranges(spark, root))


def unknown_ips_month(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.unknown_ips(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root))


def covered_ip_views(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.covered_ip_views(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root))


def top_ips_by_views(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, k: int = 20) -> DataFrame:
    return cov.top_ips_by_views(_month_views(spark, root, year, month).select("ip"), k)


def top_unknown_ips(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                    k: int = 100) -> DataFrame:
    return cov.top_unknown_ips(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root), k)


def unknown_ip_blocks(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.unknown_ip_blocks(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root))


def views_by_range_region(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.views_by_range_region(_month_views(spark, root, year, month).select("ip"),
                                     _ranges(spark, root, with_region=True))


def unknown_ip_nearest_range(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.unknown_ip_nearest_range(_month_views(spark, root, year, month).select("ip"), _ranges(spark, root))


def preview_rows(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, n: int = 20,
                 width: int = 100) -> DataFrame:
    return cov.preview_rows(_month_views(spark, root, year, month), n, width)


def approx_distinct_ips_by_day(spark: SparkSession, root: str) -> DataFrame:
    return cov.approx_distinct_ips_by_dir(table(spark, root, "page_views"))


def approx_unknown_ips_by_day(spark: SparkSession, root: str) -> DataFrame:
    return cov.approx_unknown_ips_by_dir(table(spark, root, "page_views"), _ranges(spark, root))


def approx_heavy_ips(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                     share: float = 0.01) -> DataFrame:
    return cov.heavy_ips(_month_views(spark, root, year, month).select("ip"), share)


def approx_ip_view_quantiles(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return cov.ip_view_quantiles(_month_views(spark, root, year, month).select("ip"))


# --- ad log and the location table --------------------------------------------------------

def encode_ipv4(spark: SparkSession, root: str) -> DataFrame:
    ips = table(spark, root, "dsp_log").select("ip").where(F.col("ip").isNotNull()).distinct()
    return ips.select("ip", ipv4_to_long("ip").alias("ip_long"))


def encode_ipv4_strict(spark: SparkSession, root: str) -> DataFrame:
    ips = table(spark, root, "dsp_log").select("ip").where(F.col("ip").isNotNull()).distinct()
    return ips.select("ip", ipv4_to_long_strict("ip").alias("ip_long"))


def extract_city_region(spark: SparkSession, root: str) -> DataFrame:
    locs = table(spark, root, "dsp_log").select("location").where(F.col("location").isNotNull()).distinct()
    return with_city_region(locs)


def distinct_dsp_rows(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return loc.distinct_rows(select_month(table(spark, root, "dsp_log"), year, month))


def valid_dsp_rows(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return _valid_ads(spark, root, year, month)


def dsp_rejects_by_reason(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return loc.rejects_by_reason(select_month(table(spark, root, "dsp_log"), year, month))


def decode_binary_log(spark: SparkSession, root: str) -> DataFrame:
    return _binary_day(spark, root)


def ip_row_counts(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return loc.ip_row_counts(_location_rows(spark, root, year, month))


def noisy_ips(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, cap: int = CAP) -> DataFrame:
    return loc.noisy_ips(_location_rows(spark, root, year, month), cap)


def once_seen_ips(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return loc.once_seen_ips(_location_rows(spark, root, year, month))


def capped_dsp_rows(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                    cap: int = CAP) -> DataFrame:
    return loc.capped_rows(_valid_ads(spark, root, year, month), cap)


def sort_by_ip(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH, cap: int = CAP) -> DataFrame:
    return loc.rows_sorted_by_ip(loc.capped_rows(_valid_ads(spark, root, year, month), cap))


def resolve_locations(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                      cap: int = CAP) -> DataFrame:
    return loc.resolved_keys(_location_rows(spark, root, year, month), cap).select(
        "ip", "region_name", "city_name", "n_rows", "n_cities", "is_conflict", "cities_differ"
    )


def location_conflicts(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                       cap: int = CAP) -> DataFrame:
    return loc.location_conflicts(_location_rows(spark, root, year, month), cap)


def location_key_count(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                       cap: int = CAP) -> DataFrame:
    return loc.location_key_count(_location_rows(spark, root, year, month), cap)


def ip_location_table(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                      cap: int = CAP) -> DataFrame:
    return loc.ip_location_table(_location_rows(spark, root, year, month), cap, "any_repeat")


def ip_location_table_city_differs(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                                   cap: int = CAP) -> DataFrame:
    return loc.ip_location_table(_location_rows(spark, root, year, month), cap, "city_differs")


def ip_location_table_binary_day(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    # The day file promises that rows sharing a request_id are copies of one row.
    rows = loc.valid_location_rows(_binary_day(spark, root), copy_key="request_id")
    return loc.ip_location_table(rows, cap, "any_repeat")


def location_table_changes(spark: SparkSession, root: str, year: int = YEAR, old_month: int = MONTH,
                           new_month: int = MONTH + 1, cap: int = CAP) -> DataFrame:
    old = loc.ip_location_table(_location_rows(spark, root, year, old_month), cap)
    new = loc.ip_location_table(_location_rows(spark, root, year, new_month), cap)
    return loc.location_table_changes(old, new)


def dsp_ip_coverage(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    return loc.ad_ip_coverage(_location_rows(spark, root, year, month), _ranges(spark, root))


def location_range_agreement(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                             cap: int = CAP) -> DataFrame:
    table_rows = loc.ip_location_table(_location_rows(spark, root, year, month), cap)
    return loc.location_range_agreement(table_rows, _ranges(spark, root, with_region=True))


# --- text ---------------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "text_lines")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(_lines(spark, root))


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return text.vocabulary(_lines(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return text.approx_vocabulary(_lines(spark, root))


def line_stats(spark: SparkSession, root: str) -> DataFrame:
    return text.line_stats(_lines(spark, root), DEFAULT_NEEDLES)


def line_stats_by_file(spark: SparkSession, root: str) -> DataFrame:
    return text.line_stats(_lines(spark, root), DEFAULT_NEEDLES, by=("file_name",))


def lines_containing(spark: SparkSession, root: str, needle: str = "của") -> DataFrame:
    return text.lines_containing(_lines(spark, root), needle).select("file_name", "line_no", "value")


def tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(_lines(spark, root), keep=("file_name", "line_no"))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(_lines(spark, root), by=("file_name",))


def top_words_report(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return top_words(_lines(spark, root), k)


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    return text.word_pairs(_lines(spark, root))
