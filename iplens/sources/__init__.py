"""Readers: Parquet logs by month, binary-string logs, range files, text lines."""

from iplens.sources.logs import (
    EmptyMonthError,
    decode_binary_strings,
    read_binary_log,
    read_month,
    read_parquet,
    scan_month,
    scan_month_dirs,
    select_month,
)
from iplens.sources.ranges import (
    load_ip_ranges,
    parse_range_lines,
    range_line_rejects,
    ranges_from_lines,
    read_lines,
    split_range_lines,
)

__all__ = [
    "EmptyMonthError",
    "decode_binary_strings",
    "load_ip_ranges",
    "parse_range_lines",
    "range_line_rejects",
    "ranges_from_lines",
    "read_binary_log",
    "read_lines",
    "read_month",
    "read_parquet",
    "scan_month",
    "scan_month_dirs",
    "select_month",
    "split_range_lines",
]
