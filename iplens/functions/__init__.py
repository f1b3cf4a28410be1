"""Column expressions shared by the operators: splitting, IPv4, directories."""

from iplens.functions.dirs import dir_month_part, dir_year_part, in_month, month_glob, month_prefix
from iplens.functions.ipv4 import (
    PRIVATE_BLOCKS,
    block24_start,
    ipv4_to_long,
    ipv4_to_long_strict,
    is_private_ipv4,
)
from iplens.functions.locations import city_of, location_parts, region_of
from iplens.functions.strings import cut_cell, part, split_keep_inner

__all__ = [
    "PRIVATE_BLOCKS",
    "block24_start",
    "city_of",
    "cut_cell",
    "dir_month_part",
    "dir_year_part",
    "in_month",
    "ipv4_to_long",
    "ipv4_to_long_strict",
    "is_private_ipv4",
    "location_parts",
    "month_glob",
    "month_prefix",
    "part",
    "region_of",
    "split_keep_inner",
]
