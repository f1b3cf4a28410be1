"""IPv4 column expressions: dotted strings to numbers, private blocks, /24 blocks.

Two encodings are offered.

``ipv4_to_long`` is lenient, as the ad logs have always been read: the address is
split at ``.`` (trailing empty parts dropped), every part must be ASCII digits
with a value of at most 2147483647 (leading zeros are decimal), and the parts
are folded as ``r = trunc(r + p_i * 256^(4-i))`` in double precision.  So
``1.2.3`` and ``256.0.0.1`` still give numbers and a fifth part adds a
fraction that is truncated away.  ``ipv4_to_long_strict`` accepts only four
parts of one to three digits and 0-255.

Both are one ``aggregate`` over the split parts, carrying a
``(readable, value, count)`` accumulator, so the string is split once and
each part is looked at once.  This matters when Spark pushes a filter on the
result below a shuffle: a filter is evaluated without common-subexpression
elimination, and an expression that mentioned the parts several times would
be recomputed for every mention.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from iplens.functions.strings import split_keep_inner

# The three private IPv4 blocks, as closed numeric ranges:
# 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
PRIVATE_BLOCKS = (
    (167772160, 184549375),
    (2886729728, 2887778303),
    (3232235520, 3232301055),
)

_MAX_PART = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_digits(p: Column) -> Column:
    return (F.length(p) > 0) & (F.translate(p, "0123456789", "") == "")


def _lenient_part(p: Column) -> tuple[Column, Column]:
    """(readable, value) of one part: digits only, at most 2147483647."""
    significant = F.ltrim(p, F.lit("0"))
    fits = _all_digits(p) & (F.length(significant) <= 10)
    value = F.when(fits, F.concat(F.lit("0"), significant)).cast("bigint")
    return fits & (value <= _MAX_PART), value


def ipv4_to_long(ip: Column | str) -> Column:
    """Lenient numeric value of a dotted IP string, null when it cannot be read.

    Null when there are no parts, or a part is empty, holds anything but
    ASCII digits, or exceeds 2147483647.  No range check is made.
    """
    start = F.struct(F.lit(True).alias("ok"), F.lit(0).cast("bigint").alias("v"), F.lit(0).alias("i"))

    def step(acc: Column, p: Column) -> Column:
        readable, value = _lenient_part(p)
        ok = acc["ok"] & readable
        scaled = acc["v"].cast("double") + value.cast("double") * F.pow(F.lit(256.0), F.lit(3) - acc["i"])
        return F.struct(ok.alias("ok"), F.when(ok, scaled.cast("bigint")).alias("v"), (acc["i"] + 1).alias("i"))

    return F.aggregate(
        split_keep_inner(_col(ip), "."), start, step, lambda acc: F.when(acc["ok"] & (acc["i"] > 0), acc["v"])
    )


def ipv4_to_long_strict(ip: Column | str) -> Column:
    """Numeric value of a dotted quad with four parts of 0-255, else null.

    Trailing dots are ignored (they split into dropped empty parts) and
    leading zeros are decimal.
    """
    start = F.struct(F.lit(True).alias("ok"), F.lit(0).cast("bigint").alias("v"), F.lit(0).alias("i"))

    def step(acc: Column, p: Column) -> Column:
        octet = F.when(_all_digits(p) & (F.length(p) <= 3), p).cast("bigint")
        ok = acc["ok"] & F.coalesce(octet <= 255, F.lit(False)) & (acc["i"] < 4)
        return F.struct(ok.alias("ok"), F.when(ok, acc["v"] * 256 + octet).alias("v"), (acc["i"] + 1).alias("i"))

    return F.aggregate(
        split_keep_inner(_col(ip), "."), start, step, lambda acc: F.when(acc["ok"] & (acc["i"] == 4), acc["v"])
    )


def _private_prefixes() -> list[int]:
    """The /16 prefixes (address >> 16) that make up the private blocks."""
    return [p for lo, hi in PRIVATE_BLOCKS for p in range(lo >> 16, (hi >> 16) + 1)]


def is_private_ipv4(ip_long: Column | str) -> Column:
    """True when the number lies in one of the three private blocks, ends included.

    Every block is a union of whole /16 prefixes, so one set lookup on
    ``ip >> 16`` decides it while mentioning the address only once.
    """
    return F.shiftright(_col(ip_long), 16).isin(_private_prefixes())


def is_public_ipv4(ip_long: Column | str) -> Column:
    """True for a non-null number outside the private blocks; null counts as false."""
    return F.coalesce(~is_private_ipv4(ip_long), F.lit(False))


def block24_start(ip_long: Column | str) -> Column:
    """First address of the /24 block holding the address."""
    return F.shiftleft(F.shiftright(_col(ip_long), 8), 8)
