"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text and, within equal texts, of the row.  The
borders between shards are found by counting: each round adds up the exact bytes
between candidate borders over all partitions and then looks closer where a border
must lie.  Only these counts, a fixed number per shard, come back to the driver.
When every border is close enough, the rows move once, to their final places.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iplens.operators.lineage import saved

LOWEST, HIGHEST = -(2**63), 2**63 - 1
ROW_BITS = 2**24
# How far from the expected place candidate borders lie, as shares of the keys in question.
NEAR = (-0.1, -0.02, -0.004, 0, 0.004, 0.02, 0.1)
NUMBERED_TOGETHER = 20_000


def _interval(key: Column, borders: list[int]) -> Column:
    """How many of the sorted ``borders`` lie at or below the key, by halving."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(borders[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(borders))


def _probes(low: int, high: int, share: float, unit: int) -> set[int]:
    """Candidate borders between two keys, close together where ``share`` of the bytes should lie below."""
    places = {min(max(share + step, 0), 1) for step in NEAR} | {0.25, 0.5, 0.75}
    keys = {low + int((high - low) * place) for place in places}
    return {key // unit * unit for key in keys} | {key // unit * unit + unit for key in (low, *keys)}


def find_borders(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``rows`` (``key``, ``size``) into ``shards`` parts of nearly equal bytes.

    A border lies between two texts if one such place is within ``tolerance`` of a
    part's bytes from where it should be, and between two rows of one text else.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    # For each target: the keys between which it lies, and the exact bytes below both.
    around = {round(total * n / shards): (LOWEST, 0, HIGHEST, total) for n in range(1, shards)}
    while True:
        borders = set()
        for target, (low, below, high, above) in around.items():
            one_text = low // ROW_BITS == (high - 1) // ROW_BITS
            error = min(target - below, above - target)
            if high - low > 1 and error > (slack if one_text else slack / 20):
                inner = _probes(low, high, (target - below) / (above - below), 1 if one_text else ROW_BITS)
                borders |= {key for key in inner if low < key < high} | {low, high}
        if not borders:
            return sorted(low if t - below <= above - t else high for t, (low, below, high, above) in around.items())
        borders = sorted(borders)
        sums = (
            rows.groupBy(_interval(F.col("key"), borders).alias("i"))
            .agg(F.sum("size"), F.min("key"), F.max("key")).orderBy("i").collect()
        )
        ends = list(accumulate(row[1] for row in sums))
        for target, (low, _, high, _) in around.items():
            if low in borders or high in borders:
                at = min(bisect_right(ends, target), len(ends) - 1)
                _, size, first, last = sums[at]
                around[target] = (first, ends[at] - size, min(last + 1, HIGHEST), ends[at])


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.02) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` of nearly equal size.

    A row's size is its text's UTF-8 bytes and one more (null: one).  Equal texts
    share a shard unless that would move a border by more than ``tolerance`` of a
    shard's bytes; a larger group of copies is divided.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, the row's number in its shard from 0.  Null ids and
    repeated rows are rows like any other; a table with fewer rows than shards
    leaves some shards empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row_part = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(ROW_BITS))
    # Row numbers are drawn before the rows are written, so all rounds see the same keys.
    rows = saved(
        docs.select(
            "doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            (F.xxhash64(text).bitwiseAND(F.lit(-ROW_BITS)) + row_part).alias("key"),
        ),
        "shard-rows",
    )
    borders = find_borders(rows, shards, tolerance)
    groups = rows.count() // (shards * NUMBERED_TOGETHER) + 1
    placed = rows.withColumn("shard", _interval(F.col("key"), borders).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(groups))
    )
    # Rows are numbered in parts of a shard; each part starts where the one before it ends.
    sizes = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id")) - 1
    return (
        placed.withColumn("within", within).join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("within")).cast("bigint").alias("slot"))
    )
