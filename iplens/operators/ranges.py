"""Joins between IP numbers and closed IP ranges, and range-table checks.

Spark plans ``ip BETWEEN ip_from AND ip_to`` as a nested loop.  Here each
range is cut into the fixed-size address buckets it touches
(``ip >> shift``), so the join becomes an equi-join on the bucket plus the
``between`` test, which Spark runs as a hash join.

* The bucket width is chosen from the range table itself: the finest width
  whose pieces stay within a small multiple of the number of ranges, so wide
  ranges do not explode and dense range files still give short candidate
  lists per bucket.
* The piece table is broadcast only when its counted size is below a limit;
  beyond it the join shuffles both sides on the bucket.  The point side is
  expected to be pre-aggregated (one row per distinct IP), so a bucket holds
  at most ``2**shift`` points however skewed the raw log is.
* A range covering an address counts once: coverage is an existence join,
  never an inner join that would count overlapping ranges twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iplens.operators.scan import DEFAULT_SHIFT, Running, bucket_of, running_aggregates

SHIFT_CHOICES = (8, 10, 12, 14, 16, 18, 20, 24)
DEFAULT_BROADCAST_ROWS = 2_000_000
MIN_LONG = -(1 << 63)


@dataclass
class RangeIndex:
    """Ranges cut into address buckets, ready to be joined with IP numbers.

    Build it with :meth:`build`.  ``pieces`` has the range columns plus
    ``_bucket``; ``n_pieces`` is its exact row count.
    """

    pieces: DataFrame
    lo: str
    hi: str
    shift: int
    n_pieces: int
    broadcast: bool

    @classmethod
    def build(
        cls,
        ranges: DataFrame,
        lo: str = "ip_from",
        hi: str = "ip_to",
        shift: int | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        max_expansion: float = 4.0,
    ) -> RangeIndex:
        """Index the non-reversed ranges of ``ranges``; other columns are kept.

        Runs one small aggregate over the range table to count pieces per
        candidate bucket width.
        """
        usable = ranges.where(F.col(lo) <= F.col(hi))
        shifts = SHIFT_CHOICES if shift is None else (shift,)
        stats = usable.agg(
            F.count(F.lit(1)).alias("n"),
            *[
                F.coalesce(F.sum(bucket_of(hi, s) - bucket_of(lo, s) + 1), F.lit(0)).alias(f"p{s}")
                for s in shifts
            ],
        ).first()
        n = stats["n"]
        chosen = shifts[-1]
        for s in shifts:
            if stats[f"p{s}"] <= max(max_expansion * n, 1 << 16):
                chosen = s
                break
        n_pieces = stats[f"p{chosen}"]
        pieces = usable.withColumn("_bucket", F.explode(F.sequence(bucket_of(lo, chosen), bucket_of(hi, chosen))))
        return cls(pieces, lo, hi, chosen, n_pieces, n_pieces <= max_broadcast_rows)

    def _side(self) -> DataFrame:
        # Beyond the counted limit, say so explicitly: the planner's size estimate of an
        # exploded table can be far too small and would otherwise broadcast it anyway.
        return F.broadcast(self.pieces) if self.broadcast else self.pieces.hint("merge")

    def flag(self, points: DataFrame, point: str, name: str = "covered") -> DataFrame:
        """Add a boolean ``name``: does at least one range cover ``point``?

        Planned as an existence join; a null point is never covered.
        """
        p = points.withColumn("_pbucket", bucket_of(point, self.shift)).alias("_p")
        r = self._side().alias("_r")
        hit = r.where(
            (F.col("_r._bucket") == F.col("_p._pbucket").outer())
            & F.col(f"_p.{point}").outer().between(F.col(f"_r.{self.lo}"), F.col(f"_r.{self.hi}"))
        ).exists()
        return p.withColumn(name, hit).drop("_pbucket")

    def join(self, points: DataFrame, point: str, how: str = "inner") -> DataFrame:
        """Join points with every range covering them.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  With
        ``inner`` or ``left`` a point covered by k ranges gives k rows.
        """
        p = points.withColumn("_pbucket", bucket_of(point, self.shift))
        r = self._side()
        cond = (p["_pbucket"] == r["_bucket"]) & p[point].between(r[self.lo], r[self.hi])
        out = p.join(r, cond, how)
        return out.drop("_pbucket", "_bucket")


def usable_ranges(ranges: DataFrame, lo: str = "ip_from", hi: str = "ip_to") -> DataFrame:
    """Ranges that cover at least one address (``lo <= hi``)."""
    return ranges.where(F.col(lo) <= F.col(hi))


def best_covering_range(
    points: DataFrame,
    point: str,
    index: RangeIndex,
    label: str,
    keep: Sequence[str] = (),
    found: str | None = None,
) -> DataFrame:
    """For each point row, the label of one covering range, or null.

    Among the ranges covering the point, the one with the greatest start
    wins, then the smallest end, then the smallest label with nulls last.
    ``points`` must hold one row per ``(point, *keep)``; the output has the
    same rows plus ``label`` and, when ``found`` names it, a boolean telling
    whether any range covers the point.
    """
    joined = index.join(points.select(point, *keep), point, "left")
    key = F.struct(
        F.bitwise_not(F.col(index.lo)).alias("a"),
        F.col(index.hi).alias("b"),
        F.col(label).isNull().alias("c"),
        F.col(label).alias("d"),
    )
    pick = F.when(F.col(index.lo).isNotNull(), key)
    best = joined.groupBy(point, *keep).agg(F.min(pick).alias("_best"))
    extra = [F.col("_best").isNotNull().alias(found)] if found else []
    return best.select(point, *keep, F.col("_best.d").alias(label), *extra)


def merge_ranges(ranges: DataFrame, lo: str = "ip_from", hi: str = "ip_to", shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Merge overlapping and touching ranges into disjoint intervals.

    Returns ``ip_from, ip_to, n_ranges``: one row per maximal interval, with
    the number of input ranges (repeats counted) inside it.  Reversed ranges
    are ignored.

    Each range becomes a start event just after ``ip_from - 1`` and an end
    event at ``ip_to``; sorted, a running depth that returns to zero ends an
    interval.  Starting a range "after ``ip_from - 1``" rather than "at
    ``ip_from``" makes a range that begins right after another one ends keep
    the depth above zero, so touching ranges merge.  Both running scans are
    bucketed (see :mod:`iplens.operators.scan`), so no step sorts the whole
    table in one task.
    """
    usable = usable_ranges(ranges, lo, hi)
    at_min = F.col(lo) == F.lit(MIN_LONG)
    starts = usable.select(
        F.when(at_min, F.col(lo)).otherwise(F.col(lo) - 1).alias("pos"),
        F.when(at_min, F.lit(-1)).otherwise(F.lit(0)).alias("phase"),
        F.lit(1).alias("delta"),
        F.lit(1).alias("n_start"),
        F.col(lo).alias("real_from"),
    )
    ends = usable.select(
        F.col(hi).alias("pos"),
        F.lit(1).alias("phase"),
        F.lit(-1).alias("delta"),
        F.lit(0).alias("n_start"),
        F.lit(None).cast("bigint").alias("real_from"),
    )
    events = (
        starts.unionByName(ends)
        .groupBy("pos", "phase")
        .agg(F.sum("delta").alias("delta"), F.sum("n_start").alias("n_start"), F.min("real_from").alias("real_from"))
    )
    order = [F.col("pos").asc(), F.col("phase").asc()]
    depth = running_aggregates(
        events,
        "pos",
        order,
        [Running("depth", "sum", F.col("delta")), Running("started", "sum", F.col("n_start"))],
        shift,
    )
    is_start = (F.col("phase") <= 0) & (F.col("depth") - F.col("delta") == 0)
    is_end = (F.col("phase") == 1) & (F.col("depth") == 0)
    edges = depth.where(is_start | is_end).select(
        "pos",
        "phase",
        "started",
        F.when(
            is_start,
            F.struct(
                F.col("pos").alias("pos"),
                F.col("phase").alias("phase"),
                F.col("real_from").alias("real_from"),
                (F.col("started") - F.col("n_start")).alias("before"),
            ),
        ).alias("open"),
    )
    paired = running_aggregates(edges, "pos", order, [Running("last_open", "max", F.col("open"))], shift)
    return paired.where(F.col("phase") == 1).select(
        F.col("last_open.real_from").alias("ip_from"),
        F.col("pos").alias("ip_to"),
        (F.col("started") - F.col("last_open.before")).alias("n_ranges"),
    )


def disjoint_ranges(ranges: DataFrame, names: Sequence[str], lo: str = "ip_from", hi: str = "ip_to") -> DataFrame:
    """Ranges that don't overlap and give each address the ``names`` that a lookup among ``ranges`` gives it.

    Of several ranges that cover an address, the one with the greatest start wins,
    then the smallest end, then the smallest names in their order, nulls last.
    Neighbouring addresses with equal names share one range.

    Names can only change where a range starts or ends.  So the addresses on both sides of
    every such border are looked up, borders between equal names go, and each remaining
    end is paired with the last start before it.
    """
    place = F.struct(*[c for name in names for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name).alias(name))])
    usable = usable_ranges(ranges, lo, hi).select(lo, hi, place.alias("place")).distinct()
    index = RangeIndex.build(usable, lo, hi)
    # Beyond the first and last 64-bit number there is no address: null.
    borders = (
        usable.select(F.try_subtract(lo, F.lit(1)).alias("before"), F.col(lo).alias("after"))
        .unionByName(usable.select(F.col(hi).alias("before"), F.try_add(hi, F.lit(1)).alias("after"))).distinct()
    )
    sides = borders.select("before", "after", F.explode(F.array("before", "after")).alias("at")).where("at IS NOT NULL")
    found = best_covering_range(sides, "at", index, "place", keep=("before", "after")).groupBy("before", "after").agg(
        F.max(F.when(F.col("at") == F.col("before"), F.col("place"))).alias("left"),
        F.max(F.when(F.col("at") == F.col("after"), F.col("place"))).alias("right"),
    ).where("NOT left <=> right")
    starts = F.when(F.col("right").isNotNull(), F.struct(F.col("after").alias("at"), F.lit(False).alias("ends"), F.col("right").alias("place")))
    ends = F.when(F.col("left").isNotNull(), F.struct(F.col("before").alias("at"), F.lit(True).alias("ends"), F.col("left").alias("place")))
    events = found.select(F.explode(F.array_compact(F.array(starts, ends))).alias("event")).select("event.*")
    last_start = Running("last_start", "max", F.when(~F.col("ends"), F.col("at")))
    paired = running_aggregates(events, "at", [F.asc("at"), F.asc("ends")], [last_start])
    return paired.where("ends").select(F.col("last_start").alias(lo), F.col("at").alias(hi), *[f"place.{name}" for name in names])


def nearest_ranges(
    points: DataFrame,
    point: str,
    ranges: DataFrame,
    lo: str = "ip_from",
    hi: str = "ip_to",
    shift: int = DEFAULT_SHIFT,
) -> DataFrame:
    """For each distinct point, the greatest range end below it and the
    smallest range start above it (both strict), null where none exists.

    Returns ``point, below_to, above_from``.  ``points`` should hold distinct
    points.

    Points, distinct range ends and distinct range starts go into one event
    table.  An ascending running maximum of the ends, with a point placed
    before an end at the same position, gives ``below_to``; a descending
    running minimum of the starts, with a point placed before a start at the
    same position, gives ``above_from``.  Both scans are bucketed (see
    :mod:`iplens.operators.scan`), so an address bucket holds at most
    ``3 * 2**shift`` events and no step pairs points with ranges.
    """
    usable = usable_ranges(ranges, lo, hi)
    # rank orders events at one position: the point first, so equal bounds do not count.
    events = (
        points.select(F.col(point).alias("_pos"), F.lit(0).alias("_rank"))
        .where(F.col("_pos").isNotNull())
        .unionByName(usable.select(F.col(hi).alias("_pos"), F.lit(1).alias("_rank")).distinct())
        .unionByName(usable.select(F.col(lo).alias("_pos"), F.lit(2).alias("_rank")).distinct())
    )
    below = running_aggregates(
        events,
        "_pos",
        [F.col("_pos").asc(), F.col("_rank").asc()],
        [Running("below_to", "max", F.when(F.col("_rank") == 1, F.col("_pos")))],
        shift,
    )
    both = running_aggregates(
        below,
        "_pos",
        [F.col("_pos").desc(), F.col("_rank").asc()],
        [Running("above_from", "min", F.when(F.col("_rank") == 2, F.col("_pos")))],
        shift,
        descending=True,
    )
    return both.where(F.col("_rank") == 0).select(F.col("_pos").alias(point), "below_to", "above_from")


def overlapping_pairs(ranges: DataFrame, lo: str = "ip_from", hi: str = "ip_to") -> DataFrame:
    """Unordered pairs of different ranges that share at least one address.

    Returns ``a_from, a_to, b_from, b_to, shared`` with ``(a_from, a_to)``
    lexicographically below ``(b_from, b_to)``.  Repeated ranges make no
    extra pairs.  For such a pair ``b`` starts inside ``a``, so the pairs are
    found by joining each range start, as a point, with the ranges covering
    it, through the bucketed index.
    """
    distinct = usable_ranges(ranges, lo, hi).select(F.col(lo).alias("a_from"), F.col(hi).alias("a_to")).distinct()
    index = RangeIndex.build(distinct, "a_from", "a_to")
    starts = distinct.select(F.col("a_from").alias("b_from"), F.col("a_to").alias("b_to"))
    joined = index.join(starts, "b_from", "inner")
    later = (F.col("b_from") > F.col("a_from")) | ((F.col("b_from") == F.col("a_from")) & (F.col("b_to") > F.col("a_to")))
    return joined.where(later).select(
        "a_from",
        "a_to",
        "b_from",
        "b_to",
        (F.least("a_to", "b_to") - F.greatest("a_from", "b_from") + 1).alias("shared"),
    )


def coverage_totals(point: str, weight: str, flag: str = "covered") -> list[Column]:
    """Aggregates over a per-point table with a weight and a coverage flag.

    ``total_rows`` sums all weights, null points included; ``covered_rows``
    sums the weights of covered points; ``unknown_ips`` counts non-null
    points that no range covers; ``coverage_pct`` is
    ``100 * covered_rows / total_rows``, null when there are no rows.
    """
    total = F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")
    covered = F.coalesce(F.sum(F.when(F.col(flag), F.col(weight))), F.lit(0)).cast("bigint")
    unknown = F.count_if(~F.col(flag) & F.col(point).isNotNull()).cast("bigint")
    pct = F.try_divide(F.lit(100.0) * covered, total.cast("double"))
    return [
        total.alias("total_rows"),
        covered.alias("covered_rows"),
        unknown.alias("unknown_ips"),
        pct.alias("coverage_pct"),
    ]
