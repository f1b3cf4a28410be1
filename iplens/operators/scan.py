"""Running aggregates over a global order, computed bucket by bucket.

A running sum or maximum over a whole table ordered by a numeric position
is usually written as a window with no partition, which moves every row into
one task.  Here the position is cut into buckets (``position >> shift``,
clamped to the IPv4 bucket range), the window runs per bucket, and each
bucket adds a carry: the aggregate of all earlier buckets.  The carry comes
from a table with one row per bucket, which has at most
``2**(32 - shift) + 2`` rows whatever the data size, so it is the only part
that runs in one task and it is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SHIFT = 16


def bucket_of(col: Column | str, shift: int = DEFAULT_SHIFT) -> Column:
    """``col >> shift`` clamped to ``[-1, 2**(32 - shift)]``.

    The function never decreases, so ``a <= x <= b`` implies
    ``bucket(a) <= bucket(x) <= bucket(b)`` for any 64-bit values, and every
    IPv4 address keeps a bucket of its own range.
    """
    c = F.col(col) if isinstance(col, str) else col
    top = 1 << (32 - shift)
    return F.least(F.greatest(F.shiftright(c, shift), F.lit(-1).cast("bigint")), F.lit(top).cast("bigint"))


@dataclass(frozen=True)
class Running:
    """One running aggregate: output name, ``sum``/``max``/``min``, input column."""

    name: str
    how: str
    value: Column


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running_aggregates(
    df: DataFrame,
    position: str,
    order: Sequence[Column],
    specs: Sequence[Running],
    shift: int = DEFAULT_SHIFT,
    descending: bool = False,
) -> DataFrame:
    """Add inclusive running aggregates over the order ``order``.

    ``order`` lists the sort columns within a bucket, starting with the
    position itself (ascending, or descending when ``descending``); ties must
    be broken by the caller if the result should not depend on them.
    """
    bucket = "_scan_bucket"
    staged = df.withColumn(bucket, bucket_of(position, shift))
    frame = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for s in specs:
        staged = staged.withColumn("_local_" + s.name, _AGG[s.how](s.value).over(frame))

    totals = staged.groupBy(bucket).agg(*[_AGG[s.how](s.value).alias("_tot_" + s.name) for s in specs])
    ordered = F.col(bucket).desc() if descending else F.col(bucket).asc()
    before = Window.orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        bucket, *[_AGG[s.how]("_tot_" + s.name).over(before).alias("_carry_" + s.name) for s in specs]
    )
    out = staged.join(F.broadcast(carries), bucket, "left")
    for s in specs:
        out = out.withColumn(s.name, _combine(s.how, F.col("_carry_" + s.name), F.col("_local_" + s.name)))
    return out.drop(bucket, *[c for s in specs for c in ("_local_" + s.name, "_carry_" + s.name)])
