"""Mixing sources to target weights by capped water-filling.

Each source asks for a share of the mix in proportion to its weight and can give
at most ``max_epochs`` times its own words.  What full sources cannot give is shared
out among the others by weight until none is above its limit.  A source then gives
whole passes over its documents and one seeded part of a pass.

Everything is Spark SQL: sources are reduced to one row each, and the part of a
pass is cut exactly by adding up words over ranges of a seeded hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iplens.operators.lineage import saved

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def cyclic_weights(place: Column, weights: tuple[float, ...]) -> Column:
    """The weight at ``place`` (from 1) of a repeating list."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size)``, one row per source.

    Weights go to the sources in code point order, null last.  With sources ordered
    by how much they can give per weight, the full ones come first, so running sums
    tell which are full and what the others get.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    asked = sources.withColumns({"limit": limit, "weight": cyclic_weights(place, weights)})
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    left = wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = asked.withColumn("level", left / F.sum("weight").over(rest))
    # The first source that is not full sets the level for all after it.
    water = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return level.withColumn("water", water["level"]).select(
        "source", "source_size",
        F.when(F.col("water").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("water") * F.col("weight"))).alias("target"),
    )


@dataclass(frozen=True)
class Mix:
    """A mix of ``share`` times all words, with a weight for each source and a limit to its passes."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    max_epochs: float = 2
    seed: int = 17

    def draw(self) -> Column:
        """The place of a row within a pass; equal rows share it."""
        return F.xxhash64(F.lit(self.seed), "doc_id", "text")


def source_plans(rows: DataFrame, mix: Mix) -> DataFrame:
    """For each source of ``rows (source, size, draw)`` what it gives.

    Columns: ``source``, ``source_size``, ``target``, whole ``passes``, and ``end_range`` and ``last_draw``,
    up to which rows go in once more.
    """
    range_of = F.pmod("draw", F.lit(RANGES))
    ranges = saved(rows.groupBy("source", range_of.alias("range")).agg(F.sum("size").alias("words")), "mix-ranges")
    targets = saved(
        source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), mix.weights, mix.share, mix.max_epochs)
        .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("part", F.col("target") - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("below", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # The range in which a source's part of a pass ends: only its rows have to be put in order.
    ends = placed.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).where(
        "below < part AND below + words >= part"
    )
    ends = saved(
        ends.select("t.source", F.col("range").alias("end_range"), (F.col("part") - F.col("below")).alias("open")), "mix-ends"
    )
    running = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    # A row is in if more than half of it fits.
    last = (
        rows.alias("d").join(ends.alias("e"), F.expr("d.source <=> e.source")).where(range_of == F.col("end_range"))
        .select("d.*", "end_range", "open")
        .withColumn("fits", F.sum("size").over(running) - F.col("size") / 2 < F.col("open"))
        .groupBy("source", "end_range").agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("last_draw"))
    )
    plans = targets.alias("t").join(last.alias("l"), F.expr("t.source <=> l.source"), "left")
    return saved(plans.select("t.source", "source_size", "target", "passes", "end_range", "last_draw"), "mix-plans")


def times() -> Column:
    """How often a row goes in, from its ``draw`` and its source's plan."""
    place = F.pmod("draw", F.lit(RANGES))
    extra = (place < F.col("end_range")) | ((place == F.col("end_range")) & (F.col("draw") <= F.col("last_draw")))
    return F.col("passes") + F.coalesce(extra, F.lit(False)).cast("long")


def _sized(docs: DataFrame, mix: Mix) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return saved(docs.select("doc_id", "source", size.alias("size"), mix.draw().alias("draw")), "mix-rows")


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``source``, ``text``) goes into the mix.

    Returns ``doc_id``, ``source``, ``size`` (words; null text: none), ``source_size``, ``target`` (words that the source
    should give) and ``times``.  A source gives its target to within half a document.  The same
    input gives the same mix; rows that repeat id and text are in or out together.
    """
    rows = _sized(docs, mix)
    joined = rows.alias("d").join(source_plans(rows, mix).alias("p"), F.expr("d.source <=> p.source"))
    return joined.select("doc_id", "d.source", "size", "source_size", "target", times().alias("times"))


def with_repetitions(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it goes in, with all its columns."""
    plans = source_plans(_sized(docs, mix), mix)
    drawn = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), mix.draw().alias("draw"))
    joined = drawn.join(plans, F.expr("from <=> source"))
    return joined.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times().cast("int")))).select("row.*")
