"""Tokens, word counts and line statistics over a table of text lines.

A line is split at every single space (U+0020) with trailing empty strings
dropped: an empty line is one empty token, a line of only spaces has none,
and leading or doubled spaces make empty tokens.  Tabs and punctuation are
part of words; case and Unicode form are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iplens.functions.strings import split_keep_inner
from iplens.operators.keys import join_with_hot_keys
from iplens.operators.lineage import saved


def tokenize(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``token``."""
    exploded = lines.select(*keep, F.posexplode(split_keep_inner(col, " ")).alias("_i", "token"))
    return exploded.select(*keep, (F.col("_i") + 1).cast("int").alias("pos"), "token")


def word_count(lines: DataFrame, col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per distinct token, optionally per group: ``*by, word, n``."""
    words = lines.select(*by, F.explode(split_keep_inner(col, " ")).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``tokens`` (occurrences) and ``vocabulary`` (distinct tokens)."""
    counts = word_count(lines, col)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("vocabulary"),
    )


def approx_vocabulary(lines: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: ``approx_vocabulary``, a HyperLogLog++ estimate of distinct tokens."""
    words = lines.select(F.explode(split_keep_inner(col, " ")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_vocabulary"))


def line_stats(lines: DataFrame, needles: Mapping[str, str], col: str = "value",
               by: Sequence[str] = ()) -> DataFrame:
    """``lines`` and, per output name, the lines containing that literal needle.

    One pass over the input; matching is exact and case-sensitive.
    """
    aggs = [F.count(F.lit(1)).alias("lines")]
    aggs += [F.count_if(F.col(col).contains(F.lit(n))).cast("bigint").alias(name) for name, n in needles.items()]
    return lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)


def lines_containing(lines: DataFrame, needle: str, col: str = "value") -> DataFrame:
    """Lines whose value contains ``needle`` as a literal substring."""
    return lines.where(F.col(col).contains(F.lit(needle)))


def word_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """Words that follow each other within a line: ``first_word, second_word, n, lift``.

    Empty tokens are passed over.  ``lift`` is how much more often the two meet than they would
    by chance: ``n * N / (f * s)`` with all ``N`` pairs, ``f`` of them with this first and ``s`` with this
    second word.  Pairs are counted before anything is shuffled, and very common words get
    their totals by broadcast.
    """
    words = F.filter(split_keep_inner(col, " "), lambda word: word != "")
    both = F.arrays_zip(words.alias("first_word"), F.slice(words, F.lit(2), F.size(words)).alias("second_word"))
    pairs = lines.where(F.size(words) > 1).select(F.inline(both).alias("first_word", "second_word")).where("second_word IS NOT NULL")
    counted = saved(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    total = counted.agg(F.sum("n")).first()[0] or 0
    for word in ("first_word", "second_word"):
        sums = counted.groupBy(word).agg(F.sum("n").alias(f"{word}_n"), F.count(F.lit(1)).alias(f"{word}_pairs"))
        joined = join_with_hot_keys(counted if word == "first_word" else joined, saved(sums, "word-sums"), [word], f"{word}_pairs")
    chance = F.col("first_word_n").cast("double") * F.col("second_word_n")
    return joined.select("first_word", "second_word", "n", (F.col("n") * F.lit(float(total)) / chance).alias("lift"))
