"""Fingerprints of texts: the k smallest hashes of their five-word runs.

The smallest hashes are a fair sample of all distinct ones.  Two fingerprints tell how
alike their texts are, how much of one lies in the other and how many distinct runs each
has, and fingerprints of parts merge into that of the whole.  Everything is Spark SQL.

A fingerprint is a sorted ``array<bigint>``.  A text of fewer than five words has one run,
all its words; null and wordless texts have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 5
SIZE = 128
SEPARATORS = r"[\x20\x09-\x0D]+"


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of the runs of a text."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - RUN_WORDS)
        each = F.transform(starts, lambda n: F.xxhash64(*[F.get(words, n + k) for k in range(RUN_WORDS)]))
        short = F.filter(F.array(F.when(F.size(words) > 0, F.xxhash64(words))), lambda h: h.isNotNull())
        return F.when(F.size(words) >= RUN_WORDS, each).otherwise(short)

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
    # As the only item of an array the words are a variable of the lambda, split once and not for each run.
    hashes = F.transform(F.array(words), lambda w: F.slice(F.array_distinct(F.sort_array(runs(w))), 1, size))
    return F.get(hashes, F.lit(0))


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of all runs of two texts that both have, 0 to 1; two empty ones are alike."""
    smallest = F.slice(F.sort_array(F.array_union(one, other)), 1, size)
    both = F.size(F.array_intersect(smallest, F.array_intersect(one, other)))
    return F.coalesce(F.try_divide(both, F.size(smallest)), F.lit(1.0))


def distinct_runs(one: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct runs; exact below ``size``."""
    reach = (F.get(one, F.lit(size - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(one) < size, F.size(one).cast("double")).otherwise((size - 1) / reach)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's runs that the second has too; an empty text lies in any."""
    alike = resemblance(one, other, size)
    common = alike * (distinct_runs(one, size) + distinct_runs(other, size)) / (1 + alike)
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(common, distinct_runs(one, size)), F.lit(1.0)))


def merge_fingerprints(parts: DataFrame, key: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each ``key``, equal to that of all its parts' runs together.

    Hashes are made distinct first, and only the smallest of each key leave a
    task, so a key with very many parts costs little.  Keys whose parts are all empty get an
    empty fingerprint.
    """
    hashes = parts.select(key, F.explode_outer(column).alias("hash")).distinct()
    smallest = hashes.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last())))
    return smallest.where(F.col("place") <= size).groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))


def as_string(one: Column) -> Column:
    """The fingerprint as base64 of its hashes, 8 bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(one, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def compare_texts(rows: DataFrame) -> DataFrame:
    """Replace the fingerprints of each row's text, its edited text and the next text by their likeness.

    Takes ``fingerprint``, ``next_fingerprint`` and ``edited``; returns all other columns, both
    own fingerprints as strings, ``near_edited`` and ``near_next``.
    """
    marked = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    own = F.col("fingerprint")
    return marked.withColumns(
        {
            "near_edited": resemblance(own, F.col("edited_fingerprint")), "near_next": resemblance(own, F.col("next_fingerprint")),
            "fingerprint": as_string(own), "edited_fingerprint": as_string(F.col("edited_fingerprint")),
        }
    ).drop("next_fingerprint")
