"""Keyed counts and the filters built on them.

Every count here is a hash aggregate with a map-side partial step, so a key
that holds a large share of the rows (a gateway IP, a very common word)
costs one partial row per task before the shuffle rather than one row per
occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 50_000


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key; null keys form their own group."""
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_non_null_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """``SELECT key, count(key) FROM df GROUP BY key``, written in SQL.

    Null keys form one group whose count is 0, as SQL's ``count(col)``
    ignores nulls.
    """
    return df.sparkSession.sql(
        f"SELECT `{key}`, count(`{key}`) AS `{name}` FROM {{t}} GROUP BY `{key}`", t=df.select(key)
    )


def _hot_keys(df: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Counts of the keys that hold over a thousandth of all rows: at most a thousand, so they can be broadcast."""
    total = df.select(F.count(F.lit(1))).scalar()
    return F.broadcast(counts.where(F.col(name) * 1000 > total))


def attach_key_count(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Add to every row with a key the number of rows sharing it.

    Rows of very frequent keys get their count by broadcast and stay where they
    are; all others meet their count in a shuffle.  So no task receives all rows
    of a hot key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(key).isNotNull())
    hot = _hot_keys(df, counts, name)
    rest = df.join(hot.select(key), key, "left_anti").join(counts, key)
    return rest.unionByName(df.join(hot, key))


def exclude_frequent_keys(df: DataFrame, key: str, cap: int, name: str = "n_rows") -> DataFrame:
    """Rows whose key occurs at most ``cap`` times, each with its count.

    Very frequent keys above the cap are dropped before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    hot = _hot_keys(df, counts.where(F.col(name) > cap), name)
    return df.join(hot.select(key), key, "left_anti").join(counts.where(F.col(name) <= cap), key)


def count_rows(df: DataFrame, **predicates) -> DataFrame:
    """One row: ``rows`` and, per keyword, the number of rows passing the predicate."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(p).cast("bigint").alias(n) for n, p in predicates.items()],
    )


def join_with_hot_keys(rows: DataFrame, facts: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``facts`` has for each key.

    ``facts`` counts the rows of each key in ``count``.  A key is hot if it has
    over 50,000 rows and a thousandth of all; there are at most a thousand such
    keys, so their facts are broadcast and their rows stay where they are.  All
    others meet in a shuffle.  Both inputs should be saved tables, as each is
    read twice.
    """
    total, most = facts.agg(F.sum(count), F.max(count)).first()
    bound = max((total or 0) / 1000, HOT_ROWS)
    if (most or 0) <= bound:
        return rows.join(facts, list(keys))
    hot = F.broadcast(facts.where(F.col(count) > bound))
    plain = rows.join(hot.select(*keys), list(keys), "left_anti").join(facts.where(F.col(count) <= bound), list(keys))
    return plain.unionByName(rows.join(hot, list(keys)))
