"""Word and line statistics over text files or tables of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.operators.ordering import top_k
from iplens.operators.text import line_stats, word_count
from iplens.sources.ranges import read_lines

DEFAULT_NEEDLES = {"lines_with_a": "a", "lines_with_b": "b"}


def top_words(lines: DataFrame, k: int = 50, col: str = "value") -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, n``; ties by word, code point order."""
    return top_k(word_count(lines, col), [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def run_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of a text file or folder, read line by line: ``word, n``."""
    return word_count(read_lines(spark, path))


def run_line_stats(spark: SparkSession, path: str, needles: dict[str, str] | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """Line counts of a text file or folder in one pass: ``lines`` plus one column per needle."""
    return line_stats(read_lines(spark, path), needles or DEFAULT_NEEDLES, by=by)
