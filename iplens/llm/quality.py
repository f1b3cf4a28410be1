"""A quality score for documents, learned from labelled ones.

A text is described by a few statistics of its characters, words and repeats.
Random Fourier features turn them into inputs for which a linear model acts like a
Gaussian-kernel one.  Its ridge regression needs only sums over the rows: each
partition adds up its part of the normal equations and Spark adds the parts.
Raw scores become probabilities by isotonic regression on labelled rows that the
regression has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from iplens.operators.lineage import saved

LETTERS_LOW = bytes(range(97, 123))
LETTERS_UP = bytes(range(65, 91))
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:'\"()?-"
EXCLAMATION = b"!"
LINKS = b"|/\\<>=_{}[]~^"
SYMBOLS = b"#$%&*+@"
OTHER_BYTES = bytes(range(128, 256))
SPACES = b" \t\n\x0b\x0c\r"
CLASSES = [LETTERS_LOW, LETTERS_UP, DIGITS, SENTENCE_MARKS, EXCLAMATION, LINKS, SYMBOLS, OTHER_BYTES, SPACES]
SCORE_STEPS = 2000


def statistics(text: bytes | None) -> list[float]:
    """Character shares, word length and size, and how much words, pairs and lines repeat."""
    text = text or b""
    size = max(len(text), 1)
    words = text.split()
    count = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    shares = [(len(text) - len(text.translate(None, kind))) / size for kind in CLASSES]
    next_words = words[1:]
    return [
        *(share**0.5 for share in shares),
        np.log1p(len(words)),
        min(sum(map(len, words)) / count, 40) / 10,
        len(set(words)) / count**0.9,
        sum(a == b for a, b in zip(words, next_words)) / count,
        len(set(zip(words, next_words))) / max(len(next_words), 1),
        len(set(lines)) / max(len(lines), 1),
        len(lines) / count,
    ]


STATISTICS = len(CLASSES) + 7


def _statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(text) for text in texts], float).reshape(-1, STATISTICS)


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series(list(_statistics_of(texts)))


class QualityModel:
    """Scores from 0 to 1: the chance that a document is labelled good."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(0, 1 / width, (len(mean), features))
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.raw_steps, self.chances = np.array([0.0]), np.array([0.5])

    def inputs(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.inputs(values) @ self.weights

    def chance(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.raw_steps, self.chances)

    def score(self, text: str | Column) -> Column:
        """The score of a text column; null and empty texts are scored as texts without words."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(model.chance(_statistics_of(texts)))

        return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))


def isotonic(score: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising step function nearest to ``good / count`` at the sorted scores, by pooling neighbours."""
    pools: list[list[float]] = []
    for g, n in zip(good, count, strict=True):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), g / total) for g, total, n in pools])


def _normal_equations(model: QualityModel):
    """One row per cell of the sums that ridge regression needs, for each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.weights)
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                inputs = model.inputs(np.stack(batch.column("statistics").to_numpy(zero_copy_only=False)))
                total += inputs.T @ np.column_stack([inputs, batch.column("good").to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    return run


def fit_quality(
    docs: DataFrame, labels: DataFrame, features: int = 192, width: float = 3.0, ridge: float = 1e-3, seed: int = 5
) -> QualityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, quality)`` with quality 0 or 1.

    All labelled rows are used: three of four for the regression, the rest for
    calibration.  Rows without an id or a label are passed over.  Without any labelled
    rows every score is 0.5.
    """
    good = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
    known = saved(
        docs.select("doc_id", text_statistics(F.col("text").cast("binary")).alias("statistics")).join(good, "doc_id")
        .withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0),
        "labelled-statistics",
    )
    each = [F.col("statistics")[n] for n in range(STATISTICS)]
    moments = known.agg(*[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), features, width, seed)
    model = QualityModel(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]), features, width, seed)
    cells = (
        known.where("NOT calibrates").select("statistics", "good")
        .mapInArrow(_normal_equations(model), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    )
    size = features + 1
    sums = np.zeros(size * (size + 1))
    for cell, value in cells:
        sums[cell] = value
    sums = sums.reshape(size, size + 1)
    strength = ridge * max(sums[-1, -2], 1) * np.eye(size)
    strength[-1, -1] = 1e-9
    model.weights = np.linalg.solve(sums[:, :-1] + strength, sums[:, -1])

    @F.pandas_udf("double")
    def raw(values: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(values)))

    steps = (
        known.where("calibrates").select(F.round(raw("statistics") * SCORE_STEPS).alias("step"), "good")
        .groupBy("step").agg(F.sum("good"), F.count(F.lit(1))).orderBy("step").collect()
    )
    if steps:
        step, positive, count = (np.array(x, float) for x in zip(*steps, strict=True))
        model.raw_steps, model.chances = step / SCORE_STEPS, isotonic(step, positive, count)
    return model
