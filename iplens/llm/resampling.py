"""Drawing the documents that look most like a target collection.

Every text becomes a bag of hashed features: its words and runs of words.  How much more
frequent a feature's bucket is in the target than in the documents is the bucket's gain,
and a document weighs the sum of its features' gains.  Adding Gumbel noise to the weights and
taking the highest draws documents without replacement in proportion to their importance.

Weights and noise are whole thousandths, so every run and every machine draws the same.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from iplens.llm.workers import in_slices, remembered
from iplens.operators.lineage import saved
from iplens.operators.ordering import dense_positions

# Words are runs of digits, a-z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEPT_FEATURES = 500_000


@dataclass(frozen=True)
class Importance:
    """Features are runs of 1 to ``longest_run`` words in ``buckets`` buckets.

    Of the documents with at least ``least_words`` words, ``percent`` are drawn.
    """

    longest_run: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


class Buckets(dict):
    """The bucket of each feature, remembered up to a fixed number."""

    def __init__(self, buckets: int, longest_run: int) -> None:
        self.buckets, self.longest_run = buckets, longest_run
        self.split = Split(Regex(BETWEEN_WORDS), behavior="removed")
        self.one_space = re.compile(BETWEEN_WORDS).sub

    def __missing__(self, feature: str) -> int:
        bucket = crc32(feature.encode()) % self.buckets
        if len(self) < KEPT_FEATURES and len(feature) < 60:
            self[feature] = bucket
        return bucket

    def of_text(self, text: str) -> tuple[int, list[int]]:
        """The number of words, and the bucket of every feature, of shorter runs first."""
        text = text.encode().lower().decode()  # Of bytes, only A-Z have a lower case.
        if self.longest_run > 1:
            text = self.one_space(" ", text)
        places = [place for _, place in self.split.pre_tokenize_str(text)]
        windows = (zip(places, places[more:]) for more in range(self.longest_run))
        return len(places), [self[text[first[0] : last[1]]] for first, last in chain.from_iterable(windows)]


def with_features(docs: DataFrame, rule: Importance) -> DataFrame:
    """``docs`` with ``n_words`` and ``features``, the buckets of all features, in place of ``text``."""
    kept = docs.drop("n_words", "features")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = remembered(("buckets", rule), lambda: Buckets(rule.buckets, rule.longest_run))
        for batch in in_slices(batches):
            found = [buckets.of_text(text.as_py() or "") for text in batch.column("text")]
            batch = batch.drop_columns(["text"]).append_column("n_words", pa.array([n for n, _ in found], pa.int64()))
            yield batch.append_column("features", pa.array([f for _, f in found], pa.list_(pa.int32())))

    schema = kept.drop("text").schema.add("n_words", LongType()).add("features", ArrayType(IntegerType()))
    return kept.mapInArrow(run, schema)


def _histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket: at most one row per bucket reaches the driver."""
    counts = np.zeros(buckets)
    for bucket, n in featured.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, with one added to all counts."""
    more, less = (wanted + 1) * (own.sum() + len(own)), (own + 1) * (wanted.sum() + len(own))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in more / less], np.int64)


def with_weight(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """``featured`` with ``n_features`` and ``weight``, the sum of their gains, in place of ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            ends = np.concatenate(([0], np.cumsum(features.value_lengths().to_numpy(zero_copy_only=False))))
            sums = np.concatenate(([0], np.cumsum(gains[features.flatten().to_numpy()])))
            batch = batch.drop_columns(["features"]).append_column("n_features", pa.array(np.diff(ends), pa.int64()))
            yield batch.append_column("weight", pa.array(np.diff(sums[ends]), pa.int64()))

    kept = featured.drop("features").schema
    return featured.mapInArrow(run, kept.add("n_features", LongType()).add("weight", LongType()))


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((even + 0.5) / 2.0**32)))


def resample(docs: DataFrame, target: DataFrame, rule: Importance = Importance()) -> DataFrame:
    """Weigh all ``docs (doc_id, text)`` by likeness to ``target (text)`` and rank those drawn.

    Returns ``doc_id, n_features, weight, score`` and ``rank``: 1, 2, ... by falling score, then rising id, and null
    for documents that are not drawn.  Null and wordless texts have no features, weigh nothing and are never drawn.
    Null ids share their noise and come last among equals; repeated rows are drawn one by one.
    With an empty target, gains only tell rare features from frequent ones.
    """
    featured = saved(with_features(docs.select("doc_id", "text"), rule), "features")
    gains = bucket_gains(_histogram(featured, rule.buckets), _histogram(with_features(target.select("text"), rule), rule.buckets))
    scored = with_weight(featured, gains).withColumn("score", F.col("weight") + _noise(rule.seed))
    scored = saved(scored, "importance")
    able = F.col("n_words") >= rule.least_words
    drawn = scored.where(able).count() * rule.percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    ranked = dense_positions(scored.where(able), order, "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).drop("n_words")
