"""Removal of passages that repeat across documents, as a suffix search by prefix.

Every word position starts a suffix, and a passage repeats where two suffixes
share a long prefix: a deep inner node of their suffix tree.  Suffixes are split
by prefixes of growing length, and only groups that still hold several documents
go on, so no tree over the corpus is ever held in one place:

1. Neighbouring suffixes whose first ``window`` words hold the same smallest
   n-gram form a *run*.  Runs are grouped by that n-gram and by their content.  A run
   whose whole content stands in an earlier document is repeated throughout.
2. Runs that share the n-gram and differ elsewhere are split into single suffixes,
   grouped by their full prefix of ``window`` words.  A group is a node at that
   depth; the smallest document in it keeps the passage.

Defined results: a null text has no words; only documents with a smaller id count
as earlier, so a passage repeated inside one document or under one id stays.
A null id counts as the lowest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from iplens.llm.tables import given_id, order_id
from iplens.llm.wordhash import MULTIPLIER, SECOND_MULTIPLIER, mixed, run_hashes, sliding_minimum, word_hashes
from iplens.llm.workers import let_go
from iplens.operators.keys import join_with_hot_keys
from iplens.operators.lineage import saved

SEED_WORDS = 10
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPAN = "array<struct<start:int,count:int>>"


def runs_of_suffixes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes as ``(seed, content, start, count)``.

    Equal passages of ``window`` words have the same seed, and runs with equal
    content hold the same words from their first suffix to the end of their last.
    """
    seeds = sliding_minimum(run_hashes(words, SEED_WORDS), window - SEED_WORDS + 1)
    start = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
    count = np.diff(np.append(start, len(seeds)))
    place = np.arange(len(seeds)) - np.repeat(start, count)
    powers = np.cumprod(np.full(int(count.max()), SECOND_MULTIPLIER))
    content = mixed(np.add.reduceat(run_hashes(words, window) * powers[place], start) ^ count.astype(np.uint64))
    return seeds[start], content, start, count


def _runs(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            parts, owner = [], []
            for place, text in enumerate(batch.column("text")):
                words = word_hashes(text.as_py())
                if len(words) >= window:
                    parts.append(runs_of_suffixes(words, window))
                    owner.append(np.full(len(parts[-1][0]), place))
            if parts:
                seed, content, start, count = map(np.concatenate, zip(*parts, strict=True))
                rows = batch.select(["id", "text_key"]).take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["id", "text_key", "seed", "content", "start", "count"],
                )

    return run


def _suffixes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            firsts, seconds, starts, owner = [], [], [], []
            for place, (text, spans) in enumerate(zip(batch.column("text"), batch.column("spans"), strict=True)):
                words = word_hashes(text.as_py())
                chosen = np.flatnonzero(covered(spans, len(words) - window + 1))
                firsts.append(run_hashes(words, window, MULTIPLIER)[chosen])
                seconds.append(run_hashes(words, window, SECOND_MULTIPLIER)[chosen])
                starts.append(chosen)
                owner.append(np.full(len(chosen), place))
            rows = batch.select(["id", "text_key"]).take(pa.array(np.concatenate(owner)))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.concatenate(firsts).view(np.int64)),
                 pa.array(np.concatenate(seconds).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int32))],
                ["id", "text_key", "first_key", "second_key", "start"],
            )

    return run


def covered(spans: pa.Scalar, size: int, extra: int = 0) -> np.ndarray:
    """Which of ``size`` positions lie in a span, each span reaching ``extra`` positions further."""
    edges = np.zeros(size + 1, np.int64)
    if spans.is_valid:
        items = spans.values
        start = items.field("start").to_numpy()
        np.add.at(edges, start, 1)
        np.add.at(edges, start + items.field("count").to_numpy() + extra, -1)
    return np.cumsum(edges[:-1]) > 0


def _without_spans(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            total, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or b"").split()
                gone = covered(spans, len(words), window - 1)
                total.append(len(words))
                removed.append(int(gone.sum()))
                texts.append(b" ".join(w for w, g in zip(words, gone, strict=True) if not g) if removed[-1] else b" ".join(words))
            rest = [n for n in batch.schema.names if n not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(rest).columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())],
                [*rest, "n_words", "n_removed", "kept"],
            )

    return run


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Where passages of earlier documents start: ``(id, text_key, spans)``, one row per text that has any.

    A span is ``count`` neighbouring positions from ``start``; the ``window`` words
    at each of them also stand in a document with a smaller id.
    """
    texts = docs.select("id", "text_key", F.col("text").cast("binary").alias("text"))
    keys = "id long, text_key long, "
    runs = saved(texts.mapInArrow(_runs(window), keys + "seed long, content long, start int, count int"), "suffix-runs")
    contents = saved(
        runs.groupBy("seed", "content")
        .agg(F.min("id").alias("earliest"), F.max("id").alias("latest"), F.count(F.lit(1)).alias("size")),
        "run-contents",
    )
    # A copy of a run repeats an earlier one throughout, so only the earliest of each content needs a closer look.
    copies = contents.where("earliest < latest")
    whole = join_with_hot_keys(runs, saved(copies, "copied-runs"), ["seed", "content"], "size").where("id > earliest")
    seeds = saved(
        contents.groupBy("seed")
        .agg(F.min("earliest").alias("low"), F.max("earliest").alias("high"), F.sum("size").alias("size"))
        .where("low < high"),
        "shared-seeds",
    )
    leaders = join_with_hot_keys(runs, seeds, ["seed"], "size").join(
        copies.select("seed", "content", "earliest"), ["seed", "content"], "left"
    ).where("earliest IS NULL OR id = earliest")
    spans = F.collect_list(F.struct("start", "count")).alias("spans")
    suffixes = saved(
        leaders.groupBy("id", "text_key").agg(spans).join(texts, ["id", "text_key"])
        .select("id", "text_key", "text", "spans")
        .mapInArrow(_suffixes(window), keys + "first_key long, second_key long, start int"),
        "suffixes",
    )
    nodes = saved(
        suffixes.groupBy("first_key", "second_key")
        .agg(F.min("id").alias("earliest"), F.max("id").alias("latest"), F.count(F.lit(1)).alias("size"))
        .where("earliest < latest"),
        "suffix-nodes",
    )
    single = join_with_hot_keys(suffixes, nodes, ["first_key", "second_key"], "size").where("id > earliest")
    return (
        whole.select("id", "text_key", "start", "count")
        .unionByName(single.select("id", "text_key", "start", F.lit(1).alias("count")))
        .distinct().groupBy("id", "text_key").agg(spans)
    )


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every passage of ``window`` words that an earlier document also holds.

    Takes ``doc_id`` and ``text`` and returns per row ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``: the other words joined by one space.
    """
    keyed = docs.select(order_id("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    return (
        keyed.join(repeated_spans(keyed, window), ["id", "text_key"], "left")
        .select("id", F.col("text").cast("binary").alias("text"), "spans")
        .mapInArrow(_without_spans(window), "id long, n_words long, n_removed long, kept binary")
        .select(given_id("id").alias("doc_id"), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
    )


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            texts, cut = [], []
            for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
                text = text.as_py()
                cut.append(spans.is_valid)
                if spans.is_valid:
                    words = [m.span() for m in WORD.finditer(text)]
                    kept = np.flatnonzero(~covered(spans, len(words), window - 1))
                    stretches = np.split(kept, np.flatnonzero(np.diff(kept) > 1) + 1) if len(kept) else []
                    text = " ".join(text[words[s[0]][0] : words[s[-1]][1]] for s in stretches)
                texts.append(text)
            rest = batch.drop_columns(["_spans"])
            rest = rest.set_column(rest.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield rest.append_column("_cut", pa.array(cut, pa.bool_()))

    return run


def cut_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, all other columns as they are.

    What is left between two cuts keeps its spaces and lines.  A document of which nothing is left is
    dropped, and a column ``n_chars`` follows the new text.
    """
    key = {"_id": order_id("doc_id"), "_text_key": F.xxhash64("text")}
    texts = docs.select(key["_id"].alias("id"), key["_text_key"].alias("text_key"), "text")
    spans = repeated_spans(texts, window).toDF("_id", "_text_key", "_spans")
    marked = docs.withColumns(key).join(spans, ["_id", "_text_key"], "left").drop("_id", "_text_key")
    cut = marked.mapInArrow(_cut(window), StructType([*docs.schema, StructField("_cut", BooleanType())]))
    cut = cut.where("NOT _cut OR text != ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_cut"), F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.drop("_cut")
