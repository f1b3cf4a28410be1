"""Documents whose sets of word n-grams overlap: a Jaccard join by banded MinHash.

1. Every text becomes its set of hashed five-word runs.  Texts with equal sets
   are one *variant*, so copies are counted and not compared.
2. Each variant gets a MinHash signature cut into bands.  Variants that share a
   band hash are candidates; only links to a band's smallest variant are written,
   never all pairs.
3. Connected candidates are compared with each other on their full n-gram sets,
   in blocks of bounded size.  Blocks return link counts and a spanning forest of
   the links, not the pairs.

Defined results: null and wordless texts have an empty set and are copies of each
other; a text of fewer words than the n-gram length has one n-gram, all its
words.  Rows with a null id take part and are ordered first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from iplens.llm.tables import given_id, in_block_pairs, order_id
from iplens.llm.wordhash import mixed, run_hashes, word_hashes
from iplens.llm.workers import let_go
from iplens.operators.components import connected_components
from iplens.operators.keys import join_with_hot_keys
from iplens.operators.lineage import saved

BLOCK_VARIANTS = 200
COLUMNS_AT_ONCE = 4096


def band_plan(similarity: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """``(bands, rows)`` such that a pair of this similarity shares a band with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))), rows


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; one run if there are fewer words."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the set's MinHash signature."""
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]
    lows = np.fromiter(
        ((shingles * factor + shift).min() for factor, shift in zip(factors, shifts, strict=True)), np.uint64, bands * rows
    )
    total = np.zeros(bands, np.uint64)
    for row in lows.reshape(bands, rows).T:
        total = mixed(total ^ row)
    return total


def _signatures(length: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            names, signatures = [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), length)
                names.append(xxh3_128_digest(shingles.tobytes()))
                signatures.append(band_hashes(shingles, bands, rows).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"), "text_key": batch.column("text_key"), "variant": pa.array(names, pa.binary()),
                    "bands": pa.array(signatures, pa.list_(pa.int64())),
                }
            )

    return run


def _shingles(length: int):
    """The n-gram set of each variant's first row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            sets = [shingle_set(text.as_py(), length).tobytes() for text in batch.column("text")]
            found = batch.select(["node", "copies", "component", "members"])
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(sets, pa.binary())], [*found.schema.names, "shingles"])

    return run


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[high - 1]) - start + 1)), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    return common


def forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the smallest index each row can reach."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1, initial=len(roots)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _links_in_blocks(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        common = _common_counts(sets).astype(float)
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if group["left"][0] != group["right"][0]:
            blocks = group["block"].to_numpy()
            linked &= blocks[:, None] != blocks[None, :]
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": linked @ group["copies"].to_numpy(), "near": nodes[forest(linked)]})

    return run


def rows_with_classes(rows: DataFrame, variants: DataFrame, found: DataFrame) -> DataFrame:
    """Each of ``rows (id, variant, ...)`` with ``class``, the smallest id that links reach, and ``n_links``, copies included.

    An id may stand on several variants, so ``leads`` marks one variant of each class that has its smallest id.
    ``variants`` has ``variant``, ``first`` (its smallest id), ``copies`` and ``node``; ``found`` has link counts and
    a spanning forest of the links, ``(node, links, near)``.  All three should be saved tables.
    """
    classes = connected_components(found.select("node", "near"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = variants.select("variant", "first", "copies", "node").join(links, "node", "left").join(classes, "node", "left")
    named = saved(named.withColumn("component", F.coalesce("component", "node")), "classes")
    leaders = saved(
        named.groupBy("component").agg(F.min(F.struct("first", "variant")).alias("leader"), F.count(F.lit(1)).alias("members")), "leaders"
    )
    facts = saved(
        join_with_hot_keys(named, leaders, ["component"], "members").select(
            "variant", F.col("leader.first").alias("class"), (F.col("variant") == F.col("leader.variant")).alias("leads"), "copies",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        ),
        "variant-facts",
    )
    return join_with_hot_keys(rows, facts, ["variant"], "copies")


def _text_key(text: str) -> Column:
    """Tells apart the texts under one id; a missing text counts as an empty one."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))))


def _classified(docs: DataFrame, similarity: float = 0.8, length: int = 5, recall: float = 0.999) -> DataFrame:
    """``id``, ``text_key``, ``variant``, ``class``, ``leads`` and ``n_links`` for each document."""
    texts = docs.select(order_id("doc_id").alias("id"), _text_key("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    bands, rows = band_plan(similarity, recall)
    signed = saved(
        texts.mapInArrow(_signatures(length, bands, rows), "id long, text_key binary, variant binary, bands array<long>"), "signatures"
    )
    # Numbered before they are written, so the numbers stay the same for all later steps.
    variants = saved(
        signed.groupBy("variant")
        .agg(F.min(F.struct("id", "text_key")).alias("row"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
        .select("variant", F.col("row.id").alias("first"), "row.text_key", "copies", "bands")
        .withColumn("node", F.monotonically_increasing_id()),
        "variants",
    )
    banded = saved(variants.select("node", F.posexplode("bands").alias("band", "key")), "bands")
    buckets = saved(
        banded.groupBy("band", "key").agg(F.min("node").alias("near"), F.count(F.lit(1)).alias("size")).where("size > 1"),
        "buckets",
    )
    candidates = connected_components(join_with_hot_keys(banded, buckets, ["band", "key"], "size").select("node", "near"))
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    chosen = (
        variants.join(candidates, "node").join(sizes, "component")
        .select(F.col("first").alias("id"), "text_key", "node", "copies", "component", "members")
    )
    sets = texts.join(chosen, ["id", "text_key"]).mapInArrow(
        _shingles(length), "node long, copies long, component long, members long, shingles binary"
    )
    found = saved(
        in_block_pairs(sets, "node", "members", BLOCK_VARIANTS)
        .groupBy("component", "left", "right")
        .applyInPandas(_links_in_blocks(similarity), "node long, links long, near long"),
        "links",
    )
    return rows_with_classes(signed.drop("bands"), variants, found)


def near_documents(docs: DataFrame, similarity: float = 0.8, length: int = 5, recall: float = 0.999) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose n-gram sets have at least this Jaccard similarity.

    Returns for each row ``doc_id``, ``class_id`` (smallest id reachable by links,
    its own if there is none), ``n_links`` (other rows linked directly, copies
    included) and ``variant``, equal for texts with equal n-gram sets.  A pair at
    exactly ``similarity`` becomes a candidate with probability ``recall``; a more
    similar pair with a higher one.
    """
    return _classified(docs, similarity, length, recall).select(
        given_id("id").alias("doc_id"), given_id("class").alias("class_id"), "n_links", "variant"
    )


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, one row with the smallest id.

    Different texts under one id, or without an id, are different documents.  All columns are kept as they are.
    """
    leading = _classified(docs, **options).where("leads AND id = class")
    leaders = leading.groupBy("variant").agg(F.min(F.struct("id", "text_key")).alias("row"))
    keys = {"_id": order_id("doc_id"), "_text_key": _text_key("text")}
    held = docs.withColumns(keys).join(leaders.select(F.col("row.id").alias("_id"), F.col("row.text_key").alias("_text_key")), list(keys))
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy("text"))
    return held.withColumn("_turn", turn).where("_turn = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
