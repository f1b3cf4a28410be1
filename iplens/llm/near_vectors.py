"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

1. On a bounded sample, rotations are learned that turn each vector into a binary code
   with balanced bits and little loss.  Equal vectors are one *variant*, so copies are
   counted and not compared.
2. Each table files the codes under a few of their bits.  Codes in one bucket that differ
   in few enough bits are candidates.  How many bits make a key follows from the number
   of vectors; how many tables there are and how far codes may differ follow from links at
   the threshold that are simulated on the sample.
3. Connected candidates are compared by the cosine of the original vectors, in blocks of
   bounded size.  Blocks return link counts and a spanning forest of the links, not the
   pairs.  Only codes are copied for each table; a vector moves once for each block pair.

Defined results: vectors that are null, empty, zero or hold a null or non-finite
number link with nothing, nor do vectors of different lengths.  Rows equal in id and
vector count once; different vectors under one id, or without an id, are all compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from iplens.llm.near_documents import forest, rows_with_classes
from iplens.llm.tables import given_id, in_block_pairs, order_id
from iplens.operators.components import connected_components
from iplens.operators.lineage import saved

FITTED_VECTORS = 10_000
ROTATION_ROUNDS = 30
CODE_BITS = 128
MOST_TABLES = 120
BUCKET_CODES = 1000
BLOCK_CODES = 2000
BLOCK_VECTORS = 500


def learn_rotation(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Principal directions, turned so that their signs lose as little as possible."""
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    directions = directions[:, -CODE_BITS:]
    reduced = vectors @ directions
    turn = np.linalg.qr(random.normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(ROTATION_ROUNDS):
        signs = np.where(reduced @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(reduced.T @ signs)
        turn = left @ right
    return directions @ turn


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small numbers stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class HammingTables:
    """Codes of vectors, their keys in each table, and how many bits a candidate may differ in."""

    def __init__(self, sample: np.ndarray, count: int, cosine: float, recall: float, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        sample = unit(sample)
        self.middle = sample.mean(axis=0)
        turns: list[np.ndarray] = []
        while sum(turn.shape[1] for turn in turns) < CODE_BITS:
            turns.append(learn_rotation(sample - self.middle, random))
        self.planes = np.hstack(turns)[:, :CODE_BITS]
        key_bits = min(30, max(0, int(np.ceil(np.log2(max(count, 1) / BUCKET_CODES)))))
        if not key_bits:
            # All vectors fit into one bucket and are compared.
            self.tables, self.radius = np.zeros((1, 0), int), CODE_BITS
            return
        ones = np.resize(sample, (FITTED_VECTORS, sample.shape[1]))
        noise = random.normal(size=ones.shape)
        noise -= (noise * ones).sum(axis=1, keepdims=True) * ones
        near = cosine * ones + np.sqrt(1 - cosine**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        differ = self.bits(ones) != self.bits(near)
        distances = differ.sum(axis=1)
        self.radius = int(np.ceil(np.quantile(distances, 1 - (1 - recall) / 4)))
        too_far, met = distances > self.radius, False
        while not met:
            unmet, tables = np.ones(len(ones), bool), []
            while not met and len(tables) < MOST_TABLES:
                tables.append(random.permutation(CODE_BITS)[:key_bits])
                unmet &= differ[:, tables[-1]].any(axis=1)
                met = (too_far | unmet).mean() <= 1 - recall
            # Shorter keys make larger buckets, which hold more of the links; without a key one bucket holds all.
            key_bits -= 1
        self.tables = np.array(tables)

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (unit(vectors) - self.middle) @ self.planes >= 0

    def buckets(self, bits: np.ndarray) -> np.ndarray:
        """For each code its key in each table, with the table's number above the key."""
        keys = bits[:, self.tables] @ (1 << np.arange(self.tables.shape[1], dtype=np.int64))
        return keys + (np.arange(len(self.tables), dtype=np.int64) << 32)


def _digests(vectors: np.ndarray) -> list[bytes]:
    return [xxh3_128_digest(row.tobytes()) for row in vectors]


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length with the places of its vectors and the vectors; adding zero makes -0.0 and 0.0 equal."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        numbers = vectors.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy()
        yield int(length), places, numbers.reshape(-1, length) + 0.0


def _codes(models: dict[int, HammingTables]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.full((2, batch.num_rows), None, object)
            lengths = np.zeros(batch.num_rows, np.int32)
            for length, places, vectors in _by_length(batch.column("vector")):
                lengths[places] = length
                packed = np.packbits(models[length].bits(vectors), axis=1)
                for place, name, code in zip(places, _digests(vectors), packed, strict=True):
                    names[place], codes[place] = name, code.tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"), "vector_key": batch.column("vector_key"), "variant": pa.array(names, pa.binary()),
                    "length": lengths, "code": pa.array(codes, pa.binary()),
                }
            )

    return run


def _buckets(models: dict[int, HammingTables]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, lengths = batch.column("code").to_pylist(), batch.column("length").to_numpy()
            for length in np.unique(lengths):
                places = np.flatnonzero(lengths == length)
                packed = np.frombuffer(b"".join(codes[n] for n in places), np.uint8).reshape(len(places), -1)
                buckets = models[int(length)].buckets(np.unpackbits(packed, axis=1).astype(bool))
                for table in buckets.T:
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(places)).columns, pa.array(table)], [*batch.schema.names, "bucket"])

    return run


def _close_codes(radius: dict[int, int]):
    """Links between the codes of a bucket that differ in few bits, as a spanning forest."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        words = np.frombuffer(b"".join(group["code"]), np.uint64).reshape(len(group), -1)
        linked = sum(np.bitwise_count(word[:, None] ^ word) for word in words.T) <= radius[int(group["length"].iloc[0])]
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        nodes = group["node"].to_numpy()[some]
        return pd.DataFrame({"node": nodes, "near": nodes[forest(linked[np.ix_(some, some)])]})

    return run


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vector of each variant's first row; others with the same id and hash are passed over."""
    for batch in batches:
        wanted, names = np.zeros(batch.num_rows, bool), batch.column("variant").to_pylist()
        for _, places, vectors in _by_length(batch.column("vector")):
            wanted[places] = [names[place] == name for place, name in zip(places, _digests(vectors), strict=True)]
        yield batch.filter(pa.array(wanted))


def _links(cosine: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
        vectors = unit(np.stack(group["vector"]).astype(float))
        components, nodes = group["component"].to_numpy(), group["node"].to_numpy()
        linked = (vectors @ vectors.T >= cosine) & (components[:, None] == components)
        np.fill_diagonal(linked, False)
        if group["left"][0] != group["right"][0]:
            blocks = group["block"].to_numpy()
            linked &= blocks[:, None] != blocks
        return pd.DataFrame({"node": nodes, "links": linked @ group["copies"].to_numpy(), "near": nodes[forest(linked)]})

    return run


def _fit(vectors: DataFrame, cosine: float, recall: float) -> dict[int, HammingTables]:
    """Tables for each length of vectors, from about 10,000 vectors that the hash of a row chooses."""
    models = {}
    for length, count in vectors.groupBy(F.size("vector")).count().collect():
        highest = min(2**63 - 1, int(2**64 * FITTED_VECTORS / count) - 2**63)
        same = vectors.where((F.size("vector") == length) & (F.xxhash64("id", "vector") <= highest))
        sample = same.limit(2 * FITTED_VECTORS).toPandas()["vector"]
        if not len(sample):
            sample = vectors.where(F.size("vector") == length).limit(1).toPandas()["vector"]
        models[length] = HammingTables(np.stack(sample).astype(float), count, cosine, recall)
    return models


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.998) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with at least this cosine.

    Returns one row for each different pair of id and vector: ``vec_id``, ``n_links`` (vectors linked directly),
    ``component_id`` (smallest id that links reach, itself included) and ``kept``, true for one
    vector with that id.  Links at exactly ``cosine`` are found with about the probability ``recall``, closer
    ones more surely; none below ``cosine`` is made.
    """
    number = lambda x: x.cast("double")
    usable = (
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")))
        & F.exists("embedding", lambda x: number(x) != 0)
    )
    given = embeddings.select(
        order_id("vec_id").alias("id"), F.xxhash64("embedding").alias("vector_key"), F.when(usable, F.col("embedding")).alias("vector")
    )
    valid = given.where("vector IS NOT NULL")
    models = _fit(valid, cosine, recall)
    rows = saved(
        given.mapInArrow(_codes(models), "id long, vector_key long, variant binary, length int, code binary").distinct(),
        "vector-codes",
    )
    # Numbered before they are written, so the numbers stay the same for all later steps.
    variants = saved(
        rows.where("variant IS NOT NULL").groupBy("variant", "length", "code")
        .agg(F.min(F.struct("id", "vector_key")).alias("row"), F.count(F.lit(1)).alias("copies"))
        .select("variant", "length", "code", F.col("row.id").alias("first"), "row.vector_key", "copies")
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-variants",
    )
    filed = variants.select("node", "length", "code").mapInArrow(_buckets(models), "node long, length int, code binary, bucket long")
    large = saved(
        filed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_CODES), "large-buckets"
    )
    sized = filed.join(large, ["length", "bucket"], "left").withColumn("size", F.coalesce("size", F.lit(1)))
    close = (
        in_block_pairs(sized, "node", "size", BLOCK_CODES).groupBy("length", "bucket", "left", "right")
        .applyInPandas(_close_codes({length: model.radius for length, model in models.items()}), "node long, near long")
    )
    candidates = connected_components(close)
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    chosen = saved(
        variants.join(candidates, "node").join(sizes, "component")
        .select(F.col("first").alias("id"), "vector_key", "variant", "length", "node", "copies", "component", "members"),
        "vector-candidates",
    )
    # Small components share a group, as there may be very many of them.
    together = max(1, chosen.count() // BLOCK_VECTORS)
    group = F.when(F.col("members") > BLOCK_VECTORS, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(together)))
    compared = valid.join(chosen, ["id", "vector_key"])
    compared = compared.mapInArrow(_chosen, compared.schema).withColumn("group", group)
    found = saved(
        in_block_pairs(compared, "node", "members", BLOCK_VECTORS).groupBy("length", "group", "left", "right")
        .applyInPandas(_links(cosine), "node long, links long, near long"),
        "vector-links",
    )
    linked = rows_with_classes(rows.where("variant IS NOT NULL").select("id", "variant"), variants, found).select(
        "id", "n_links", "class", (F.col("leads") & (F.col("class") == F.col("id"))).alias("kept")
    )
    alone = rows.where("variant IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("class"), F.lit(True).alias("kept"))
    return linked.unionByName(alone).select(given_id("id").alias("vec_id"), "n_links", given_id("class").alias("component_id"), "kept")
