"""The corpus operators applied to a folder of tables, each returning a short digest of its result.

``root`` holds ``documents (doc_id, text, source)``, ``labels (doc_id, quality)``, ``pages (page_id, url,
html)``, ``benchmark (text)`` and ``embeddings (vec_id, embedding)`` as Parquet.  Texts and token ids are given by their SHA-256, so
that results stay small; the operators themselves return them whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.llm.byte_pairs import decode_tokens, encode_texts
from iplens.llm.fill_in_middle import fill_in_middle, original_text
from iplens.llm.main_text import main_texts
from iplens.llm.mixing import mix_sources
from iplens.llm.near_documents import near_documents
from iplens.llm.near_vectors import near_vectors
from iplens.llm.quality import fit_quality
from iplens.llm.repeated_passages import without_repeated_passages
from iplens.llm.resampling import resample
from iplens.llm.sharding import shard_by_bytes
from iplens.llm.token_counts import token_count, with_prefix_tokens
from iplens.llm.url_rules import Rule, judge_urls

SITE_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
LEAST_QUALITY = 0.3
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near-duplicates, its component and whether it is the one to keep."""
    return near_vectors(_table(spark, root, "embeddings"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words cut from every document because an earlier one holds the same 50 words."""
    cut = without_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    return judge_urls(_table(spark, root, "pages"), SITE_RULES)


def held_out(doc_id: str | Column) -> Column:
    """A fixed fifth of all documents, whose labels are kept for measuring."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = fit_quality(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    placed = shard_by_bytes(_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as tokens and decoded again; ``tokenizers`` is the folder of rank files."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    both = decode_tokens(encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return near_documents(_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix with one and a half times all words."""
    mix = mix_sources(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def token_totals(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context; ``tokenizers`` is the folder of vocabularies."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = with_prefix_tokens(_table(spark, root, "documents").select("doc_id", size.alias("n_bytes"), "text"), vocabulary)
    n_tokens = token_count().cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > CONTEXT_TOKENS).alias("over_limit"))


def middle_last_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text that can be rebuilt from it."""
    made = fill_in_middle(_table(spark, root, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the tenth that is drawn by it."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
