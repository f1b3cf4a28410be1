"""From raw documents to training tokens, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of tables.  :func:`run` writes every stage's result to the shared
checkpoint folder and gives that copy to the next, so a stage can be repeated
alone.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iplens.llm.byte_pairs import decode_tokens, encode_texts
from iplens.llm.mixing import with_repetitions
from iplens.llm.near_documents import one_of_each_class
from iplens.llm.quality import fit_quality
from iplens.llm.repeated_passages import cut_repeated_passages
from iplens.llm.reports import LEAST_QUALITY, RANKS_FILE
from iplens.operators.lineage import saved

# The workers also serve the other stages, so the encoder remembers less than it would alone.
KEPT_PARTS = 100_000


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(model.score("text") >= LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return one_of_each_class(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that earlier documents hold, and drop documents of which nothing is left."""
    return cut_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their shares."""
    return with_repetitions(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; ``intact`` tells that decoding gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    text = F.coalesce("text", F.lit(""))
    encoded = encode_texts(docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("given")), ranks, kept=KEPT_PARTS)
    # Written in between, so an executor never runs the workers of both steps at once.
    return decode_tokens(saved(encoded, "token-ids"), ranks).select("doc_id", "ids", (F.sha2("text", 256) == F.col("given")).alias("intact"))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
