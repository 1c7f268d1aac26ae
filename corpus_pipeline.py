"""Prepare a corpus for training, in five stages.

Poor documents go, one document of each group of near copies stays, personal data is
replaced by labels, sources are mixed to their target weights, and what is left is encoded
for a model. Each stage works on all that the one before it kept, read back from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import bytepairs, mixture, personal, quality, similar
from ferry.session import new_work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier, taught by the labelled ones, counts as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.good_documents(docs, quality.fit_documents(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts have at least 80% of their word sequences in common."""
    return similar.drop_similar(docs, 80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with labels in place of personal data."""
    redacted = personal.redact_documents(docs, personal.fit_finder(docs))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target weight asks for."""
    return mixture.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, packed as little-endian 32-bit integers."""
    encoded = bytepairs.encode_documents(docs, bytepairs.read_ranks(os.environ["TOKENIZER_DIR"]))
    return encoded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("drop poor documents", drop_poor),
    ("drop near copies", drop_near_copies),
    ("redact personal data", redact),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
