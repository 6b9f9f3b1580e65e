"""Prepares the documents table for training a language model, from raw texts to token ids.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet
and read again as the next stage's documents.  All but the last return the columns of
the documents table, extra ones of any name included.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import bpe, mixing, near_duplicates, pii, quality
from zonecast.llm.common import read_table, stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; null, empty and very short texts are rejected."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies: that with the smallest id; repeated rows are copies too."""
    return near_duplicates.drop_near_duplicates(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text and is null for a null text."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights, in the order of the mix.

    A null source is a source of its own; texts without words are left out.
    """
    return mixing.mixed_corpus(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, with its source; none for a null text."""
    both = bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))[2]
    encoded = docs.select("doc_id", "source", both(F.col("text")).alias("coded"))
    return encoded.select("doc_id", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.decoded")


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", redacted_documents),
    ("source_mix", mixed_documents),
    ("token_ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
