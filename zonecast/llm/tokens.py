"""Exact token counts for every context limit from one histogram of encoded lengths.

Documents are aggregated by their encoded length.  Sums over everything longer than a
limit then say how many tokens remain when documents are cut to it, how many documents
fit and which length is a given quantile, for every limit at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table, running_totals, stage
from zonecast.session import ship_package

# How the rank vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH_CELL = 1024   # lengths per cell of the running totals


def encoded_lengths(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the length of each whole text under a byte-level rank vocabulary.

    Null and empty texts have 0 tokens.  Strings of special tokens are ordinary text.
    A column ``n_tokens`` of the input is replaced, all others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file, "rb") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())   # a fixed file of under 1 MB

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", lengths(F.col(text_col)))


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Documents per encoded length: (length, documents).  A null length counts as 0."""
    return (lengths.groupBy(F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("length"))
            .agg(F.count("*").alias("documents")))


def limits_report(histogram: DataFrame) -> DataFrame:
    """Totals for every context limit that is some document's length; between two, totals grow linearly.

    Columns: ``context_limit``; ``documents`` of exactly that length; ``documents_within``
    the limit and ``share_within`` (the limit is the quantile of that share);
    ``tokens_within``, all tokens of those documents; ``tokens_truncated``, the corpus
    total when longer documents are cut to the limit; ``total_documents`` and
    ``total_tokens``.  An empty histogram gives an empty report.
    """
    histogram = stage(histogram, "tokens")
    total = histogram.agg(F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("length")).alias("tokens")).first()
    longest_first = -F.floor(F.col("length") / LENGTH_CELL)
    longer = running_totals(histogram, [], longest_first, [F.col("length").desc()],
                            {"longer": F.col("documents"), "longer_tokens": F.col("documents") * F.col("length")})
    documents, tokens = F.lit(total["documents"]).cast("long"), F.lit(total["tokens"]).cast("long")
    return longer.select(
        F.col("length").alias("context_limit"), "documents",
        (documents - F.col("longer")).alias("documents_within"),
        ((documents - F.col("longer")) / documents).alias("share_within"),
        (tokens - F.col("longer_tokens")).alias("tokens_within"),
        (tokens - F.col("longer_tokens") + F.col("longer") * F.col("length")).alias("tokens_truncated"),
        documents.alias("total_documents"), tokens.alias("total_tokens"))


def length_quantile(report: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of all documents do not exceed; None for an empty report."""
    return report.where(F.col("share_within") >= share).agg(F.min("context_limit")).first()[0]


def document_token_limits(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of the documents table for every context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    lengths = encoded_lengths(read_table(spark, root, "documents").select("text"),
                              os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return limits_report(length_histogram(lengths))
