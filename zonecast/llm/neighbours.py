"""Nearest vectors by inner product, from randomly rotated one-bit codes with error bounds.

Each vector is scaled to length one, rotated by a random orthogonal matrix and reduced to
the signs of its components, packed into bits.  The signs and one correction scalar give
an unbiased estimate of the inner product with a rotated query and a bound on its error.
Only vectors whose upper bound reaches the k-th best lower bound are scored exactly.

All vectors are searched, block by block: each task compares one block of vectors with
one block of queries and returns the best k per query, which are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.common import read_table, stage
from zonecast.session import ship_package

NEIGHBOURS = 20
VECTOR_BLOCK = 10_000
QUERY_BLOCK = 2_000
BOUND = 2.5    # standard errors within which an estimate is taken to lie
SEED = 7


def rotation(dim: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same for a dimension and seed on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of a block of vectors: packed signs, lengths and correction scalars."""

    def __init__(self, vectors: np.ndarray, rotate: np.ndarray):
        self.dim = vectors.shape[1]
        self.length = np.linalg.norm(vectors, axis=1)
        rotated = (vectors / self.length[:, None]) @ rotate
        self.bits = np.packbits(rotated > 0, axis=1)
        # inner product of the unit vector with its own code, scaled to length one
        self.correction = np.abs(rotated).sum(axis=1) / np.sqrt(self.dim)

    def estimate(self, queries: np.ndarray, rotate: np.ndarray, bound: float = BOUND) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (query by vector) and how far off they may be."""
        signs = np.unpackbits(self.bits, axis=1, count=self.dim).astype(np.float32) * 2 - 1
        scale = (self.length / self.correction / np.sqrt(self.dim)).astype(np.float32)
        estimated = ((queries @ rotate).astype(np.float32) @ signs.T) * scale
        spread = np.sqrt(np.maximum(1 - self.correction ** 2, 0)) / self.correction / np.sqrt(max(self.dim - 1, 1))
        error = bound * np.linalg.norm(queries, axis=1)[:, None] * (self.length * spread)
        return estimated, error.astype(np.float32) + np.float32(1e-6) * np.abs(estimated)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 rotate: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The best k vectors of a block per query, by exact inner product, then smaller id: (query ids, ids, scores)."""
    estimated, error = Codes(vectors, rotate).estimate(queries, rotate)
    found = []
    for i, query_id in enumerate(query_ids):
        low, high = estimated[i] - error[i], estimated[i] + error[i]
        own = ids == query_id
        low[own] = -np.inf
        reach = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        rerank = np.flatnonzero((high >= reach) & ~own)
        scores = vectors[rerank] @ queries[i]
        best = np.lexsort((ids[rerank], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[rerank][best], scores[best]))
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of each query with rows of other ids.

    Vectors that are null, zero or hold null or non-finite components take no part, nor
    do rows without an id or of another length than most.  A query id that repeats is
    searched once, with its smallest vector; repeated rows are each found.  An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    as_double = F.col(vector_col).cast("array<double>")
    clean = [stage(t.select(F.col(id_col).cast("long").alias("id"), as_double.alias("vector"))
                   .where(F.col("id").isNotNull() & usable(F.col("vector"))), "neighbours") for t in (vectors, queries)]
    lengths = clean[0].groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").limit(1).collect()
    dim = lengths[0]["dim"] if lengths else 0
    rows, asked = [t.where(F.size("vector") == dim) for t in clean]
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    n_rows, n_asked = rows.count(), asked.count()
    row_blocks, query_blocks = max(1, -(-n_rows // VECTOR_BLOCK)), max(1, -(-n_asked // QUERY_BLOCK))

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    spread = F.xxhash64("id", "vector")
    left = rows.select("id", "vector", F.pmod(spread, F.lit(row_blocks)).cast("int").alias("rb"), every(query_blocks, "qb"))
    right = asked.select("id", "vector", F.pmod(spread, F.lit(query_blocks)).cast("int").alias("qb"), every(row_blocks, "rb"))

    def search(block: pd.DataFrame, query_block: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(query_block):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        found = search_block(query_block["id"].to_numpy(), np.stack(query_block["vector"].to_numpy()),
                             block["id"].to_numpy(), np.stack(block["vector"].to_numpy()), k, rotation(dim))
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    found = (left.groupBy("rb", "qb").cogroup(right.groupBy("rb", "qb"))
             .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """Nearest embeddings of those whose id is divisible by ``every``, among all of the folder's embeddings."""
    table = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(table, table.where(F.col("vec_id") % every == 0))
