"""Near-duplicate documents by SimHash fingerprints that differ in at most three bits.

Two 64-bit fingerprints with at most three different bits agree, but for at most one
bit, in one of their two 32-bit halves.  So each half is indexed under its 32 variants
with one bit left out; fingerprints that share a variant are compared in full.  The
index holds distinct fingerprints, so exact copies add nothing to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.common import read_table, stage
from zonecast.llm.components import component_roots
from zonecast.session import ship_package

SHINGLE = 3
MAX_BITS = 3
SHINGLES_AT_ONCE = 65_536
# Fingerprints under one variant that are compared in one go; larger groups are indexed once more.
GROUP_LIMIT = 4096


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    A-Z are lower-cased, words are runs of non-white-space, repeated shingles count each
    time.  Fewer words than a shingle are one shingle; no words give 0.
    """
    import xxhash
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        upto = min(n, at + SHINGLES_AT_ONCE)
        part = words[at:upto + shingle - 1]
        runs = map(b" ".join, zip(*[part[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in runs), ">u8", upto - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, text_hash, fp) per input row; fp is the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), hashed(text_col).alias("fp"))


def left_out_bits(fp: Column, first: int, width: int) -> list[Column]:
    """The ``width`` variants of a segment of a fingerprint, each numbered and with one bit cleared."""
    segment = F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << width) - 1))
    return [segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit))).bitwiseOR(F.lit((first + bit) << 32))
            for bit in range(width)]


def tree_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that join exactly those fingerprints which chains of close pairs join: (one, others)."""
    while len(fps) > 1:
        root, fps, todo = fps[0], fps[1:], [fps[0]]
        while todo and len(fps):
            near = np.bitwise_count(fps ^ todo.pop()) <= max_bits
            if near.any():
                yield root, fps[near]
                todo.extend(fps[near])
                fps = fps[~near]


def _link_groups(indexed: DataFrame, keys: list[str], max_bits: int, limit: int | None) -> DataFrame:
    """Compare fingerprints that share all keys: rows (a, b, k) with k null for links.

    A group of more than ``limit`` is passed on instead, as rows with a = b and its first key as k.
    """
    ship_package(indexed.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held, passing = None, [], False

        def out(a, b, k=None):
            n = len(b)
            return pa.record_batch([pa.array(np.broadcast_to(a, n).astype(np.uint64).view(np.int64)),
                                    pa.array(np.ascontiguousarray(b).view(np.int64)),
                                    pa.array([k] * n, pa.int64())], names=["a", "b", "k"])

        def close():
            if held and not passing:
                fps = np.unique(np.concatenate(held))
                if len(fps) > 1:
                    for root, others in tree_links(fps, max_bits):
                        yield out(root, others)

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch[k].to_numpy() for k in keys])
            fps = batch["fp"].to_numpy().view(np.uint64)
            edges = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), len(fps)]
            # only groups of two or more, and those at the batch's ends, need a look
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                if b - a == 1 and 0 < i < len(edges) - 2:
                    continue
                this = tuple(key[:, a].tolist())
                if this != held_key:
                    yield from close()
                    held_key, held, passing = this, [], False
                if passing:
                    yield out(fps[a:b], fps[a:b], this[0])
                    continue
                held.append(fps[a:b])
                if limit and sum(map(len, held)) > limit:
                    together = np.concatenate(held)
                    yield out(together, together, this[0])
                    held, passing = [], True
        yield from close()

    n = int(indexed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (indexed.repartition(n, *keys).sortWithinPartitions(*keys)
            .mapInArrow(scan, "a long, b long, k long"))


def close_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) among distinct fingerprints (column fp) that connect all that differ in at most ``max_bits`` bits.

    Not every close pair is listed, but each is connected through listed ones.  Where
    more than ``limit`` fingerprints share a variant of one half, they are indexed again
    under the variants of the other half's 16-bit quarters, which at most 2**18 can share.
    """
    if max_bits > 3:
        raise ValueError("two halves with one bit left out find at most three different bits")
    halves = F.array(*left_out_bits(F.col("fp"), 0, 32), *left_out_bits(F.col("fp"), 32, 32))
    first = stage(_link_groups(fps.select("fp", F.explode(halves).alias("k")), ["k"], max_bits, limit), "near-duplicates")
    links = first.where("k is null").select("a", "b")
    crowded = first.where("k is not null").select(F.col("a").alias("fp"), "k")
    in_low = F.shiftright("k", 32) < 32   # the shared half is the low one, so the high one is cut
    quarters = F.when(in_low, F.array(*left_out_bits(F.col("fp"), 32, 16), *left_out_bits(F.col("fp"), 48, 16))).otherwise(
        F.array(*left_out_bits(F.col("fp"), 0, 16), *left_out_bits(F.col("fp"), 16, 16)))
    again = _link_groups(crowded.select("fp", "k", F.explode(quarters).alias("q")), ["k", "q"], max_bits, None)
    return links.unionByName(again.select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: id, text_hash, fp, ``root`` (the group's smallest fingerprint) and ``component_id``.

    The component id is the smallest id reachable over close fingerprints.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    and repeated ids keep a row each; null ids are left out of the smallest id, which is
    null if a group has no other.  An empty table gives an empty result.
    """
    rows = stage(fingerprints(docs, id_col, text_col, shingle), "near-duplicates")
    smallest = stage(rows.groupBy("fp").agg(F.min("id").alias("low")), "near-duplicates")
    roots = component_roots(close_fingerprints(smallest.select("fp")))
    member = (smallest.join(roots, F.col("fp") == F.col("node"), "left")
              .select("fp", "low", F.coalesce("root", "fp").alias("root")))
    member = stage(member, "near-duplicates")
    groups = member.groupBy("root").agg(F.min("low").alias("component_id"))
    labels = stage(member.join(groups, "root").select("fp", "root", "component_id"), "near-duplicates")
    return rows.join(labels, "fp").select(F.col("id").alias(id_col), "text_hash", "fp", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id (then text hash) of every group, with its own columns, whatever their names.

    Null and empty texts form a group like any other, and of repeated rows one stays.  A
    null id comes last in its group.  An empty table stays empty.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_bits)
    first = F.min(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("first_id"),
                           F.col("text_hash").alias("first_hash")))
    chosen = groups.groupBy("root").agg(first.alias("c")).select("c.first_id", "c.first_hash")
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"),
                      F.xxhash64(docs[text_col]).alias("hash"))
    return (own.join(chosen, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")))
            .dropDuplicates(["first_id", "first_hash"]).select("doc.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder's documents table."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
