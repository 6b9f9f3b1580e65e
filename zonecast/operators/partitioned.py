"""Keyed upserts into Parquet tables that rewrite only the partitions new rows fall into.

A table is partitioned by something that follows from its key, the month of its day for
instance.  An upsert reads these partitions, keeps the winner per key and overwrites them,
so a late row costs a month, not the table.  The winner is a maximum: applying the same
rows again, or in another order, gives the same table.

Spark replaces a partition by deleting the old folder and moving the new one in.  A job that
is stopped in between would lose the old rows, so merged partitions are first written to a
spare copy, and every upsert reads both copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.latest import latest_in_table, latest_per_key
from zonecast.session import materialize


class KeyedTable(NamedTuple):
    """How a stored table is laid out; ``order`` ranks rows of a key as in ``latest_per_key``."""

    schema: T.StructType
    keys: Sequence[str]
    order: Sequence[str]
    part: str   # SQL expression of the partition's name, computed from the key


def merge_latest(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[Column | str]) -> DataFrame:
    """Union stored and incoming rows and keep the winner per key."""
    return latest_in_table(stored.unionByName(incoming), keys, order)


def _read(spark: SparkSession, path: str, table: KeyedTable) -> DataFrame:
    """A copy of the table with its partition column; no rows if it was never written."""
    schema = T.StructType([*table.schema.fields, T.StructField("part", T.StringType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _with_part(rows: DataFrame, table: KeyedTable) -> DataFrame:
    return rows.withColumn("part", F.coalesce(F.expr(table.part), F.lit("none")))


def _replace(rows: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``rows`` has, in files of the size that adaptive execution aims at."""
    (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def stored_rows(spark: SparkSession, folder: str, table: KeyedTable) -> DataFrame:
    """The current rows of a table, one per key."""
    return _read(spark, f"{folder}/rows", table).drop("part")


def upsert(spark: SparkSession, folder: str, table: KeyedTable, rows: DataFrame) -> list[str]:
    """Merge rows into a table by key; returns the partitions that were rewritten."""
    new = latest_per_key(rows.select(*table.schema.fieldNames()), table.keys, table.order)
    new = materialize(_with_part(new, table))
    touched = [r["part"] for r in new.select("part").distinct().collect()]   # a month each, or one of some buckets
    if not touched:
        return []
    copies = [_read(spark, f"{folder}/{copy}", table).filter(F.col("part").isin(touched)) for copy in ("rows", "spare")]
    merged = latest_per_key(copies[0].unionByName(copies[1]).unionByName(new), ["part", *table.keys], table.order)
    _replace(merged, f"{folder}/spare")
    _replace(_read(spark, f"{folder}/spare", table).filter(F.col("part").isin(touched)), f"{folder}/rows")
    return sorted(touched)


def start_table(spark: SparkSession, folder: str, table: KeyedTable, rows: DataFrame) -> None:
    """Fill a new table with ``rows``; a table that was started before stays as it is.

    There are no older rows to protect, so they go straight into place.
    """
    try:
        spark.read.parquet(f"{folder}/started")
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        _replace(_with_part(latest_in_table(rows.select(*table.schema.fieldNames()), table.keys, table.order), table),
                 f"{folder}/rows")
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/started")   # only now is the start complete


def accumulate(spark: SparkSession, folder: str, table: KeyedTable, partials: DataFrame,
               merged: dict[str, Callable[[str], Column]], batch_id: int) -> list[str]:
    """Merge a batch's partial aggregates into those of its keys; returns the partitions that were rewritten.

    ``partials`` has one row per key, and ``merged`` names the function that merges each of its
    aggregates, ``F.sum`` for instance.  The table's ``order`` must be its column ``batch``, which
    notes the last batch that changed a key.  So a batch that is replayed, also one that was
    stopped after some partitions, counts once for every key.  Batch ids must not go down.
    """
    partials = materialize(partials.withColumn("batch", F.lit(batch_id).cast("long")))
    touched = [r["part"] for r in partials.select(F.expr(table.part).alias("part")).distinct().collect()]
    copies = [_read(spark, f"{folder}/{copy}", table).filter(F.col("part").isin(touched)) for copy in ("rows", "spare")]
    stored = latest_per_key(copies[0].unionByName(copies[1]), table.keys, table.order).drop("part")
    stored = stored.join(partials, list(table.keys), "left_semi")
    done = stored.filter(F.col("batch") >= batch_id)
    added = (stored.unionByName(partials, allowMissingColumns=True).join(done, list(table.keys), "left_anti")
             .groupBy(*table.keys).agg(*[f(c).alias(c) for c, f in merged.items()], F.max("batch").alias("batch")))
    return upsert(spark, folder, table, added)
