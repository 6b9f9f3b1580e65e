"""Append-only tables in numbered parts: rejects, messages and manifests of single runs or batches.

A table is a folder of ``version=<n>`` partitions written with dynamic partition overwrite:
a job that dies leaves no partial version, and a repeated step replaces its version with
the same rows.
"""

from __future__ import annotations

import re
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"/version=(\d+)/")


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers that hold a committed snapshot (from the file listing, no scan)."""
    try:
        files = spark.read.parquet(table_dir).inputFiles()
    except AnalysisException as exc:
        if (exc.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise
    return sorted({int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m})


def read_version(spark: SparkSession, table_dir: str, schema: T.StructType, version: int) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    return (spark.read.schema(full).parquet(table_dir).filter(F.col("version") == version)
            .drop("version").select(*schema.fieldNames()))


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType,
                before: int | None = None) -> tuple[int | None, DataFrame | None]:
    """The newest committed snapshot (optionally older than ``before``)."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None, None
    return versions[-1], read_version(spark, table_dir, schema, versions[-1])


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write one snapshot as ``version=<n>``, replacing only that version."""
    (df.withColumn("version", F.lit(version).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(table_dir))
