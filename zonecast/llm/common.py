"""Helpers shared by the text operators: staging, ordered running totals and word patterns."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.session import job_folder

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Rows that one cell of an ordered running total should hold.
CELL_ROWS = 4_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write a result that later steps read more than once to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads written rows, and rows keep
    the order keys they had, however often a later stage is retried.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def latin_pattern(pattern: str) -> str:
    r"""A split pattern for Latin-1 texts, with \p{L}, \p{N} and \s inside brackets spelled out for the re module."""
    letters = "".join(f"\\x{c:02x}" for c in range(256) if unicodedata.category(chr(c))[0] == "L")
    digits = "".join(f"\\x{c:02x}" for c in range(256) if unicodedata.category(chr(c))[0] == "N")
    return pattern.replace(r"\p{L}", letters).replace(r"\p{N}", digits).replace(r"\s", r"\x09-\x0d\x20\x85\xa0")


def running_totals(rows: DataFrame, group: Sequence[str], cell: Column, order: Sequence[Column],
                   sums: dict[str, Column]) -> DataFrame:
    """Sum of everything before each row of its group, in the order (cell, order), without one task per group.

    ``sums`` maps new column names to the amounts to add up; each result excludes
    the row itself.  A group is cut into cells by an integer expression.  Only the
    cells' totals are ordered per group, the rows themselves are ordered within
    their cell, so a group that holds most rows is still spread over many tasks.
    Rows that tie in the whole order are interchangeable and share no total.
    """
    names = list(sums)
    keys = [*group, "_cell"]
    rows = rows.withColumn("_cell", cell)
    for name in names:
        rows = rows.withColumn(f"_{name}", sums[name])
    totals = rows.groupBy(*keys).agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in names])
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}_start") for n in names])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(starts, same)
    for name in names:
        joined = joined.withColumn(name, F.col(f"_{name}_start") + F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)))
    return joined.drop("_cell", *[f"_{n}" for n in names], *[f"_{n}_start" for n in names],
                       *[f"_k{i}" for i in range(len(keys))])


def cells_for(n_rows: int) -> int:
    """Cells per group that keep a cell near CELL_ROWS rows even if one group holds all rows."""
    return max(1, -(-n_rows // CELL_ROWS))
