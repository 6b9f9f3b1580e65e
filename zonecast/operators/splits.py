"""Chronological row indexing, train/test splits and time-series folds per zone.

All windows partition by the series key and order by date.  They run on the daily
feature table (one row per zone and day), so a partition holds one zone's days,
bounded by the length of its history rather than by raw data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN

MIN_TRAIN_ROWS = 60


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with all six inputs and the target present."""
    cond = None
    for c in [*FEATURE_COLUMNS, TARGET_COLUMN]:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.filter(cond)


def index_rows(rows: DataFrame, key: str = "zone", order: str = "gas_date") -> DataFrame:
    """Add ``row_index`` (0-based, date order) and ``n`` (rows of the key)."""
    w = Window.partitionBy(key).orderBy(order)
    return (rows.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int")))


def train_size(n: Column, split: float = 0.8) -> Column:
    """floor(n * split), computed exactly for the usual decimal fractions."""
    return F.floor(n.cast("decimal(20,0)") * F.lit(split).cast("decimal(10,6)")).cast("int")


def chronological_split(indexed: DataFrame, split: float = 0.8) -> DataFrame:
    """Add ``role``: 'train' for the first floor(n * split) rows, else 'test'."""
    return indexed.withColumn(
        "role", F.when(F.col("row_index") < train_size(F.col("n"), split), "train").otherwise("test"))


def cv_fold_rows(indexed: DataFrame, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds: fold k validates t rows from n - (s+1-k)t, trains on all before.

    t = n div (s+1).  Each row appears in every fold whose validation block ends
    after it, as 'train' or 'validate'; rows after that block are not in the fold.
    The fold ids are generated per row, so the expansion is at most s rows each.
    """
    s = n_splits
    t = F.floor(F.col("n") / (s + 1))
    fold = F.col("fold")
    val_start = F.col("n") - (s + 1 - fold) * t
    val_end = F.col("n") - (s - fold) * t
    return (indexed.filter(F.col("n") >= s + 1)
            .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(s))))
            .filter(F.col("row_index") < val_end)
            .withColumn("role", F.when(F.col("row_index") < val_start, "train").otherwise("validate")))


def spread_by_zone(df: DataFrame, key: str | list[str] = "zone") -> DataFrame:
    """Range-partition by zone into a fixed number of partitions before per-zone Python work.

    Per-zone model fitting is CPU-heavy on a small input; adaptive execution would
    otherwise coalesce the tiny shuffle into very few tasks and run the zones one
    after another.  Range bounds, sampled from the keys, give every zone its own
    partition while zones are fewer than partitions (hashing would stack some),
    and spread them evenly when they are many.  A repartition with an explicit
    count is kept as is, and the per-zone grouping reuses it without another
    exchange.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartitionByRange(n, *keys)
