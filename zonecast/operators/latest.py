"""Pick the winning rows per key.

Winners have row number (or rank) 1 in a window per key.  Spark applies that limit on
each partition before the shuffle as well, so repeated keys and exact duplicates
collapse early and a hot key never lands whole in one task.

That limit sorts and shuffles every row.  In a large table of which few keys have several
rows, ``latest_in_table`` first finds these keys by their hashes and leaves all other rows
where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 21   # 64 bits each; a power of two


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the one that is largest by ``order``.

    ``order`` lists the tie-breakers from most to least significant; each is
    maximised with nulls last, so negate a numeric column to prefer smaller values.
    """
    largest_first = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*largest_first))
    return df.withColumn("_place", place).filter(F.col("_place") == 1).drop("_place")


def latest_in_table(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    step: str | None = None) -> DataFrame:
    """The rows of ``latest_per_key``, without moving those whose key occurs once.

    Only key hashes are shuffled to count them.  The repeated ones set three bits each in a
    broadcast filter of fixed size.  It misses none of them; a single row that it takes for a
    repeated one just goes through the ranking too.

    ``step`` names an integer key that numbers the rows of a series, such as the lead hours
    of a forecast run.  A series is then counted as one row in place of a hash per step.
    """
    def bits() -> Column:
        return reduce(Column.bitwiseOR, [F.expr(f"shiftleft(1L, cast(shiftright(_hash, {n}) & 63 AS int))") for n in (40, 46, 52)])

    word = F.expr(f"_hash & {FILTER_WORDS - 1}L")
    if step:
        series = [k for k in keys if k != step]
        hashed = df.withColumn("_hash", F.xxhash64(*series, _slot(step)))
        repeated = _repeated_slots(df, series, step).select(F.xxhash64(*series, "_slot").alias("_hash"))
    else:
        hashed = df.withColumn("_hash", F.xxhash64(*keys))
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))   # a fixed count, so that hash tables stay small
        repeated = hashed.select("_hash").repartition(parts, "_hash").groupBy("_hash").agg(F.count("*").alias("rows")).filter("rows > 1")
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bits()).alias("_bits"))
    marked = hashed.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    several = F.coalesce(F.col("_bits").bitwiseAND(bits()) == bits(), F.lit(False))
    return (marked.filter(~several).select(*df.columns)
            .unionByName(latest_per_key(marked.filter(several).select(*df.columns), keys, order)))


def _slot(step: str) -> Column:
    """One of 64 places for a step; those of up to 64 evenly spaced steps differ if the spacing is odd."""
    return F.coalesce(F.col(step), F.lit(0)).bitwiseAND(F.lit(63)).cast("int")


def _repeated_slots(df: DataFrame, series: Sequence[str], step: str) -> DataFrame:
    """(series, _slot) of every slot with several rows.

    A slot with two rows is set in the union of a series' bits but not in their parity.  If there are
    more rows than these explain, some slot has three or more, and all slots of the series are returned.
    """
    bit = F.expr("shiftleft(1L, _slot)")
    found = (df.select(*series, _slot(step).alias("_slot")).groupBy(*series)
             .agg(F.count("*").alias("_rows"), F.bit_or(bit).alias("_any"), F.bit_xor(bit).alias("_odd")))
    even = F.col("_any").bitwiseXOR(F.col("_odd"))
    explained = F.bit_count("_any") + F.bit_count(even)
    several = found.withColumn("_several", F.when(F.col("_rows") > explained, F.col("_any")).otherwise(even)).filter("_several <> 0")
    return (several.select(*series, "_several", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_slot"))
            .filter("_several & shiftleft(1L, _slot) <> 0").select(*series, "_slot"))


def first_ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows that come first per ``keys`` in the given sort order, ties all kept."""
    place = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).filter(F.col("_place") == 1).drop("_place")
