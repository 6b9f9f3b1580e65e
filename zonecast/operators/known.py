"""Reading tables as they were known on many past days at once.

A row loaded on some day is known at every weekly cut-off from the next Sunday on.  So the
state of a key changes only at the cut-offs at which new rows of it became known, and each
state holds until the next one.  Jobs that look back at every week read the table once and
pick, per cut-off, the states that were valid then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEVER = "9999-12-31"


def sunday_from(*days: Column) -> Column:
    """The first Sunday that is not before any of the days."""
    last = F.greatest(*days) if len(days) > 1 else days[0]
    return F.date_add(last, 6 - F.weekday(last))


def sunday_before(day: Column) -> Column:
    """The last Sunday before a day."""
    return F.date_sub(day, F.weekday(day) + 1)


def row_versions(changes: DataFrame, keys: Sequence[str], merged: dict[str, Callable[[str], Column]]) -> DataFrame:
    """The states of every key: what all changes known by a cut-off amount to, and how long that holds.

    ``changes`` has the keys, ``known_from`` and partial aggregates; ``merged`` names for each
    of these the function that merges it, ``F.sum`` or ``F.max`` for instance.  A state holds at
    cut-offs from ``known_from`` to before ``known_until``.
    """
    steps = changes.groupBy(*keys, "known_from").agg(*[f(c).alias(c) for c, f in merged.items()])
    order = Window.partitionBy(*keys).orderBy("known_from")
    return steps.select(*keys, "known_from",
                        F.coalesce(F.lead("known_from").over(order), F.lit(NEVER).cast("date")).alias("known_until"),
                        *[f(c).over(order).alias(c) for c, f in merged.items()])


def largest_known(rows: DataFrame, facts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add to each row the largest ``value`` of its keys among the facts known at the row's ``cutoff``, or null.

    ``facts`` has the keys, ``known_from`` and ``value``.  Rows and facts of a key are walked
    through once in order, so a row does not meet each earlier fact.
    """
    best = facts.groupBy(*keys, F.col("known_from").alias("cutoff")).agg(F.max(value).alias(value))
    so_far = Window.partitionBy(*keys).orderBy("cutoff").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.withColumn("_row", F.lit(True)).unionByName(best, allowMissingColumns=True)
    return both.withColumn(value, F.max(value).over(so_far)).filter("_row").drop("_row")
