"""Connected components of a large link table, in rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.common import stage


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``larger_only`` the neighbours above the node move, else those below it and the node itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger_only else both.where(F.col("b") < F.col("a"))
    # written before the join, so that a node with very many links can be split over tasks there
    smallest = stage(around.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components")
    moved = around.join(smallest, "a")
    if larger_only:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b")))
    return stage(out.where(F.col("a") != F.col("b")).distinct(), "components")


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) that is not itself the smallest of its component.

    Alternates two steps that link neighbours to the smallest node around, first those
    above each node, then those below, until every component is a star around its
    smallest node.  The number of rounds grows with the logarithm of the longest path.
    """
    links = stage(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    now = _fingerprint(links)
    while now != before and now[0]:
        links = _to_smallest(_to_smallest(links, True), False)
        before, now = now, _fingerprint(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
