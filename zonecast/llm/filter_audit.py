"""Audit of how document filters interact: what each removes in every order, and what only it removes.

Each failed filter is a bit.  Four filters look at one text; the fifth fails a text that
a document with a smaller id also has, found by a semi-join with the first document of
each repeated text.  Documents are then counted per combination of bits, and all orders
are answered from these counts.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.common import WORD, read_table, stage

FILTERS = "ABCDE"   # short, repetitive, capitals, symbols, copy
ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["documents", "good", "toxic"]


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails; ``words`` are its words."""
    n_words, n_chars = F.size(words), F.length(text)
    capitals = n_chars - F.length(F.translate(text, ASCII_CAPITALS, ""))
    failed = [n_words < 200, 100 * F.size(F.array_distinct(words)) < 50 * n_words, 100 * capitals > 2 * n_chars,
              text.rlike("[#$%&*|]")]
    bits = F.lit(0)
    for i, condition in enumerate(failed):
        bits = bits + F.when(condition, 1 << i).otherwise(0)
    return bits


def later_copies(docs: DataFrame) -> DataFrame:
    """(id) of the documents whose exact text a document with a smaller id also has.

    The right side has one row per repeated text, so a text that most documents share
    neither multiplies rows nor has to be held by one task.
    """
    keyed = docs.select("id", "text", F.xxhash64("text").alias("hash"))
    first = (keyed.groupBy("hash", "text").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1").select("hash", "text", "first_id"))
    first = stage(first, "filter_audit/first_copies").select(*[F.col(c).alias(f"{c}_") for c in first.columns])
    same = (F.col("hash") == F.col("hash_")) & (F.col("text") == F.col("text_")) & (F.col("first_id_") < F.col("id"))
    return keyed.join(first, same, "left_semi").select("id")


def failure_combinations(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         part_col: str = "source") -> DataFrame:
    """(part, failed, documents, good, toxic): documents per part and combination of failed filters.

    A null text counts as empty and a null part as an empty name.  Rows with the same id
    are one document that fails whatever one of them fails and belongs to their first
    part; a text repeated only under one id is no copy.  Labels of unknown documents are left out,
    and a document labelled twice is good or toxic if one label says so.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    no, none = F.lit(0), F.lit(None).cast("string")
    marks = (own.select("id", "part", text_failures(F.col("text"), F.col("words")).alias("failed"),
                        no.alias("good"), no.alias("toxic"))
             .unionAll(later_copies(rows).select("id", none, F.lit(1 << FILTERS.index("E")), no, no))
             .unionAll(labels.select("doc_id", none, no, F.when(F.col("quality") == 1, 1).otherwise(0),
                                     F.when(F.col("toxic") == 1, 1).otherwise(0))))
    return (marks.groupBy("id")
            .agg(F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"),
                 F.max("toxic").alias("toxic"))
            .where("part is not null").groupBy("part", "failed")
            .agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))


def steps_and_orders() -> Column:
    """Every filter with every set of filters before it, and the orders in which this comes up."""
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    orders: dict[tuple[str, int], list[str]] = {}
    for order in map("".join, permutations(FILTERS)):
        for step, f in enumerate(order):
            orders.setdefault((f, sum(bit[x] for x in order[:step])), []).append(order)
    steps = []
    for f in FILTERS:
        for step in range(len(FILTERS)):
            for others in combinations(FILTERS.replace(f, ""), step):
                before = sum(bit[x] for x in others)
                steps.append(F.struct(F.lit(f).alias("filter"), F.lit(bit[f]).alias("bit"), F.lit(before).alias("before"),
                                      F.lit(step + 1).alias("step"),
                                      F.lit(factorial(step) * factorial(len(FILTERS) - 1 - step)).alias("n_orders"),
                                      F.array(*map(F.lit, orders[f, before])).alias("orders")))
    return F.array(*steps)


def audit_orders(combinations_: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter keeps, removes and loses.

    What a filter removes depends only on the set of filters before it, so 80 pairs of
    filter and set are counted per part and then dealt out to the 600 steps of all orders.
    """
    failed, bit, before = F.col("failed"), F.col("step.bit"), F.col("step.before")
    here = (failed.bitwiseAND(bit) != 0) & (failed.bitwiseAND(before) == 0)

    def total(condition: Column, counted: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(counted)).otherwise(0)).cast("long")

    counted = (combinations_.withColumn("step", F.explode(steps_and_orders())).groupBy("part", "step")
               .agg(total(failed.bitwiseAND(bit.bitwiseOR(before)) == 0).alias("kept"), total(here).alias("removed"),
                    total((failed.bitwiseAND(bit) != 0) & (failed.bitwiseAND(before) != 0)).alias("redundant"),
                    total(failed == bit).alias("unique_fails"), total(here, "good").alias("good_lost"),
                    total(here, "toxic").alias("toxic_lost")))
    all_orders = F.sum(F.col("removed") * F.col("step.n_orders")).over(Window.partitionBy("part", "step.filter"))
    return (counted.withColumn("shapley", all_orders.cast("long"))
            .select("part", F.explode("step.orders").alias("filter_order"), F.col("step.step").alias("step"), "kept",
                    "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the folder's documents table by source, with its labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return audit_orders(failure_combinations(docs, labels))
