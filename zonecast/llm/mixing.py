"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source's documents are put in a fixed shuffled order and cut into blocks of
equal token count.  A schedule of slots decides which source supplies the next
block: the points of a golden-ratio sequence fall into the sources' cumulative
shares of [0, 1), so any stretch of the mix holds the sources in nearly exact
proportion.  The r-th slot of a source takes its r-th block, starting over after
the last block.  A mixed corpus is written in the order of its slots, so a model that
reads it from the start sees the sources in proportion all the way.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.common import cells_for, read_table, running_totals, stage, word_count

BLOCK_TOKENS = 64
# Weights given to the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5     # tokens of the mix per token of the corpus
MAX_PASSES = 2   # times that a source may be read

# Multiplier and modulus of the point sequence: t -> (t * STEP mod PERIOD) / PERIOD, with STEP the odd
# integer next to PERIOD divided by the golden ratio.  Products stay below 2**62.
PERIOD = 1 << 31
STEP = 1327217885
GRID = 4096      # cells of [0, 1) in which a point looks for its source
SLOT_CHUNK = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Target tokens per source from a table (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share
    ``budget`` times all tokens by weight.  No target exceeds ``max_passes`` times
    the source's size; what is cut off goes to the others by weight.  The result is
    the level at which target = min(limit, level * weight) adds up, found from
    running sums over the sources in order of limit / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    t = (sizes.withColumn("weight", weight)
         .withColumn("source_rank", F.row_number().over(by_name))
         .withColumn("_limit", F.col("source_size") * F.lit(float(max_passes))))
    rising = Window.orderBy(F.col("_limit") / F.col("weight"), "source_rank")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    t = (t.withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(budget)))
         .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                     / F.sum("weight").over(rest)))
    # once a source is not cut off, later levels only fall, so the right one is the largest
    level = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    t = t.withColumn("_share", level)
    target = F.when(F.col("_share").isNull(), F.col("_limit")).otherwise(
        F.least(F.col("_limit"), F.col("_share") * F.col("weight")))
    return t.select("source", "source_rank", "source_size", "weight", target.alias("target"))


def block_schedule(targets: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Slots of the mix: (slot, source_rank, pass, block).

    A source needs as many slots as bring its tokens nearest to its target; its
    last block of a pass may be shorter.  The schedule has one point per needed slot.
    A source that gets a few points too many leaves the last ones out, one that
    gets a few too few takes the missing slots at the end.
    """
    spark = targets.sparkSession
    size, target = F.col("source_size"), F.col("target")
    need = (targets.where((size > 0) & (target > 0))
            .withColumn("n_blocks", F.ceil(size / F.lit(block_tokens)).cast("long"))
            .withColumn("_passes", F.floor(target / size).cast("long"))
            .withColumn("n_slots", F.col("_passes") * F.col("n_blocks")
                        + F.round((target - F.col("_passes") * size) / F.lit(float(block_tokens))).cast("long"))
            .where(F.col("n_slots") > 0)
            .select("source_rank", "n_blocks", "n_slots"))
    upto = Window.orderBy("source_rank")
    everything = Window.partitionBy()
    shares = (need.withColumn("_all", F.sum("n_slots").over(everything))
              .withColumn("_high", F.sum("n_slots").over(upto))
              .withColumn("low", (F.col("_high") - F.col("n_slots")) / F.col("_all"))
              .withColumn("high", F.col("_high") / F.col("_all")))
    n_points = need.agg(F.coalesce(F.sum("n_slots"), F.lit(0))).first()[0]

    bins = (shares.select("source_rank", "n_blocks", "n_slots", "low", "high",
                          F.explode(F.sequence(F.floor(F.col("low") * GRID),
                                               F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))).alias("bin")))
    point = (F.col("id") % PERIOD) * STEP % PERIOD / F.lit(float(PERIOD))
    points = (spark.range(n_points).select(F.col("id").alias("slot"), point.alias("u"))
              .withColumn("bin", F.floor(F.col("u") * GRID)))
    placed = (points.join(bins, "bin").where((F.col("u") >= F.col("low")) & (F.col("u") < F.col("high")))
              .select("slot", "source_rank", "n_blocks", "n_slots"))
    ranked = running_totals(placed, ["source_rank"], F.floor(F.col("slot") / SLOT_CHUNK), [F.col("slot")],
                            {"rank": F.lit(1).cast("long")}).where(F.col("rank") < F.col("n_slots"))
    got = ranked.groupBy("source_rank").agg(F.count("*").alias("_got"))
    missing = (need.join(got, "source_rank", "left")
               .withColumn("_got", F.coalesce("_got", F.lit(0).cast("long")))
               .where(F.col("_got") < F.col("n_slots"))
               .select((F.lit(n_points) + F.col("source_rank")).alias("slot"), "source_rank", "n_blocks",
                       F.explode(F.sequence(F.col("_got"), F.col("n_slots") - 1)).alias("rank")))
    return (ranked.select("slot", "source_rank", "n_blocks", "rank").unionByName(missing)
            .select("slot", "source_rank", F.floor(F.col("rank") / F.col("n_blocks")).alias("pass"),
                    (F.col("rank") % F.col("n_blocks")).alias("block")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  block_tokens: int = BLOCK_TOKENS, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                  max_passes: int = MAX_PASSES) -> DataFrame:
    """What the mix takes of each document.

    Returns one row per input row: the id, ``text_hash``, ``source``, ``size``
    (words), ``source_size``, ``target`` (its source's), ``taken`` (words that
    scheduled blocks take, repeats counted) and ``slots`` (the slots of the block with the
    document's first word, in order: where whole copies of it stand in the mix).

    A null text has no words and is never taken; a null source is a source of its
    own, last in order.  Repeated rows count as rows of their own.  A document longer
    than a block lies in several blocks.  An empty table gives an empty result.
    Other columns of the input are not looked at.  The order within a source depends
    only on the ids and texts, so reruns agree.
    """
    rows = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("text_hash")),
                 "mixing")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sizes = stage(sizes, "mixing")
    n_rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    targets = stage(source_targets(sizes.drop("n"), weights, budget, max_passes), "mixing")

    shuffled = F.xxhash64(F.lit("mix"), F.col("id"), F.col("text_hash"))
    placed = running_totals(rows.withColumn("_order", shuffled), ["source"], F.pmod("_order", F.lit(cells_for(n_rows))),
                            [F.col("_order"), F.col("id"), F.col("text_hash")], {"start": F.col("size")})
    placed = placed.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    times = (block_schedule(targets, block_tokens)
             .groupBy("source_rank", "block").agg(F.count("*").alias("times"), F.sort_array(F.collect_list("slot")).alias("slots")))
    first, last = F.col("start"), F.col("start") + F.col("size")
    pieces = (placed.where(F.col("size") > 0)
              .select("source_rank", "start", "size",
                      F.explode(F.sequence(F.floor(first / block_tokens),
                                           F.floor((last - 1) / block_tokens))).alias("block")))
    tokens = (F.least(last, (F.col("block") + 1) * block_tokens) - F.greatest(first, F.col("block") * block_tokens))
    # start is unique per source among documents with words, so it names the row
    taken = (pieces.join(times, ["source_rank", "block"])
             .groupBy("source_rank", "start")
             .agg(F.sum(tokens * F.col("times")).alias("_taken"),
                  F.max(F.when(F.col("block") == F.floor(first / block_tokens), F.col("slots"))).alias("_slots"))
             .withColumn("_words", F.lit(True)))
    return (placed.withColumn("_words", F.col("size") > 0)
            .join(taken, ["source_rank", "start", "_words"], "left")
            .select(F.col("id").alias(id_col), "text_hash", "source", "size", "source_size", "target",
                    F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("_slots", F.array().cast("array<long>")).alias("slots")))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each at its slots of the mix and in their order; options as in mix_documents.

    Null and empty texts have no words and are left out.  Rows equal in id, source and text
    get the same number of copies, their mean, rounded.  All columns stay, whatever their
    names.  An empty table stays empty.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    source_col = options.get("source_col", "source")
    placed = (mix_documents(docs, **options).groupBy(F.col(id_col).alias("own_id"), F.col("text_hash").alias("own_hash"),
                                                     F.col("source").alias("own_source"))
              .agg(F.round(F.avg(F.size("slots"))).cast("int").alias("copies"), F.max("slots").alias("slots"))
              .where(F.col("copies") > 0))
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"),
                      docs[source_col].alias("source"), F.xxhash64(docs[text_col]).alias("hash"))
    slots = F.slice("slots", F.lit(1), F.col("copies"))
    return (own.join(placed, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash"))
                     & F.col("source").eqNullSafe(F.col("own_source")))
            .select("doc", "hash", F.explode(slots).alias("slot"))
            .repartitionByRange("slot", "hash").sortWithinPartitions("slot", "hash").select("doc.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document of the folder's documents table."""
    mixed = mix_documents(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot"))
