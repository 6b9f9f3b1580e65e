"""Resharding with the fewest moved bytes, as a minimum-cost flow between old and new shards.

The flow problem has one source node per old shard (its bytes) and one sink per new
shard (its capacity); bytes that stay where they are cost nothing.  It is solved on the
Spark driver: where every move costs the same, each shard keeps what fits and what is left
over fills the room of others in one pass, so thousands of shards are planned at once;
other prices take a general solver.  The solution says how many bytes go from each old shard to each new one.  Documents of an old shard are laid
out from the largest to the smallest, the part that stays first, so the cuts fall among
small documents and new shards come out within a small document of their capacity.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.common import cells_for, read_table, running_totals, stage
from zonecast.session import job_folder

DOC_OVERHEAD = 8   # bytes stored per document besides its text


def move_cost(old: int, new: int) -> int:
    """Cost per byte: staying is free, any move costs the same."""
    return int(old != new)


def min_cost_flow(supply: Sequence[int], capacity: Sequence[int],
                  cost: Callable[[int, int], int] = move_cost) -> dict[tuple[int, int], int]:
    """Cheapest way to send every supply to the capacities: {(old, new): amount}.

    Successive shortest paths: each round finds the cheapest path from an old shard
    that still has bytes to a new shard that still has room, over transfers that may
    also be taken back, and sends as much along it as fits.  Ties go to the path found
    first in shard order, so the result is the same on every run.
    """
    if sum(capacity) < sum(supply):
        raise ValueError(f"capacities hold {sum(capacity)} bytes, the shards have {sum(supply)}")
    left, room = list(supply), list(capacity)
    flow: dict[tuple[int, int], int] = {}
    n_old, n_new = len(left), len(room)
    while any(left):
        far = float("inf")
        to_old = [0 if x > 0 else far for x in left]
        to_new = [far] * n_new
        via_old, via_new = [-1] * n_old, [-1] * n_new
        changed = True
        while changed:
            changed = False
            for i in range(n_old):
                for j in range(n_new):
                    if to_old[i] + cost(i, j) < to_new[j]:
                        to_new[j], via_new[j], changed = to_old[i] + cost(i, j), i, True
            for (i, j), amount in flow.items():
                if amount > 0 and to_new[j] - cost(i, j) < to_old[i]:
                    to_old[i], via_old[i], changed = to_new[j] - cost(i, j), j, True
        end = min((j for j in range(n_new) if room[j] > 0), key=lambda j: to_new[j])
        path, j = [], end
        while True:
            i = via_new[j]
            path.append((i, j, 1))
            if via_old[i] < 0:
                break
            path.append((i, via_old[i], -1))
            j = via_old[i]
        amount = min([left[i], room[end], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] = flow.get((a, b), 0) + sign * amount
        left[i] -= amount
        room[end] -= amount
    return {k: v for k, v in sorted(flow.items()) if v > 0}


def fewest_moves(supply: Sequence[int], capacity: Sequence[int]) -> dict[tuple[int, int], int]:
    """The minimum-cost flow for :func:`move_cost`, in time proportional to the number of shards.

    Bytes beyond a shard's own capacity have to move whatever is done, and no others do.
    """
    if sum(capacity) < sum(supply):
        raise ValueError(f"capacities hold {sum(capacity)} bytes, the shards have {sum(supply)}")
    flow = {(i, i): kept for i, kept in enumerate(map(min, supply, capacity)) if kept}
    rooms = ((j, c - flow.get((j, j), 0)) for j, c in enumerate(capacity))
    j, room = next(rooms, (0, 0))
    for i, amount in enumerate(supply):
        rest = amount - flow.get((i, i), 0)
        while rest:
            if not room:
                j, room = next(rooms)
                continue
            sent = min(rest, room)
            flow[i, j] = sent
            rest, room = rest - sent, room - sent
    return flow


def equal_capacities(total: int, n_shards: int) -> list[int]:
    """Capacities at most one byte apart that hold exactly ``total`` bytes."""
    return [total // n_shards + (i < total % n_shards) for i in range(n_shards)]


def reshard(rows: DataFrame, n_old: int, capacities: Callable[[int], Sequence[int]],
            id_col: str = "doc_id", cost: Callable[[int, int], int] = move_cost) -> DataFrame:
    """New shard and place of every row of (id, ``size`` > 0, ``old_shard``), moving the fewest bytes.

    ``capacities`` gives the new shards' capacities for the total of bytes.  Adds
    ``shard`` and ``slot``, the gapless position in the shard from 0.  Rows are ordered
    by size, then id; a null id comes first; repeated rows keep a place each.  An empty
    table gives an empty result.  All other columns stay.
    """
    rows = stage(rows, "sharding")
    found = {r["old_shard"]: (r["bytes"], r["n"]) for r in rows.groupBy("old_shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}   # one row per old shard
    supply = [found.get(i, (0, 0))[0] for i in range(n_old)]
    new = capacities(sum(supply))
    flow = fewest_moves(supply, new) if cost is move_cost else min_cost_flow(supply, new, cost)
    cuts, upto = [], [0] * n_old
    for i, _, j in sorted((i, j != i, j) for i, j in flow):   # what stays comes first
        cuts.append((i, upto[i], upto[i] + flow[i, j], j))
        upto[i] += flow[i, j]
    spark = rows.sparkSession
    plan = (spark.createDataFrame(cuts, "old_shard int, low long, high long, shard int")
            .groupBy(F.col("old_shard").alias("_old")).agg(F.sort_array(F.collect_list(F.struct("high", "shard"))).alias("_cuts")))

    # larger documents first: cells go by falling power of two of the size, then by a hash of the id
    n_cells = cells_for(sum(n for _, n in found.values()))
    spread = F.xxhash64(F.col(id_col))
    cell = (F.lit(63) - F.floor(F.log2(F.col("size")))) * n_cells + F.pmod(spread, F.lit(n_cells))
    order = [F.col("size").desc(), spread, F.col(id_col)]
    placed = running_totals(rows.withColumn("_order_cell", cell), ["old_shard"], F.col("_order_cell"), order,
                            {"_start": F.col("size")})
    middle = F.col("_start") + F.col("size") / 2
    placed = (placed.join(plan, F.col("old_shard") == F.col("_old")).drop("_old")
              .withColumn("shard", F.coalesce(F.element_at(F.filter("_cuts", lambda c: middle < c["high"]), 1)["shard"],
                                              F.element_at("_cuts", -1)["shard"])).drop("_cuts"))
    slots = running_totals(placed.withColumn("_piece", F.col("old_shard") * F.lit(64 * n_cells) + F.col("_order_cell")),
                           ["shard"], F.col("_piece"), [F.col("_start"), *order], {"slot": F.lit(1).cast("long")})
    return slots.drop("_piece", "_order_cell", "_start")


def rewrite_shards(docs: DataFrame, assignment: DataFrame, old_paths: dict[int, str], out: str,
                   id_col: str = "doc_id", keep_id: bool = True) -> DataFrame:
    """Write the files of the shards that a resharding changed; the others stay where they are.

    ``assignment`` is a result of :func:`reshard` for ``docs``; ``id_col`` must tell all
    rows apart, so a table with repeated ids needs a row key, which is not written
    without ``keep_id``.  Changed shards, and those without a path in ``old_paths``, go to
    ``out/shard=N``, each in one or more files in slot order.  Returns the new listing
    (shard, path, rewritten), in which an unchanged shard keeps its path.  Nothing old
    is removed, so readers move over by taking the listing.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced, all others stay; nulls and repeated rows are written as they are.
    """
    touched = (assignment.where(F.col("old_shard") != F.col("shard"))
               .select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct())
    used = {r["shard"] for r in assignment.select("shard").distinct().collect()}   # at most one row per shard
    changed = {r["shard"] for r in touched.collect()} | used - set(old_paths)
    places = assignment.where(F.col("shard").isin(sorted(changed))).select(F.col(id_col).alias("_id"), "shard", "slot")
    docs = docs.drop("shard", "slot")
    (docs.join(places, docs[id_col].eqNullSafe(places["_id"])).drop(places["_id"]).drop(*[] if keep_id else [id_col])
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")   # a large shard spreads over tasks
     .write.partitionBy("shard").option("compression", "zstd").parquet(out))
    listing = [(s, f"{out}/shard={s}" if s in changed else old_paths[s], s in changed) for s in sorted(used)]
    return docs.sparkSession.createDataFrame(listing, "shard int, path string, rewritten boolean")


def shard_documents(spark: SparkSession, root: str, n_old: int = 16, n_shards: int = 24) -> DataFrame:
    """Grow the documents table from ``n_old`` shards, kept by a hash of the id, to ``n_shards`` of equal bytes.

    Writes the new shards and describes every document as it is read back from them.
    """
    docs = read_table(spark, root, "documents").drop("shard", "slot")
    row = f"row_{uuid.uuid4().hex}"   # no column of the table has this name
    schema = docs.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema
    docs = docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(row))   # ids may repeat
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(body).cast("long") + DOC_OVERHEAD).alias("size")
    old_shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_old)).cast("int").alias("old_shard")
    placed = stage(reshard(docs.select(F.col(row).alias("row"), "doc_id", size, old_shard), n_old,
                           lambda total: equal_capacities(total, n_shards)), "sharding_places")
    out = job_folder(spark, "shards")
    rewrite_shards(docs, placed.withColumnRenamed("row", row), {}, out, row, keep_id=False)
    return spark.read.schema(schema).parquet(out).select(
        "doc_id", size, F.crc32(body).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), old_shard)
