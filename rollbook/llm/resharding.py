"""Moves a corpus from its old shards into new ones, with the fewest bytes moved.

The rows of each old shard fall into a fixed number of blocks.  Only the sizes
of the blocks reach the driver.  There, a minimum-cost flow from old shard
sizes to new capacities says how many bytes go from where to where; bytes that
stay cost nothing.  Whole blocks then fill these flows, and the shards that
gain or lose a block are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import REST, pack, unpack

#: Blocks per old shard.  The plan's size depends on this and the shard counts alone.
BLOCKS = 512
OLD = "old_shard_of_row"


def least_cost_flow(supply: list[int], capacity: list[int], cost) -> list[list[int]]:
    """Units from each supplier to each receiver, all supplied, at the least total cost.

    ``cost(i, j)`` is the price of one unit.  Adds flow along cheapest paths
    of the residual network until nothing is left to send.
    """
    rows, columns = range(len(supply)), range(len(capacity))
    left, room = list(supply), list(capacity)
    flow = [[0] * len(capacity) for _ in rows]
    while any(left):
        price: list = [0 if left[i] else None for i in rows] + [None for _ in columns]
        came: dict[int, int] = {}
        changed = True
        while changed:
            changed = False
            for i in rows:
                for j in columns:
                    there = len(supply) + j
                    if price[i] is not None and (price[there] is None or price[i] + cost(i, j) < price[there]):
                        price[there], came[there], changed = price[i] + cost(i, j), i, True
                    if flow[i][j] and price[there] is not None and (price[i] is None or price[there] - cost(i, j) < price[i]):
                        price[i], came[i], changed = price[there] - cost(i, j), there, True
        end = min((j for j in columns if room[j]), key=lambda j: price[len(supply) + j])
        path = [len(supply) + end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        back = [flow[b][a - len(supply)] for a, b in steps if a >= len(supply)]
        amount = min([left[path[-1]], room[end], *back])
        for a, b in steps:
            if a < len(supply):
                flow[a][b - len(supply)] += amount
            else:
                flow[b][a - len(supply)] -= amount
        left[path[-1]] -= amount
        room[end] -= amount
    return flow


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each (old shard, block, bytes), for new shards of equal size."""
    total = sum(size for *_, size in blocks)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    olds = max((old for old, *_ in blocks), default=0) + 1
    supply = [0] * olds
    for old, _, size in blocks:
        supply[old] += size
    flow = least_cost_flow(supply, capacity, lambda i, j: int(i != j))
    home, room = {}, list(capacity)
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b)):
        best = max(range(shards), key=lambda j: (flow[old][j], j == old))
        flow[old][best] -= size
        room[best] -= size
        home[old, block] = best
    # Whole blocks don't fill the flows exactly: even out while one more move helps.
    sizes = {(old, block): size for old, block, size in blocks}
    while True:
        tight, free = min(range(shards), key=room.__getitem__), max(range(shards), key=room.__getitem__)
        gap = room[free] - room[tight]
        fits = [k for k, j in home.items() if j == tight and 0 < sizes[k] < gap]
        if not fits:
            return home
        best = min(fits, key=lambda k: (abs(2 * sizes[k] - gap), k))
        home[best] = free
        room[tight] += sizes[best]
        room[free] -= sizes[best]


def reshard(docs: DataFrame, old_shard, shards: int, folder: str) -> DataFrame:
    """Write ``docs`` as ``shards`` shards of nearly equal bytes, and return what is stored.

    ``old_shard`` is an int column expression, from 0 up.  A row's size is the
    UTF-8 bytes of its text and one more; a null text has no bytes.  Added
    columns, which replace any of the same name: size, shard, and slot, a
    row's place in its shard.  Shards that keep their blocks are read from
    where they are; all others are written below ``folder``.  Repeated rows
    each get a slot of their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    own = ["doc_id", "text", REST]
    rows = pack(docs.withColumn(OLD, old_shard.cast("int")), ("doc_id", "text", OLD)).select(
        *own,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.col(OLD).alias("_old"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int").alias("_block"),
    )
    blocks = rows.groupBy("_old", "_block").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    home = place_blocks([(b["_old"], b["_block"], b["bytes"]) for b in blocks], shards)
    plan, filled = [], [0] * shards
    for b in sorted(blocks, key=lambda b: (b["_old"], b["_block"])):
        shard = home[b["_old"], b["_block"]]
        plan.append((b["_old"], b["_block"], shard, filled[shard]))
        filled[shard] += b["n"]
    touched = sorted({s for old, _, new, _ in plan if old != new for s in (old, new)})
    table = spark.createDataFrame(plan, "_old int, _block int, shard int, _first long")
    inside = Window.partitionBy("_old", "_block").orderBy("doc_id", "size", F.xxhash64("text"))
    placed = (
        rows.join(F.broadcast(table), ["_old", "_block"])  # BLOCKS rows for each old shard
        .withColumn("slot", F.col("_first") + F.row_number().over(inside) - 1)
        .select(*own, "size", "slot", "shard")
    )
    placed.where(F.col("shard").isin(touched)).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(placed.schema).parquet(folder)
    stored = written.unionByName(placed.where(~F.col("shard").isin(touched))) if len(touched) < shards else written
    return unpack(stored, docs, ("doc_id", "text"))
