"""Flow against enumeration; shards against their law."""

import itertools
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from rollbook.functions.lineage import checkpoint_dir
from rollbook.llm.resharding import least_cost_flow, place_blocks, reshard


def test_flow_is_cheapest():
    supply, capacity = [4, 1, 2], [2, 3, 2]
    prices = [[0, 3, 1], [2, 0, 5], [4, 1, 0]]
    got = least_cost_flow(supply, capacity, lambda i, j: prices[i][j])
    assert [sum(r) for r in got] == supply and [sum(c) for c in zip(*got)] == capacity
    rows = [[r for r in itertools.product(range(5), repeat=3) if sum(r) == s] for s in supply]
    every = [m for m in itertools.product(*rows) if [sum(c) for c in zip(*m)] == capacity]

    def total(m):
        return sum(n * p for r, q in zip(m, prices) for n, p in zip(r, q))

    assert total(got) == min(map(total, every))


def test_blocks_stay_where_there_is_room():
    blocks = [(0, b, 10) for b in range(40)] + [(1, b, 10) for b in range(20)]
    home = place_blocks(blocks, 3)
    assert sum(1 for (old, _), new in home.items() if old != new) == 20


def folder(spark):
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def test_equal_shards_and_gapless_slots(spark):
    rows = [(i, "é" * (i * 37 % 101), "a" if i % 3 else f"s{i % 5}", "own") for i in range(600)]
    rows += [(600, None, None, "own"), (5, *rows[5][1:]), (5, *rows[5][1:]), (None, "x", "a", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    old = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(8))
    got = reshard(docs, old, 8, folder(spark)).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted((r[:2] for r in rows), key=repr)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in got)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 200
    assert reshard(docs.limit(0), old, 8, folder(spark)).count() == 0


def test_untouched_shards_are_not_written(spark):
    docs = spark.createDataFrame([(i, "x" * 9) for i in range(90)], "doc_id long, text string")
    old = F.when(F.col("doc_id") < 30, 0).when(F.col("doc_id") < 70, 1).otherwise(2)
    to = folder(spark)
    assert reshard(docs, old, 3, to).count() == 90
    assert {r.shard for r in spark.read.parquet(to).select("shard").distinct().collect()} == {1, 2}
