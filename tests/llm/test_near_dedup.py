"""Groups against all pairs of plain shingle sets."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rollbook.llm import near_dedup
from rollbook.llm.near_dedup import bags, drop_near_duplicates, near_duplicates, sample


def grams(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_samples_agree_as_often_as_bags_are_alike():
    x, y = np.arange(60, dtype=np.uint64), np.arange(20, 80, dtype=np.uint64)
    wx, wy = np.where(x < 40, 1.0, 3.0).astype(np.float32), np.where(y < 40, 1.0, 2.0).astype(np.float32)
    low, high = 20 + 20 * 2, 40 + 20 * 3 + 20 * 2
    zero = np.array([0])
    same = np.mean([sample(x, wx, zero, s)[0] == sample(y, wy, zero, s)[0] for s in range(1, 4000)])
    assert abs(same - low / high) < 0.03


def test_bags_are_sorted_by_text():
    rows, ids = bags(pa.array(["a b c d e f g", None, "x"]), 5)
    assert rows.tolist() == [0, 0, 0, 2] and len(set(ids.tolist())) == 4


def test_groups_hold_all_close_pairs(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for base in range(40):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 150, 600]))
        for _ in range(30 if base == 0 else rng.choice([1, 2, 5])):
            own = list(words)
            for _ in range(rng.randrange(1 + len(own) // 60)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(own), "x"))
    rows += [(900, None, "x"), (901, "", "x"), rows[4], (None, rows[5][1], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    group = {r.doc_id: r.group_id for r in got}
    sets = {i: grams(t) for i, t, _ in rows}
    for a in sets:
        for b in sets:
            union = sets[a] | sets[b]
            if a != b and (not union or len(sets[a] & sets[b]) / len(union) >= 0.8):
                assert group[a] == group[b]
            if union and len(sets[a] & sets[b]) / len(union) < 0.2:
                assert group[a] != group[b]
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(group.values()))
    assert near_duplicates(docs.limit(0)).count() == 0 and drop_near_duplicates(docs.limit(0)).count() == 0


def test_all_nodes_of_a_large_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 50)
    rng = np.random.default_rng(3)
    # 300 texts share one bucket; only neighbours two by two are alike, and 0 to 9 are one group already.
    own = rng.integers(0, 1 << 32, (150, 100), dtype=np.uint64).astype(np.uint32)
    rows = []
    for i in range(300):
        bag = own[i // 2].copy()
        bag[: 5 * (i % 2)] += np.uint32(1)
        rows.append((i.to_bytes(4, "big"), np.sort(bag).tobytes()))
    packed = spark.createDataFrame(rows, "node binary, bag binary")
    _, large = near_dedup._candidates(packed.select("node", F.array(F.lit(7).cast("long")).alias("bands")))
    groups = spark.createDataFrame([(rows[i][0], rows[0][0]) for i in range(10)], "node binary, root binary")
    weight = spark.sparkContext.broadcast(np.ones(near_dedup.CLASSES, dtype=np.float32))
    got = near_dedup._merged(groups, large, packed, weight, 0.8).collect()
    root = {int.from_bytes(r.node, "big"): int.from_bytes(r.root, "big") for r in got}
    assert root == {i: 0 if i < 10 else i - i % 2 for i in range(300)}
