"""Targets, the splitting tree, and what the mix takes."""

import re
from collections import defaultdict

import numpy as np

from rollbook.llm.source_mixing import WORD, deal_blocks, mix_sources, mixed_documents, targets


def test_targets_reshare_the_excess():
    assert targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert targets([1000, 10, 10], [1, 2, 3], 3) == [960, 30, 30]
    assert targets([0, 5], [3, 1], 3) == [0, 5]
    assert targets([], [], 3) == []


def test_tree_deals_every_block_once():
    blocks = np.array([1000, 3, 0, 77])
    dealt = deal_blocks(blocks, 7, np.random.default_rng(1))
    assert dealt.min() >= 0 and (dealt.sum(axis=0) == blocks).all()
    assert np.ptp(dealt.sum(axis=1)) <= 1
    shares = [deal_blocks(np.array([300, 100]), 4, np.random.default_rng(s))[:, 0] for s in range(200)]
    assert abs(np.mean(shares) - 75) < 0.01 and 2 < np.std(shares) < 6


ROWS = [(i, "w " * (1 + i * 31 % 200), f"s{i % 4}" if i % 3 else "hot", 1) for i in range(500)]
ROWS += [(900, None, "s1", 1), (901, "", None, 1), (902, "one\x0btwo three", None, 1), ROWS[3], ROWS[3]]


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert len(got) == len(ROWS)
    taken, source_size, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        n = sum(d.words for d in r.draws)
        assert r.size == len(re.findall(WORD, r.text or "")) and n <= 3 * r.size
        taken[r.source] += n
        source_size[r.source] += r.size
        target[r.source] = r.target
        assert all(0 <= d.from_word and d.from_word + d.words <= r.size for d in r.draws)
    names = sorted(source_size, key=lambda s: (s is None, s))
    assert [target[s] for s in names] == targets([source_size[s] for s in names], [1, 2, 3, 1, 2, 3], 3)
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mix_sources(docs.limit(0)).count() == 0


def test_documents_stay_whole(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size int")
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    got, given = [tuple(r) for r in out.collect()], set(ROWS)
    assert set(got) <= given
    words = sum(len(re.findall(WORD, r[1])) for r in got)
    assert abs(words / sum(len(re.findall(WORD, r[1] or "")) for r in ROWS) - 1) < 0.05
