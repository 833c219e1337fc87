"""Removed words, against counting every window in one dictionary."""

import random
import re
from collections import Counter

import pytest

from rollbook.llm import substring_dedup
from rollbook.llm.substring_dedup import remove_repeated_passages

W = 35


def brute(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i : i + W]) for w in split for i in range(len(w) - W + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - W + 1) if count[tuple(w[i : i + W])] > 1 for j in range(i, i + W)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("crowded", [1000, 3])
def test_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    rng = random.Random(crowded)
    passages = [[f"w{rng.randrange(9)}" for _ in range(rng.choice([34, 35, 36, 90]))] for _ in range(12)] + [["same"] * 80]
    rows = []
    for i in range(160):
        words = [f"u{rng.randrange(40)}" for _ in range(rng.choice([0, 20, 40, 300]))]
        for p in rng.choices(passages, k=rng.choice([0, 1, 1, 3])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i, rng.choice([" ", "\n", " \x0b "]).join(words), "x"))
    rows += [(800, None, "x"), (801, "", "x"), rows[7], (802, rows[9][1], "x"), (None, "é\xa0x " * 50, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    got = remove_repeated_passages(docs).collect()
    want = [(r[0], *b) for r, b in zip(rows, brute([r[1] for r in rows]))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(b[2] for b in want) > 1000


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
