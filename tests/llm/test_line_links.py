"""Edit similarity of lines, against a plain edit distance over words."""

import random

import pyarrow as pa

from rollbook.llm.line_dedup import FEW, _compared, _describe, _links, _links_across


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_links_are_the_pairs_within_the_limit(spark):
    rng = random.Random(7)
    texts = []
    for size in (1, 5, 10, 40, 300):
        base = [f"w{rng.randrange(50)}" for _ in range(size)]
        for edits in (0, size // 5, size // 5 + 1, size // 2):
            line = list(base)
            for at in rng.sample(range(size), min(edits, size)):
                line[at] = f"new{rng.randrange(10**6)}"
            texts.append(line + ["end"] * (edits % 2))
    docs = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, version long, text string")
    lines = docs.mapInArrow(_describe, "doc_id long, version long, at int, line long, sketch long, keys array<int>, signs binary").coalesce(1).persist()
    text_of = {r.line: texts[r.doc_id] for r in lines.collect()}
    codes = sorted(text_of)
    pairs = [(a, b) for a in codes for b in codes if a < b]
    got = {(r.a, r.b) for r in _links(lines, spark.createDataFrame(pairs, "a long, b long"), 0.8).collect()}
    near = {(a, b) for a, b in pairs if 5 * distance(text_of[a], text_of[b]) <= max(len(text_of[a]), len(text_of[b]))}
    assert got == near and near


def test_few_lines_of_a_bucket_all_meet_and_larger_buckets_are_named():
    sizes = {1: 1, 2: 2, 3: FEW, 4: FEW + 1, 5: 3 * FEW, 6: 2}
    rows = [(key, 1000 * key + i, 0) for key, size in sizes.items() for i in range(size)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 7]), (pa.int32(), pa.int64(), pa.int64()))], ["key", "line", "sketch"]) for i in range(0, len(rows), 7)]
    found = [tuple(r.values()) for batch in _compared(iter(batches)) for r in batch.to_pylist()]
    pairs = {(a, b) for a, b, key in found if key is None}
    for key, size in sizes.items():
        lines = [1000 * key + i for i in range(size)]
        among_first = {(a, b) for a in lines[:FEW] for b in lines[:FEW] if a < b}
        later = {(other, b) for b in lines[FEW:] for other in (lines[0], b - 1)}
        assert {p for p in pairs if p[0] // 1000 == key} == among_first | later
    assert sorted(key for a, _, key in found if key is not None and a is None) == [4, 5]
    assert [(a, key) for a, _, key in found if key is not None and a is not None] == [(1000, 1), (6000, 6)]


def test_all_lines_of_a_large_bucket_that_are_in_different_groups_meet(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(40)]
    texts = [[f"new{rng.randrange(10**6)}" if rng.random() < 0.12 else word for word in base] for _ in range(60)]
    docs = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, version long, text string")
    lines = docs.mapInArrow(_describe, "doc_id long, version long, at int, line long, sketch long, keys array<int>, signs binary, second long").coalesce(1).persist()
    text_of = {r.line: texts[r.doc_id] for r in lines.collect()}
    codes = sorted(text_of)
    known, large = lines.selectExpr("line", "sketch", "second", "array(7) AS keys"), spark.createDataFrame([(7,)], "key int")
    groups = spark.createDataFrame([(code, codes[0]) for code in codes[:10]], "line long, root long")
    got = {(r.a, r.b) for r in _links_across(lines, known, large, groups, 0.8).collect()}
    near = {(a, b) for a in codes for b in codes[10:] if a < b and 5 * distance(text_of[a], text_of[b]) <= 40}
    assert got <= near and len(got) >= 0.98 * len(near) > 0
