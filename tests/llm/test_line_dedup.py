"""Lines that go, against the edit similarity of all pairs."""

import random

import pytest

from rollbook.llm.line_dedup import drop_repeated_lines, repeated_lines


def test_one_of_each_group_stays(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(2000)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    rows, near = [], 0
    for i in range(60):
        line = base[i % 12].split()
        if i >= 24:
            line[rng.randrange(60)] = "changed"
        rows.append((i, "\n".join([" ".join(line).upper() + "!", "", " ".join(rng.choices(words, k=30))]), "x"))
    rows += [(100, None, "x"), (101, "", "x"), rows[5], (102, "***\n***", "x"), (None, base[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in repeated_lines(docs).collect()}
    assert len(got) == 65 - 1 and got[100].n_lines == 0 and got[102].removed == []
    kept_first = [i for i in range(60) if i in got and 0 not in got[i].removed]
    assert kept_first == list(range(1, 12))
    assert all(got[i].removed in ([], [0]) for i in range(60))
    text = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert text[100] is None and text[13] == "\n".join(rows[13][1].split("\n")[1:]) and text[102] == "***\n***"
    assert repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.2])
def test_similar_lines_of_every_length_are_found(spark, share):
    """One changed word, and as many as the similarity allows; half of all lines share a passage."""
    rng = random.Random(11)
    words = [f"word{i}" for i in range(5000)]
    rows, size_of = [], {}
    for size in (5, 6, 10, 20, 40, 60):
        for i in range(150):
            line = rng.choices(words, k=size)
            if i % 2 and size >= 20:
                line[:4] = "this passage is common".split()
            copy = list(line)
            for at in rng.sample(range(size), max(1, int(share * size))):
                copy[at] = f"new{rng.randrange(10**6)}"
            size_of[len(rows) + 1] = size
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(copy))]
    got = {r.doc_id: r.removed for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(got[i] for i in got if i not in size_of)
    for size in set(size_of.values()):
        found = [got[i] == [0] for i in size_of if size_of[i] == size]
        assert sum(found) / len(found) >= 0.9, size
