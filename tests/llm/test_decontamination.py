"""Containment of benchmark items, against sets of shingles."""

import random

from rollbook.llm.decontamination import drop_contaminated, find_benchmark_items


def grams(text, n):
    w = text.split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}


def brute(docs, items, similarity=0.8):
    found = set()
    for d, text, *_ in docs:
        for i, item in items:
            n = min(5, len((item or "").split()))
            own = grams(item or "", n) if n else set()
            if own and len(own & grams(text or "", n)) / len(own) >= similarity:
                found.add((d, i))
    return found


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 5, 6, 12, 40, 90])))) for i in range(40)] + [(90, None), (91, "")]
    docs = []
    for d in range(150):
        text = rng.choices(words, k=rng.choice([0, 4, 200, 2000]))
        for _, item in rng.sample(items[:40], 2):
            part = item.split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        docs.append((d, rng.choice([" ", "\n"]).join(text), "x"))
    docs += [(500, None, "x"), (501, "", None), (None, items[9][1], "x"), docs[0]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items)
    got = find_benchmark_items(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 50
    kept = [tuple(r) for r in drop_contaminated(frame, bench).collect()]
    held = {d for d, _ in want}
    assert sorted(kept, key=repr) == sorted((d for d in docs if d[0] not in held), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_items(docs, bench).count() == 1
    assert find_benchmark_items(docs.limit(0), bench).count() == 0
    assert find_benchmark_items(docs, bench.limit(0)).count() == 0
    assert drop_contaminated(docs, bench.limit(0)).count() == 1
