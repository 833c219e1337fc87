import random

from rollbook.llm.components import connected_groups


def test_groups_match_search(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(2001, 2050)] + [(5, 5)]
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if any(n in p and p[0] != p[1] for p in links)}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
