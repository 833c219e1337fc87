"""Aligned tokens against both tokenizers run over whole texts and a plain search for common ends."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbook.llm.alignment import Aligner, align_tokens, count_links, overlaps

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "Two words, <|endoftext|> and <s> more.",
    None,
    "",
    " ",
    "trailing   ",
    "\n\n a\tb \r\n  indented  unbelievableness 12345!?",
    "日本語のテキスト と éèê 🙂🙂",
    "not ▁ reproduced",
    "nul \x00 and \x85 and 　 wide",
    "x" * 700 + " " * 40 + "Antidisestablishmentarianism's",
    "Two words, two words, Two words",
]


def test_overlaps_of_random_ends():
    rng = random.Random(1)
    for steps in (1, 3, 64):
        for _ in range(100):
            end = rng.randrange(1, 60)
            a, b = (sorted({end, *(rng.randrange(1, end + 1) for _ in range(rng.randrange(40)))}) for _ in "ab")
            got = list(zip(*(x.tolist() for x in overlaps(np.array(a), np.array(b), steps))))
            starts = [0, *a], [0, *b]
            want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b)) if max(starts[0][i], starts[1][j]) < min(a[i], b[j])]
            assert got == want


@pytest.fixture(scope="module")
def aligner():
    return Aligner(A, B)


def plain(aligner, text):
    """Groups of one text, from both tokenizers' whole output."""
    if not text:
        return []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    parts = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return []
    ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i : to[0]], b[j : to[1]]))
        i, j = to
    return groups


@pytest.mark.parametrize("most_pairs", [0, 10**6])
def test_documents(spark, aligner, tmp_path, most_pairs):
    rng = random.Random(7)
    texts = TEXTS + ["".join(rng.choice([" ", "  ", "\n", "the", "Wort", "é", "ß", "1", ".", "'s", "qzx", "日", "▂"]) for _ in range(40)) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(10, TEXTS[10], "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    groups = [plain(aligner, t) for _, t, _ in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    want = [
        (
            doc_id,
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(found.values()),
            ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
            sum(n for (x, y), n in found.items() if counts[x, y] == best[x]),
            sum(n * counts[pair] for pair, n in found.items()),
        )
        for (doc_id, _, _), g, found in zip(rows, groups, links)
    ]
    got = count_links(align_tokens(docs, A, B), str(tmp_path / "links"), most_pairs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(docs, A, B), str(tmp_path / "links")).count() == 0
