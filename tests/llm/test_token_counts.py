"""Counts against the tokenizer run over each whole text at once."""

import os
import random

import pytest

from rollbook.llm.token_counts import Counter, count_huge, count_tokens, load_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["word", " ", "  ", "\n", " \n ", "\t", "it's", "we'", "re", "'", "<|endoftext|>", "<|endof", "text|>", "é", "日本語", "123", "4", "!?", "\0", "\xa0", "x" * 300, " " * 90]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(PATH)


def whole(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_random_texts_match_whole_encoding(tokenizer):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(400)]
    assert Counter(tokenizer, 10**6, 100).count(texts) == [whole(tokenizer, t) for t in texts]
    for chunk, overlap in ((150, 70), (400, 100), (3000, 200)):
        assert [count_huge(tokenizer, t, chunk, overlap) for t in texts] == [whole(tokenizer, t) for t in texts]


def test_overlap_widens_over_a_text_without_boundaries(tokenizer):
    text = "a b " + "x" * 5000 + " c"
    assert count_huge(tokenizer, text, 200, 80) == whole(tokenizer, text)


def test_odd_rows(spark, tokenizer):
    rows = [(1, "two words", "a"), (2, None, "a"), (3, "", None), (1, "two words", "a"), (None, "x " * 3000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted((tuple(r) for r in count_tokens(docs, PATH, chunk=500, overlap=100).collect()), key=repr)
    want = [(i, len((t or "").encode()), whole(tokenizer, t or ""), whole(tokenizer, t or "") > 1024) for i, t, _ in rows]
    assert got == sorted(want, key=repr)
    assert count_tokens(docs.limit(0), PATH).count() == 0
