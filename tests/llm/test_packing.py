"""Packed sequences put back together, against the tokenizer run over whole texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np

from rollbook.llm.packing import Places, pack_documents, plan_sequences
from rollbook.llm.token_counts import load_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_full(filled, size):
    return filled == size or filled & (filled - 1) == 0


def test_plan_fills_every_sequence():
    rng = random.Random(3)
    for size in (8, 64):
        for _ in range(60):
            tails = sorted(rng.choice([1, 2, size - 1, rng.randrange(1, size)]) for _ in range(rng.randrange(80)))
            plan, count = plan_sequences(Counter(tails), size)
            held = defaultdict(list)
            places = Places(plan) if tails else None
            for tail, length in enumerate(tails):
                at = 0
                for start, put, sequence, offset in places.of(tail):
                    assert start == at
                    at += put
                    held[sequence].append((offset, put))
                assert at == length
            assert sorted(held) == list(range(count))
            for pieces in held.values():
                pieces.sort()
                ends = np.cumsum([n for _, n in pieces]).tolist()
                assert [o for o, _ in pieces] == [0, *ends[:-1]] and is_full(ends[-1], size)


def test_plan_size_does_not_follow_the_number_of_documents():
    few, _ = plan_sequences({n: 5 for n in range(1, 300)}, 300)
    many, count = plan_sequences({n: 5_000_000 for n in range(1, 300)}, 300)
    assert count > 10**8 and len(many) < 3 * len(few)


def test_pieces_join_to_documents(spark, tmp_path):
    texts = ["two words", None, "", "two words", "It's\n\ta  BIG <|endoftext|> É é 日本 x" * 9, "word " * 400, "a\x00b  ", " ", "Ω ΣΑΣ " * 31]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(1, None, 5), (0, "two words", 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    tokenizer = load_tokenizer(PATH)
    got = pack_documents(docs, PATH, str(tmp_path / "tokens"), size=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
    for held in sequences.values():
        held.sort()
        ends = np.cumsum([n for _, n in held]).tolist()
        assert [o for o, _ in held] == [0, *ends[:-1]] and is_full(ends[-1], 64)
    want = defaultdict(list)
    for doc_id, text, _ in rows:
        want[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    for doc_id, wholes in want.items():
        whole = wholes[0]
        assert all(n == len(whole) and ids == whole[start : start + len(ids)] for start, ids, n in pieces[doc_id])
        covered = Counter(start + i for start, ids, _ in pieces[doc_id] for i in range(len(ids)))
        assert covered == {i: len(wholes) for i in range(len(whole))}
    assert pack_documents(docs.limit(0), PATH, str(tmp_path / "none")).count() == 0
