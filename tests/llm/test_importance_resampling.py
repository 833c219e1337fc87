"""Weights and draws against a plain computation over whole texts."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from rollbook.llm.importance_resampling import drawn_documents, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words, [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, percent, least, buckets, longest):
    s, t = (Counter(crc32(f) % buckets for text in texts for f in features(text, longest)[1]) for texts in ([r[1] for r in rows], target))
    whole, wanted = s.total() + buckets, t.total() + buckets
    out = []
    for doc_id, text, *_ in rows:
        words, found = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * wanted))) for b in (crc32(f) % buckets for f in found)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= least])
    drawn = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(drawn[: len(drawn) * percent // 100])}
    return [(*r[:4], rank.get(r[0])) for r in out]


@pytest.mark.parametrize("longest", [1, 3])
def test_against_plain_computation(spark, longest):
    parts = ["Exam", "exam", "COURSE", "Éclair", "éclair", "x1", "日本", "the", "a"]
    texts = [" ,-\n"[i % 4].join(parts[(i * k) % (3 + i % 7)] for k in range(i % 50)) for i in range(200)]
    rows = [(i, t, 1) for i, t in enumerate([*texts, None, "", "\x00_@[`{\x7f", "one " * 5000])]
    target = ["exam course exam", "The COURSE", None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, wanted, percent=30, least_words=10, buckets=50, longest=longest)
    assert sorted(map(tuple, got.collect())) == plain(rows, target, 30, 10, 50, longest)
    kept = drawn_documents(docs, got)
    assert kept.columns == docs.columns and kept.count() == got.where("rank is not null").count()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30), (None, "word " * 30), (None, None)], "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=100)
    assert sorted(r["rank"] or 0 for r in got.collect()) == [0, 1, 2, 3]
    assert resample(docs.limit(0), docs).count() == 0
