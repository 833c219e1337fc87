"""Fingerprints of edited texts, against a plain walk over the sorted rows."""

import hashlib
import os

from rollbook.llm.fingerprints import fingerprint_edits


def test_edits_follow_the_order_of_ids(spark):
    rows = [(i * 7 % 101, "é word%d other " % i * (i % 9), "x") for i in range(101)] + [(500, None, "x"), (3, "again and again", "x"), (3, "again and again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(7)
    got = fingerprint_edits(docs).collect()
    texts = [t or "" for _, t, _ in sorted(rows, key=lambda r: (r[0], r[1] or ""))]
    want = []
    for t, after in zip(texts, texts[1:] + texts[:1]):
        half = len(t) // 2
        want.append((len(t), hashlib.sha256((t[: len(t) - half] + after[:half]).encode()).hexdigest()))
    assert sorted((r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    assert len({r.fingerprint for r in got if r.n_chars == 0}) == 1
    assert fingerprint_edits(docs.limit(0)).count() == 0
    assert fingerprint_edits(docs.limit(1)).first().near_next == 1


def test_likeness_tells_edits_from_strangers(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    got = fingerprint_edits(docs).select("near_edited", "near_next").toPandas()
    assert len(got) == docs.count()
    assert (got.near_edited > got.near_next).mean() > 0.85
    assert got.near_edited.mean() > 2 * got.near_next.mean()
