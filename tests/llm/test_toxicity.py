"""Decoding of disguised words, and accuracy on documents kept out of training."""

import os

import pytest
from pyspark.sql import functions as F

from rollbook.llm.toxicity import Reader, drop_toxic, fit_toxicity, with_toxicity


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


def test_held_out_accuracy_and_disguises(spark, tables):
    docs, labels = tables
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held))
    scored = with_toxicity(docs.where(held), model).join(labels, "doc_id").select("toxic", "score").collect()
    right = {k: [int((r.score >= 0.5) == bool(k)) for r in scored if r.toxic == k] for k in (0, 1)}
    assert sum(right[1]) / len(right[1]) > 0.9 and sum(right[0]) / len(right[0]) > 0.99
    reader = Reader(model)
    text = "the and thing {} of that. Ontion er, in the."
    assert reader.score(text.format("thion")) < 0.1
    made_up = {"1d10t": "idiot", "i d i o t": "idiot", "idiooooot": "idiot", "$tup1d": "stupid", "L0S3R": "loser", "s.t.u.p.i.d": "stupid"}
    made_up |= {"idi" + "o" * 60 + "t": "idiot", "https://example.test/what/an/1d10t/he/is/and/so/on": "idiot"}
    for written, meant in made_up.items():
        assert meant in reader.words(text.format(written))
        assert reader.score(text.format(written)) > 0.2


def test_odd_rows(spark, tables):
    rows = [(1, None, "x"), (2, "", "y"), (3, "idiot " * 30000, "z"), (3, "idiot " * 30000, "z"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = fit_toxicity(docs, tables[1].limit(0))
    assert [r.score < 0.5 for r in with_toxicity(docs, model).collect()] == [True] * 5
    assert with_toxicity(docs.limit(0), model).count() == 0
    assert drop_toxic(docs, tables[1].limit(0)).columns == docs.columns
