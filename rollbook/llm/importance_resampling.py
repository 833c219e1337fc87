"""Draws the documents of a corpus that look most like a target collection.

Texts are compared by how often features fall into a fixed number of buckets.
A feature is a run of consecutive words, its bucket the CRC-32 of its bytes.
What a bucket gains is the log ratio of its share in the target to its share
in the corpus; a document's weight is the mean gain of its features.  Random
noise of the Gumbel kind is added, so that taking the highest scores draws
documents without replacement, with chances in proportion to e**weight.

Words are found in UTF-8 bytes: one translation table lower-cases A to Z and
blanks every other ASCII character that is neither letter nor digit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ids import with_position
from rollbook.functions.lineage import materialize
from rollbook.llm.words import slices

LOWER_OR_BLANK = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Scores count in thousandths, so that they are whole numbers.
UNIT = 1000


def split_words(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text; null has none."""
    return text.translate(LOWER_OR_BLANK).split() if text else []


def feature_codes(words: list[bytes], longest: int) -> list[int]:
    """The CRC-32 of every run of 1 to ``longest`` words joined by one blank.

    A longer run's code continues from the code of the run one word shorter.
    """
    codes = runs = list(map(crc32, words))
    for more in range(1, longest):
        runs = [crc32(b" " + word, code) for code, word in zip(runs, words[more:])]
        codes = codes + runs
    return codes


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            codes: Counter[int] = Counter()
            for text in _texts(batch):
                codes.update(feature_codes(split_words(text), longest))
            at = np.fromiter(codes.keys(), dtype=np.int64, count=len(codes)) % buckets
            np.add.at(total, at, np.fromiter(codes.values(), dtype=np.int64, count=len(codes)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select("text").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the corpus, in units, rounded down."""
    size = len(corpus)
    whole, wanted = float(corpus.sum() + size), float(target.sum() + size)
    return np.array(
        [math.floor(UNIT * math.log((t + 1.0) * whole / ((s + 1.0) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 2, seed: int = 2024
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score, and rank where it is drawn.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, equal ones by doc_id.  Both
    tables need a ``text``; other columns are not looked at.  A null or empty
    text has no features and weight 0.  Repeated rows count as so many
    documents, and share their noise, which comes from ``seed`` and doc_id.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    kind = dict(docs.dtypes)["doc_id"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in _texts(batch):
                words = split_words(text)
                codes = np.array(feature_codes(words, longest), dtype=np.int64)
                rows.append((len(words), len(codes), int(gains[codes % buckets].sum()) // max(1, len(codes))))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-UNIT * F.log(-F.log(uniform)))
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise).withColumn("_out", F.col("n_words") < least_words))
    drawn = scored.where(~F.col("_out")).count() * percent // 100
    order = [F.col("_out"), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    placed = with_position(scored, order, "_place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank"))


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id was drawn."""
    return docs.join(ranked.where(F.col("rank").isNotNull()).select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
