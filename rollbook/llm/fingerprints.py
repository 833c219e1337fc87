"""I-Match fingerprints of documents.

A text's terms are its distinct words in lower case.  Those in a band of
document frequency are kept: words in too many documents say little, and those
in hardly any are often misspelt.  A fingerprint has one hash for each of
several random subsets of this lexicon: that of the text's terms in the
subset.  An edit changes the hashes of those subsets alone that hold a changed
term, and the subsets differ in size, so that short and long texts both have
some that tell them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.lineage import work_folder
from rollbook.llm.words import Words, mix, slices, text_buffer

#: Share of documents a term of the lexicon is in.  With so many distinct terms
#: in a document on average, terms / LEAST bounds the lexicon at any corpus size.
LEAST, MOST = 0.001, 0.2
#: Subsets of the lexicon, by rate: one holds 1 in 2**rate terms, so the first holds all.
RATES = (0, *(rate for rate in range(4, 11) for _ in range(7)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term code) of each text's distinct terms, sorted."""
    data, offsets = text_buffer(texts)
    words = Words(LOWER[data], offsets)
    # 44 bits tell the terms of a corpus slice apart; the rest is the text number.
    keys = np.unique((words.owners().astype(np.uint64) << np.uint64(44)) | (words.codes() >> np.uint64(20)))
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1)


def lexicon(docs: DataFrame, least: float = LEAST, most: float = MOST) -> np.ndarray:
    """Sorted codes of the terms whose share of documents lies in the band."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            found, n = np.unique(terms(batch.column("text"))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counted.where(F.col("n").between(least * total, most * total)).select("term").toPandas()
    return np.sort(kept["term"].to_numpy(dtype=np.int64)).astype(np.uint64)


def fingerprints(texts: pa.Array, known: np.ndarray) -> np.ndarray:
    """A row of hashes per text, 0 where the text has no term of the subset.

    A text without any term of the lexicon is fingerprinted on all its terms.
    """
    rows, codes = terms(texts)
    if len(known):
        inside = known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes
        bare = np.bincount(rows[inside], minlength=len(texts)) == 0
        inside |= bare[rows]
        rows, codes = rows[inside], codes[inside]
    out = np.zeros((len(texts), len(RATES)), dtype=np.uint32)
    if len(rows):
        filled, first = np.unique(rows, return_index=True)
        for number, rate in enumerate(RATES):
            # The hash of a set is the sum of its members' hashes.
            bits = mix(codes, number + 1)
            member = bits & np.uint64((1 << rate) - 1) == 0
            out[filled, number] = np.add.reduceat(np.where(member, bits | np.uint64(1 << 32), np.uint64(0)), first) >> np.uint64(32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets in which either text has a term; 1 if there are none."""
    used = (a != 0) | (b != 0)
    return np.where(used.any(axis=1), ((a == b) & used).sum(axis=1) / np.maximum(1, used.sum(axis=1)), 1.0)


def compare(texts: list[str], following: list[str], known: np.ndarray) -> list[pa.Array]:
    """The result columns for texts and the ones that follow them."""
    edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, following)]
    own, changed, after = (fingerprints(pa.array(x, pa.large_string()), known) for x in (texts, edited, following))
    return [
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        *(pa.array([row.astype(">u4").tobytes() for row in x], pa.binary()) for x in (own, changed)),
        *(pa.array(likeness(own, x), pa.float64()) for x in (changed, after)),
    ]


COLUMNS = {"n_chars": "long", "edited_sha256": "string", "fingerprint": "binary", "edited_fingerprint": "binary", "near_edited": "double", "near_next": "double"}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, so that moving all texts takes about half the disk."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        packed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, pa.array([len(t) for t in texts], pa.int64())], ["doc_id", "packed", "size"])


def _unpack(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The texts again, about ``most`` bytes or one longer text at a time."""
    for batch in batches:
        packed, size = batch.column("packed"), batch.column("size").to_numpy()
        total, low = np.cumsum(size), 0
        while low < len(size):
            high = max(low + 1, int(np.searchsorted(total, total[low] - size[low] + most, side="right")))
            texts = [pa.decompress(packed[i].as_py(), int(size[i]), "zstd", asbytes=True).decode() for i in range(low, high)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[low:high], pa.array(texts, pa.large_string())], ["doc_id", "text"])
            low = high


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document.

    In the edited text, the last half of the characters gives way to the first
    as many of the next document by doc_id; the last document is followed by
    the first.  A null text counts as empty, rows without an id come first, and
    repeated rows follow each other.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    known = spark.sparkContext.broadcast(lexicon(docs))
    schema = f"doc_id {kind}, " + ", ".join(f"{n} {t}" for n, t in COLUMNS.items())

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare neighbours; the partition's first and last text are passed on, marked 1 and 2."""
        ids, texts, begun = pa.array([], type=None), [], False
        for batch in _unpack(batches):
            more = batch.column("text").to_pylist()
            if not begun:
                yield loose(batch.column("doc_id")[:1], more[0], 1)
            ids = pa.concat_arrays([ids, batch.column("doc_id")]) if begun else batch.column("doc_id")
            texts, begun = texts + more, True
            if len(texts) > 1:
                columns = compare(texts[:-1], texts[1:], known.value)
                n = len(texts) - 1
                yield pa.RecordBatch.from_arrays([ids[:-1], *columns, pa.nulls(n, pa.string()), pa.array([0] * n, pa.int32())], names)
                ids, texts = ids[-1:], texts[-1:]
        if begun:
            yield loose(ids, texts[0], 2)

    names = ["doc_id", *COLUMNS, "text", "loose"]

    def loose(ids: pa.Array, text: str, mark: int) -> pa.RecordBatch:
        blank = [pa.nulls(1, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}[t]) for t in COLUMNS.values()]
        return pa.RecordBatch.from_arrays([ids, *blank, pa.array([text]), pa.array([mark], pa.int32())], names)

    packed = docs.select("doc_id", "text").mapInArrow(_pack, f"doc_id {kind}, packed binary, size long")
    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "packed")
    stored = work_folder(spark, "fingerprints")
    ordered.mapInArrow(walk, schema + ", text string, loose int").write.parquet(stored)
    walked = spark.read.parquet(stored)
    # Two rows for each partition, not for each document.
    ends = walked.where("loose > 0").select("doc_id", "text", "loose")
    order = Window.orderBy("doc_id", "loose")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("doc_id", "text", "loose", F.coalesce(F.lead("text").over(order), F.first("text").over(whole)).alias("following"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = compare(batch.column("text").to_pylist(), batch.column("following").to_pylist(), known.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names[:-2])

    found = walked.where("loose = 0").drop("text", "loose").unionByName(ends.where("loose = 2").drop("loose").mapInArrow(finish, schema))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
