"""Benchmark items found inside documents, by MinHash containment.

An item counts as contained in a document that holds at least ``similarity``
of its distinct word shingles, however long the document is.  Similarity of
whole signatures says little there, so the sketch of each item is looked up
among all shingles of a document instead of among the document's minima.

Items are partitioned by size.  A sketch is the k smallest hashed shingles of
an item, and k grows with the size class: an item of n shingles may lack up to
(1 - similarity) * n of them, so any sketch longer than that meets every
document that contains the item.  No match is left to chance.  Candidates are
then verified on all shingles of the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import keeps_columns
from rollbook.llm.words import Words, mix, slices, text_buffer, window_codes

#: Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 16 << 20


class Sketches:
    """The items of one pass: their shingles by width, and the sketches' entries."""

    def __init__(self, items: list[tuple[object, str]], width: int, similarity: float):
        self.ids = [i for i, _ in items]
        self.by_width: dict[int, list] = {}
        self.shingles: list[np.ndarray] = []
        sketches = defaultdict(list)
        for number, (_, text) in enumerate(items):
            codes = Words(*text_buffer(pa.array([text]))).codes()
            own_width = min(width, len(codes))
            own = np.unique(window_codes(codes, own_width)) if own_width else np.empty(0, dtype=np.uint64)
            self.shingles.append(own)
            if own_width:
                largest = 1 << (len(own) - 1).bit_length()  # of its size class
                size = min(len(own), int((1 - similarity) * largest + 1e-9) + 1)
                sketch = own[np.argsort(mix(own, 1))[:size]]
                sketches[own_width].append((sketch, np.full(size, number)))
        for own_width, parts in sketches.items():
            codes, numbers = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(codes, kind="stable")
            codes, numbers = codes[order], numbers[order]
            rough = np.zeros(1 << 20, dtype=bool)
            rough[codes >> np.uint64(44)] = True
            self.by_width[own_width] = [codes, numbers, rough]

    def search(self, words: Words, similarity: float) -> Iterator[tuple[int, int, float]]:
        """(text number, item number, containment) of every match."""
        codes = words.codes()
        for width, (known, numbers, rough) in self.by_width.items():
            found = window_codes(codes, width)
            hits = np.flatnonzero(rough[found >> np.uint64(44)])
            low, high = np.searchsorted(known, found[hits], "left"), np.searchsorted(known, found[hits], "right")
            hits, low, high = hits[high > low], low[high > low], high[high > low]
            owner = np.searchsorted(words.first, hits, side="right") - 1
            inside = hits + width <= words.first[owner + 1]
            pairs = {(int(o), int(n)) for o, a, b in zip(owner[inside], low[inside], high[inside]) for n in numbers[a:b]}
            document, last = np.empty(0, dtype=np.uint64), -1
            for text, item in sorted(pairs):
                if text != last:
                    document, last = np.unique(found[words.first[text] : words.first[text + 1] - width + 1]), text
                own = self.shingles[item]
                at = np.minimum(np.searchsorted(document, own), len(document) - 1)
                share = float(np.mean(document[at] == own))
                if share >= similarity:
                    yield text, item, share


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items, a bounded number of bytes at a time."""
    part, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        part.append((item, text or ""))
        size += len(text or "")
        if size >= PASS_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, containment.

    Shingles are runs of ``width`` words; an item with fewer words is searched
    for as the run of all its words.  Null and empty texts hold no item and
    are held by no document.  Repeated rows repeat their matches.
    """
    doc_type, item_type = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    spark = docs.sparkSession
    schema = f"doc_id {doc_type}, item_id {item_type}, containment double"
    out = None
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(Sketches(items, width, similarity))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sketches = shared.value
            for batch in slices(batches):
                found = list(sketches.search(Words(*text_buffer(batch.column("text"))), similarity))
                if found:
                    rows, items, share = zip(*found)
                    ids = batch.column("doc_id")
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows)), pa.array([sketches.ids[i] for i in items]), pa.array(share)],
                        ["doc_id", "item_id", "containment"],
                    )

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


@keeps_columns("doc_id", "text")
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are judged by doc_id: all rows of an id go if one of them holds an
    item.  Rows without an id are judged by their text instead.
    """
    found = find_benchmark_items(docs.select(_row_key(docs).alias("doc_id"), "text"), benchmark, width, similarity)
    return docs.join(found.select(F.col("doc_id").alias("_held")).distinct(), _row_key(docs) == F.col("_held"), "left_anti")


def _row_key(docs: DataFrame):
    return F.coalesce(F.concat(F.lit("i"), docs["doc_id"].cast("string")), F.concat(F.lit("t"), F.sha2(docs["text"], 256)), F.lit(""))
