"""Packs tokenised documents into training sequences of one length.

Long documents are cut into full sequences and a tail.  Only the histogram of
the tails' lengths, which has fewer entries than a sequence has tokens,
reaches the driver.  There, lengths are placed longest first, each time into
the emptiest sequences.  Sequences that hold the same lengths are handled as one
pattern with a count, so the plan's size doesn't depend on the number of
documents.  Documents then find their place by their rank among all tails.

As many sequences are opened as the tokens fill exactly; what is left over
goes into short sequences whose lengths are powers of two.  A tail is cut only
where no sequence has room for it, and no padding is needed at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ids import with_position
from rollbook.llm.remembered import Remembered
from rollbook.llm.token_counts import load_tokenizer
from rollbook.llm.words import slices

PIECE = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
#: Documents whose pieces a worker holds at once.
ROWS = 512


def plan_sequences(lengths: dict[int, int], size: int) -> tuple[np.ndarray, int]:
    """Where tails go, given how many there are of each length, and how many sequences that makes.

    Tails are numbered from 0, shortest first.  A row (first, n, start, length,
    sequence, offset) puts the tokens from ``start`` on of the tails first,
    first + 1, ... into the sequences sequence, sequence + 1, ...
    """
    total = sum(length * n for length, n in lengths.items())
    rest = total % size
    opened = [(size, total // size)] + [(1 << k, 1) for k in range(rest.bit_length()) if rest >> k & 1]
    room: list[tuple[int, int, int, int]] = []  # (-free, first sequence, sequences, filled): the emptiest come first
    count = 0
    for free, n in opened:
        if n:
            heappush(room, (-free, count, n, 0))
            count += n
    left: dict[int, list[tuple[int, int, int]]] = {}
    first = 0
    for length in sorted(lengths):
        left[length] = [(first, lengths[length], 0)]
        first += lengths[length]
    plan = []
    for length in range(size, 0, -1):
        waiting = left.pop(length, [])
        while waiting:
            first, n, start = waiting.pop()
            free, sequence, places, filled = heappop(room)
            put, some = min(length, -free), min(n, places)
            plan.append((first, some, start, put, sequence, filled))
            if put < length:
                left.setdefault(length - put, []).append((first, some, start + put))
            if put < -free:
                heappush(room, (free + put, sequence, some, filled + put))
            if some < places:
                heappush(room, (free, sequence + some, places - some, filled))
            if some < n:
                waiting.append((first + some, n - some, start))
    return np.array(plan, dtype=np.int64).reshape(-1, 6), count


class Places:
    """Finds the pieces of a tail by its number."""

    def __init__(self, plan: np.ndarray):
        self.edges = np.unique(np.concatenate([plan[:, 0], plan[:, 0] + plan[:, 1]]))
        low, high = (np.searchsorted(self.edges, x) for x in (plan[:, 0], plan[:, 0] + plan[:, 1]))
        row = np.repeat(np.arange(len(plan)), high - low)
        span = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        order = np.lexsort((plan[row, 2], span))
        self.rows = plan[row[order]]
        self.first = np.searchsorted(span[order], np.arange(len(self.edges) + 1))

    def of(self, tail: int) -> list[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece, in order."""
        span = int(np.searchsorted(self.edges, tail, side="right")) - 1
        return [
            (start, length, sequence + tail - first, offset)
            for first, _, start, length, sequence, offset in self.rows[self.first[span] : self.first[span + 1]].tolist()
        ]


class _Encoder:
    """Encodes words to bytes of ids, many in one text with a special token after each."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.kind = np.min_scalar_type(self.tokenizer.get_vocab_size() - 1)
        self.mark, self.text = next((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)

    def encode(self, words: list[str]) -> list[bytes]:
        texts = [self.text.join([*words[i : i + 100], ""]) for i in range(0, len(words), 100)]
        ids = np.array([i for e in self._encode(texts) for i in e.ids], dtype=self.kind)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) > len(words):  # a word holds the special token itself
            return [np.array(e.ids, dtype=self.kind).tobytes() for e in self._encode(words)]
        data, size = ids.tobytes(), self.kind.itemsize
        return [data[i:j] for i, j in zip([0, *((ends + 1) * size).tolist()], (ends * size).tolist())]

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=1)
def _words(path: str) -> tuple[Remembered, np.dtype]:
    """Ids of words by the tokenizer at ``path``, as bytes, and the narrowest type that holds them."""
    encoder = _Encoder(path)
    return Remembered(encoder.encode), encoder.kind


def tokenise(docs: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """Per row: doc_id, and its ids with ``end`` after them, as unsigned numbers of the narrowest type."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kind = _words(tokenizer_path)
        last = np.array([end], dtype=kind).tobytes()
        for batch in slices(batches):
            texts = [(text or "").split(" ") for text in batch.column("text").to_pylist()]
            get = words.learn(texts).__getitem__
            ids = [b"".join(map(get, text)) + last for text in texts]
            n = np.array([len(i) // kind.itemsize for i in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(n)], ["doc_id", "ids", "n"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary, n long")


def pack_documents(docs: DataFrame, tokenizer_path: str, folder: str, size: int = 4096, end: int = 2) -> DataFrame:
    """Every piece of every document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` the number of the document's ids before them, and
    ``offset`` the place in the sequence.  ``end`` follows each document, so a
    null or empty text makes one piece of one token.  Repeated rows are packed
    each for itself; columns other than doc_id and text are not looked at.  An
    empty table gives no pieces.  The tokenizer must not look across blanks,
    and must have a special token.  Token ids are kept below ``folder``.
    """
    spark = docs.sparkSession
    tokenise(docs, tokenizer_path, end).withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    tails = stored.select("_row", (F.col("n") % size).alias("_tail"))
    counts = tails.where("_tail > 0").groupBy("_tail").count().collect()  # fewer than size rows
    plan, sequences = plan_sequences({r["_tail"]: r["count"] for r in counts}, size)
    whole = stored.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0] // size
    # Tails of no length come last, as they aren't in the plan.
    numbered = with_position(tails, [F.col("_tail") == 0, F.col("_tail"), F.col("_row")], "_place", start=0).select("_row", "_place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, places = _words(tokenizer_path)[1], Places(plan)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                out = []
                for doc_id, ids, n, place in zip(*(c.to_pylist() for c in batch.slice(low, ROWS).columns)):
                    full = n // size
                    pieces = [(i * size, size, sequences + place * whole + i, 0) for i in range(full)]
                    pieces += [(full * size + start, *piece) for start, *piece in places.of(place)] if n % size else []
                    wide = np.frombuffer(ids, dtype=kind).astype("<u4")
                    out += [(doc_id, start, length, wide[start : start + length].tobytes(), n, *spot) for start, length, *spot in pieces]
                types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)], PIECE)

    kinds = [dict(docs.dtypes)["doc_id"], "long", "long", "binary", "long", "long", "long"]
    rows = stored.join(numbered, "_row").select("doc_id", "ids", "n", "_place")
    return rows.mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in zip(PIECE, kinds)))
