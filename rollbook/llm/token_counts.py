"""Token counts of whole documents under a public tokenizer.

Byte-level BPE first splits a text into pre-tokens, and where it splits from a
boundary onwards depends only on the text after it.  That gives two exact
ways to count without encoding a text in one go:

* A blank after a non-blank always begins a pre-token, so an ordinary text is
  cut there, and each distinct piece is encoded once per batch.
* A huge text is encoded in overlapping chunks with offsets.  Two neighbouring
  chunks are spliced at a pre-token boundary that both have and that lies far
  enough from the end of the first one to be final; where the overlap holds no
  such boundary, chunk and overlap are doubled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import slices

CUT = re.compile(r"(?<=\S)(?= )")
#: Characters at the end of a chunk that may still change the split before them:
#: more than the longest contraction and the longest special token.
MARGIN = 64
#: Distinct pieces whose counts a worker remembers at once.
REMEMBERED = 500_000


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, with neither truncation nor padding."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Chunk:
    """One encoded chunk: where its pre-tokens begin, and tokens before each."""

    def __init__(self, tokenizer, text: str, start: int, size: int):
        self.start, self.end = start, min(len(text), start + size)
        found = tokenizer.encode(text[self.start : self.end], add_special_tokens=False)
        self.tokens = len(found.ids)
        ids, offsets = found.word_ids, found.offsets
        self.before = {start + offsets[i][0]: i for i in range(self.tokens) if i == 0 or ids[i] != ids[i - 1]}


def count_huge(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of one text, encoded in overlapping chunks."""
    total, cut = 0, 0
    left = _Chunk(tokenizer, text, 0, chunk)
    while left.end < len(text):
        right = _Chunk(tokenizer, text, left.end - overlap, chunk)
        final = [p for p in right.before if cut < p <= left.end - MARGIN and p in left.before]
        if final:
            total += left.before[final[-1]] - left.before[cut]
            cut, left = final[-1], right
        else:
            chunk, overlap = 2 * chunk, 2 * overlap
            left = _Chunk(tokenizer, text, cut, chunk)
    return total + left.tokens - left.before.get(cut, 0)


class Counter:
    """Counts texts one batch at a time, remembering the pieces it has encoded."""

    def __init__(self, tokenizer, chunk: int, overlap: int):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        split = [CUT.split(t) if t and len(t) <= self.chunk else () for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*split))
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, map(len, found)))
        get = self.known.__getitem__
        return [
            count_huge(self.tokenizer, t, self.chunk, self.overlap) if t and len(t) > self.chunk else sum(map(get, pieces))
            for t, pieces in zip(texts, split)
        ]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, chunk: int = 65_536, overlap: int = 2_048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit.

    A null or empty text has no bytes and no tokens.  Repeated rows stay
    repeated, and columns other than doc_id and text are not looked at.
    Texts longer than ``chunk`` characters are encoded in chunks of that size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(load_tokenizer(tokenizer_path), chunk, overlap)
        for batch in slices(batches):
            n = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.array(n, dtype=np.int64))], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
