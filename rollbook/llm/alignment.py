"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Wherever tokens of both end
at the same byte, everything before is aligned with itself; the stretches
between such places are the groups.  Finding them means merging two sorted
lists of token ends.  The merge is divided into pieces of equal work by
binary searches along its diagonals, and numpy takes one step in all pieces at
once.  Each piece emits the overlaps of tokens it meets; read one piece
after another, they close the groups that a piece left open.

Neither tokenizer looks across the start of a blank that follows a non-blank,
so texts are cut there and each distinct word is aligned once for each worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.remembered import Remembered
from rollbook.llm.token_counts import CUT, load_tokenizer
from rollbook.llm.words import slices

#: Merge steps in a piece.
STEPS = 64
#: Largest number of id pairs, of some 50 bytes each, that is sent to every executor.
MOST_PAIRS = 2_000_000
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
#: Words that are encoded as one text.
RUN = 100
#: What is known of a word whose bytes a tokenizer doesn't reproduce.
UNLIKE = np.array([0, 0, 0, 0, 1]).tobytes(), b"", ""


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` are merged before each piece of ``steps`` steps; of equals, those of ``a`` go first."""
    diagonal = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens in order, and whether both end there, given the ends of all tokens."""
    i, j = diagonal_cuts(a, b, steps)
    ends_a, ends_b = np.append(a, np.iinfo(a.dtype).max), np.append(b, np.iinfo(b.dtype).max)
    starts_a = np.concatenate([[-1], ends_a[:-1]])
    met = np.empty((4, steps, len(i)), dtype=np.int64)
    for step in range(steps):
        end_a, end_b = ends_a[i], ends_b[j]
        # After a common end, the next token of one side only touches the last of the other.
        met[:, step] = i, j, end_a == end_b, (i < len(a)) & (j < len(b)) & (starts_a[i] < end_b)
        first = (end_a <= end_b) & (i < len(a))
        i, j = i + first, np.minimum(j + ~first, len(b))
    left, right, closing, real = met.transpose(0, 2, 1).reshape(4, -1)
    return left[real > 0], right[real > 0], closing[real > 0] > 0


def _distinct(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of every group, and how often each is there."""
    found, times = np.unique(group * size + ids, return_counts=True)
    return found // size, found % size, times


class Aligner:
    """Aligns words, each of which begins with a blank."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a = load_tokenizer(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        plain = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
        byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
        self.bytes_a = [bytes(map(byte.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.blank = [self.b.piece_to_id("▁")]

    def align(self, words: list[str]) -> list[tuple[bytes, bytes, str]]:
        """For each word: its NUMBERS and a flag for one that can't be aligned; (a, b, times) of its links; its groups."""
        found: dict[str, tuple[bytes, bytes, str]] = {}
        joined = [w for w in words if w[-1] != " "]  # after these, the next word's blank is a border
        runs = [joined[i : i + RUN] for i in range(0, len(joined), RUN)] + [[w] for w in words if w[-1] == " "]
        get_a, get_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        while runs:
            texts = ["".join(run) for run in runs]
            ids_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
            ids_b = [ids if text != " " else self.blank for text, ids in zip(texts, self.b.encode([t[1:] for t in texts], num_threads=1))]
            same = [b"".join(map(get_a, a)) == text.encode() == b"".join(map(get_b, b)) for text, a, b in zip(texts, ids_a, ids_b)]
            good = [w for run, ok in zip(runs, same) if ok for w in run]
            a, b = (np.array([i for part, ok in zip(ids, same) if ok for i in part], dtype=np.int64) for ids in (ids_a, ids_b))
            found.update(zip(good, self._groups(good, a, b)))
            bad = [run for run, ok in zip(runs, same) if not ok]
            found.update((run[0], UNLIKE) for run in bad if len(run) == 1)
            runs = [[w] for run in bad if len(run) > 1 for w in run]
        return [found[w] for w in words]

    def _groups(self, words: list[str], a: np.ndarray, b: np.ndarray) -> Iterator[tuple[bytes, bytes, str]]:
        """The same for words that follow one another, given the ids of all their tokens."""
        if not words:
            return
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        word_ends = np.cumsum([0, *(len(w.encode()) for w in words)])
        left, right, closing = overlaps(ends_a, ends_b)
        cut_a, cut_b = np.append(0, left[closing] + 1), np.append(0, right[closing] + 1)
        tokens_a, tokens_b = (np.searchsorted(ends, word_ends, side="right") for ends in (ends_a, ends_b))
        groups = np.searchsorted(cut_a, tokens_a)  # the first group of each word
        sizes_a, sizes_b = np.diff(cut_a), np.diff(cut_b)
        word = np.repeat(np.arange(len(words)), np.diff(groups))

        # Links are counted by distinct ids, so that long groups of few ids stay small.
        group, id_a, times_a = _distinct(np.repeat(np.arange(len(sizes_a)), sizes_a), a, len(self.bytes_a))
        group_b, id_b, times_b = _distinct(np.repeat(np.arange(len(sizes_b)), sizes_b), b, len(self.bytes_b))
        first, last = np.searchsorted(group_b, group), np.searchsorted(group_b, group, side="right")
        n = last - first
        row = np.repeat(np.arange(len(group)), n)
        other = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        links = np.stack([word[group[row]], id_a[row], id_b[other], times_a[row] * times_b[other]])
        links = sum_links(links, len(self.bytes_a), len(self.bytes_b))

        numbers = np.zeros((len(words), 5), dtype=np.int64)
        numbers[:, :3] = np.diff([tokens_a, tokens_b, groups]).T
        np.add.at(numbers[:, 3], word, sizes_a * sizes_b)
        at = (24 * np.searchsorted(links[0], np.arange(len(words) + 1))).tolist()
        counted, linked = numbers.tobytes(), links[1:].T.tobytes()
        text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        sides_a, sides_b = ([",".join(text[i:j]) for i, j in zip(cut, cut[1:])] for text, cut in ((text_a, cut_a.tolist()), (text_b, cut_b.tolist())))
        texts = list(map("|".join, zip(sides_a, sides_b)))
        groups = groups.tolist()
        for i in range(len(words)):
            yield counted[40 * i : 40 * i + 40], linked[at[i] : at[i + 1]], ";".join(texts[groups[i] : groups[i + 1]])


def sum_links(links: np.ndarray, size_a: int, size_b: int) -> np.ndarray:
    """Columns (owner, a, b, times) with one row for each owner and id pair, in their order."""
    owner, a, b, times = links
    key = (owner * size_a + a) * size_b + b
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    return np.stack([*links[:3, order[new]], np.add.reduceat(times[order], new)]) if len(new) else links


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> tuple[Aligner, Remembered]:
    aligner = Aligner(path_a, path_b)
    return aligner, Remembered(aligner.align, most=250_000)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, groups, links.

    ``path_a`` names a byte-level tokenizer's .json file, ``path_b`` a
    sentencepiece model with byte fallback; both see the text with one blank
    before it.  ``groups`` lists ids as in ``a1,a2|b1;a3|b2,b3``.  ``links``
    holds each pair of ids that share a group, and how many pairs of their
    tokens do.  Null and empty texts, and texts whose bytes either tokenizer
    doesn't reproduce, have no tokens.  Repeated rows stay repeated, and
    columns other than doc_id and text are not looked at.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, words = _aligner(path_a, path_b)
        for batch in slices(batches, size=1 << 20):
            texts = [CUT.split(" " + text) if text else [] for text in batch.column("text").to_pylist()]
            get = words.learn(texts).__getitem__
            numbers, links, groups = np.zeros((len(texts), 4), dtype=np.int64), [], []
            for i, text in enumerate(texts):
                parts = list(zip(*map(get, text)))
                total = np.frombuffer(b"".join(parts[0]), dtype=np.int64).reshape(-1, 5).sum(axis=0) if parts else np.ones(5)
                if total[4]:
                    parts = [(), (), ()]
                else:
                    numbers[i] = total[:4]
                links.append(b"".join(parts[1]))
                groups.append(";".join(parts[2]))
            rows = np.frombuffer(b"".join(links), dtype=np.int64).reshape(-1, 3).T
            owner = np.repeat(np.arange(len(texts)), [len(x) // 24 for x in links])
            owner, a, b, times = sum_links(np.stack([owner, *rows]), len(aligner.bytes_a), len(aligner.bytes_b))
            at = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            struct = pa.StructArray.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(times)], ["a", "b", "times"])
            columns = [batch.column("doc_id"), *map(pa.array, numbers.T), pa.array(groups), pa.ListArray.from_arrays(at, struct)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *NUMBERS, "groups", "links"])

    kind = dict(docs.dtypes)["doc_id"]
    out = f"doc_id {kind}, {', '.join(f'{n} long' for n in NUMBERS)}, groups string, links array<struct<a: int, b: int, times: long>>"
    return docs.select("doc_id", "text").mapInArrow(align, out)


def count_links(aligned: DataFrame, folder: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Replace ``links`` by n_best and count_sum, which tell how usual a row's links are.

    An id pair counts as often as rows of ``aligned`` have it linked.
    ``count_sum`` adds up the counts of all of a row's links; ``n_best`` is the
    number of links whose pair has the highest count of all with its ``a``.
    Both are 0 without links.  ``aligned`` is kept below ``folder``; its other
    columns must be of types that can be grouped by.
    """
    spark = aligned.sparkSession
    own = [c for c in aligned.columns if c != "links"]
    aligned.select(F.struct(*own).alias("_own"), "links", F.monotonically_increasing_id().alias("_row")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_best", F.col("_n") == F.max("_n").over(Window.partitionBy("a")))  # a window has one row for each b at most
    counts.write.parquet(f"{folder}-pairs")
    counts = spark.read.parquet(f"{folder}-pairs")
    if counts.count() <= most_pairs:
        counts = F.broadcast(counts)
    linked = stored.select("_row", F.inline("links")).join(counts, ["a", "b"])
    sums = linked.groupBy("_row").agg(F.sum(F.when(F.col("_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("_n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return stored.join(sums, "_row", "left").select("_own.*", *[F.coalesce(c, zero).alias(c) for c in ("n_best", "count_sum")])
