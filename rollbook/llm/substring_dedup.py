"""Removes word passages that also occur elsewhere in the corpus.

A window is a fixed number of consecutive words.  Its minimiser is the least
hashed short run of words in it; neighbouring windows mostly share theirs, and
travel together as one packed string to the minimiser's bucket.  All copies of
a window have the same minimiser, so each bucket can count its windows alone:
sorted by their codes, a repeated window stands next to its like.

Only windows whose minimiser occurs more than once can be repeated, so a
first, narrow pass finds those and the rest of the text never travels.  A
bucket that very many texts feed is dealt out again by window, as codes.
Equal texts are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize
from rollbook.llm.words import Words, mix, slices, text_buffer, window_codes

#: Words in the short runs that minimisers are chosen from.
SHORT = 8
#: Strings per bucket beyond which its windows are dealt out one by one.
CROWDED = 1000
#: Texts that are cleaned before their results are handed on.
ROWS = 512


def window_runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, end, minimiser) of each run of windows of one text that share a minimiser.

    A window is known by the number of its first word.  The last array holds
    the hashes of all short runs of words, from which minimisers are chosen.
    """
    short = min(SHORT, width)
    least = hashed = mix(window_codes(words.codes(), short), 1)
    span, size = width - short + 1, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[: len(least) - (span - size)], least[span - size :])
    owner = words.owners()
    if len(owner) < width:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),) * 2
    inside = owner[: len(least)] == owner[width - 1 :]
    change = np.ones(len(least) + 1, dtype=bool)
    change[1:-1] = (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(change)
    keep = inside[at[:-1]]
    return at[:-1][keep], at[1:][keep], least[at[:-1][keep]], hashed


def _codes_of(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent codes per window: 128 bits in all."""
    return window_codes(codes, width).view(np.int64), window_codes(mix(codes, 2), width).view(np.int64)


def _repeated_windows(rows: DataFrame, width: int) -> DataFrame:
    """(node, copies, at): per distinct text with a suspect window, where its repeated windows begin."""

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            words = Words(*text_buffer(batch.column("text")))
            first, _, least, hashed = window_runs(words, width)
            hashed = np.sort(hashed)
            # A minimiser may recur within one run, as in a text that repeats one word.
            again = np.isin(least, hashed[1:][hashed[1:] == hashed[:-1]])
            first, least = np.append(first, first[again]), np.append(least, least[again])
            owner = np.searchsorted(words.first, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("short_node").take(pa.array(owner)), pa.array(least.view(np.int64))], ["short_node", "least"])

    met = rows.select("text", F.xxhash64("text").alias("short_node")).mapInArrow(minimisers, "short_node long, least long")
    shared = met.groupBy("least").agg(F.count("*").alias("n")).where("n > 1").select("least", (F.col("n") > CROWDED).alias("crowded"))
    suspects = met.distinct().join(shared, "least").groupBy("short_node").agg(F.collect_list(F.struct("least", "crowded")).alias("suspects"))
    # One row of each distinct text; texts are compared by 128 bits from here on.
    single = rows.groupBy("node", F.xxhash64("text").alias("short_node")).agg(F.min("_id").alias("_id"), F.count("*").alias("copies"))
    texts = rows.join(single.join(suspects, "short_node"), ["node", "_id"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "node", "first", "packed", "other"]
        for batch in slices(batches, size=1 << 20):
            words = Words(*text_buffer(batch.column("text")))
            first, end, least, _ = window_runs(words, width)
            owner = np.searchsorted(words.first, first, side="right") - 1
            wanted = [{s["least"]: s["crowded"] for s in own} for own in batch.column("suspects").to_pylist()]
            state = np.array([wanted[o].get(x, -1) for o, x in zip(owner.tolist(), least.view(np.int64).tolist())], dtype=np.int64)
            begins = words.first[owner]
            data = words.data.tobytes()
            plain = np.flatnonzero(state == 0)
            packed = [b" ".join(data[words.start[a] : words.end[b + width - 2]].split()) for a, b in zip(first[plain], end[plain])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[plain].view(np.int64)), batch.column("node").take(pa.array(owner[plain])), pa.array((first - begins)[plain].astype(np.int32)), pa.array(packed, pa.binary()), pa.nulls(len(plain), pa.int64())], names
            )
            crowded = np.flatnonzero(state == 1)
            if len(crowded):
                one, two = _codes_of(words.codes(), width)
                at = np.concatenate([np.arange(first[i], end[i]) for i in crowded])
                of = np.repeat(owner[crowded], end[crowded] - first[crowded])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[at]), batch.column("node").take(pa.array(of)), pa.array((at - words.first[of]).astype(np.int32)), pa.nulls(len(at), pa.binary()), pa.array(two[at])], names
                )

    strings = texts.select("text", "node", "suspects").mapInArrow(pack, "bucket long, node binary, first int, packed binary, other long")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["one", "two", "node", "at"]
        for batch in batches:
            single = batch.column("packed").is_null()
            alone, batch = batch.filter(single), batch.filter(pa.compute.invert(single))
            yield pa.RecordBatch.from_arrays([alone.column(c) for c in ("bucket", "other", "node", "first")], names)
            for part in slices(iter([batch]), "packed", size=1 << 20):
                words = Words(*text_buffer(part.column("packed")))
                one, two = _codes_of(words.codes(), width)
                owner = words.owners()
                at = np.flatnonzero(owner[: len(one)] == owner[width - 1 :])
                of = owner[at]
                begin = part.column("first").to_numpy()[of] + at - words.first[of]
                yield pa.RecordBatch.from_arrays([pa.array(one[at]), pa.array(two[at]), part.column("node").take(pa.array(of)), pa.array(begin.astype(np.int32))], names)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the windows that equal the one before or after them."""
        held = None
        for batch in batches:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if held is not None else batch
            one, two = (batch.column(c).to_numpy() for c in ("one", "two"))
            same = np.zeros(len(one) + 1, dtype=bool)
            same[1:-1] = (one[1:] == one[:-1]) & (two[1:] == two[:-1])
            # The last row waits for what follows, and brings the row before it along.
            keep = pa.array((same[:-1] | same[1:])[:-1] & (np.arange(len(one) - 1) >= (0 if held is None else held.num_rows - 1)))
            yield batch.slice(0, len(one) - 1).filter(keep).select(["node", "at"])
            held = batch.slice(max(0, len(one) - 2))
        if held is not None and held.num_rows == 2 and held.column("one")[0] == held.column("one")[1] and held.column("two")[0] == held.column("two")[1]:
            yield held.slice(1).select(["node", "at"])

    windows = strings.repartition("bucket").mapInArrow(unpack, "one long, two long, node binary, at int").sortWithinPartitions("one", "two")
    repeated = windows.mapInArrow(mark, "node binary, at int").groupBy("node").agg(F.collect_list("at").alias("at"))
    return materialize(single.where("copies > 1").select("node", "copies").join(repeated, "node", "full"))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by compressed ones, which take less disk where they are moved."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        packed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        size = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), packed, size], ["doc_id", "node", "packed", "size"])


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Per row: doc_id, n_words, n_removed, and kept, the other words joined by single blanks.

    A word goes if a window of ``width`` words that covers it also begins
    anywhere else, in the same text or another row; all windows are judged on
    the given texts.  Null texts have no words, texts shorter than a window
    keep all of theirs, and repeated rows repeat each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("node"))
    found = _repeated_windows(rows.withColumn("_id", F.coalesce("doc_id", F.lit((1 << 63) - 1))), width)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(low, ROWS) for b in batches for low in range(0, b.num_rows, ROWS)):
            out = []
            for packed, size, copies, at in zip(*(batch.column(c).to_pylist() for c in ("packed", "size", "copies", "at"))):
                words = pa.decompress(packed, size, "zstd", asbytes=True).split()
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                if copies and len(words) >= width:
                    cover[0] = 1
                elif at:
                    np.add.at(cover, at, 1)
                    np.add.at(cover, np.array(at) + width, -1)
                kept = [w for w, n in zip(words, np.cumsum(cover).tolist()) if not n]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n, removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    packed = rows.mapInArrow(_compress, f"doc_id {kind}, node binary, packed binary, size long")
    return packed.join(found, "node", "left").select("doc_id", "packed", "size", "copies", "at").mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, kept string")
