"""Fuzzy removal of repeated lines.

A line is known by its words: runs of letters, digits and characters beyond
ASCII, in lower case.  Each distinct line gets a 64-bit SimHash and, as bucket
keys, the runs of three words (in short lines also of two) with the smallest
hashes.  An edit only touches the runs it lies in, so similar lines share a
key; blocks of the SimHash itself would miss most of them, because one word
changed in ten already turns nine bits.

Most buckets hold one line and most others a few, which all meet in one pass over
the buckets.  In a larger bucket, each line first meets the most frequent one, which
edited copies derive from, and the one before it in order of frequency and hash.
Then all lines of the larger buckets that are still in different groups meet.
Pairs whose SimHashes are near and whose edit similarity is high enough are linked,
and one occurrence stays per connected group of lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.lineage import work_folder
from rollbook.llm.columns import keeps_columns
from rollbook.llm.components import connected_groups
from rollbook.llm.words import Words, mix, slices, text_buffer

#: Bucket keys of a line, and the most words of a line that also has runs of two words as keys.
KEYS, SHORT = 6, 7
#: Differing bits up to which two lines are compared.  One changed word in five turns 13 bits on average, and hardly ever more than 22.
FAR = 22
#: The same for two SimHashes together.  Lines of a large bucket mostly have no more in common than its key, and one in fifty such pairs would pass ``FAR``.
FAR_BOTH = 40
#: Lines of a bucket that all meet in the first pass.
FEW = 8
#: Lines of a bucket that meet those of another such block in one task.
BLOCK = 4096
#: Words whose bits are counted in one byte.
PIECE = 255
#: ASCII characters other than letters and digits part words.
PARTED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


def _line_bounds(data: np.ndarray, offsets: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end) of every line of the texts that are ``present``."""
    breaks = np.flatnonzero(data == 10)
    texts = np.concatenate([np.searchsorted(offsets, breaks, side="right") - 1, present])
    ends = np.concatenate([breaks, offsets[present + 1]])
    order = np.lexsort((ends, texts))
    texts, ends = texts[order], ends[order]
    starts = offsets[texts]
    later = np.flatnonzero(texts[1:] == texts[:-1]) + 1
    starts[later] = ends[later - 1] + 1
    return texts, starts, ends


def simhashes(codes: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The SimHash of each run of ``count`` word codes from ``first`` on; the runs follow each other and none is empty."""
    pieces = -(-count // PIECE)
    begin = np.cumsum(pieces) - pieces
    at = np.repeat(first, pieces) + PIECE * (np.arange(pieces.sum()) - np.repeat(begin, pieces))
    ones = np.empty((len(at), 8, 8), dtype=np.uint8)
    for bit in range(8):
        # Adds up eight bits at once, each in a byte of its own.
        sums = np.add.reduceat((codes >> np.uint64(bit)) & np.uint64(0x0101010101010101), at)
        ones[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    total = np.add.reduceat(ones.reshape(-1, 64), begin, axis=0, dtype=np.int64)
    return np.packbits(2 * total > count[:, None], axis=1, bitorder="little").view("<u8").ravel()


def bucket_keys(codes: np.ndarray, count: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, number of keys of each run) for the ``wanted`` ones of runs of ``count`` word codes that follow each other."""
    run = np.repeat(np.arange(len(count)), count)
    left = np.repeat(np.cumsum(count), count) - np.arange(len(codes))
    two = mix(codes + mix(np.roll(codes, -1)))
    three = mix(codes + mix(np.roll(two, -1)))
    pairs = np.flatnonzero(wanted[run] & (left >= 2) & (count[run] <= SHORT))
    triples = np.flatnonzero(wanted[run] & (left >= 3))
    owners, hashes = np.concatenate([run[pairs], run[triples]]), np.concatenate([two[pairs], three[triples]])
    found = np.sort((owners.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    found = found[np.append(True, found[1:] != found[:-1])[: len(found)]]
    owners = (found >> np.uint64(32)).astype(np.int64)
    least = np.arange(len(found)) - np.searchsorted(owners, owners) < KEYS
    return found[least].astype(np.uint32).view(np.int32), np.bincount(owners[least], minlength=len(count))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per line; SimHash, bucket keys and words stand at a line's first occurrence in the batch only."""
    for batch in slices(batches):
        text = batch.column("text")
        data, offsets = text_buffer(pc.utf8_lower(text))
        owner, start, end = _line_bounds(data, offsets, np.flatnonzero(text.is_valid().to_numpy(zero_copy_only=False)))
        words = Words(PARTED[data], offsets)
        codes = words.codes()
        first = np.searchsorted(words.start, start)
        count = np.searchsorted(words.start, end) - first
        filled = np.flatnonzero(count)
        line, sketch, second = (np.zeros(len(owner), dtype=np.uint64) for _ in range(3))
        new = np.zeros(len(owner), dtype=bool)
        keys, many_keys = np.zeros(0, dtype=np.int32), np.zeros(len(owner), dtype=np.int64)
        if len(filled):
            first, many = first[filled], count[filled]
            place = np.arange(len(codes)) - np.repeat(first, many)
            line[filled] = mix(np.add.reduceat(mix(codes + mix(place.astype(np.uint64))), first))
            sketch[filled], second[filled] = simhashes(codes, first, many), simhashes(mix(codes), first, many)
            new[filled[np.unique(line[filled], return_index=True)[1]]] = True
            keys, many_keys[filled] = bucket_keys(codes, many, new[filled])
        # One UTF-16 character for each word, so that edits of words are edits of characters.
        signs = (codes % np.uint64(0xC000) + np.uint64(0x1000)).astype(">u2")[np.repeat(new, count)]
        ends = np.concatenate([[0], np.cumsum(np.where(new, 2 * count, 0))]).astype(np.int32)
        number = np.arange(len(owner)) - np.searchsorted(owner, owner)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(owner)),
                batch.column("version").take(pa.array(owner)),
                pa.array(number.astype(np.int32)),
                pa.array(line.view(np.int64), mask=count == 0),
                pa.array(sketch.view(np.int64), mask=~new),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(many_keys)]).astype(np.int32)), pa.array(keys)),
                pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(signs.tobytes())]),
                pa.array(second.view(np.int64), mask=~new),
            ],
            ["doc_id", "version", "at", "line", "sketch", "keys", "signs", "second"],
        )


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = work_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of near lines from rows in bucket order, the most frequent line first.

    The first ``FEW`` lines of a bucket all meet; each later one meets the one
    before it and the first.  A row with only a key names a bucket with later ones.
    A bucket can begin or end in another partition.  So the first lines of the
    partition's first and last bucket come out as well, with the bucket's key.
    """
    names = ["key", "line", "sketch"]
    held = None  # the last rows, which the next ones may meet
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in names]
        if not len(rows[0]):
            continue
        if held is None:
            yield _pairs(rows[1][:1], rows[1][:1], rows[0][:1])
            held, before, top = [c[:0] for c in rows], 0, (rows[1][0], rows[2][0])
        old = len(held[0])
        key, line, sketch = (np.concatenate(pair) for pair in zip(held, rows))
        at = np.arange(len(key))
        begin = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), at, 0))
        # ``before`` rows of the first bucket came earlier than those held, led by ``top``.
        place = at - begin + np.where(begin == 0, before, 0)
        led = (begin == 0) & (before > 0)
        head, head_sketch = np.where(led, top[0], line[begin]), np.where(led, top[1], sketch[begin])
        late = np.flatnonzero((at >= old) & (place >= FEW))
        met = [_near(line[late], sketch[late], head[late], head_sketch[late]), _near(line[late], sketch[late], line[late - 1], sketch[late - 1])]
        early = np.flatnonzero((at >= old) & (place < FEW))
        for back in range(1, FEW):
            early = early[place[early] >= back]
            met.append(_near(line[early], sketch[early], line[early - back], sketch[early - back]))
        yield _pairs(*map(np.concatenate, zip(*met)), None)
        yield _pairs(None, None, key[late[place[late] == FEW]])
        keep = max(0, len(key) - FEW)
        held, before, top = [c[keep:] for c in (key, line, sketch)], place[keep], (head[keep], head_sketch[keep])
        last = (head[-1:], key[-1:])
    if held is not None:
        yield _pairs(last[0], last[0], last[1])


def _near(a: np.ndarray, s: np.ndarray, b: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = np.bitwise_count((s ^ t).view(np.uint64)) <= FAR
    return a[near], b[near]


def _pairs(a: np.ndarray | None, b: np.ndarray | None, key: np.ndarray | None) -> pa.RecordBatch:
    size = len(key if a is None else a)
    lines = [pa.nulls(size, pa.int64())] * 2 if a is None else [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))]
    return pa.RecordBatch.from_arrays([*lines, pa.nulls(size, pa.int32()) if key is None else pa.array(key, pa.int32())], ["a", "b", "key"])


def _close_pairs(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b) of lines to compare first, and the keys of the buckets where not all lines have met."""
    members = known.select(F.explode("keys").alias("key"), (-F.col("n")).alias("rank"), "sketch", "line")
    order = ("key", "rank", "sketch", "line")
    found = _stored(members.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compared, "a long, b long, key int"), "bucket-pairs")
    # Two rows for each partition: buckets that were split are tied together again.
    ends = found.where("key is not null and a is not null").select("key", "a")
    split = ends.join(ends.groupBy("key").agg(F.min("a").alias("b")), "key").where("a <> b").select("a", "b")
    partly = found.where("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.count("a").alias("ends")).where("n > 1 OR ends = 0").select("key")
    return found.where("key is null").select("a", "b").unionByName(split).distinct(), _stored(partly, "large-buckets")


def _signs(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, signs) of the ``wanted`` lines."""
    found = lines.where("sketch is not null").select("line", "signs").join(wanted.select("line").distinct(), "line", "left_semi")
    return found.groupBy("line").agg(F.min("signs").alias("signs"))


def _similar(x: str, y: str, similarity: float) -> Column:
    """Whether the edit similarity of two lines' words, given as signs, is high enough."""
    longer, shorter = F.greatest(F.length(x), F.length(y)) / 2, F.least(F.length(x), F.length(y)) / 2
    most = F.floor((1 - similarity) * longer + 1e-9).cast("int")
    # With a limit, only cells near the diagonal are computed; -1 means more edits than that.
    edits = F.call_function("levenshtein", F.decode(x, "UTF-16BE"), F.decode(y, "UTF-16BE"), most)
    return F.when(shorter >= similarity * longer, edits >= 0)


def _links(lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose edit similarity in words is high enough."""
    signs = _signs(lines, pairs.select(F.explode(F.array("a", "b")).alias("line")))
    both = pairs.join(signs.select(F.col("line").alias("a"), F.col("signs").alias("x")), "a").join(signs.select(F.col("line").alias("b"), F.col("signs").alias("y")), "b")
    return both.where(_similar("x", "y", similarity)).select("a", "b")


def _links_across(lines: DataFrame, known: DataFrame, large: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b) of similar lines that share a ``large`` bucket but are in different groups.

    Buckets are cut into blocks, and every two blocks meet in a task of their own.
    Lines bring their words along: pairs that meet are far more than lines, so they are judged at once and never stored.
    """
    inside = known.select(F.explode("keys").alias("key"), "line", "sketch", "second").join(large, "key")
    members = _stored(inside.join(groups, "line", "left").withColumn("root", F.coalesce("root", "line")), "bucket-members")
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    placed = members.join(sizes.where("low <> high").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "key")
    placed = placed.join(_signs(lines, members), "line")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ("line", "root", "sketch", "second", "signs")
    left = placed.select("key", other.alias("block"), *[F.col(c).alias(f"{c}_a") for c in columns])
    right = placed.select("key", F.pmod("line", "blocks").alias("block"), *[F.col(c).alias(f"{c}_b") for c in columns])
    first, second = (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ("sketch", "second"))
    near = (F.col("line_a") < F.col("line_b")) & (F.col("root_a") != F.col("root_b")) & (first <= FAR) & (first + second <= FAR_BOTH)
    met = left.join(right, ["key", "block"]).where(F.when(near, _similar("signs_a", "signs_b", similarity)))
    return met.select(F.col("line_a").alias("a"), F.col("line_b").alias("b")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document: doc_id, version (a hash of its text), n_lines, and removed, the numbers of lines to drop, from 0.

    Of each group of lines that are equal or similar, the occurrence with the
    least doc_id and number stays.  Lines without words always stay.  Edit
    similarity is 1 less the number of words to insert, delete or replace over
    the longer line's number of words.  A null text has no lines.  Repeated rows
    are one document; rows that share an id but not the text are several.
    Lines are told apart by 64-bit hashes of their words.
    """
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = f"doc_id {kind}, version long, at int, line long, sketch long, keys array<int>, signs binary, second long"
    lines = _stored(texts.mapInArrow(_describe, schema), "lines")
    places = lines.select("doc_id", "version", "at", "line")
    first = F.min(F.struct("doc_id", "version", "at")).alias("first")
    known = _stored(lines.where("line is not null").groupBy("line").agg(first, F.count("*").alias("n"), F.max("sketch").alias("sketch"), F.max("second").alias("second"), F.max("keys").alias("keys")), "distinct-lines")
    pairs, large = _close_pairs(known)
    links = _stored(_links(lines, _stored(pairs, "line-pairs"), similarity), "line-links")
    groups = connected_groups(links).select(F.col("node").alias("line"), "root")
    more = _links_across(lines, known, large, groups, similarity)
    groups = connected_groups(groups.select(F.col("line").alias("a"), F.col("root").alias("b")).unionByName(more)).select(F.col("node").alias("line"), "root")
    rooted = known.select("line", "first", "n").join(groups, "line", "left").withColumn("root", F.coalesce("root", "line"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = rooted.join(kept.drop("n"), "root").select("line", "kept")
    spare = F.col("kept").isNotNull() & ~F.struct("doc_id", "version", "at").eqNullSafe(F.col("kept"))
    found = (
        places.join(repeated, "line", "left")
        .groupBy("doc_id", "version")
        .agg((F.max("at") + 1).alias("n_lines"), F.sort_array(F.collect_set(F.when(spare, F.col("at")))).alias("removed"))
    )
    bare = texts.where("text is null").select("doc_id", "version").distinct()
    return found.unionByName(bare.select("*", F.lit(0).alias("n_lines"), F.array().cast("array<int>").alias("removed")))


@keeps_columns("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` names; all other columns stay."""
    found = repeated_lines(docs, similarity).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "removed")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version"))
    left = F.filter(F.split(docs["text"], "\n"), lambda line, at: ~F.array_contains(found["removed"], at))
    text = F.when(docs["text"].isNotNull(), F.array_join(left, "\n")).alias("text")
    return docs.join(found, same).select(*[text if c == "text" else docs[c] for c in docs.columns])
