"""Near-duplicate documents by weighted sampling of their word shingles.

A document is a bag of word shingles weighted by TF-IDF.  Improved consistent
weighted sampling draws one shingle per seed, such that two documents draw the
same one with a chance equal to their weighted Jaccard similarity.  Documents
that agree on all samples of a band become candidates, and candidates are
verified on their full bags.

Equal texts are one node throughout.  In a band's bucket with few nodes, all
of them are compared; in a larger one, each node is first compared with the
bucket's most central ones, those that share the most buckets with others.
An original is more central than its edited copies, so the copies meet it.
Nodes of a large bucket that are in different groups after that are compared
with each other, so that no pair of a bucket is left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize
from rollbook.llm.columns import keeps_columns
from rollbook.llm.components import connected_groups
from rollbook.llm.words import Words, mix, shingles, slices, text_buffer

#: Document frequencies are kept for this many hash classes of shingles, whatever the corpus's size.
CLASSES = 1 << 16
#: Samples per band and bands: at similarity 0.8, all bands miss with a chance of 0.0003.
ROWS, BANDS = 3, 12
#: Nodes in a bucket that are all compared, and central nodes of a larger one.
SMALL, CENTRAL = 16, 16
#: Nodes of a large bucket that stand in one block; blocks meet two by two.
BLOCK = 1024
#: Sums that a bag is folded into, to tell most unlike bags apart without comparing them in full.
FOLDS = 256

_GRID = np.concatenate([np.linspace(0, 1, 20_000, endpoint=False), np.linspace(1, 30, 60_000)])
#: 4,096 evenly spaced quantiles of the gamma distribution with shape 2.
GAMMA = np.interp((np.arange(4096) + 0.5) / 4096, 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


def bags(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 32-bit shingle id) of all shingles, in that order."""
    rows, codes = shingles(Words(*text_buffer(texts)), width)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(32)) | (codes >> np.uint64(32)))
    return (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF)


def sample(ids: np.ndarray, weights: np.ndarray, first: np.ndarray, seed: int) -> np.ndarray:
    """One consistent weighted sample of each bag; bags begin at ``first``."""
    bits = mix(ids, seed)
    r = GAMMA[bits & np.uint64(4095)]
    shift = ((bits >> np.uint64(24)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
    step = np.floor(np.log(weights) / r + shift)
    rank = LOG_GAMMA[(bits >> np.uint64(12)) & np.uint64(4095)] - r * (step - shift) - r
    # Floats ordered as whole numbers, with what was sampled in the low half.
    order = rank.view(np.uint32)
    order = np.where(order >> np.uint32(31), ~order, order | np.uint32(1 << 31)).astype(np.uint64)
    drawn = (ids * np.uint64(0x9E3779B1) + step.astype(np.int64).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    return np.minimum.reduceat((order << np.uint64(32)) | drawn, first) & np.uint64(0xFFFFFFFF)


def inverse_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Weight by hash class: the logarithm of all rows over those with a shingle of the class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(CLASSES, dtype=np.int64), 0
        for batch in slices(batches, size=1 << 20):
            rows, ids = bags(batch.column("text"), width)
            held = np.unique(rows * CLASSES + (ids >> np.uint64(16)).astype(np.int64)) % CLASSES
            found += np.bincount(held, minlength=CLASSES)
            total += batch.num_rows
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(kept, -1)), pa.array(np.append(found[kept], total))], ["class", "n"])

    counted = docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(counted["class"], counted["n"]))
    total = found.pop(-1, 0)
    out = np.full(CLASSES, np.log1p(total), dtype=np.float32)
    out[list(found)] = np.log1p(total / np.array(list(found.values()), dtype=np.float64))
    return np.maximum(out, np.float32(0.5))


def similarity_of(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted and plain Jaccard similarity of two bags of shingle ids."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    ids, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    counts = np.zeros((2, len(ids)))
    counts[0, at[: len(x)]], counts[1, at[len(x) :]] = n, m
    w = weight[ids >> 16]
    low, high = counts.min(axis=0), counts.max(axis=0)
    return float((low * w).sum() / (high * w).sum()), float((low > 0).mean())


def _row_id():
    """doc_id, and for a row without one a number after all others."""
    return F.coalesce("doc_id", F.lit((1 << 63) - 1))


def _candidates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, large): distinct pairs (a, b) of nodes to compare first, and (bucket, node, n) of buckets where not all have met."""
    members = materialize(sketches.select("node", F.explode("bands").alias("bucket")))
    sizes = materialize(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    shared = members.join(sizes, "bucket")
    small = shared.where(F.col("n") <= SMALL).groupBy("bucket").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    pairs = F.flatten(F.transform("nodes", lambda x, i: F.transform(F.slice("nodes", i + 2, SMALL), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    few = small.select(F.explode(pairs).alias("p")).select("p.a", "p.b")
    large = shared.where(F.col("n") > SMALL)
    central = large.groupBy("node").agg(F.sum("n").alias("met"))
    picked = (
        large.select("bucket", "node").join(central, "node")
        .groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(CENTRAL)).alias("part"))
        .agg(F.max(F.struct("met", "node")).alias("best"))
        .groupBy("bucket").agg(F.collect_list("best.node").alias("hubs"))
    )
    # A node meets the same central ones in several of its buckets; it has one bucket per band at most.
    met = large.join(picked, "bucket").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
    many = met.select("node", F.explode("hubs").alias("hub")).where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    return few.unionByName(many).distinct(), large


def _cells(large: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, low, high, block, node, root): the nodes of two blocks of a bucket, or of one, for buckets with several groups."""
    rooted = materialize(large.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    parted = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select("bucket")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = rooted.join(parted, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root")


def tied(cell: pa.Table, weight: np.ndarray, similarity: float) -> pa.Table:
    """Links (a, b) that tie the groups of a cell together wherever two of their nodes are alike.

    Nodes that are already tied need no comparison.  Folding can only bring two
    bags closer, so those whose folded sums are too far apart are unlike.
    """
    node, bag = cell["node"].to_pylist(), [np.frombuffer(x, dtype=np.uint32) for x in cell["bag"].to_pylist()]
    block, group = cell["block"].to_numpy(), cell["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    folded = np.empty((2, len(node), FOLDS), dtype=np.float32)
    for i, ids in enumerate(bag):
        folded[0, i] = np.bincount(ids % FOLDS, weight[ids >> 16], FOLDS)
        folded[1, i] = np.bincount(np.unique(ids) % FOLDS, minlength=FOLDS)
    total = folded.sum(axis=2)
    main = group == np.bincount(group).argmax()
    apart = (1 - similarity) / (1 + similarity) + 1e-4
    links = []
    for i in np.flatnonzero(~main):
        later = main | (np.arange(len(node)) > i)
        others = np.flatnonzero(later & (group != group[i]) & ((block != block[i]) | (cell["low"][0] == cell["high"][0])))
        near = np.zeros(len(others), dtype=bool)
        for sums, all_ in zip(folded, total):
            near |= np.abs(sums[others] - sums[i]).sum(axis=1) <= apart * (all_[others] + all_[i])
        for j in others[near]:
            if group[j] != group[i] and max(similarity_of(bag[i], bag[j], weight)) >= similarity:
                links.append((node[i], node[j]))
                group[group == group[j]] = group[i]
    return pa.table({c: pa.array([x[k] for x in links], type=pa.binary()) for k, c in enumerate("ab")})


def _merged(groups: DataFrame, large: DataFrame, packed: DataFrame, weight: Broadcast, similarity: float) -> DataFrame:
    """``groups``, merged where nodes of a large bucket are alike."""

    def tie(cell: pa.Table) -> pa.Table:
        return tied(cell, weight.value, similarity)

    links = materialize(_cells(large, groups).join(packed, "node").groupBy("bucket", "low", "high").applyInArrow(tie, "a binary, b binary"))
    if links.isEmpty():
        return groups
    return connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def group_texts(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(rows, groups): (doc_id, node) per row, and (node, root) per text that is like another.

    Two texts are linked if their weighted or plain similarity reaches
    ``similarity``: in a very large group of copies the shared shingles are no
    longer rare, which would lower the weighted one alone.
    """
    spark = docs.sparkSession
    weight = spark.sparkContext.broadcast(inverse_frequencies(docs, width))
    node = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("node")
    rows = docs.select("doc_id", "text", node)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            owners, ids = bags(batch.column("text"), width)
            keys, counts = np.unique((owners.astype(np.uint64) << np.uint64(32)) | ids, return_counts=True)
            owners, ids = (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF)
            filled, first = np.unique(owners, return_index=True)
            weights = (counts * weight.value[(ids >> np.uint64(16)).astype(np.int64)]).astype(np.float32)
            bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
            if len(filled):
                for band in range(BANDS):
                    for k in range(ROWS):
                        bands[:, band] = mix(bands[:, band] + sample(ids, weights, first, band * ROWS + k + 1), band)
            out: list = [None] * batch.num_rows
            for row, own in zip(filled.tolist(), bands.view(np.int64)):
                out[row] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array(out, type=pa.list_(pa.int64()))], ["doc_id", "node", "bands"]
            )

    kind = dict(docs.dtypes)["doc_id"]
    sketched = materialize(rows.mapInArrow(sketch, f"doc_id {kind}, node binary, bands array<long>"))
    pairs, large = _candidates(sketched.groupBy("node").agg(F.first("bands").alias("bands")))
    pairs = materialize(pairs)
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    reader = sketched.groupBy("node").agg(F.min(_row_id()).alias("_id")).join(wanted, "node")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            owners, ids = bags(batch.column("text"), width)
            ends = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            packed = ids.astype(np.uint32)
            bag = [packed[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bag, type=pa.binary())], ["node", "bag"])

    texts = rows.withColumn("_id", _row_id()).join(reader, ["node", "_id"]).select("node", "text")
    packed = materialize(texts.mapInArrow(pack, "node binary, bag binary").dropDuplicates(["node"]))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x, dtype=np.uint32) for x in batch.column(c).to_pylist()] for c in ("bag", "other"))
            alike = [max(similarity_of(x, y, weight.value)) >= similarity for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, type=pa.bool_()))

    both = (
        pairs.join(packed.withColumnRenamed("node", "a"), "a")
        .join(packed.select(F.col("node").alias("b"), F.col("bag").alias("other")), "b")
        .select("a", "b", "bag", "other")
    )
    groups = connected_groups(both.mapInArrow(verify, "a binary, b binary"))
    return sketched.select("doc_id", "node"), _merged(groups, large, packed, weight, similarity)


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, group_id (the least doc_id of its group), and n_texts, the group's distinct texts.

    A null text counts as empty, and all empty texts are one group.  A text of
    fewer than ``width`` words is one shingle.  A row that is like no other has
    a group of its own.
    """
    rows, groups = group_texts(docs, width, similarity)
    least = rows.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left")
    least = least.select("node", "least", F.coalesce("root", "node").alias("root"))
    named = least.groupBy("root").agg(F.min("least").alias("group_id"), F.count("*").alias("n_texts"))
    return rows.join(least.join(named, "root").select("node", "group_id", "n_texts"), "node").select("doc_id", "group_id", "n_texts")


@keeps_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of each group of near-duplicates, the one with the least doc_id, with all its columns.

    Null and empty texts are one group; of repeated rows, one stays.
    """
    rows, groups = group_texts(docs, width, similarity)
    least = rows.groupBy("node").agg(F.min(_row_id()).alias("_id")).join(groups, "node", "left")
    kept = least.groupBy(F.coalesce("root", "node")).agg(F.min(F.struct("_id", "node")).alias("row")).select("row.node", "row._id")
    keyed = docs.withColumns({"_node": F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))), "_id": _row_id()})
    return keyed.join(kept.withColumnRenamed("node", "_node"), ["_node", "_id"], "left_semi").dropDuplicates(["_node", "_id"]).select(*docs.columns)
