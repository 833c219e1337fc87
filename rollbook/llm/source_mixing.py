"""A training mix with exact shares per source.

Each source's documents form one long sequence of words in a random order that
a seed fixes.  The mix takes a source's target from the front of its sequence,
starting again at the front where the target exceeds the source.  What is
taken is cut into blocks of words, and a splitting tree deals the blocks of
all sources among the output shards: at each node, the number of blocks per
source that go left is one draw from the multivariate hypergeometric
distribution.  The shards are composed as if all blocks had been shuffled
together, yet only block counts are ever drawn.  Each shard then takes its
own stretch of every sequence, so no block is drawn twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize
from rollbook.llm.columns import keeps_columns

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are laid out in this many stretches, each ordered by its own task.
STRETCHES = 4096
#: Words in a block, unless the corpus is so large that its blocks would pass MOST_BLOCKS.
BLOCK_WORDS = 1024
MOST_BLOCKS = 1 << 28


def targets(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Share the sum of all sizes by weight; none gets over ``most`` times its own size."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def deal_blocks(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard and source, for shards that differ by one block at most."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([deal_blocks(taken, left, rng), deal_blocks(blocks - taken, shards - left, rng)])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, shards: int = 8, seed: int = 7) -> DataFrame:
    """All rows of ``docs`` with their part in the mix.

    The sources, by code point and null last, get ``weights`` in turn.  Added
    columns, which replace any of the same name: size (words), source_size,
    target, and draws, an array of (shard, pass, from_word, words).  A row has
    no draw where the mix doesn't take it; rows without words never have one.
    Repeated rows count as so many documents.  The driver sees one row per
    source; everything else stays on the executors.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "draws")]
    spot = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(
        *own,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("_source"),
        spot.alias("_spot"),
        F.pmod(spot, F.lit(STRETCHES)).alias("_stretch"),
    )
    stretches = materialize(rows.groupBy("_source", "_stretch").agg(F.sum("size").alias("_words")))
    sources = sorted(tuple(r) for r in stretches.groupBy("_source").agg(F.sum("_words")).collect())
    sizes = [n for _, n in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    taken = [min(round(t), most * n) for t, n in zip(wanted, sizes)]
    block = max(BLOCK_WORDS, -(-sum(taken) // MOST_BLOCKS))
    dealt = deal_blocks(np.array([-(-t // block) for t in taken], dtype=np.int64), shards, np.random.default_rng(seed))
    ends = np.minimum(np.cumsum(dealt, axis=0) * block, np.array(taken, dtype=np.int64))
    plan = spark.createDataFrame(
        [(s, n, t, [0, *ends[:, i].tolist()]) for i, ((s, n), t) in enumerate(zip(sources, wanted))],
        "_source string, source_size long, target double, _cuts array<long>",
    )
    before = Window.partitionBy("_source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stretches.withColumn("_before", F.sum("_words").over(before) - F.col("_words")).drop("_words").join(plan, "_source")
    inside = Window.partitionBy("_source", "_stretch").orderBy("_spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.col("_before") + F.sum("size").over(inside) - F.col("size")

    def piece(turn, shard):
        start = F.col("_at") + turn * F.col("source_size")
        low = F.greatest(start, F.get("_cuts", shard))
        high = F.least(start + F.col("size"), F.get("_cuts", shard + 1))
        return F.struct(shard.alias("shard"), turn.alias("pass"), (low - start).alias("from_word"), (high - low).alias("words"))

    turns, numbers = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (most, shards))
    pieces = F.flatten(F.transform(turns, lambda turn: F.transform(numbers, lambda shard: piece(turn, shard))))
    return (
        rows.join(placed, ["_source", "_stretch"])
        .withColumn("_at", at)
        .select(*own, "size", "source_size", "target", F.filter(pieces, lambda p: p.words > 0).alias("draws"))
    )


@keeps_columns("doc_id", "text", "source")
def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in an order shuffled within each task.

    Texts stay whole: a copy is there if the mix takes the word in its middle.
    Rows without words, null texts among them, are never taken.  Repeated rows
    are mixed each for itself.
    """
    middle = F.floor(F.col("size") / 2)
    whole = F.filter("draws", lambda d: (d.from_word <= middle) & (middle < d.from_word + d.words))
    mixed = mix_sources(docs, seed=seed, **options)
    copies = mixed.select(*docs.columns, F.explode(whole).alias("_draw"))
    order = F.xxhash64(F.lit(seed), "_draw", "doc_id", "text")
    return copies.withColumn("_order", order).sortWithinPartitions("_draw.shard", "_order").drop("_draw", "_order")
