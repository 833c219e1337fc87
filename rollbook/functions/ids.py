"""Dense positions and new keys in a total order, without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are range-partitioned and sorted on the order, each
partition counts its rows, and a map of per-partition offsets (one entry per
partition, so its size is bounded by the partition count) is computed once as
a scalar subquery.  A row's position is its partition's offset plus its place inside the
partition, which ``monotonically_increasing_id()`` gives after the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize


def with_position(
    df: DataFrame, order: list[Column | str], name: str, start: int = 1, base: Column | None = None
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be total.

    ``base``, a scalar column computed on the cluster (such as the largest
    stored key, as ``df.agg(...).scalar()``), shifts every position.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    parted = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_mono", F.monotonically_increasing_id())
    )
    parted = materialize(parted)
    counts = parted.groupBy("_pos_part").agg(
        F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_mono").alias("_pos_first")
    )
    # partition -> (rows in earlier partitions, first id of the partition):
    # one entry per partition, computed once as a scalar subquery.
    ordered = F.sort_array(F.collect_list(F.struct("_pos_part", "_pos_n", "_pos_first")))
    offsets = counts.agg(ordered.alias("_a")).select(
        F.map_from_entries(
            F.transform(
                "_a",
                lambda x, i: F.struct(
                    x["_pos_part"],
                    F.struct(
                        F.aggregate(F.slice("_a", 1, i), F.lit(0).cast("bigint"), lambda acc, y: acc + y["_pos_n"]).alias("off"),
                        x["_pos_first"].alias("first"),
                    ),
                ),
            )
        )
    ).scalar()
    entry = F.element_at(offsets, F.col("_pos_part"))
    position = F.lit(start).cast("bigint") + entry["off"] + F.col("_pos_mono") - entry["first"]
    if base is not None:
        position = position + base
    return parted.withColumn(name, position).drop("_pos_part", "_pos_mono")


def next_ids(new_rows: DataFrame, stored: DataFrame, key: str, order: list[Column | str], name: str | None = None) -> DataFrame:
    """Give ``new_rows`` keys above every stored key, increasing with ``order``."""
    base = stored.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    return with_position(new_rows, order, name or key, start=1, base=base)


def with_rank_within(df: DataFrame, group: list[str], order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... inside each group following ``order``.

    A window partitioned by the group would send a whole group to one task,
    and one group may hold a third of all rows (the general-studies course).
    Instead rows get a global position in (group, order) order, which range
    partitioning spreads over many tasks, and each group's first position is
    subtracted.  ``order`` must make the order total within a group.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = [F.col(g).asc_nulls_last() for g in group] + order
    pos = with_position(df, keyed, "_rank_pos")
    starts = pos.groupBy(*group).agg(F.min("_rank_pos").alias("_rank_start"))
    cond = [pos[g].eqNullSafe(starts[g]) for g in group]
    joined = pos.join(starts, cond).select(pos["*"], starts["_rank_start"])
    return joined.withColumn(name, (F.col("_rank_pos") - F.col("_rank_start") + 1).cast("int")).drop(
        "_rank_pos", "_rank_start"
    )


def with_rank(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add a 1-based INT position over the whole frame."""
    return with_position(df, order, name).withColumn(name, F.col(name).cast("int"))
