"""Connected groups of a graph, computed without holding any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the smallest node of its group.

    ``links`` has columns a and b of one orderable type.  Each round ties every
    node's larger neighbours to its smallest one, and then its smaller ones,
    until only stars are left; the number of rounds grows with the logarithm
    of a group's width.  Links of a node with itself and repeated ones do no harm.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(lowest, "a")
        edges = materialize(
            near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
        )
