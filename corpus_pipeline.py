"""From raw documents to training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.lineage import work_folder
from rollbook.llm import decontamination, near_dedup, resharding, source_mixing, toxicity
from rollbook.llm.jobs import random_shard
from rollbook.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, doesn't reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, some up to three times."""
    return source_mixing.mixed_documents(docs)


def in_even_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training shards: every document with its shard and its slot there.

    Documents are dealt at random first, so that each shard is a mix of all sources.
    """
    return resharding.reshard(docs, random_shard(), 8, work_folder(spark, "shards"))


#: (name, function of (spark, docs, sf_dir)), in order; each works on what the one before it kept.
STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("source_mix", mixed_by_source),
    ("shards", in_even_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = table_path(folder, f"{number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
