"""Where jobs keep intermediate and output data, and how they cut lineage.

Jobs that iterate (conflict rounds) or feed one result into several outputs
materialise it with a reliable ``checkpoint()`` into the folder the session
names in ``spark.checkpoint.dir``, or write it as a table under that folder.
That folder is shared storage on a cluster, so the work survives the loss of
an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` or an earlier ``setCheckpointDir``.
    A session on one machine gets a folder of its own where neither is set; on
    a cluster that raises, because executors would not share such a folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="rollbook-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured folder with the SparkContext for ``checkpoint()``."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/rollbook/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table of its own, whose size Spark then knows.

    A checkpoint keeps the size that Spark estimated for the plan behind it, and
    a join's estimate is the product of its sides.  Where results are joined
    round after round, that number gets too long to plan with.
    """
    path = work_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
