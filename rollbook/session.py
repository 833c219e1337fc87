"""A SparkSession with the settings the jobs are designed for.

Adaptive query execution re-plans at every shuffle: it broadcasts a join side
whose *measured* size is under the broadcast threshold, coalesces small
partitions and splits skewed ones (one course holds nearly every student and
one session a tenth of all marks).  A cluster deployment passes its own
master, memory, ``spark.checkpoint.dir`` and partition counts; this helper
adds the settings below to whatever the deployment configures.

For a large cluster set ``spark.sql.shuffle.partitions`` well above the
number of cores (for example a few thousand); adaptive execution merges
partitions down to about 128 MB each after every shuffle, so small inputs do
not pay for the high setting.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rollbook", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
