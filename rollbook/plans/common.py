"""Writing a job's outputs: new table states and outcome tables.

Outputs go to a fresh folder under the session's checkpoint folder (shared
storage on a cluster).  A frame that feeds several outputs is written first
and read back, so its lineage is computed once and later writes start from
the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.lineage import work_folder
from rollbook.schema import SCHEMAS
from rollbook.sources.tables import table_path


def new_run_folder(spark: SparkSession, label: str) -> str:
    return work_folder(spark, label)


# Rows of the large tables are sorted within each file on the keys later
# reads filter and join on, so Parquet's per-row-group min/max statistics let
# a filter on a session or student skip most of a file.  Sorting within
# partitions adds no shuffle.
WRITE_ORDER = {
    "attendance_record": ["session_id", "student_id"],
    "student_course": ["student_id", "course_id"],
    "attendance_outcome": ["file_id", "record_no"],
}


def write_frame(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return the stored copy."""
    path = table_path(folder, name)
    if name in WRITE_ORDER:
        df = df.sortWithinPartitions(*WRITE_ORDER[name])
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def write_frames(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    return {name: write_frame(df, folder, name) for name, df in frames.items()}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
