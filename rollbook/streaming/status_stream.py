"""Live Present/Absent counts per session as marks stream in.

Marks arrive as an append-only stream; corrections and repeats arrive as new
rows.  Each batch is reduced to its latest mark per (session, student), by
(recorded_at, attendance_id), and only that is committed.  The latest of
these over all batches are the marks that count, so a batch costs what
its own marks cost, however many came before.  A session holding a tenth of
all marks is spread by the pair.  The stream's checkpoint and the committed
batches make a restart give the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schema import SCHEMAS
from rollbook.streaming.epochs import EpochStore

LATEST = "session_id BIGINT, student_id BIGINT, recorded_at TIMESTAMP_NTZ, attendance_id BIGINT, status STRING"


def latest_per_pair(marks: DataFrame) -> DataFrame:
    """The latest mark per (session, student)."""
    best = F.max(F.struct("recorded_at", "attendance_id", "status")).alias("_m")
    return marks.groupBy("session_id", "student_id").agg(best).select(
        "session_id", "student_id", F.col("_m.recorded_at").alias("recorded_at"), F.col("_m.attendance_id").alias("attendance_id"), F.col("_m.status").alias("status")
    )


def session_counts(latest: DataFrame) -> DataFrame:
    return latest.groupBy("session_id").agg(
        F.count_if(F.col("status") == "Present").alias("present"),
        F.count_if(F.col("status") == "Absent").alias("absent"),
        F.count_if(~F.coalesce(F.col("status").isin("Present", "Absent"), F.lit(False))).alias("other"),
    )


class StatusStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.store = EpochStore(spark, state_dir)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        if self.store.is_committed(epoch):
            return
        tag = self.store.begin(epoch)
        self.store.write(latest_per_pair(batch), "latest", tag)
        self.store.commit(epoch, tag)

    def counts(self) -> DataFrame:
        return session_counts(latest_per_pair(self.store.read_all("latest", LATEST)))

    def run(self, source_dir: str, checkpoint: str, max_files: int = 1):
        def handle(batch, epoch):
            self.handle(batch, epoch)

        marks = self.spark.readStream.schema(SCHEMAS["attendance_record"]).option("maxFilesPerTrigger", max_files).parquet(source_dir)
        query = (
            marks.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query
