"""Applying attendance files continuously as their records arrive.

Upload records stream in; a file's header and data records may arrive in
different micro-batches.  Each batch keeps the headers it has seen, judges
every data record whose header is known with the rules of the batch import
(``rollbook.operators.attendance_import``), parks the rest until their
header arrives, and upserts the valid marks.  Outputs are committed per epoch
(``EpochStore``), so a restart from the stream's checkpoint neither loses nor
repeats a record; copies of a record that arrive again are judged once.  A
batch commits only the marks that it sets or adds; the marks table is the
stored one with those of all batches.  The result equals one batch import over
all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.lineage import settle
from rollbook.operators import attendance_import as AI
from rollbook.operators.marks import PAIR, with_changes
from rollbook.schema import SCHEMAS
from rollbook.sources.tables import Tables
from rollbook.streaming.epochs import EpochStore

UPLOAD = SCHEMAS["upload_record"]
OUTCOME = (
    "file_id BIGINT, record_no INT, session_id BIGINT, matric_no STRING, ok BOOLEAN, error STRING, "
    "student_id BIGINT, status STRING, uploaded_at TIMESTAMP_NTZ"
)
MARK_CHANGE = "attendance_id BIGINT, session_id BIGINT, student_id BIGINT, status STRING, recorded_at TIMESTAMP_NTZ, epoch BIGINT"
RECORD = ["file_id", "record_no"]
WINNER_COLUMNS = ["session_id", "student_id", "status", "file_id", "record_no"]


class AttendanceStream:
    def __init__(self, spark: SparkSession, tables: Tables, state_dir: str):
        self.spark = spark
        self.tables = tables
        self.store = EpochStore(spark, state_dir)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Process one micro-batch (the ``foreachBatch`` function)."""
        if self.store.is_committed(epoch):
            return
        tag = self.store.begin(epoch)
        batch = batch.where("file_kind = 'attendance' AND record_no >= 1")
        seen_headers = self.store.read_all("headers", UPLOAD)
        pending = self.store.read_last("pending", UPLOAD)
        if pending is not None:
            batch = batch.unionByName(pending)
        known = self.store.read_all("outcomes", OUTCOME).select(*RECORD).unionByName(seen_headers.select(*RECORD))
        # Read once, however many outputs it feeds.
        fresh = settle(batch.dropDuplicates(RECORD).join(known, RECORD, "left_anti"))
        new_headers = fresh.where("record_no = 1")
        headers = seen_headers.unionByName(new_headers)
        data = fresh.where("record_no >= 2")
        ready = data.join(headers.select("file_id"), "file_id", "left_semi")
        waiting = data.join(headers.select("file_id"), "file_id", "left_anti")
        records = ready.unionByName(headers.join(ready.select("file_id").distinct(), "file_id", "left_semi"))
        outcomes = AI.judge_records(self.tables, records)

        self.store.write(new_headers, "headers", tag)
        self.store.write(outcomes, "outcomes", tag)
        self.store.write(waiting, "pending", tag)
        stored_outcomes = self.spark.read.schema(OUTCOME).parquet(self.store.path("outcomes", tag))
        held = ["attendance_id", *PAIR]
        marks = self.tables.attendance_record.select(*held).unionByName(self._changed().select(*held))
        changes = AI.outcome_changes(marks, self._not_outranked(stored_outcomes))
        self.store.write(changes.withColumn("epoch", F.lit(epoch).cast("bigint")), "mark_change", tag)
        self.store.commit(epoch, tag)

    def _changed(self) -> DataFrame:
        """The marks that committed batches set or added."""
        return self.store.read_all("mark_change", MARK_CHANGE)

    def marks(self) -> DataFrame:
        """The marks table after all committed batches."""
        return with_changes(self.tables.attendance_record, self._changed(), "epoch")

    def _not_outranked(self, outcomes: DataFrame) -> DataFrame:
        """The ok ones of new ``outcomes`` that are later than what earlier batches applied to the same mark."""
        pair, rank = ["session_id", "student_id"], F.struct(*AI.ORDER)
        ok = outcomes.where("ok")
        applied = self.outcomes().where("ok").join(ok.select(*pair), pair, "left_semi").groupBy(*pair).agg(F.max(rank).alias("_applied"))
        return ok.join(applied, pair, "left").where(F.col("_applied").isNull() | (rank > F.col("_applied"))).drop("_applied")

    def outcomes(self) -> DataFrame:
        return self.store.read_all("outcomes", OUTCOME)

    def winners(self) -> DataFrame:
        """Per (session, student) with an ok record: the winning record."""
        ok = self.outcomes().where("ok")
        best = F.max(F.struct("uploaded_at", "file_id", "record_no", "status")).alias("_w")
        return ok.groupBy("session_id", "student_id").agg(best).select(
            "session_id", "student_id", F.col("_w.status").alias("status"), F.col("_w.file_id").alias("file_id"), F.col("_w.record_no").alias("record_no")
        )

    def run(self, source_dir: str, checkpoint: str, max_files: int = 1):
        """Run the stream over ``source_dir`` until it has read all available files."""

        def handle(batch, epoch):
            self.handle(batch, epoch)

        stream = self.spark.readStream.schema(UPLOAD).option("maxFilesPerTrigger", max_files).parquet(source_dir)
        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query
