"""Incremental, restartable loading of attendance files.

State lives in a folder of numbered runs: ``run-000001``, ``run-000002``, ...
A run reads the state of the latest *committed* run (or the stored tables),
applies the attendance files not yet in the applied-files log, in
(uploaded_at, file_id) order, and writes the marks that it sets or adds, the
new log (previous entries plus the new files' totals) and the outcomes into its
own folder.  The marks table is the stored one with those of all committed runs,
so a run doesn't copy it.  Only then does it write its ``commit`` marker.  A run stopped at any
point before that leaves a folder without a marker, which later runs ignore:
they start again from the last committed state under a new run number, so no
file is applied twice and none is lost.  Nothing is ever overwritten or
deleted, and a run after everything is applied changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import attendance_import as AI
from rollbook.operators.marks import PAIR, with_changes
from rollbook.plans.common import list_folders, path_exists, write_frame
from rollbook.sources.tables import Tables, table_path

CHANGE_SCHEMA = "attendance_id BIGINT, session_id BIGINT, student_id BIGINT, status STRING, recorded_at TIMESTAMP_NTZ, run BIGINT"
LOG_SCHEMA = "file_id BIGINT, total BIGINT, succeeded BIGINT, failed BIGINT, run BIGINT"


class AttendanceLoader:
    """Applies pending attendance files to a versioned marks table."""

    def __init__(self, spark: SparkSession, tables: Tables, state_dir: str):
        self.spark = spark
        self.tables = tables
        self.state_dir = state_dir.rstrip("/")

    def committed_runs(self) -> list[int]:
        runs = []
        for name in list_folders(self.spark, self.state_dir):
            if name.startswith("run-") and path_exists(self.spark, f"{self.state_dir}/{name}/commit.parquet/_SUCCESS"):
                runs.append(int(name[4:]))
        return sorted(runs)

    def _next_run(self) -> int:
        taken = [int(n[4:]) for n in list_folders(self.spark, self.state_dir) if n.startswith("run-")]
        return max(taken, default=0) + 1

    def _folder(self, run: int) -> str:
        return f"{self.state_dir}/run-{run:06d}"

    def _changed(self) -> DataFrame:
        """The marks that committed runs set or added."""
        paths = [table_path(self._folder(run), "mark_change") for run in self.committed_runs()]
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], CHANGE_SCHEMA)

    def _log(self) -> DataFrame:
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(table_path(self._folder(runs[-1]), "applied_files"))

    def state(self) -> tuple[DataFrame, DataFrame]:
        """(marks, applied-files log) after the latest committed run."""
        return with_changes(self.tables.attendance_record, self._changed(), "run"), self._log()

    def run(self, until: dt.datetime | None = None, now: dt.datetime | None = None, stop_before_commit: bool = False) -> int:
        """Apply the pending files uploaded up to ``until`` (all when None).

        Returns the run number, or that of the last committed run (0 without
        one) if no file is pending; nothing is written then.
        ``stop_before_commit`` leaves the run unfinished, as a crash after
        writing would.
        """
        log = self._log()
        uploads = self.tables.upload_record.where(F.col("file_kind") == "attendance")
        file_times = uploads.where("file_id is not null").groupBy("file_id").agg(F.min("uploaded_at").alias("_file_at"))
        pending = file_times.join(log.select("file_id"), "file_id", "left_anti")
        if until is not None:
            pending = pending.where(F.col("_file_at") <= F.lit(until).cast("timestamp_ntz"))
        if pending.isEmpty():
            return max(self.committed_runs(), default=0)
        run = self._next_run()
        folder = self._folder(run)
        batch = uploads.join(pending.select("file_id"), "file_id", "left_semi")
        outcomes = write_frame(AI.judge_records(self.tables, batch), folder, "attendance_outcome")
        ts = F.lit(now).cast("timestamp_ntz") if now is not None else None
        held = ["attendance_id", *PAIR]
        marks = self.tables.attendance_record.select(*held).unionByName(self._changed().select(*held))
        write_frame(AI.outcome_changes(marks, outcomes, ts).withColumn("run", F.lit(run).cast("bigint")), folder, "mark_change")
        new_log = log.unionByName(AI.file_summary(outcomes, batch).withColumn("run", F.lit(run).cast("bigint")))
        write_frame(new_log, folder, "applied_files")
        if stop_before_commit:
            return run
        write_frame(self.spark.createDataFrame([(run,)], "run BIGINT"), folder, "commit")
        return run


def attendance_import_resume(spark: SparkSession, tables: Tables, state_dir: str, cutoffs: list[dt.datetime]) -> DataFrame:
    """Load all files in several runs split at ``cutoffs``, with one run
    interrupted before its commit and redone, then one more run that finds
    nothing left.  Returns the applied-files log: one row per file."""
    loader = AttendanceLoader(spark, tables, state_dir)
    for i, cut in enumerate(cutoffs):
        loader.run(until=cut, stop_before_commit=(i == len(cutoffs) - 1))
    loader.run()
    loader.run()
    _, log = loader.state()
    return log.select("file_id", "total", "succeeded", "failed")
