"""Report jobs: read the stored tables from a folder and return a report.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per
name, plus the report's own parameters with their documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import early_warning as EW
from rollbook.operators import report as R
from rollbook.operators import timetable as TT
from rollbook.functions.lineage import materialize
from rollbook.operators.settings import effective_threshold
from rollbook.plans.common import new_run_folder
from rollbook.sources.export import write_csv
from rollbook.schema import DEFAULT_THRESHOLD
from rollbook.sources.tables import load_tables

# Candidate thresholds an administrator compares before changing the setting.
WHAT_IF_THRESHOLDS = (0.0, 50.0, 60.0, 66.67, 70.0, 75.0, 80.0, 85.0, 90.0, 100.0)


def eligibility_report(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.eligibility_report(load_tables(spark, root), threshold)


def report_filtered(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD, **filters) -> DataFrame:
    """With no filters this is the whole report; pass any of department,
    course_id, course_code, level and lecturer_id to narrow it."""
    return R.report_filtered(load_tables(spark, root), threshold=threshold, **filters)


def report_sorted(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.report_sorted(load_tables(spark, root), threshold)


def report_slice(spark: SparkSession, root: str, slice_kind: str = "department", values=None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Slices for many values at once; by default every department name."""
    t = load_tables(spark, root)
    if values is None:
        values = t.department.select("department_name")
    return R.report_slice(t, slice_kind, values, threshold)


def eligibility_distribution(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD, **filters) -> DataFrame:
    return R.eligibility_distribution(load_tables(spark, root), threshold, **filters)


def eligibility_by_course(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.eligibility_by_course(load_tables(spark, root), threshold)


def eligibility_by_department(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.eligibility_by_department(load_tables(spark, root), threshold)


def at_risk_students(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.at_risk_students(load_tables(spark, root), threshold)


def threshold_what_if(spark: SparkSession, root: str, thresholds=WHAT_IF_THRESHOLDS) -> DataFrame:
    return R.threshold_what_if(load_tables(spark, root), thresholds)


def eligibility_shift(spark: SparkSession, root: str) -> DataFrame:
    """Rows that change eligibility from 80 to the threshold the queued requests set."""
    t = load_tables(spark, root)
    return R.eligibility_shift(t, effective_threshold(t.change_request))


def attendance_percent_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.attendance_percent_quantiles(load_tables(spark, root))


def student_attendance(spark: SparkSession, root: str) -> DataFrame:
    return R.student_attendance(load_tables(spark, root))


def student_progress(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.student_progress(load_tables(spark, root), threshold)


def report_for_viewer(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return R.report_for_viewer(load_tables(spark, root), threshold)


def report_filter_options(spark: SparkSession, root: str) -> DataFrame:
    return R.report_filter_options(load_tables(spark, root))


def kpi_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.kpi_counts(load_tables(spark, root))



def early_warning_model(spark: SparkSession, root: str, early_days: int = 14) -> DataFrame:
    """Held-out enrolments with the predicted risk of ending ineligible."""
    return EW.early_warning(load_tables(spark, root), early_days)


def eligibility_report_export(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD, out: str | None = None) -> DataFrame:
    """Write the report as CSV under a fresh folder; return the exported rows in order."""
    out = out or new_run_folder(spark, "report-export")
    rows = materialize(R.report_export_rows(load_tables(spark, root), threshold))
    write_csv(rows, f"{out}/eligibility_report.csv")
    return rows


def course_attendance_by_level(spark: SparkSession, root: str) -> DataFrame:
    return R.course_attendance_by_level(load_tables(spark, root))


def report_at_effective_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The report at the threshold in force after the queued threshold requests."""
    t = load_tables(spark, root)
    return R.report_at_threshold(t, effective_threshold(t.change_request))


def eligibility_outlook(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 30)) -> DataFrame:
    return R.eligibility_outlook(load_tables(spark, root), as_of)


def exam_timetable(spark: SparkSession, root: str) -> DataFrame:
    """An exam slot per course, so that no student has two exams in the same slot."""
    t = load_tables(spark, root)
    return TT.exam_slots(t.course, t.student_course)
