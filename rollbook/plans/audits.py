"""Audit jobs: ``(spark, root)`` in, one audit DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import audits as A
from rollbook.sources.tables import load_tables


def late_marks(spark: SparkSession, root: str, lag_days: int = 7) -> DataFrame:
    return A.late_marks(load_tables(spark, root), lag_days)


def marks_outside_enrolment(spark: SparkSession, root: str) -> DataFrame:
    return A.marks_outside_enrolment(load_tables(spark, root))


def duplicate_day_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_day_sessions(load_tables(spark, root))


def late_enrolment_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.late_enrolment_sessions(load_tables(spark, root))


def validate_session_refs(spark: SparkSession, root: str) -> DataFrame:
    return A.validate_session_refs(load_tables(spark, root))


def profile_role_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return A.profile_role_mismatch(load_tables(spark, root))


def lecturer_workload(spark: SparkSession, root: str) -> DataFrame:
    return A.lecturer_workload(load_tables(spark, root))


def weekly_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_attendance_trend(load_tables(spark, root))


def session_turnout(spark: SparkSession, root: str) -> DataFrame:
    return A.session_turnout(load_tables(spark, root))


def unmarked_students(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """With no ``as_of`` every session counts."""
    return A.unmarked_students(load_tables(spark, root), as_of)


def approx_daily_attendees(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_attendees(load_tables(spark, root))


def absence_streaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Runs of consecutive missed sessions per enrolment, up to the last recorded day."""
    return A.absence_streaks(load_tables(spark, root), as_of)


def attendance_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return A.attendance_by_weekday(load_tables(spark, root))


def attendance_by_lecturer_week(spark: SparkSession, root: str) -> DataFrame:
    return A.attendance_by_lecturer_week(load_tables(spark, root))
