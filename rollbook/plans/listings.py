"""Listing jobs: ``(spark, root)`` in, one listing DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import listings as L
from rollbook.sources.tables import load_tables


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return L.user_directory(load_tables(spark, root))


def user_search(spark: SparkSession, root: str, terms=None) -> DataFrame:
    """Search for many terms at once.

    Without explicit terms, every account's own username is searched for in
    upper case, so each account must at least find itself, ignoring case.
    """
    t = load_tables(spark, root)
    if terms is None:
        terms = t.app_user.select(F.upper("username").alias("term"))
    return L.user_search(t, terms)


def assigned_courses(spark: SparkSession, root: str) -> DataFrame:
    return L.assigned_courses(load_tables(spark, root))


def department_list(spark: SparkSession, root: str) -> DataFrame:
    return L.department_list(load_tables(spark, root))


def lecturer_list(spark: SparkSession, root: str) -> DataFrame:
    return L.lecturer_list(load_tables(spark, root))


def programme_catalog(spark: SparkSession, root: str) -> DataFrame:
    return L.programme_catalog(load_tables(spark, root))


def course_catalog(spark: SparkSession, root: str) -> DataFrame:
    return L.course_catalog(load_tables(spark, root))


def lecturer_assignments(spark: SparkSession, root: str) -> DataFrame:
    return L.lecturer_assignments(load_tables(spark, root))


def student_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.student_profile(load_tables(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return L.user_profiles(load_tables(spark, root))


def student_course_codes(spark: SparkSession, root: str) -> DataFrame:
    return L.student_course_codes(load_tables(spark, root))


def course_sessions(spark: SparkSession, root: str) -> DataFrame:
    return L.course_sessions(load_tables(spark, root))


def lecturer_sessions(spark: SparkSession, root: str) -> DataFrame:
    return L.lecturer_sessions(load_tables(spark, root))


def course_roster(spark: SparkSession, root: str) -> DataFrame:
    return L.course_roster(load_tables(spark, root))


def session_roster(spark: SparkSession, root: str) -> DataFrame:
    return L.session_roster(load_tables(spark, root))


def session_sheet(spark: SparkSession, root: str) -> DataFrame:
    return L.session_sheet(load_tables(spark, root))
