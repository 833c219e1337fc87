"""Small hand-built table bundles for golden-case tests."""

from __future__ import annotations

import datetime as dt

from rollbook.schema import SCHEMAS
from rollbook.sources.tables import Tables

T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def make_tables(spark, **rows) -> Tables:
    """A bundle holding the given rows per table and every other table empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Tables(spark, None, frames)


def campus(spark, **extra) -> Tables:
    """One department, programme and lecturer, two courses A and B, three students.

    All names are made up for the tests.
    """
    base = dict(
        department=[(1, "Dept of Testing")],
        programme=[(1, "BSc Testing", 1)],
        app_user=[
            (1, "admin.one", None, "Administrator", "active", T0),
            (2, "lect.one", None, "Lecturer", "active", T0),
            (3, "stud.one", None, "Student", "active", T0),
            (4, "stud.two", None, "Student", "active", T0),
            (5, "stud.three", None, "Student", "active", T0),
        ],
        administrator=[(1, "Ada Admin", "ada@example.test", 1)],
        lecturer=[(1, "Lee Lecturer", "lee@example.test", 2)],
        student=[
            (1, "S1", "Sam One", "s1@example.test", 1, 3, 300),
            (2, "S2", "Sal Two", "s2@example.test", 1, 4, 300),
            (3, "S3", "Sol Three", "s3@example.test", 1, 5, 200),
        ],
        course=[(1, "A", "Course A", 1), (2, "B", "Course B", 1)],
        student_course=[(1, 1, 1, T0), (2, 1, 2, T0), (3, 2, 1, T0)],
    )
    base.update(extra)
    return make_tables(spark, **base)
