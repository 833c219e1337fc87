"""Golden cases: small inputs with results worked out by hand."""

import datetime as dt

from builders import T0, campus
from pyspark.sql import functions as F
from rollbook.operators import report as R


def test_eligibility_boundaries(spark):
    cases = [
        (0, 0, 80.0, None, "N/A"),
        (4, 5, 80.0, 80.0, "Yes"),
        (3, 5, 80.0, 60.0, "No"),
        (0, 5, 0.0, 0.0, "Yes"),
        (2, 3, 66.67, 66.67, "No"),
        (29, 50, 58.0, 58.0, "No"),
        (1, 32, 80.0, 3.12, "No"),
    ]
    df = spark.createDataFrame(
        [(p, t, th) for p, t, th, _, _ in cases], "sessions_present long, total_sessions long, th double"
    )
    got = R.classify(df, F.col("th")).collect()
    assert [(r.attendance_percent, r.eligible) for r in got] == [(pct, e) for *_, pct, e in cases]
    status = {"Yes": "Eligible", "No": "Ineligible", "N/A": "N/A"}
    assert all(r.status == status[r.eligible] for r in got)


def test_report_counts_every_session_and_missing_marks(spark):
    day = dt.date(2026, 1, 12)
    sessions = [(10 + k, 1, 1, day + dt.timedelta(days=k), T0) for k in range(5)]
    marks = [
        (1, 10, 1, "Present", T0),
        (2, 11, 1, "Present", T0),
        (3, 12, 1, "Present", T0),
        (4, 13, 1, "Absent", T0),
        (5, 12, 1, "present", T0),  # wrong case adds nothing
        (6, 12, 1, "Present", T0),  # a second mark for the same session counts once
    ]
    t = campus(spark, attendance_session=sessions, attendance_record=marks)
    rows = {(r.matric_no, r.course_code): r for r in R.eligibility_report(t).collect()}
    a = rows[("S1", "A")]
    assert (a.total_sessions, a.sessions_present, a.attendance_percent, a.eligible) == (5, 3, 60.0, "No")
    b = rows[("S1", "B")]
    assert (b.total_sessions, b.attendance_percent, b.eligible, b.status) == (0, None, "N/A", "N/A")
    assert len(rows) == 3


def _attendance_file(records):
    """Upload records of one attendance file for session 10 (made-up values)."""
    rows = [(1, "attendance", 10, 2, T0, 1, ["matric_no", "status"])]
    rows += [(1, "attendance", 10, 2, T0, no, cells) for no, cells in records]
    return rows


HEADER = ["matric_no", "full_name", "email", "programme", "level", "username", "password", "courses"]


def _registration_file(file_id, header, records, at=T0):
    rows = [(file_id, "registration", None, 1, at, 1, header)]
    rows += [(file_id, "registration", None, 1, at, no, cells) for no, cells in records]
    return rows


def _reg(matric, user, email, programme="BSc Testing", level="300", courses="A", name="Pat Person", password="secret1"):
    return [matric, name, email, programme, level, user, password, courses]


def test_shared_identity_unites_present_sessions(spark):
    day = dt.date(2026, 1, 12)
    sessions = [(10 + k, 1, 1, day + dt.timedelta(days=k), T0) for k in range(4)]
    students = [
        (1, "S1", "Sam One", "s1@example.test", 1, 3, 300),
        (4, "S1", "Sam One", "s1b@example.test", 1, 6, 300),  # a second row with the same identity
        (2, "S2", "Sal Two", "s2@example.test", 1, 4, 300),
    ]
    enrol = [(1, 1, 1, T0), (2, 4, 1, T0), (3, 2, 1, T0)]
    marks = [
        (1, 10, 1, "Present", T0),
        (2, 11, 1, "Present", T0),
        (3, 11, 4, "Present", T0),
        (4, 12, 4, "Present", T0),
        (5, 13, 4, "Present", T0),
    ]
    t = campus(spark, student=students, student_course=enrol, attendance_session=sessions, attendance_record=marks)
    rows = {(r.matric_no, r.course_id): r for r in R.eligibility_report(t).collect()}
    assert len(rows) == 2
    s1 = rows[("S1", 1)]
    assert (s1.total_sessions, s1.sessions_present, s1.eligible) == (4, 4, "Yes")
    assert rows[("S2", 1)].sessions_present == 0
