"""Reports and listings with results worked out by hand (all names are made up).

Course A met three times: student S1 was there each time, S2 once.  Course B,
which only S1 takes, has not met yet.
"""

import datetime as dt

import pytest
from builders import T0, campus
from rollbook.operators import listings as L
from rollbook.operators import report as R


@pytest.fixture(scope="module")
def term(spark):
    sessions = [(i, 1, 1, dt.date(2026, 1, i), T0) for i in (10, 11, 12)]
    marks = [(1, 10, 1, "Present", T0), (2, 11, 1, "Present", T0), (3, 12, 1, "Present", T0), (4, 10, 2, "Present", T0), (5, 11, 2, "Absent", T0)]
    users = [(i, f"user.{i}", None, role, status, T0) for i, role, status in [(1, "Administrator", "active"), (2, "Lecturer", "active"), (3, "Student", "active"), (4, "Student", "inactive"), (5, "Student", "active")]]
    lecturers = [(1, "Lee Lecturer", "lee@example.test", 2), (2, "Ann Other", "ann@example.test", 9)]
    return campus(spark, attendance_session=sessions, attendance_record=marks, app_user=users, lecturer=lecturers)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_eligibility_counts(term):
    assert [tuple(r) for r in R.eligibility_distribution(term).collect()] == [("N/A", 1), ("No", 1), ("Yes", 1)]
    assert rows(R.eligibility_by_department(term)) == [("Dept of Testing", 3, 1, 1, 1, 2, 1)]
    assert rows(R.threshold_what_if(term, [50, 0])) == [(0.0, "N/A", 1), (0.0, "Yes", 2), (50.0, "N/A", 1), (50.0, "No", 1), (50.0, "Yes", 1)]
    at_30 = R.report_at_threshold(term, term.spark.createDataFrame([(30.0,)], "threshold double"))
    assert rows(at_30, "matric_no", "course_code", "eligible") == [("S1", "A", "Yes"), ("S1", "B", "N/A"), ("S2", "A", "Yes")]


def test_students_at_risk(term):
    assert rows(R.at_risk_students(term), "matric_no", "courses", "courses_below", "worst_percent", "worst_course") == [("S2", 1, 1, 33.33, "A")]


def test_slices(term):
    got = {kind: rows(R.report_slice(term, kind, values), "slice_value", "matric_no", "course_code") for kind, values in {"student": ["S2", "S9"], "course": ["A", "A"], "department": ["dept of testing"]}.items()}
    assert got == {"student": [("S2", "S2", "A")], "course": [("A", "S1", "A"), ("A", "S2", "A")], "department": []}


def test_progress(term):
    assert rows(R.student_progress(term)) == [
        (1, 1, "A", "100.0%", "3/3", 1.0, "eligible"),
        (1, 2, "B", "—", "0/0", None, "no sessions"),
        (2, 1, "A", "33.3%", "1/3", 1 / 3, "below threshold"),
    ]


def test_viewers_see_their_own_rows(term):
    seen = rows(R.report_for_viewer(term), "viewer_user_id", "matric_no", "course_id")
    every = [("S1", 1), ("S1", 2), ("S2", 1)]
    assert seen == [(1, *r) for r in every] + [(2, *r) for r in every] + [(3, "S1", 1), (3, "S1", 2)]


def test_attendance_by_level(term):
    assert rows(R.course_attendance_by_level(term)) == [(1, "A", 300, 2, 6, 4, 4 / 6), (2, "B", 300, 1, 0, 0, None)]


def test_catalogues_and_profiles(term):
    assert rows(L.programme_catalog(term)) == [(1, "BSc Testing", "Dept of Testing", 1)]
    assert rows(L.course_catalog(term)) == [(1, "A", "Course A", 1, "Lee Lecturer", 1), (2, "B", "Course B", 1, "Lee Lecturer", 2)]
    assert rows(L.lecturer_assignments(term)) == [(1, "Lee Lecturer", 1, "A", "Course A"), (1, "Lee Lecturer", 2, "B", "Course B"), (2, "Ann Other", None, None, None)]
    orphan = term.replace(programme=term.programme.withColumn("department_id", term.programme.department_id + 98))
    assert L.student_profile(orphan).isEmpty() and L.programme_catalog(orphan).isEmpty()
    assert rows(L.student_profile(term))[0] == (3, 1, "S1", "Sam One", "s1@example.test", 300, "BSc Testing", "Dept of Testing")
