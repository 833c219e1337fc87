"""Jobs that read the stored threshold, the strict import and late headers, on small tables made up for the tests."""

import datetime as dt
from decimal import Decimal

from builders import T0, campus
from pyspark.sql import functions as F
from rollbook.operators import report as R
from rollbook.operators.audits import attendance_by_lecturer_week, late_enrolment_sessions
from rollbook.operators.listings import user_search


def day(n):
    return dt.date(2026, 1, n)


SESSIONS = [(1, 1, 1, day(5), T0), (2, 1, 1, day(6), T0), (3, 1, 1, day(20), T0), (4, 1, 9, day(21), T0)]


def test_outlook_counts_sessions_left(spark):
    marks = [(1, 1, 1, "Present", T0), (2, 3, 1, "Present", T0), (3, 3, 1, "Present", T0), (4, 1, 2, "present", T0)]
    settings = [(1, Decimal("75.00"), T0), (2, Decimal("10.00"), T0)]
    t = campus(spark, attendance_session=SESSIONS, attendance_record=marks, system_setting=settings)
    rows = {(r.student_id, r.course_id): tuple(r)[2:] for r in R.eligibility_outlook(t, day(10)).collect()}
    assert rows == {
        (1, 1): (4, 2, 1, 1, "possible"),
        (2, 1): (4, 0, 2, 3, "lost"),
        (1, 2): (0, 0, 0, None, "N/A"),
    }
    lower = t.replace(system_setting=spark.createDataFrame([(1, Decimal("50.00"), T0)], t.system_setting.schema))
    assert R.eligibility_outlook(lower, day(10)).where("student_id = 1 and course_id = 1").first().outlook == "reached"
    unset = t.replace(system_setting=t.system_setting.where("setting_id = 2"))
    assert R.eligibility_outlook(unset, day(10)).where("student_id = 1 and course_id = 1").first().needed == 2


def test_report_changes_lists_only_changed_counts(spark):
    marks = [(1, 1, 1, "Present", T0), (2, 1, 2, "Present", T0)]
    t = campus(spark, attendance_session=SESSIONS[:1], attendance_record=marks)
    after = t.replace(attendance_record=t.attendance_record.withColumn("status", F.when(F.col("student_id") == 1, "Absent").otherwise(F.col("status"))))
    (row,) = R.report_changes(t, after).collect()
    assert (row.matric_no, row.course_id, row.present_before, row.present_after, row.eligible_before, row.eligible_after) == ("S1", 1, 1, 0, "Yes", "No")
    assert R.report_changes(t, t).isEmpty()


def upload(file_id, hour, record_no, *cells):
    return (file_id, "attendance", 1, None, dt.datetime(2026, 1, 6, hour), record_no, list(cells))


def test_week_counts_sessions_without_marks_and_unknown_lecturers(spark):
    marks = [(1, 1, 1, "Present", T0), (1, 1, 1, "Present", T0), (2, 1, 2, " Absent", T0), (3, 2, 3, "Present", T0)]
    t = campus(spark, attendance_session=SESSIONS, attendance_record=marks)
    rows = sorted((tuple(r) for r in attendance_by_lecturer_week(t).collect()), key=lambda r: (r[0], r[2]))
    assert rows == [
        (1, "Lee Lecturer", day(5), 2, 3, 2, 2 / 3),
        (1, "Lee Lecturer", day(19), 1, 0, 0, None),
        (9, None, day(19), 1, 0, 0, None),
    ]


def test_late_enrolments_and_course_counts(spark):
    late = dt.datetime(2026, 1, 20, 8)
    t = campus(spark, attendance_session=SESSIONS, student_course=[(1, 1, 1, T0), (2, 2, 1, late), (3, 3, 2, late)])
    assert [tuple(r) for r in late_enrolment_sessions(t).collect()] == [(2, 2, 1, late, 2, 4, day(5))]
    counts = {r.course_id: tuple(r)[2:] for r in R.eligibility_by_course(t).collect()}
    assert counts == {1: (2, 0, 2, 0, 0.0), 2: (1, 0, 0, 1, None)}


def test_search_by_terms_of_any_length(spark):
    t = campus(spark)
    found = {(r.term, r.user_id) for r in user_search(t, ["ONE", "", "%", "stud.t", "no such name at all", None]).collect()}
    assert found == {("ONE", n) for n in (1, 2, 3)} | {("", n) for n in range(1, 6)} | {("stud.t", 4), ("stud.t", 5)}
