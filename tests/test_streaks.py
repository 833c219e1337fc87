"""Absence streaks agree with a per-enrolment loop over the sessions."""

import os
import re

import pandas as pd

from rollbook.operators.audits import absence_streaks
from rollbook.sources.tables import load_tables


def test_streaks_match_loop(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {(r.student_id, r.course_id): tuple(r)[2:] for r in absence_streaks(load_tables(spark, root)).collect()}
    def read(name):
        return pd.read_parquet(os.path.join(root, f"{name}.parquet"))

    sessions, marks, enrol, course = read("attendance_session"), read("attendance_record"), read("student_course"), read("course")
    as_of = marks.recorded_at.max().date()
    present = set(zip(marks[marks.status == "Present"].session_id, marks[marks.status == "Present"].student_id))
    courses = set(course.course_id)
    expected = {}
    for student_id, course_id in set(zip(enrol.student_id, enrol.course_id)):
        if course_id not in courses:
            continue
        held = sessions[(sessions.course_id == course_id) & (sessions.session_date <= as_of)]
        held = held.sort_values(["session_date", "session_id"])
        longest = run = 0
        for sid in held.session_id:
            run = 0 if (sid, student_id) in present else run + 1
            longest = max(longest, run)
        expected[(student_id, course_id)] = (len(held), longest, run)
    assert got == expected


def test_sessions_of_all_enrolments_are_sorted_once(spark, data_dir):
    plan = absence_streaks(load_tables(spark, os.path.join(data_dir, "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[student_id.*session_date", plan)) == 1
