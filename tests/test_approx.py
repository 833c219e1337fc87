"""Approximate queries stay within their stated error of the exact answer."""

import os

import pandas as pd

from rollbook.operators import audits as A
from rollbook.operators import report as R
from rollbook.sources.tables import load_tables


def test_daily_attendees_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    t = load_tables(spark, root)
    got = {r.session_date: (r.attendees, r.marks) for r in A.approx_daily_attendees(t).collect()}
    marks = pd.read_parquet(os.path.join(root, "attendance_record.parquet")).drop_duplicates("attendance_id")
    sessions = pd.read_parquet(os.path.join(root, "attendance_session.parquet"))
    present = marks[marks.status == "Present"].merge(sessions[["session_id", "session_date"]], on="session_id")
    exact = present.groupby("session_date").agg(students=("student_id", "nunique"), marks=("attendance_id", "nunique"))
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        attendees, n_marks = got[day]
        assert n_marks == row.marks
        assert abs(attendees - row.students) <= 0.05 * row.students


def test_quartiles_are_members_within_rank_tolerance(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    values = {}
    for r in R.eligibility_report(t).where("attendance_percent IS NOT NULL").collect():
        values.setdefault(r.department, []).append(r.attendance_percent)
    for q in R.attendance_percent_quantiles(t).collect():
        group = sorted(values[q.department])
        assert q.rows == len(group)
        for frac, v in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
            assert v in group
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            target = frac * len(group)
            assert any(abs(rank - target) <= 0.01 * len(group) + 1 for rank in ranks)


def test_filters_drop_rows_but_keep_whole_course_counts(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    full = {tuple(r[:6]): r for r in R.eligibility_report(t).collect()}
    some = next(iter(full.values()))
    lecturer = t.course.where(f"course_id = {some.course_id}").first().lecturer_id
    filtered = R.report_filtered(t, department=some.department, level=some.level, lecturer_id=lecturer).collect()
    assert filtered
    for r in filtered:
        assert r.department == some.department and r.level == some.level
        assert full[tuple(r[:6])] == r
    owned = {c.course_id for c in t.course.where(f"lecturer_id = {lecturer}").collect()}
    expected = {k for k, r in full.items() if r.department == some.department and r.level == some.level and r.course_id in owned}
    assert {tuple(r[:6]) for r in filtered} == expected
    assert R.report_filtered(t, department="").count() == 0
