"""Suggested matric numbers and misfiled uploads against brute force."""

import datetime as dt
import os
import random
import re

from builders import T0, campus
from pyspark.sql import functions as F

from rollbook.operators import upload_repair as UR
from rollbook.sources.tables import load_tables


def slips(text):
    """Every text one slip away, over a small alphabet."""
    letters = "AB1/é"
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b}
        | {a + c + b for a, b in cuts for c in letters}
        | {a + c + b[1:] for a, b in cuts if b for c in letters}
        | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    )


def upper(text):
    return "".join(c.upper() if c.isascii() else c for c in text)


def test_near_matches_are_those_of_brute_force(spark):
    rng = random.Random(5)
    known, unknown = ({"".join(rng.choices("AaBb1/é", k=rng.randrange(1, 7))) for _ in range(150)} for _ in range(2))
    expected = set()
    for a in unknown:
        near = {b: 0 if upper(a) == upper(b) else 1 for b in known if upper(b) in slips(upper(a)) | {upper(a)}}
        expected |= {(a, b, d) for b, d in near.items() if d == min(near.values())}
    frames = [spark.createDataFrame([(m,) for m in found], "matric_no string") for found in (unknown, known)]
    got = UR.near_matches(*frames).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50


def test_suggestions_count_records_and_enrolments(spark):
    def record(file, no, session, cells):
        return (file, "attendance", session, 2, T0, no, cells)

    t = campus(
        spark,
        attendance_session=[(10, 1, 1, dt.date(2026, 1, 12), T0), (11, 2, 1, dt.date(2026, 1, 12), T0)],
        upload_record=[
            record(1, 1, 10, ["matric_no", "status"]),
            record(1, 2, 10, [" S22 ", "Present"]),
            record(1, 3, 10, ["s1", "nonsense"]),
            record(1, 4, 10, ["unheard-of", "Present"]),
            record(1, 5, 10, ["", "Present"]),
        ],
        portal_upload=[(1, 11, 3, T0, 1, ["matric_no", "status"]), (1, 11, 3, T0, 2, ["S22", "?"]), (1, None, 3, T0, 3, ["s1", "Absent"])],
    )
    got = {tuple(r) for r in UR.matric_suggestions(t).collect()}
    assert got == {("S22", "S2", 1, 2, 1), ("s1", "S1", 0, 2, 1), ("unheard-of", None, None, 1, 0)}


def test_misfiled_uploads_are_those_of_brute_force(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    # Every second session now belongs to another course, so its files are misfiled.
    moved = F.when(F.col("session_id") % 2 == 0, F.col("course_id") % 8 + 1).otherwise(F.col("course_id"))
    t = t.replace(attendance_session=t.attendance_session.withColumn("course_id", moved))
    files, rosters = {}, {}
    for r in UR.all_records(t).collect():
        files.setdefault((r.source, r.file_id, r.session_id), set()).update({r.student_id} - {None})
    for r in t.student_course.collect():
        rosters.setdefault(r.course_id, set()).add(r.student_id)
    course_of = {r.session_id: r.course_id for r in t.attendance_session.collect()}
    expected = set()
    for key, students in files.items():
        own = course_of.get(key[2])
        fits = {c: len(students & roster) / len(students | roster) for c, roster in rosters.items() if students & roster}
        best = max(fits, key=lambda c: (fits[c], c == own, -c), default=None)
        expected.add((*key, len(students), own, None if own is None else fits.get(own, 0.0), best, fits.get(best), best is not None and best != own))
    got = UR.misfiled_uploads(t).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) and {r.misfiled for r in got} == {True, False}


def test_students_and_records_are_never_broadcast(spark, data_dir):
    """They grow with the data; small files or repetitive rows must not send them through the Spark driver."""
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    numbers = t.student.select("matric_no")
    for found, keys in ((UR.all_records(t), r"matric|file_id\S+ \[file_id\S+ Inner"), (UR.near_matches(numbers, numbers), "_key")):
        found.collect()
        assert not re.search(rf"BroadcastHashJoin \[({keys})", found._jdf.queryExecution().executedPlan().toString())
