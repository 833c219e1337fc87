"""Exam slots: no clash within a slot, and no course that could move to an earlier one."""

import random
from collections import defaultdict

import pytest
from builders import T0, make_tables

from rollbook.operators.timetable import exam_slots
from rollbook.plans.reports import exam_timetable
from rollbook.sources.tables import load_tables


def check(course, student_course, rows):
    courses, taken = {r.course_id for r in course.collect()}, defaultdict(set)
    for r in student_course.collect():
        if r.course_id in courses:
            taken[r.student_id].add(r.course_id)
    clashes = {c: set() for c in courses}
    for together in taken.values():
        for c in together:
            clashes[c] |= together - {c}
    slot = {r.course_id: r.slot for r in rows}
    assert len(rows) == len(slot) == len(courses)
    for r in rows:
        assert r.clashes == len(clashes[r.course_id])
        assert r.students == sum(r.course_id in together for together in taken.values())
        assert {slot[c] for c in clashes[r.course_id]} >= set(range(1, r.slot)) and r.slot not in {slot[c] for c in clashes[r.course_id]}


@pytest.mark.parametrize("block", [1, 7, 100])
def test_blocks_of_courses(spark, block):
    rng = random.Random(block)
    n = 8 if block == 1 else 25
    enrolments = [(i, rng.randrange(30), rng.choice([1, *range(1, n + 3)]), T0) for i in range(90)]
    t = make_tables(spark, course=[(c, f"C{c}", "T", 1) for c in range(1, n + 1)], student_course=enrolments + [(999, *enrolments[0][1:])])
    check(t.course, t.student_course, exam_slots(t.course, t.student_course, block).collect())


def test_stored_tables(spark, medium):
    t = load_tables(spark, medium)
    check(t.course, t.student_course, exam_timetable(spark, medium).collect())


def test_no_courses(spark):
    t = make_tables(spark)
    assert exam_slots(t.course, t.student_course).count() == 0
