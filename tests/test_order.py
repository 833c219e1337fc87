"""Ordering: explicit positions follow the documented sort keys."""

import os

from rollbook.operators import listings as L
from rollbook.operators import report as R
from rollbook.sources.tables import load_tables


def _key(v):
    return (v is None, v)


def test_report_sorted_positions(spark, small):
    rows = R.report_sorted(load_tables(spark, small)).collect()
    assert sorted(r.sort_pos for r in rows) == list(range(1, len(rows) + 1))
    by_pos = sorted(rows, key=lambda r: r.sort_pos)
    keys = [
        tuple(_key(getattr(r, c)) for c in ("department", "course_code", "full_name", "matric_no", "course_id"))
        for r in by_pos
    ]
    assert keys == sorted(keys)


def test_course_roster_ranks_are_dense_per_course(spark, small):
    rows = L.course_roster(load_tables(spark, small)).collect()
    per_course = {}
    for r in rows:
        per_course.setdefault(r.course_id, []).append(r)
    for members in per_course.values():
        members.sort(key=lambda r: r.rank)
        assert [r.rank for r in members] == list(range(1, len(members) + 1))
        names = [(_key(r.full_name), _key(r.matric_no), r.student_id) for r in members]
        assert names == sorted(names)


def test_user_search_ignores_case_and_literal_wildcards(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    users = {r.user_id: r.username for r in t.app_user.collect()}
    terms = ["", "ADMIN", "a", "%", "_", "ny"]
    got = {(r.term, r.user_id) for r in L.user_search(t, terms).collect()}
    expected = {(term, uid) for term in terms for uid, name in users.items() if term.lower() in name.lower()}
    assert got == expected


def test_user_search_joins_hashes_of_substrings(spark, data_dir):
    """A username has many substrings, so neither they nor the account's columns go through the join."""
    found = L.user_search(load_tables(spark, os.path.join(data_dir, "sf0.001")), ["a", "ny"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_key" in plan and "Join [_needle" not in plan
