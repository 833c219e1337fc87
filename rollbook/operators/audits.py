"""Audits of marks, sessions and enrolments, and per-session and per-lecturer summaries.

Counts of distinct things per group are computed by first reducing to the
distinct (group, thing) pairs and then counting rows, so the distinct step is
a hash aggregate with map-side combining on a wide key rather than a
``count(DISTINCT)`` that expands rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.listings import roster
from rollbook.sources.tables import Tables


def distinct_marks(t: Tables) -> DataFrame:
    """Marks with exact repeats (same attendance_id) removed."""
    return t.attendance_record.dropDuplicates(["attendance_id"])


def late_marks(t: Tables, lag_days: int = 7) -> DataFrame:
    """Marks recorded more than ``lag_days`` after their session's date."""
    sessions = t.attendance_session.select("session_id", "session_date")
    return (
        distinct_marks(t)
        .join(sessions, "session_id")
        .withColumn("days_late", F.date_diff(F.to_date("recorded_at"), F.col("session_date")))
        .where(F.col("days_late") > F.lit(int(lag_days)))
        .select("attendance_id", "session_id", "student_id", "status", "session_date", "recorded_at", "days_late")
    )


def marks_outside_enrolment(t: Tables) -> DataFrame:
    """Marks whose student is not enrolled in the session's course."""
    sessions = t.attendance_session.select("session_id", "course_id")
    enrol = t.student_course.select("student_id", "course_id")
    return (
        distinct_marks(t)
        .join(sessions, "session_id")
        .join(enrol, ["student_id", "course_id"], "left_anti")
        .select("attendance_id", "session_id", "student_id", "course_id", "status")
    )


def duplicate_day_sessions(t: Tables) -> DataFrame:
    """Courses with two or more sessions on one date."""
    # Sets per (course, day) are bounded by that day's sessions.
    return (
        t.attendance_session.groupBy("course_id", "session_date")
        .agg(
            F.sort_array(F.collect_set("session_id")).alias("session_ids"),
            F.size(F.collect_set("lecturer_id")).cast("bigint").alias("creators"),
        )
        .withColumn("sessions", F.size("session_ids").cast("bigint"))
        .where(F.col("sessions") >= 2)
        .select("course_id", "session_date", "sessions", "session_ids", "creators")
    )


def late_enrolment_sessions(t: Tables) -> DataFrame:
    """Enrolments registered after some of their course's sessions took place.

    The counts are worked out once per course and registration date and then
    met by the enrolments, so a course with nearly every student is joined but
    never aggregated in one task.
    """
    days = t.attendance_session.groupBy("course_id", "session_date").agg(F.count(F.lit(1)).alias("_n"))
    totals = t.attendance_session.groupBy("course_id").agg(F.count(F.lit(1)).alias("total_sessions"))
    enrol = t.student_course.withColumn("_reg_date", F.to_date("registered_at"))
    before = (
        enrol.select("course_id", "_reg_date").distinct()
        .join(days, "course_id")
        .where(F.col("session_date") < F.col("_reg_date"))
        .groupBy("course_id", "_reg_date")
        .agg(F.sum("_n").alias("sessions_before"), F.min("session_date").alias("first_missed"))
        .join(totals, "course_id")
    )
    return enrol.join(before, ["course_id", "_reg_date"]).select(
        "student_course_id", "student_id", "course_id", "registered_at", "sessions_before", "total_sessions", "first_missed"
    )


def validate_session_refs(t: Tables) -> DataFrame:
    """Every session id named by an attendance file or a request, and whether it exists."""
    files = (
        t.upload_record.where((F.col("file_kind") == "attendance") & F.col("session_id").isNotNull())
        .select("session_id", "file_id")
        .distinct()
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    requests = (
        t.change_request.where(F.col("args.session_id").isNotNull())
        .select(F.col("args.session_id").alias("session_id"), "seq")
        .distinct()
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    named = files.join(requests, "session_id", "full")
    known = t.attendance_session.select("session_id").distinct().withColumn("_known", F.lit(True))
    return named.join(known, "session_id", "left").select(
        "session_id",
        F.coalesce("_known", F.lit(False)).alias("exists"),
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
    )


def profile_role_mismatch(t: Tables) -> DataFrame:
    """Profiles without an account, or whose account now has another role."""
    profiles = (
        t.student.select(F.lit("student").alias("profile_table"), F.col("student_id").alias("profile_id"), "user_id", F.lit("Student").alias("_want"))
        .unionByName(t.lecturer.select(F.lit("lecturer").alias("profile_table"), F.col("lecturer_id").alias("profile_id"), "user_id", F.lit("Lecturer").alias("_want")))
        .unionByName(t.administrator.select(F.lit("administrator").alias("profile_table"), F.col("admin_id").alias("profile_id"), "user_id", F.lit("Administrator").alias("_want")))
    )
    accounts = t.app_user.select("user_id", F.col("role").alias("account_role"), F.lit(True).alias("_has"))
    joined = profiles.join(accounts, "user_id", "left")
    problem = (
        F.when(F.col("_has").isNull(), F.lit("no_account"))
        .when(~F.coalesce(F.col("account_role") == F.col("_want"), F.lit(False)), F.lit("role_mismatch"))
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("profile_table", "profile_id", "user_id", "account_role", "problem")
    )


def lecturer_workload(t: Tables) -> DataFrame:
    """Per lecturer: courses owned, sessions created, marks in them, students taught."""
    owned = t.course.groupBy("lecturer_id").agg(F.count_distinct("course_id").alias("courses_owned"))
    created = t.attendance_session.groupBy("lecturer_id").agg(F.count_distinct("session_id").alias("sessions_created"))
    marks = (
        distinct_marks(t)
        .select("session_id", "attendance_id")
        .join(t.attendance_session.select("session_id", "lecturer_id"), "session_id")
        .groupBy("lecturer_id")
        .agg(F.count(F.lit(1)).alias("marks"))
    )
    students = (
        t.student_course.select("course_id", "student_id")
        .distinct()
        .join(t.course.select("course_id", "lecturer_id"), "course_id")
        .select("lecturer_id", "student_id")
        .distinct()
        .groupBy("lecturer_id")
        .agg(F.count(F.lit(1)).alias("students"))
    )
    out = t.lecturer.select("lecturer_id", "full_name")
    for part in (owned, created, marks, students):
        out = out.join(part, "lecturer_id", "left")
    return out.select(
        "lecturer_id",
        "full_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("courses_owned", "sessions_created", "marks", "students")],
    )


def weekly_attendance_trend(t: Tables) -> DataFrame:
    """Per course and Monday-based week: sessions, marks and the Present share."""
    sessions = t.attendance_session.select(
        "session_id", "course_id", F.date_trunc("week", "session_date").cast("date").alias("week_start")
    )
    per_session = (
        distinct_marks(t)
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("_marks"), F.count_if(F.col("status") == "Present").alias("_present"))
    )
    return (
        sessions.join(per_session, "session_id", "left")
        .groupBy("course_id", "week_start")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.coalesce(F.sum("_marks"), F.lit(0)).alias("marks"),
            F.coalesce(F.sum("_present"), F.lit(0)).alias("present"),
        )
        .withColumn("present_share", F.when(F.col("marks") > 0, F.col("present") / F.col("marks")))
    )


def session_turnout(t: Tables) -> DataFrame:
    """Per session: roster size, marked and present roster students, outsiders."""
    sessions = t.attendance_session.select("session_id", "course_id", "session_date")
    enrolled_pairs = roster(t).select("course_id", "student_id")
    enrolled = enrolled_pairs.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrolled"))
    marked = (
        t.attendance_record.groupBy("session_id", "student_id")
        .agg(F.max(F.col("status") == "Present").alias("_present"))
        .join(t.attendance_session.select("session_id", "course_id"), "session_id")
    )
    # Roster membership needs the student profile; outsiders do not.
    on_roster = marked.join(enrolled_pairs.withColumn("_on", F.lit(True)), ["course_id", "student_id"], "left")
    counts = on_roster.groupBy("session_id").agg(
        F.count_if(F.col("_on").isNotNull()).alias("marked"),
        F.count_if(F.col("_on").isNotNull() & F.col("_present")).alias("present"),
        F.count_if(F.col("_on").isNull()).alias("outsiders"),
    )
    return (
        sessions.join(enrolled, "course_id", "left")
        .join(counts, "session_id", "left")
        .select(
            "session_id",
            "course_id",
            "session_date",
            F.coalesce("enrolled", F.lit(0)).alias("enrolled"),
            F.coalesce("marked", F.lit(0)).alias("marked"),
            F.coalesce("present", F.lit(0)).alias("present"),
            F.coalesce("outsiders", F.lit(0)).alias("outsiders"),
        )
        .withColumn("present_rate", F.when(F.col("enrolled") > 0, F.col("present") / F.col("enrolled")))
    )


def unmarked_students(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Roster students with no mark at all for each session held by ``as_of``."""
    sessions = t.attendance_session.select("session_id", "course_id", "session_date")
    if as_of is not None:
        sessions = sessions.where(F.col("session_date") <= F.lit(as_of).cast("date"))
    expected = sessions.join(roster(t), "course_id").select("session_id", "student_id", "matric_no", "full_name")
    marked = t.attendance_record.select("session_id", "student_id")
    return expected.join(marked, ["session_id", "student_id"], "left_anti")


def approx_daily_attendees(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students present per teaching day (HyperLogLog++).

    ``rsd`` 0.01 keeps the estimate well within 5% of the exact count; the
    sketch merges partial states, so a day holding a third of all marks
    does not gather its students in one task.
    """
    present = distinct_marks(t).where(F.col("status") == "Present")
    return (
        present.join(t.attendance_session.select("session_id", "session_date"), "session_id")
        .groupBy("session_date")
        .agg(
            F.round(F.approx_count_distinct("student_id", rsd)).cast("bigint").alias("attendees"),
            F.count(F.lit(1)).alias("marks"),
        )
    )


def absence_streaks(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Longest and current runs of consecutive missed sessions per enrolment.

    A session of the student's course counts as missed unless the student
    has a mark exactly 'Present' for it; sessions after ``as_of`` (by
    default the last day on which any mark was recorded) are not yet held.
    A session's run is its position in the enrolment less that of the last
    attended one, so one sort of the grid is enough.  The window is partitioned
    by (student, course), so a partition holds one student's sessions of one course.
    """
    sessions = t.attendance_session.select("session_id", "course_id", "session_date")
    if as_of is None:
        cutoff = t.attendance_record.agg(F.max(F.to_date("recorded_at"))).scalar()
    else:
        cutoff = F.lit(str(as_of)).cast("date")
    held = sessions.where(F.col("session_date") <= cutoff)
    enrol = (
        t.student_course.select("student_id", "course_id")
        .distinct()
        .join(t.course.select("course_id").distinct(), "course_id")
    )
    present = (
        t.attendance_record.where(F.col("status") == "Present")
        .select("session_id", "student_id")
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    # An enrolment without held sessions keeps one row, with an empty session.
    known = (enrol["course_id"] == held["course_id"]) & enrol["student_id"].isNotNull()
    grid = enrol.join(held, known, "left").select(enrol["student_id"], enrol["course_id"], "session_id", "session_date")
    grid = grid.join(present, ["session_id", "student_id"], "left")
    so_far = Window.partitionBy("student_id", "course_id").orderBy("session_date", "session_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    attended = F.max(F.when(F.col("_present"), F.col("_place"))).over(so_far)
    runs = grid.withColumn("_place", F.count("session_date").over(so_far)).withColumn("_run", F.col("_place") - F.coalesce(attended, F.lit(0)))
    return runs.groupBy("student_id", "course_id").agg(
        F.max("_place").alias("sessions_held"),
        F.max("_run").alias("longest_absence_streak"),
        F.max(F.struct("_place", "_run"))["_run"].alias("current_absence_streak"),
    )


def attendance_by_weekday(t: Tables) -> DataFrame:
    """Per course and weekday (ISO, Monday = 1): sessions, marks and the Present share.

    Marks are first reduced per session, so the weekday grouping adds one
    small row per session.
    """
    sessions = t.attendance_session.select(
        "session_id", "course_id", (F.weekday("session_date") + 1).alias("weekday")
    )
    per_session = (
        distinct_marks(t)
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("_marks"), F.count_if(F.col("status") == "Present").alias("_present"))
    )
    return (
        sessions.join(per_session, "session_id", "left")
        .groupBy("course_id", "weekday")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("_marks"), F.lit(0)).alias("marks"),
            F.coalesce(F.sum("_present"), F.lit(0)).alias("present"),
        )
        .withColumn("present_share", F.when(F.col("marks") > 0, F.col("present") / F.col("marks")))
    )


def attendance_by_lecturer_week(t: Tables) -> DataFrame:
    """Per lecturer and week (from Monday): sessions they created, marks in them and the Present share.

    Marks are counted per session first, so a session with a tenth of all
    marks adds one row to its lecturer's week.
    """
    marks = distinct_marks(t).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(F.col("status") == "Present").alias("present")
    )
    names = t.lecturer.groupBy("lecturer_id").agg(F.min("full_name").alias("full_name"))
    week = F.date_trunc("week", F.col("session_date")).cast("date").alias("week_start")
    weeks = (
        t.attendance_session.select("session_id", "lecturer_id", week)
        .join(marks, "session_id", "left")
        .groupBy("lecturer_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("marks"), F.lit(0)).alias("marks"),
            F.coalesce(F.sum("present"), F.lit(0)).alias("present"),
        )
    )
    share = F.when(F.col("marks") > 0, F.col("present") / F.col("marks")).alias("present_share")
    return weeks.join(names, "lecturer_id", "left").select("lecturer_id", "full_name", "week_start", "sessions", "marks", "present", share)
