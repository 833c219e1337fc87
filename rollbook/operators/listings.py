"""Listings: accounts, catalogues, rosters, session lists and profiles.

Each listing is a join of stored tables with the display columns the
application shows, plus an explicit ``rank`` giving its listing order (the
order a page would show, with a unique tie-breaker so it is total).  Ranks
use range-partitioned positions (``with_rank`` / ``with_rank_within``), so no
group or listing is funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ids import with_rank, with_rank_within
from rollbook.sources.tables import Tables


def _is_active() -> F.Column:
    return F.coalesce(F.col("status") == "active", F.lit(False))


def user_directory(t: Tables) -> DataFrame:
    """Every account: user_id, username, role and whether it is active."""
    return t.app_user.select("user_id", "username", "role", _is_active().alias("is_active"))


def _grams(text: F.Column, k: int) -> F.Column:
    """Distinct substrings of length ``k`` of ``text`` (empty when shorter)."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - k + 1, F.lit(1))),
            lambda i: F.substring(text, i, k),
        )
    )


def user_search(t: Tables, terms: Iterable[str] | DataFrame) -> DataFrame:
    """Accounts whose lower-cased username contains a lower-cased term.

    Each username is cut into its distinct substrings of the lengths that the
    terms have, and their hashes meet those of the terms in an equi-join.  A
    username has at most its length of them per term length, so the work grows
    in proportion to accounts and matches.  Only matches get the account's other
    columns.  '%' and '_' are ordinary characters.
    """
    if isinstance(terms, DataFrame):
        wanted = terms.select(F.col(terms.columns[0]).alias("term"))
    else:
        wanted = t.spark.createDataFrame([(x,) for x in terms], "term string")
    wanted = wanted.where(F.col("term").isNotNull()).distinct().withColumn("_needle", F.lower("term"))
    lengths = wanted.select(F.length("_needle").alias("n")).agg(F.collect_set("n")).scalar()
    hay = F.lower(F.coalesce("username", F.lit("")))
    pieces = (
        t.app_user.withColumn("_len", F.explode(F.array_intersect(F.sequence(F.lit(0), F.length(hay)), lengths)))
        .select("user_id", F.explode(F.transform(_grams(hay, F.col("_len")), lambda x: F.xxhash64(x))).alias("_key"))
    )
    # The pieces are many more than the accounts, whose size Spark takes them for.
    met = pieces.hint("merge").join(wanted.withColumn("_key", F.xxhash64("_needle")), "_key").select("user_id", "term", "_needle")
    found = user_directory(t).join(met.repartition("user_id").distinct(), "user_id").where(F.contains(hay, F.col("_needle")))
    return found.select("term", "user_id", "username", "role", "is_active")


def assigned_courses(t: Tables) -> DataFrame:
    """Courses by current owner; rank by course code within the lecturer."""
    courses = t.course.select("lecturer_id", "course_id", "course_code", "course_title")
    return with_rank_within(
        courses, ["lecturer_id"], [F.col("course_code").asc_nulls_last(), F.col("course_id").asc_nulls_last()]
    )


def department_list(t: Tables) -> DataFrame:
    """All departments, ranked by name."""
    return with_rank(
        t.department.select("department_id", "department_name"),
        [F.col("department_name").asc_nulls_last(), F.col("department_id").asc_nulls_last()],
    )


def lecturer_list(t: Tables) -> DataFrame:
    """All lecturers with email and account, ranked by name."""
    return with_rank(
        t.lecturer.select("lecturer_id", "full_name", "email", "user_id"),
        [F.col("full_name").asc_nulls_last(), F.col("lecturer_id").asc_nulls_last()],
    )


def programme_catalog(t: Tables) -> DataFrame:
    """Programmes whose department exists, with its name; ranked by programme name."""
    joined = t.programme.join(F.broadcast(t.department), "department_id").select(
        "programme_id", "programme_name", "department_name"
    )
    return with_rank(joined, [F.col("programme_name").asc_nulls_last(), F.col("programme_id").asc_nulls_last()])


def course_catalog(t: Tables) -> DataFrame:
    """Courses whose lecturer exists, with the lecturer's name; ranked by code."""
    lecturers = t.lecturer.select("lecturer_id", F.col("full_name").alias("lecturer_name"))
    joined = t.course.join(lecturers, "lecturer_id").select(
        "course_id", "course_code", "course_title", "lecturer_id", "lecturer_name"
    )
    return with_rank(joined, [F.col("course_code").asc_nulls_last(), F.col("course_id").asc_nulls_last()])


def lecturer_assignments(t: Tables) -> DataFrame:
    """Every lecturer with each owned course; course fields NULL when none."""
    courses = t.course.select("lecturer_id", "course_id", "course_code", "course_title")
    return t.lecturer.join(courses, "lecturer_id", "left").select(
        "lecturer_id", F.col("full_name").alias("lecturer_name"), "course_id", "course_code", "course_title"
    )


def student_profile(t: Tables) -> DataFrame:
    """Student profiles with programme and department names (both must exist)."""
    programme = t.programme.select("programme_id", F.col("programme_name").alias("programme"), "department_id")
    department = t.department.select("department_id", F.col("department_name").alias("department"))
    return (
        t.student.join(F.broadcast(programme), "programme_id")
        .join(F.broadcast(department), "department_id")
        .select("user_id", "student_id", "matric_no", "full_name", "email", "level", "programme", "department")
    )


def course_codes_by_student(t: Tables) -> DataFrame:
    """``student_id, course_codes``: sorted codes of each student's enrolments.

    Only students that have at least one enrolment with an existing course
    appear; a list is bounded by one student's enrolments.
    """
    codes = t.student_course.select("student_id", "course_id").join(
        t.course.select("course_id", "course_code"), "course_id"
    )
    return codes.groupBy("student_id").agg(F.sort_array(F.collect_list("course_code")).alias("course_codes"))


def student_course_codes(t: Tables) -> DataFrame:
    """Every student row with its sorted course codes; empty list when none."""
    return t.student.select("student_id").join(course_codes_by_student(t), "student_id", "left").select(
        "student_id", F.coalesce("course_codes", F.array().cast("array<string>")).alias("course_codes")
    )


def user_profiles(t: Tables) -> DataFrame:
    """Each account with the profile of its *current* role, or profile_missing.

    The three profile tables are tagged with the role they serve and united;
    one left join on (user_id, role) then picks the matching profile.
    """
    students = (
        t.student.join(F.broadcast(t.programme.select("programme_id", "programme_name")), "programme_id")
        .join(course_codes_by_student(t), "student_id", "left")
        .select(
            F.lit("Student").alias("_role"),
            "user_id",
            F.col("student_id").alias("profile_id"),
            "matric_no",
            "full_name",
            "email",
            "level",
            "programme_name",
            F.coalesce("course_codes", F.array().cast("array<string>")).alias("course_codes"),
        )
    )
    lecturers = t.lecturer.select(
        F.lit("Lecturer").alias("_role"), "user_id", F.col("lecturer_id").alias("profile_id"), "full_name", "email"
    )
    admins = t.administrator.select(
        F.lit("Administrator").alias("_role"), "user_id", F.col("admin_id").alias("profile_id"), "full_name", "email"
    )
    profiles = students.unionByName(lecturers, allowMissingColumns=True).unionByName(admins, allowMissingColumns=True)
    # One profile per (account, role): the lowest profile id if a user_id were repeated.
    first = profiles.groupBy("user_id", "_role").agg(F.min("profile_id").alias("profile_id"))
    profiles = profiles.join(first, ["user_id", "_role", "profile_id"], "left_semi")
    users = t.app_user.select(
        "user_id",
        "username",
        "role",
        _is_active().alias("is_active"),
        F.when(F.col("role").isin("Student", "Lecturer"), F.col("role")).otherwise(F.lit("Administrator")).alias("_role"),
    )
    joined = users.join(profiles, ["user_id", "_role"], "left")
    return joined.select(
        "user_id",
        "username",
        "role",
        "is_active",
        "profile_id",
        "matric_no",
        "full_name",
        "email",
        "level",
        "programme_name",
        "course_codes",
        F.col("profile_id").isNull().alias("profile_missing"),
    )


def _newest_first() -> list:
    return [
        F.col("session_date").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("session_id").desc_nulls_last(),
    ]


def course_sessions(t: Tables) -> DataFrame:
    """Sessions with course code, title and the creating lecturer's name, newest first per course."""
    course = t.course.select("course_id", "course_code", "course_title")
    creator = t.lecturer.select("lecturer_id", F.col("full_name").alias("lecturer_name"))
    joined = (
        t.attendance_session.join(course, "course_id")
        .join(creator, "lecturer_id")
        .select(
            "session_id", "course_id", "lecturer_id", "session_date", "created_at", "course_code", "course_title", "lecturer_name"
        )
    )
    return with_rank_within(joined, ["course_id"], _newest_first())


def lecturer_sessions(t: Tables) -> DataFrame:
    """Sessions each lecturer created, with course code and title, newest first."""
    course = t.course.select("course_id", "course_code", "course_title")
    joined = t.attendance_session.join(course, "course_id").select(
        "lecturer_id", "session_id", "course_id", "session_date", "created_at", "course_code", "course_title"
    )
    return with_rank_within(joined, ["lecturer_id"], _newest_first())


def roster(t: Tables) -> DataFrame:
    """Distinct (course, enrolled student) with the student's display columns."""
    return (
        t.student_course.select("course_id", "student_id")
        .distinct()
        .join(t.student.select("student_id", "matric_no", "full_name", "level"), "student_id")
        .select("course_id", "student_id", "matric_no", "full_name", "level")
    )


def course_roster(t: Tables) -> DataFrame:
    """Students enrolled in each course, ranked by name."""
    return with_rank_within(
        roster(t),
        ["course_id"],
        [F.col("full_name").asc_nulls_last(), F.col("matric_no").asc_nulls_last(), F.col("student_id").asc_nulls_last()],
    )


def session_roster(t: Tables) -> DataFrame:
    """Every enrolled student of each session's course, marked or not."""
    sessions = t.attendance_session.select("session_id", "course_id")
    return sessions.join(roster(t), "course_id").select("session_id", "student_id", "matric_no", "full_name", "level")


def session_sheet(t: Tables) -> DataFrame:
    """Stored marks of each session with matric number and name, ranked by name."""
    marks = t.attendance_record.dropDuplicates(["attendance_id", "session_id", "student_id", "status", "recorded_at"])
    joined = marks.join(t.student.select("student_id", "matric_no", "full_name"), "student_id").select(
        "attendance_id", "session_id", "student_id", "matric_no", "full_name", "status", "recorded_at"
    )
    return with_rank_within(
        joined,
        ["session_id"],
        [F.col("full_name").asc_nulls_last(), F.col("matric_no").asc_nulls_last(), F.col("attendance_id").asc_nulls_last()],
    )
