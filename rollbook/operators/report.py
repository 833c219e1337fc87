"""The attendance and exam-eligibility report and everything derived from it.

One report row per enrolment, grouped by the student's identity (matric
number, name, department, programme, level) and the course.  The two counts
are aggregated *before* they meet the enrolments:

* sessions per course, from ``attendance_session``;
* Present sessions per (student, course), from the distinct Present
  (session, student) pairs of ``attendance_record`` joined to their session.

Both are then left-joined to the enrolment spine.  This avoids the distinct
aggregation over enrolments x sessions x marks that the literal
``COUNT(DISTINCT ...)`` form needs, and no intermediate grows beyond the
marks themselves.  Department and programme are fixed-size catalogues and
are broadcast; every other join is left to the optimizer and adaptive query
execution, which broadcasts by measured size and splits skewed partitions
(the general-studies course has nearly every student).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ids import with_position
from rollbook.operators.settings import stored_threshold
from rollbook.schema import DEFAULT_THRESHOLD, LEVELS
from rollbook.sources.tables import Tables

IDENTITY = ["matric_no", "full_name", "department", "programme", "level"]
REPORT_KEY = IDENTITY + ["course_id"]
REPORT_COLUMNS = REPORT_KEY + [
    "course_code",
    "course_title",
    "total_sessions",
    "sessions_present",
    "attendance_percent",
    "eligible",
    "status",
]
EXPORT_COLUMNS = [
    "matric_no",
    "full_name",
    "department",
    "programme",
    "level",
    "course_code",
    "course_title",
    "total_sessions",
    "sessions_present",
    "attendance_percent",
    "eligible",
]


# --------------------------------------------------------------------------
# building blocks


def student_identity(t: Tables) -> DataFrame:
    """Students with their programme and department names (inner joins).

    ``programme`` and ``department`` are fixed catalogues (about a hundred
    rows that do not grow with the data), so they are broadcast.
    """
    programme = t.programme.select("programme_id", F.col("programme_name").alias("programme"), "department_id")
    department = t.department.select("department_id", F.col("department_name").alias("department"))
    return (
        t.student.select("student_id", "matric_no", "full_name", "programme_id", "level")
        .join(F.broadcast(programme), "programme_id")
        .join(F.broadcast(department), "department_id")
        .select("student_id", *IDENTITY)
    )


def session_totals(sessions: DataFrame) -> DataFrame:
    """Sessions per course: ``course_id, total_sessions`` (session ids are unique)."""
    return sessions.groupBy("course_id").agg(F.count(F.lit(1)).alias("total_sessions"))


def present_sessions(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct (student_id, course_id, session_id) with a mark exactly 'Present'.

    The distinct runs on (session, student) pairs first, so repeated and
    conflicting marks collapse map-side before the join to the session.
    """
    pairs = records.where(F.col("status") == "Present").select("session_id", "student_id").distinct()
    return pairs.join(sessions.select("session_id", "course_id"), "session_id").select(
        "student_id", "course_id", "session_id"
    )


def present_counts(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """``student_id, course_id, sessions_present`` over Present sessions."""
    return present_sessions(records, sessions).groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("sessions_present")
    )


def classify(df: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``attendance_percent``, ``eligible`` and ``status`` from the two counts.

    The comparison uses the unrounded double ``present / total * 100``; the
    shown percentage is rounded half-even to two places.  No sessions gives a
    NULL percentage and 'N/A'.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    has = F.col("total_sessions") > 0
    pct = F.when(has, F.col("sessions_present") / F.col("total_sessions") * F.lit(100.0))
    eligible = F.when(~has, F.lit("N/A")).when(pct >= t, F.lit("Yes")).otherwise(F.lit("No"))
    return (
        df.withColumn("attendance_percent", F.bround(pct, 2))
        .withColumn("eligible", eligible)
        .withColumn(
            "status",
            F.when(F.col("eligible") == "Yes", "Eligible").when(F.col("eligible") == "No", "Ineligible").otherwise("N/A"),
        )
    )


def _filter_conditions(department=None, course_id=None, course_code=None, level=None, lecturer_id=None):
    if department is not None:
        yield F.col("department") == F.lit(department)
    if course_id is not None:
        yield F.col("course_id") == F.lit(course_id).cast("bigint")
    if course_code is not None:
        yield F.col("course_code") == F.lit(course_code)
    if level is not None:
        yield F.col("level") == F.lit(level).cast("int")
    if lecturer_id is not None:
        yield F.col("lecturer_id") == F.lit(lecturer_id).cast("bigint")


GROUP_COLUMNS = REPORT_KEY + ["course_code", "course_title"]


def present_by_row(t: Tables) -> DataFrame:
    """Per report row: the student's identity, course_id and sessions_present (NULL for none).

    Enrolments are de-duplicated on the narrow (student, course) key and met
    by the per-(student, course) Present counts on that same key, so both
    sides share one hash partitioning; the student's identity is attached
    afterwards in a single join.

    Two student rows that share a whole identity form one report row whose
    Present sessions are the union of theirs.  Such identities are flagged on
    the student dimension by a 64-bit hash of the identity (a narrow key to
    shuffle), and only their rows go through the exact union on a side path,
    which groups by the identity itself; a hash collision only sends a few
    more rows down that path.  Normally the path is empty.
    """
    identity = student_identity(t).withColumn("_idh", F.xxhash64(*IDENTITY))
    shared_ids = (
        identity.groupBy("_idh")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_idh", F.lit(True).alias("_shared"))
    )
    flagged = (
        identity.join(shared_ids, "_idh", "left")
        .withColumn("_shared", F.coalesce("_shared", F.lit(False)))
        .drop("_idh")
    )
    present = present_sessions(t.attendance_record, t.attendance_session)
    per_student = present.groupBy("student_id", "course_id").agg(F.count(F.lit(1)).alias("sessions_present"))
    enrol = t.student_course.select("student_id", "course_id").distinct()
    rows = enrol.join(per_student, ["student_id", "course_id"], "left").join(flagged, "student_id")

    single = rows.where(~F.col("_shared"))
    shared_rows = rows.where(F.col("_shared")).select("student_id", "course_id", *IDENTITY)
    shared_present = (
        present.join(shared_rows, ["student_id", "course_id"])
        .select(*IDENTITY, "course_id", "session_id")
        .distinct()
        .groupBy(*IDENTITY, "course_id")
        .agg(F.count(F.lit(1)).alias("sessions_present"))
    )
    shared = (
        shared_rows.select(*IDENTITY, "course_id")
        .distinct()
        .join(shared_present, IDENTITY + ["course_id"], "left")
    )
    columns = [*IDENTITY, "course_id", "sessions_present"]
    return single.select(*columns).unionByName(shared.select(*columns))


def report_counts(t: Tables, **filters) -> DataFrame:
    """Report rows with ``total_sessions`` and ``sessions_present``, unclassified."""
    out = present_by_row(t).join(t.course.select("course_id", "course_code", "course_title", "lecturer_id"), "course_id")
    for cond in _filter_conditions(**filters):
        out = out.where(cond)
    return out.join(session_totals(t.attendance_session), "course_id", "left").select(
        *GROUP_COLUMNS,
        F.coalesce("total_sessions", F.lit(0)).alias("total_sessions"),
        F.coalesce("sessions_present", F.lit(0)).alias("sessions_present"),
    )


# --------------------------------------------------------------------------
# report queries


def eligibility_report(t: Tables, threshold: float = DEFAULT_THRESHOLD, **filters) -> DataFrame:
    """One classified row per enrolment group; see the module docstring."""
    return classify(report_counts(t, **filters), threshold).select(*REPORT_COLUMNS)


def report_filtered(
    t: Tables,
    department: str | None = None,
    course_id: int | None = None,
    course_code: str | None = None,
    level: int | None = None,
    lecturer_id: int | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The report narrowed by optional equality filters (None disables one).

    Counts stay whole-course counts: filters only drop report rows.
    """
    return eligibility_report(
        t,
        threshold,
        department=department,
        course_id=course_id,
        course_code=course_code,
        level=level,
        lecturer_id=lecturer_id,
    )


def report_order() -> list[Column]:
    """Standard report order: department, course code, name, then tie-breakers.

    Strings compare by code point (Spark's binary order); NULLs sort last.
    """
    return [
        F.col("department").asc_nulls_last(),
        F.col("course_code").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("matric_no").asc_nulls_last(),
        F.col("course_id").asc_nulls_last(),
        F.col("course_title").asc_nulls_last(),
        F.col("programme").asc_nulls_last(),
        F.col("level").asc_nulls_last(),
    ]


def report_sorted(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The report with ``sort_pos``, its 1-based place in the standard order."""
    report = eligibility_report(t, threshold)
    return with_position(report, report_order(), "sort_pos").select(*REPORT_COLUMNS, "sort_pos")


def report_export_rows(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The export's rows in report order: department, course code, name,
    then matric number and course title (NULLs last, code-point order)."""
    order = [
        F.col("department").asc_nulls_last(),
        F.col("course_code").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("matric_no").asc_nulls_last(),
        F.col("course_title").asc_nulls_last(),
        F.col("programme").asc_nulls_last(),
        F.col("level").asc_nulls_last(),
        F.col("course_id").asc_nulls_last(),
    ]
    return eligibility_report(t, threshold).orderBy(*order).select(*EXPORT_COLUMNS)


def report_slice(t: Tables, slice_kind: str, values: Iterable[str] | DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Report rows per requested student (matric_no), course (course_code) or department.

    ``values`` is a list or a one-column DataFrame of requested values; the
    slices are one equi-join against the finished report.
    """
    column = {"student": "matric_no", "course": "course_code", "department": "department"}[slice_kind]
    spark = t.spark
    if isinstance(values, DataFrame):
        wanted = values.select(values.columns[0]).toDF("slice_value")
    else:
        wanted = spark.createDataFrame([(v,) for v in values], "slice_value string")
    wanted = wanted.where(F.col("slice_value").isNotNull()).distinct()
    report = eligibility_report(t, threshold)
    return report.join(wanted, report[column] == wanted["slice_value"]).select("slice_value", *REPORT_COLUMNS)


def eligibility_distribution(t: Tables, threshold: float = DEFAULT_THRESHOLD, **filters) -> DataFrame:
    """Report rows per eligible value, largest first, for the pie chart."""
    return (
        eligibility_report(t, threshold, **filters)
        .groupBy(F.col("eligible").alias("Status"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("Count").desc(), F.col("Status"))
    )


def _eligible_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("eligible") == "Yes").alias("yes"),
        F.count_if(F.col("eligible") == "No").alias("no"),
        F.count_if(F.col("eligible") == "N/A").alias("na"),
    ]


def eligibility_by_course(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per course: rows, yes, no, na and the eligible share of yes + no.

    Rows are counted per number of attended sessions before courses are
    joined, so a course with nearly every student doesn't fill one task.
    """
    attended = F.coalesce("sessions_present", F.lit(0)).alias("sessions_present")
    counts = present_by_row(t).groupBy("course_id", attended).agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        counts.join(t.course.select("course_id", "course_code"), "course_id")
        .join(session_totals(t.attendance_session), "course_id", "left")
        .withColumn("total_sessions", F.coalesce("total_sessions", F.lit(0)))
    )

    def having(value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("eligible") == value, F.col("_n"))), F.lit(0))

    out = classify(counts, threshold).groupBy("course_id").agg(
        F.min("course_code").alias("course_code"),
        F.sum("_n").alias("rows"),
        having("Yes").alias("yes"),
        having("No").alias("no"),
        having("N/A").alias("na"),
    )
    decided = F.col("yes") + F.col("no")
    return out.withColumn(
        "eligible_share", F.when(decided > 0, F.col("yes") / decided)
    ).select("course_id", "course_code", "rows", "yes", "no", "na", "eligible_share")


def eligibility_by_department(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per department: eligibility counts, students and students blocked somewhere.

    Distinct students are counted after a per-(department, student)
    pre-aggregation, so the department-level step adds small partial rows.
    """
    report = eligibility_report(t, threshold)
    per_student = report.groupBy("department", "matric_no").agg(
        *_eligible_counts(), F.max(F.col("eligible") == "No").alias("_blocked")
    )
    return per_student.groupBy("department").agg(
        F.sum("rows").alias("rows"),
        F.sum("yes").alias("yes"),
        F.sum("no").alias("no"),
        F.sum("na").alias("na"),
        F.count(F.lit(1)).alias("students"),
        F.count_if("_blocked").alias("blocked_students"),
    )


def at_risk_students(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Students with at least one 'No': courses, courses below, worst course."""
    report = eligibility_report(t, threshold)
    no = F.col("eligible") == "No"
    worst = F.min(F.when(no, F.struct(F.col("attendance_percent"), F.col("course_code"))))
    return (
        report.groupBy(*IDENTITY)
        .agg(F.count(F.lit(1)).alias("courses"), F.count_if(no).alias("courses_below"), worst.alias("_worst"))
        .where(F.col("courses_below") > 0)
        .select(
            *IDENTITY,
            "courses",
            "courses_below",
            F.col("_worst.attendance_percent").alias("worst_percent"),
            F.col("_worst.course_code").alias("worst_course"),
        )
    )


def threshold_what_if(t: Tables, thresholds: Iterable[float]) -> DataFrame:
    """Eligibility counts under candidate thresholds.

    The report's counts are computed once; each candidate only re-classifies
    them.  Counts are first reduced to distinct (present, total) pairs with
    their multiplicity, so the per-threshold work is tiny whatever the data
    size; each pair is repeated once per candidate (a parameter, a handful
    of values).
    """
    spark = t.spark
    cands = sorted({float(x) for x in thresholds})
    if not cands:
        return spark.createDataFrame([], "threshold double, eligible string, rows bigint")
    counts = report_counts(t).groupBy("total_sessions", "sessions_present").agg(F.count(F.lit(1)).alias("_n"))
    grid = counts.withColumn("threshold", F.explode(F.array(*[F.lit(c) for c in cands])))
    return (
        classify(grid, F.col("threshold"))
        .groupBy("threshold", "eligible")
        .agg(F.sum("_n").alias("rows"))
    )


def eligibility_shift(t: Tables, new_threshold: DataFrame | float, old_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Report rows whose eligible value differs between two thresholds.

    ``new_threshold`` may be a one-row frame with a ``threshold`` column,
    computed on the cluster; it is read as a scalar subquery, so no value
    passes through the Spark driver.
    """
    counts = report_counts(t)
    if isinstance(new_threshold, DataFrame):
        counts = counts.withColumn("_new_t", new_threshold.select(F.col("threshold").cast("double")).scalar())
    else:
        counts = counts.withColumn("_new_t", F.lit(float(new_threshold)))
    old = classify(counts, old_threshold).withColumnRenamed("eligible", "old_eligible")
    has = F.col("total_sessions") > 0
    pct = F.col("sessions_present") / F.col("total_sessions") * F.lit(100.0)
    new = F.when(~has, F.lit("N/A")).when(pct >= F.col("_new_t"), F.lit("Yes")).otherwise(F.lit("No"))
    return (
        old.withColumn("new_eligible", new)
        .where(F.col("old_eligible") != F.col("new_eligible"))
        .select(*REPORT_KEY, "attendance_percent", "old_eligible", "new_eligible")
    )


def attendance_percent_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of attendance percentage per department.

    ``percentile_approx`` keeps a bounded sketch per department and merges
    partial sketches, so a department holding most rows does not gather its
    rows in one task; with ``accuracy`` 10000 the rank error is at most 0.01%
    of the rows.
    """
    report = classify(report_counts(t)).where(F.col("attendance_percent").isNotNull())
    q = F.percentile_approx("attendance_percent", [0.25, 0.5, 0.75], accuracy)
    return report.groupBy("department").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "department", "rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


# --------------------------------------------------------------------------
# per-student views and visibility


def student_attendance(t: Tables) -> DataFrame:
    """Per enrolled (student, course): course code, title, total and present.

    The student needs no profile; the course must exist.
    """
    enrol = t.student_course.select("student_id", "course_id").distinct()
    course = t.course.select("course_id", "course_code", "course_title")
    present = present_counts(t.attendance_record, t.attendance_session)
    return (
        enrol.join(course, "course_id")
        .join(session_totals(t.attendance_session), "course_id", "left")
        .join(present, ["student_id", "course_id"], "left")
        .select(
            "student_id",
            "course_id",
            "course_code",
            "course_title",
            F.coalesce("total_sessions", F.lit(0)).alias("total"),
            F.coalesce("sessions_present", F.lit(0)).alias("present"),
        )
    )


def eligibility_outlook(t: Tables, as_of: dt.date) -> DataFrame:
    """Per enrolment, how many more sessions the stored threshold needs, and whether enough are left.

    A session dated after ``as_of`` is left unless the student is already
    marked Present in it; earlier sessions without such a mark are missed.
    """
    later = t.attendance_session.where(F.col("session_date") > F.lit(as_of))
    ahead = session_totals(later).withColumnRenamed("total_sessions", "_ahead")
    done = present_counts(t.attendance_record, later).withColumnRenamed("sessions_present", "_done")
    rows = (
        student_attendance(t)
        .join(ahead, "course_id", "left")
        .join(done, ["student_id", "course_id"], "left")
        .withColumn("sessions_left", F.coalesce("_ahead", F.lit(0)) - F.coalesce("_done", F.lit(0)))
        .withColumn("_threshold", stored_threshold(t.system_setting))
    )
    # The division may round either way, so the counts beside the exact one are tried too.
    exact = F.ceil(F.col("_threshold") * F.col("total") / F.lit(100.0))
    enough = F.filter(F.array(exact - 1, exact, exact + 1), lambda m: m / F.col("total") * F.lit(100.0) >= F.col("_threshold"))
    needed = F.when(F.col("total") > 0, F.greatest(F.array_min(enough) - F.col("present"), F.lit(0)).cast("bigint"))
    outlook = (
        F.when(F.col("total") == 0, "N/A")
        .when(F.col("needed") == 0, "reached")
        .when(F.col("needed") <= F.col("sessions_left"), "possible")
        .otherwise("lost")
    )
    return rows.withColumn("needed", needed).select(
        "student_id", "course_id", "total", "present", "sessions_left", "needed", outlook.alias("outlook")
    )


def report_changes(before: Tables, after: Tables) -> DataFrame:
    """Report rows whose attended sessions differ between two states of the marks, at the stored threshold."""

    def side(t: Tables, name: str) -> DataFrame:
        rows = classify(report_counts(t).withColumn("_threshold", stored_threshold(t.system_setting)), F.col("_threshold"))
        return rows.select(*REPORT_KEY, "course_code", "total_sessions", F.struct("sessions_present", "eligible").alias(name))

    old, new = side(before, "old"), side(after, "new")
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*REPORT_KEY, "course_code", "total_sessions")
    return both.agg(F.max("old").alias("old"), F.max("new").alias("new")).where("old.sessions_present <> new.sessions_present").select(
        *REPORT_KEY,
        "course_code",
        "total_sessions",
        F.col("old.sessions_present").alias("present_before"),
        F.col("new.sessions_present").alias("present_after"),
        F.col("old.eligible").alias("eligible_before"),
        F.col("new.eligible").alias("eligible_after"),
    )


def student_progress(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The student page's per-course view: one-place percent, fraction, verdict."""
    att = student_attendance(t)
    has = F.col("total") > 0
    pct = F.col("present") / F.col("total") * F.lit(100.0)
    return att.select(
        "student_id",
        "course_id",
        "course_code",
        F.when(has, F.concat(F.format_string("%.1f", F.bround(pct, 1)), F.lit("%"))).otherwise(F.lit("—")).alias("percent_text"),
        F.concat_ws("/", F.col("present").cast("string"), F.col("total").cast("string")).alias("sessions_text"),
        F.when(has, F.col("present") / F.col("total")).alias("progress"),
        F.when(~has, F.lit("no sessions"))
        .when(pct >= F.lit(float(threshold)), F.lit("eligible"))
        .otherwise(F.lit("below threshold"))
        .alias("verdict"),
    )


def report_for_viewer(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Report rows each active account may see.

    Administrators see everything, students the rows of their own matric
    number, lecturers the rows of the courses they own.  Every
    administrator sees every row: administrators are a fixed handful of
    accounts that do not grow with the data, so their ids are gathered once
    (a scalar subquery) and each report row is repeated per administrator.
    """
    report = eligibility_report(t, threshold)
    cols = ["matric_no", "full_name", "department", "programme", "level", "course_id", "eligible"]
    active = t.app_user.where(F.col("status") == "active").select("user_id", "role")

    admin_ids = active.where(F.col("role") == "Administrator").agg(F.array_sort(F.collect_set("user_id"))).scalar()
    admin_rows = report.select(*cols).withColumn("viewer_user_id", F.explode(admin_ids))

    students = (
        active.where(F.col("role") == "Student")
        .join(t.student.select("user_id", "matric_no"), "user_id")
        .select(F.col("user_id").alias("viewer_user_id"), "matric_no")
        .distinct()
    )
    student_rows = report.select(*cols).join(students, "matric_no")

    lecturers = (
        active.where(F.col("role") == "Lecturer")
        .join(t.lecturer.select("user_id", "lecturer_id"), "user_id")
        .join(t.course.select("course_id", "lecturer_id"), "lecturer_id")
        .select(F.col("user_id").alias("viewer_user_id"), "course_id")
        .distinct()
    )
    lecturer_rows = report.select(*cols).join(lecturers, "course_id")

    out = ["viewer_user_id"] + cols
    return admin_rows.select(*out).unionByName(student_rows.select(*out)).unionByName(lecturer_rows.select(*out))


def report_filter_options(t: Tables) -> DataFrame:
    """Values offered by the report filters: course codes, departments, levels."""
    spark = t.spark
    codes = (
        t.course.join(t.lecturer.select("lecturer_id").distinct(), "lecturer_id", "left_semi")
        .select(F.lit("course_code").alias("filter"), F.col("course_code").alias("value"))
    )
    departments = t.department.select(F.lit("department").alias("filter"), F.col("department_name").alias("value"))
    levels = spark.createDataFrame([("level", str(v)) for v in LEVELS], "filter string, value string")
    return codes.unionByName(departments).unionByName(levels).distinct()


def kpi_counts(t: Tables) -> DataFrame:
    """One row: accounts, lecturers, and courses whose lecturer exists."""
    users = t.app_user.agg(F.count_distinct("user_id").alias("users"))
    lecturers = t.lecturer.agg(F.count_distinct("lecturer_id").alias("lecturers"))
    courses = t.course.join(t.lecturer.select("lecturer_id").distinct(), "lecturer_id", "left_semi").agg(
        F.count_distinct("course_id").alias("courses")
    )
    return users.select("users", lecturers.scalar().alias("lecturers"), courses.scalar().alias("courses"))


def course_attendance_by_level(t: Tables) -> DataFrame:
    """Per course and student level: enrolments, sessions owed, sessions
    attended and the Present share, to compare attendance across years.

    Built from the per-enrolment counts of ``student_attendance``; students
    without a profile have no level and are left out.
    """
    att = student_attendance(t).join(t.student.select("student_id", "level"), "student_id")
    return (
        att.groupBy("course_id", "course_code", "level")
        .agg(
            F.count(F.lit(1)).alias("enrolments"),
            F.sum("total").alias("sessions_owed"),
            F.sum("present").alias("sessions_attended"),
        )
        .withColumn(
            "present_share", F.when(F.col("sessions_owed") > 0, F.col("sessions_attended") / F.col("sessions_owed"))
        )
    )


def report_at_threshold(t: Tables, threshold: DataFrame) -> DataFrame:
    """The report classified at a threshold given as a one-row frame with a
    ``threshold`` column (such as the one the queued requests leave), read
    as a scalar subquery."""
    value = threshold.select(F.col("threshold").cast("double")).scalar()
    return classify(report_counts(t), value).select(*REPORT_COLUMNS)
