"""What went wrong with uploaded attendance files: mistyped matric numbers and files sent to the wrong session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize
from rollbook.operators.attendance_import import judge_records, portal_files, student_by_matric
from rollbook.sources.tables import Tables

FILE = ["source", "file_id", "session_id"]


def all_records(t: Tables) -> DataFrame:
    """The judged data records of all attendance files, with the table they come from."""
    return judge_records(t).withColumn("source", F.lit("upload_record")).unionByName(
        judge_records(t, portal_files(t)).withColumn("source", F.lit("portal_upload"))
    )


def _folded(text: Column) -> Column:
    """Text with a-z in upper case and all other letters as they are."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _shortened(text: Column) -> Column:
    """The text itself and every text that one removed character leaves."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(F.concat(F.array(text), F.transform(places, lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    pairs = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))

    def swap(i: Column) -> Column:
        return F.concat(F.substring(a, 1, i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    return (F.length(a) == F.length(b)) & F.exists(pairs, lambda i: swap(i) == b)


def near_matches(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(matric_no, suggestion, distance): the numbers in ``known`` nearest to each in ``unknown``, at most one slip away.

    A slip adds, drops or replaces one character or swaps two neighbours.
    Numbers one slip apart share a text that one removed character leaves, so
    they meet in a join on hashes of those texts.  Each number has many of
    them, so neither side is broadcast.
    """
    left = unknown.select("matric_no", _folded(F.col("matric_no")).alias("_a"))
    right = known.select(F.col("matric_no").alias("suggestion"), _folded(F.col("matric_no")).alias("_b"))

    def keyed(numbers: DataFrame, text: str) -> DataFrame:
        return numbers.withColumn("_key", F.explode(F.transform(_shortened(F.col(text)), lambda x: F.xxhash64(x))))

    met = keyed(left, "_a").join(keyed(right, "_b").hint("merge"), "_key").drop("_key").distinct()
    a, b = F.col("_a"), F.col("_b")
    distance = F.when(a == b, 0).when((F.levenshtein(a, b) == 1) | _swapped(a, b), 1)
    near = met.withColumn("distance", distance).where("distance IS NOT NULL")
    # Few different numbers are one slip away from a given one.
    least = F.min("distance").over(Window.partitionBy("matric_no"))
    return near.withColumn("_least", least).where("distance = _least").select("matric_no", "suggestion", "distance")


def matric_suggestions(t: Tables) -> DataFrame:
    """For each uploaded matric number that no student has, the stored numbers that it was probably meant to be.

    ``records`` counts the data records with the number, ``enrolled`` those
    whose session belongs to a course that the suggested student takes.
    """
    unknown = materialize(all_records(t).where("error = 'matric_no not found'").groupBy("matric_no", "session_id").agg(F.count("*").alias("n")))
    numbers = unknown.groupBy("matric_no").agg(F.sum("n").alias("records"))
    students = student_by_matric(t.student)
    found = near_matches(numbers, students)
    courses = unknown.join(t.attendance_session.select("session_id", "course_id"), "session_id").groupBy("matric_no", "course_id").agg(F.sum("n").alias("n"))
    taken = found.join(students.withColumnRenamed("matric_no", "suggestion").hint("merge"), "suggestion").join(courses, "matric_no")
    enrolled = taken.join(t.student_course, ["student_id", "course_id"], "left_semi").groupBy("matric_no", "suggestion").agg(F.sum("n").alias("enrolled"))
    return numbers.join(found.join(enrolled, ["matric_no", "suggestion"], "left"), "matric_no", "left").select(
        "matric_no", "suggestion", "distance", "records", F.coalesce("enrolled", F.lit(0).cast("bigint")).alias("enrolled")
    )


def misfiled_uploads(t: Tables) -> DataFrame:
    """Per attendance file and session: how well its students fit the course's roster, and the course that they fit best.

    The fit is the share of students in both file and roster among those in
    either.  Among equally good courses the session's own one wins, then the
    lowest id.
    """
    named = materialize(all_records(t).select(*FILE, "student_id").distinct())
    course_of = t.attendance_session.select("session_id", "course_id")
    files = named.groupBy(*FILE).agg(F.count("student_id").alias("students")).join(course_of, "session_id", "left")
    roster = t.student_course.select("student_id", F.col("course_id").alias("_course")).distinct()
    shared = named.join(roster, "student_id").groupBy(*FILE, "_course").agg(F.count("*").alias("_shared"))
    shared = shared.join(roster.groupBy("_course").agg(F.count("*").alias("_size")), "_course").withColumnsRenamed({c: f"_{c}" for c in FILE})
    same_file = [files[c].eqNullSafe(shared[f"_{c}"]) for c in FILE]
    fit = F.col("_shared") / (F.col("students") + F.col("_size") - F.col("_shared"))
    own = F.coalesce(F.col("_course") == F.col("course_id"), F.lit(False))
    best = F.max(F.when(F.col("_course").isNotNull(), F.struct(fit.alias("fit"), own.alias("own"), (-F.col("_course")).alias("course"))))
    judged = files.join(shared, same_file, "left").groupBy(*FILE, "students", "course_id").agg(best.alias("_best"), F.max(F.when(own, fit)).alias("_fit"))
    return judged.select(
        *FILE,
        "students",
        "course_id",
        F.when(F.col("course_id").isNotNull(), F.coalesce("_fit", F.lit(0.0))).alias("fit"),
        (-F.col("_best.course")).alias("best_course_id"),
        F.col("_best.fit").alias("best_fit"),
        (F.col("_best").isNotNull() & ~F.col("_best.own")).alias("misfiled"),
    )
