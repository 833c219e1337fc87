"""Exam slots in which no student has two exams.

Courses clash when a student is enrolled in both.  Courses are taken in a
fixed order, most clashes first, and each gets the first slot that none of the
clashing courses before it holds.  So each slot below a course's own is held by
a course that it clashes with, and none could move to an earlier one.

The order is cut into blocks of a bounded number of courses.  Spark finds
all clashes and, block after block, the slots that earlier blocks took from
each course; one task then fills a block, which holds no more than its own
courses and their clashes with each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ids import with_position
from rollbook.functions.lineage import materialize

BLOCK = 4096


def first_free_slots(courses: pd.DataFrame) -> pd.DataFrame:
    """Slots of one block's courses (course_id, place, near, taken).

    ``near`` lists the places of clashing courses before it in the block,
    ``taken`` the slots of those in earlier blocks.
    """
    slots: dict[int, int] = {}
    courses = courses.sort_values("place")
    for place, near, taken in zip(courses.place, courses.near, courses.taken):
        held = {slots[p] for p in near}.union(taken)
        slots[place] = next(s for s in range(1, len(held) + 2) if s not in held)
    return pd.DataFrame({"course_id": courses.course_id, "slot": courses.place.map(slots).astype("int32")})


def exam_slots(course: DataFrame, student_course: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per course: course_id, course_code, students, clashes and slot, from 1.

    Repeated enrolments count once; those in unknown courses don't count.
    """
    enrolled = materialize(student_course.select("student_id", "course_id").join(course.select("course_id"), "course_id", "left_semi").distinct())
    other = enrolled.withColumnRenamed("course_id", "other_id")
    clashes = materialize(enrolled.join(other, "student_id").where("course_id != other_id").select("course_id", "other_id").distinct())
    students = enrolled.groupBy("course_id").agg(F.count("*").alias("students"))
    degree = clashes.groupBy("course_id").agg(F.count("*").alias("clashes"))
    counted = course.select("course_id", "course_code").join(students, "course_id", "left").join(degree, "course_id", "left")
    counted = counted.fillna(0, ["students", "clashes"])
    placed = materialize(with_position(counted, [F.col("clashes").desc(), F.col("course_id")], "place", start=0).withColumn("block", F.floor(F.col("place") / block)))

    spot = placed.select("course_id", "place", "block")
    before = clashes.join(spot, "course_id").join(spot.toDF("other_id", "other_place", "other_block"), "other_id").where("other_place < place")
    before = materialize(before)
    near = before.where("other_block = block").groupBy("course_id").agg(F.collect_list("other_place").alias("near"))
    slots = placed.sparkSession.createDataFrame([], "course_id BIGINT, slot INT")
    for number in range((placed.agg(F.max("block")).first()[0] or 0) + 1):
        held = before.where((F.col("block") == number) & (F.col("other_block") < number)).join(slots.toDF("other_id", "slot"), "other_id")
        taken = held.groupBy("course_id").agg(F.collect_set("slot").alias("taken"))
        due = spot.where(F.col("block") == number).join(near, "course_id", "left").join(taken, "course_id", "left")
        due = due.withColumns({"near": F.coalesce("near", F.array().cast("array<bigint>")), "taken": F.coalesce("taken", F.array().cast("array<int>"))})
        slots = materialize(slots.unionByName(due.groupBy("block").applyInPandas(first_free_slots, "course_id BIGINT, slot INT")))
    return placed.join(slots, "course_id").select("course_id", "course_code", "students", "clashes", "slot")
